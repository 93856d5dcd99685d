"""Personal data replaced by keyed surrogates of the same kind and format.

Entities (addresses of mail and network, phone and card numbers, bank accounts,
access keys, passwords, identity numbers, titled names) are found by patterns. Once a
name stands after a title, its untitled repeats in the same text count too. An entity's letters and
digits, without case and punctuation, are its identity: wherever it recurs, in
whatever spelling, it gets the same surrogate. A surrogate keeps length,
punctuation, letter case and script; card numbers keep a valid check digit,
network addresses stay in range, and names stay names of the same gender and
script. Surrogates are drawn from a keyed hash, checked against each other and
against every real entity, and drawn again until no two people share one.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.columns import fresh_name, stored

# Given names by script and gender; titles that announce a person, by gender.
NAMES = {
    ("latin", "f"): "Anna Clara Emma Helen Irene Julia Laura Maria Nora Paula Rosa Sofia Teresa Vera",
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Oscar Paul Simon Victor",
    ("greek", "f"): "Άννα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    ("greek", "m"): "Αντώνης Γιάννης Δημήτρης Κώστας Νίκος Πέτρος",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга София",
    ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Максим Олег Павел Роман",
}
TITLES = {"f": "Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Г-жа|Госпожа", "m": "Mr|Monsieur|Herr|Señor|Sr|Г-н|Господин"}
SYLLABLES = {"latin": "ba den kor lin mar nes pol ran sen tor vel win",
             "greek": "βα δεν κορ λιν μαρ νες πολ ραν σεν τορ βελ ζιν",
             "cyrillic": "ба ден кор лин мар нес пол ран сен тор вел зин"}
NAME = r"\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}"
# What stands before a secret, as in: password=, TOKEN = ", "secret": '
SET = r"[=:][ \t]{0,8}"
SECRET = rf"\b(?i:password|passwd|pwd|secret|token)[\"']?[ \t]{{0,8}}{SET}"
BEFORE = 32  # characters that hold any such start, or a title

# Kinds in the order in which they are tried at a place in the text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "key": r"(?=[Ags])(?:\bAKIA[A-Z0-9]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36,}\b|\bsk-[A-Za-z0-9]{20,}\b)",
    "password": rf"(?<=[=: \t\"'])(?<![^=: \t][ \t])(?<={SET}[\"']?)(?:(?<={SECRET}\")[^\"\r\n]{{4,}}+(?=\")"
                rf"|(?<={SECRET}')[^'\r\n]{{4,}}+(?=')|(?<={SECRET}[\"']?)[^\s,;\"']{{4,}})",
    "account": r"(?=[A-Z])\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "address": r"(?=[0-9])(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "identity": r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?=[0-9])(?<![0-9-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?=[0-9+(])(?<![0-9])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
             r"|\+[0-9]{8,15}|[2-9][0-9]{2}[2-9][0-9]{6})(?![0-9])",
    "person": rf"(?=\p{{Lu}})(?<= )(?<=\b(?:{TITLES['f']}|{TITLES['m']})\.? ){NAME}",
}
# Inside a word nothing but a number can start. This test and the short ones that open the patterns above rule out most
# places in a text at little cost; none changes what is found.
ANY = "(?>(?<![A-Za-z])|(?=[0-9+(]))(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"
# A title and the name after it.
TITLED = rf"(?=[MFSГ])\b({TITLES['f']}|{TITLES['m']})\.? ({NAME})"
PLAIN = r"[^\p{L}\p{N}]"


def _kind(entity: Column, before: Column) -> Column:
    """The first kind whose pattern fits; what needs a preceding word is told by that word."""
    told = {"password": before.rlike(rf"{SECRET}[\"']?$"),
            "person": before.rlike(rf"(?:{TITLES['f']}|{TITLES['m']})\.? $") & entity.rlike(rf"^{NAME}$")}
    out = F
    for kind, pattern in PATTERNS.items():
        out = out.when(told[kind] if kind in told else entity.rlike(f"^(?:{pattern})$"), kind)
    return out.otherwise("other")


def _titled_names(text: Column) -> Column:
    """The names that stand after a title in ``text``, longest first, each with its gender."""
    of = lambda group: F.regexp_extract_all(text, F.lit(TITLED), F.lit(group))
    names = F.zip_with(of(1), of(2), lambda title, name: F.struct(
        F.length(name).alias("length"), name.alias("name"), F.when(title.rlike(f"^(?:{TITLES['f']})$"), "f").otherwise("m").alias("gender")))
    return F.reverse(F.array_sort(F.array_distinct(names)))


def _places(titled: Column) -> Column:
    """The pattern of all entities of a text, repeats of its ``titled`` names included."""
    names = F.array_join(F.transform(titled, lambda t: t["name"]), "|")
    repeats = F.concat(F.lit(ANY + r"|(?=\p{Lu})(?<![\p{L}\p{N}])(?:"), names, F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(titled) > 0, repeats).otherwise(F.lit(ANY))


def _gender(before: Column) -> Column:
    return F.when(before.rlike(rf"(?:{TITLES['f']})\.? $"), "f").otherwise("m")


def _identity(kind: Column, entity: Column) -> Column:
    """What makes two spellings the same entity."""
    bare = F.lower(F.regexp_replace(entity, PLAIN, ""))
    return F.when(kind.isin("password", "key"), entity).when(kind.isin("address", "email"), F.lower(entity)) \
        .when(kind == "person", F.lower(entity)).otherwise(bare)


def _drawn(key: str) -> str:
    """SQL for an entity's surrogate characters, one for each letter or digit of its identity.

    ``seed`` holds hex digits of a keyed hash, three to a character. Letters
    become letters and digits digits; hexadecimal passwords stay hexadecimal,
    leading digits never become 0, and octets keep their number of digits.
    """
    roll = "cast(conv(substr(seed, 1 + 3 * (i % 42), 3), 16, 10) as int)"
    return f"""
        transform(split(identity, ''), (c, i) ->
          case when kind = 'key' and i < 4 then c
               when kind = 'email' and i >= length(identity) - length(regexp_extract(
                 identity, '(example[.])?[^.@]+$', 0)) then c
               when kind = 'phone' and i = 0 then c
               when kind = 'phone' and length(identity) - i in (7, 10) then cast(2 + {roll} % 8 as string)
               when kind = 'account' and i < 2 then c
               when kind = 'address' and c rlike '[0-9]' then
                 case when i = 0 or substr(identity, i, 1) = '.' then
                        if(substr(identity, i + 1, 3) rlike '^[0-9]{{3}}', '1', cast(1 + {roll} % 9 as string))
                      else cast({roll} % 10 as string) end
               when c rlike '[0-9]' then cast(if(i = 0, 1 + {roll} % 9, {roll} % 10) as string)
               when identity rlike '^[0-9a-f]+$' then substr('abcdef', 1 + {roll} % 6, 1)
               when c rlike '[a-z]' then substr('abcdefghijklmnopqrstuvwxyz', 1 + {roll} % 26, 1)
               when c rlike '[A-Z]' then substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 1 + {roll} % 26, 1)
               when c rlike '\\\\p{{IsCyrillic}}' then substr('абвгдежзиклмнопрстуф', 1 + {roll} % 20, 1)
               when c rlike '\\\\p{{L}}' then substr('abcdefghijklmnopqrstuvwxyz', 1 + {roll} % 26, 1)
               else c end)"""


def _checked(digits: Column) -> Column:
    """A card number with its last digit set so that the usual check sum holds."""
    body = F.reverse(F.expr("substr(drawn, 1, length(drawn) - 1)"))
    total = F.aggregate(F.transform(F.split(body, ""), lambda d, i: F.when(
        i % 2 == 0, (2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10)).otherwise(d.cast("int")).cast("int")),
        F.lit(0), lambda a, x: a + x)
    return F.concat(F.expr("substr(drawn, 1, length(drawn) - 1)"), ((10 - total % 10) % 10).cast("string"))


def _person(longer: int) -> Column:
    """A name of the same gender, script and number of parts, its family names ``longer`` syllables longer than usual."""
    pick = lambda words, at: F.element_at(F.split(F.lit(words), " "), (
        F.conv(F.substring("seed", at, 6), 16, 10).cast("long") % len(words.split()) + 1).cast("int"))
    written = F.when(F.col("identity").rlike(r"\p{IsCyrillic}"), "cyrillic").when(F.col("identity").rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    made = F.lit(None).cast("string")
    for (script, gender), names in NAMES.items():
        syllables = SYLLABLES[script]
        family = lambda at: F.initcap(F.concat(*(pick(syllables, at + 6 * i) for i in range(4)),
                                               *(pick(syllables, 55 + 6 * (at // 31) + 12 * i) for i in range(longer))))
        count = F.size(F.split("identity", "[ -]"))
        name = F.when(count == 1, family(7)).when(count == 2, F.concat_ws(" ", pick(names, 1), family(7))) \
            .otherwise(F.concat_ws(" ", pick(names, 1), family(7), family(31)))
        fits = (F.col("gender") == gender) & (written == script)
        made = F.when(fits, name).otherwise(made)
    return made


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, gender, identity, surrogate) with distinct surrogates that are no real entity.

    Draws everything once, then only those again that met another surrogate or a
    real entity, until none does. Names grow with every round, so there are always
    enough. Other surrogates keep their format; the few entities left in later rounds
    draw up to ``MOST_DRAWS`` values at once, so a nearly full format is settled soon.
    Where whole rounds find no free value, it has too few, and the entities left share
    some. Their number is logged.
    """
    real = stored(entities.select("kind", "gender", "identity").distinct(), "entities")
    settled, todo, attempt, left, idle = None, real, 0, real.count(), 0
    while True:
        longer = min(attempt, 20)
        draws = min(16 ** attempt, MOST_DRAWS)
        tries = todo.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
        seeded = tries.withColumn("seed", F.concat(*(F.sha2(F.concat_ws(
            "|", F.lit(key), F.lit(attempt), "draw", F.lit(part), "kind", "gender", "identity"), 256) for part in range(2 + longer // 4))))
        drawn = seeded.withColumn("drawn", F.array_join(F.expr(_drawn(key)), ""))
        made = drawn.select("kind", "gender", "identity", "draw", F.when(F.col("kind") == "person", _person(longer))
                            .when(F.col("kind") == "card", _checked(F.col("drawn")))
                            .otherwise(F.col("drawn")).alias("surrogate"))
        taken = real.select("kind", F.lower("identity").alias("low"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", F.lower("surrogate").alias("low")))
        made = made.withColumn("low", F.lower("surrogate"))
        # The hash spreads values over the entities that drew them, so that no entity wins most of them.
        made = made.withColumn("claim", F.struct(F.xxhash64("low", "gender", "identity").alias("chance"), "gender", "identity"))
        first = made.groupBy("kind", "low").agg(F.min("claim").alias("first"))
        free = made.join(first, ["kind", "low"]).where("claim = first") \
            .join(taken.distinct(), ["kind", "low"], "left_anti")
        if idle == IDLE_DRAWS:
            logging.getLogger(__name__).warning("%d entities share surrogates: their formats have too few values", left)
            free = made
        free = free.groupBy("kind", "gender", "identity").agg(F.min_by("surrogate", "draw").alias("surrogate"))
        free = stored(free, "surrogates")
        settled = free if settled is None else settled.unionByName(free)
        todo = stored(todo.join(free, ["kind", "gender", "identity"], "left_anti"), "entities-left")
        before, left = left, todo.count()
        idle = idle + 1 if left == before else 0
        attempt += 1
        if not left:
            return settled


IDLE_DRAWS = 3
MOST_DRAWS = 256


def _rendered() -> Column:
    """A surrogate in the spelling of the entity that it replaces: its punctuation and letter case."""
    return F.expr(r"""
        case when kind in ('person', 'password', 'key') then surrogate
             when kind in ('email', 'address') then array_join(transform(split(entity, ''), (c, i) ->
               if(c rlike '\\p{Lu}', upper(substr(surrogate, i + 1, 1)), substr(surrogate, i + 1, 1))), '')
             else array_join(transform(split(entity, ''), (c, i) ->
               if(c rlike '[^\\p{L}\\p{N}]', c, if(c rlike '\\p{Lu}', upper(substr(surrogate, length(regexp_replace(
                 substr(entity, 1, i + 1), '[^\\p{L}\\p{N}]', '')), 1)), substr(surrogate, length(regexp_replace(
                 substr(entity, 1, i + 1), '[^\\p{L}\\p{N}]', '')), 1)))), '') end""")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_name: str = "n_entities") -> DataFrame:
    """``docs`` with surrogates in its text and a column that counts them.

    The same ``key`` gives the same surrogates for the same set of entities.
    Null texts stay null with a count of 0; all other columns pass through.
    """
    version, found = fresh_name(docs, "text_version"), fresh_name(docs, "surrogates_found")
    texts = docs.select(F.col(text_col).alias("text")).where(F.col(text_col).isNotNull()).withColumn("titled", _titled_names(F.col("text")))
    cut = texts.select(F.xxhash64("text").alias("version"), "titled",
                       F.regexp_extract_all("text", _places(F.col("titled")), F.lit(0)).alias("entities"),
                       F.split("text", _places(F.col("titled")), -1).alias("between")).where("size(entities) > 0")
    places = cut.select("version", F.posexplode(F.expr(
        f"""transform(entities, (e, i) -> struct(e as entity, right(between[i], {BEFORE}) as before,
                                                 try_element_at(filter(titled, t -> t.name = e), 1).gender as known))""")).alias("at", "place")) \
        .select("version", "at", "place.entity", "place.before", "place.known")
    kind, repeat = _kind(F.col("entity"), F.col("before")), F.col("known").isNotNull()
    places = places.withColumn("kind", F.when((kind == "other") & repeat, "person").otherwise(kind)) \
        .withColumn("gender", F.when(F.col("kind") != "person", "").when(kind == "other", F.col("known")).otherwise(_gender(F.col("before")))) \
        .withColumn("identity", _identity(F.col("kind"), F.col("entity"))).drop("before", "known").distinct()
    places = stored(places, "entity-places")
    surrogates = draw_surrogates(places, key)
    replaced = places.join(surrogates, ["kind", "gender", "identity"]) \
        .select("version", "at", _rendered().alias("new")) \
        .groupBy("version").agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("news")) \
        .select(F.col("version").alias(version), F.col("news.new").alias(found))
    joined = docs.withColumn(version, F.xxhash64(text_col)).join(replaced, version, "left")
    between = F.split(text_col, _places(_titled_names(F.col(text_col))), -1)
    text = F.when(F.col(found).isNull(), F.col(text_col)).otherwise(F.array_join(F.zip_with(
        between, F.col(found), lambda b, n: F.concat(b, F.coalesce(n, F.lit("")))), ""))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns),
                         F.coalesce(F.size(found), F.lit(0)).alias(count_name))
