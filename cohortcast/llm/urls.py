"""Decides from a web address alone whether its page is wanted.

Rules for hosts and paths come first; the longest that fits decides. All other
addresses are judged by logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.columns import with_text_columns

ALLOW, BLOCK = "allow", "block"
BUCKETS = 1 << 16
GRAMS = (3, 4, 5)
# Every digit counts as 0, as page numbers say nothing.
DIGITS = bytes(48 if 48 <= b <= 57 else b for b in range(256))
# Made-up addresses that show what is wanted: pages to read, not gambling, pills, adult pages, loans or link farms.
WANTED = """
news.example/en/politics/2024/budget.html daily-post.example/fr/culture/musee
uni-west.example/physics/lectures/12 library.example/catalogue/books?id=7 www.cityhall.example/de/services
blog.gardener.example/en/roses-in-spring m.weather.example/es/forecast/north recipes.example/bread/rye
forum.cyclists.example/thread/8812 docs.toolkit.example/guide/install museum.example/visit
www.hospital.example/en/wards history.example/articles/bridges.html maps.example/fr/quartier/5
school.example/class/3b/letters science-review.example/2023/cells shop.example/garden/spades
translate.example/de/wort/haus en.encyclopedia.example/wiki/River railway.example/timetable/north
theatre.example/season/plays harbour.example/en/tides www.astronomer.example/planets/4
farmers.example/market/saturday winter-sports.example/results paint.example/colours/blue
"""
UNWANTED = """
casino-royal.example/en/slots www.casino-win.example/de/bonus best-casino.example/fr/jackpot
free-bets.example/en/today m.free-bets.example/es/odds live-betting.example/football/bets
poker-win.example/bonus/777 mega-jackpot.example/spin www.lucky-slots.example/free-spins
spam-farm.example/en/1 www.spam-farm.example/fr/2 link-farm.example/page/9 seo-spam.example/backlinks
cheap-pills.example/buy-now online-pharmacy-pills.example/no-prescription viagra-cheap.example/order
adult-xxx.example/videos/1 hot-xxx-cams.example/live porn-tube.example/free sexy-singles.example/chat
payday-loans.example/fast-cash quick-loan-cash.example/apply replica-watches.example/cheap
win-free-phone.example/claim-prize get-rich-fast.example/secret crypto-doubler.example/win
"""


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class AddressModel:
    """Logistic regression over buckets of character n-grams."""

    weights: np.ndarray
    bias: float

    def chances(self, addresses: Sequence[str | None]) -> np.ndarray:
        """How likely each address is unwanted, from 0 to 1."""
        buckets, owners = hashed_grams(addresses)
        n = np.maximum(np.bincount(owners, minlength=len(addresses)), 1)
        logits = np.bincount(owners, self.weights[buckets], len(addresses)) / np.sqrt(n) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def address_text(host: Column, path: Column) -> Column:
    """What the classifier reads: line ends mark where host and path begin and end."""
    return F.concat(F.lit("\n"), host, F.lit("\n"), path, F.lit("\n"))


def hashed_grams(addresses: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row of its address) of every n-gram of all addresses together."""
    texts = [(a or "").encode("utf-8", "replace").translate(DIGITS) for a in addresses]
    joined = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    hashed, buckets, owners = np.full(len(joined), 7, np.uint64), [], []
    for n in range(1, max(GRAMS) + 1):
        count = max(len(joined) - n + 1, 0)
        hashed = hashed[:count] * np.uint64(0x9E3779B97F4A7C15) + joined[n - 1:n - 1 + count] + np.uint64(1)
        if n in GRAMS:
            whole = owner[:count] == owner[n - 1:n - 1 + count]
            buckets.append((hashed[whole] >> np.uint64(40)) % BUCKETS)
            owners.append(owner[:count][whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def train_addresses(addresses: Sequence[str], unwanted: Sequence[int], steps: int = 400, rate: float = 2.0,
                    decay: float = 2e-3) -> AddressModel:
    """Fit by gradient descent on the whole small table; weights shrink a little at every step."""
    buckets, owners = hashed_grams(addresses)
    size, truth = len(addresses), np.array(unwanted, float)
    scale = 1 / np.sqrt(np.maximum(np.bincount(owners, minlength=size), 1))
    model = AddressModel(np.zeros(BUCKETS), 0.0)
    for _ in range(steps):
        wrong = model.chances(addresses) - truth
        slope = np.bincount(buckets, (wrong * scale)[owners], BUCKETS) / size
        model.weights -= rate * (slope + decay * model.weights)
        model.bias -= rate * wrong.mean()
    return model


def labelled_addresses() -> tuple[list[str], list[int]]:
    """The library's own examples as the classifier reads them, and 1 for each unwanted one."""
    found = [(a, int(label)) for label, text in enumerate((WANTED, UNWANTED)) for a in text.split()]
    return ["\n{}\n/{}\n".format(*a.split("/", 1)) for a, _ in found], [label for _, label in found]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for null and for text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; of equally long ones the first given."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: AddressModel | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) of every row of ``pages``.

    ``rules`` is a short list that a person keeps, as each is tried on each address.
    ``score`` is the classifier's chance that the address is unwanted, null where a
    rule decides; from 0.5 on it is blocked. Null urls and urls without ``://`` have
    no host and path and are judged by the classifier as such. Rows pass one by one,
    so repeated ids and other columns don't matter. Without ``model``, one is
    trained from the library's own examples.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_addresses(*labelled_addresses()))
    host, path = host_and_path(F.col(url_col))
    cut = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = cut.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    address = F.when(F.col("found").isNull(), address_text(F.col("host"), F.col("path")))
    score = lambda addresses: (shared.value.chances(addresses).tolist(),)
    scored = with_text_columns(ruled.withColumn("address", address), "address", [("chance", T.DoubleType())], lambda: score)
    chance = F.when(F.col("found").isNull(), F.col("chance"))
    return scored.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.when(chance >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
                         chance.alias("score"))
