"""Not-modified captures of a web archive resolved to the response they stand for.

A crawler that is told "not modified" stores a revisit without a body. Its content
is that of the latest earlier full response for the same canonical URL, if their
validators agree. The result carries that response's body and its headers, updated
with those that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may update.
UPDATABLE = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
# Query parameters that say where a visitor came from, not what the page is.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """One spelling per page: scheme and port dropped, host in lower case, no fragment, sorted query without tracking."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), ":(80|443)$", "")
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.array_sort(F.filter(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, F.when(path == "", "/").otherwise(path),
                    F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers with names in lower case; of a repeated name the last value holds."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda kept, e: F.map_concat(
        F.map_filter(kept, lambda k, _: k != e["key"]), F.map_from_arrays(F.array(e["key"]), F.array(e["value"]))))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether the validators match: entity tags by weak comparison if both have one, else the modification date."""
    tag = lambda h: F.regexp_replace(F.element_at(h, "etag"), "^W/", "")
    date = lambda h: F.element_at(h, "last-modified")
    return F.when(tag(revisit).isNotNull() & tag(response).isNotNull(), tag(revisit) == tag(response)) \
        .when(date(revisit).isNotNull() & date(response).isNotNull(), date(revisit) == date(response)).otherwise(True)


def resolve_revisits(captures: DataFrame, slot: str = "day") -> DataFrame:
    """One row per revisit: (record_id, url, captured_at, outcome, source_id, headers, body).

    ``captures`` has record_id, url, captured_at, status, headers (a map) and
    body. Status 304 is a revisit; 200 with a body is a full response; others
    are left out. outcome is ``resolved``, ``validator_mismatch`` (the latest
    earlier response differs, so the content is unknown) or ``no_response``;
    only resolved rows have headers and a body. Of responses at one instant the
    one with the larger record_id counts as later; a response at the revisit's
    own instant is not earlier. Rows with a null URL or time find no response.

    A URL captured very often is worked on in one piece per ``slot`` of time:
    each slot starts from the last response of the slots before it. Bodies stay
    out of this and are joined to the resolved rows by record.
    """
    facts = captures.where("status = 304 or (status = 200 and body is not null)").select(
        "record_id", "url", "captured_at", (F.col("status") == 304).alias("revisit"), _lowered(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("page"), F.date_trunc(slot, "captured_at").alias("slot"))
    response = F.when(~F.col("revisit"), F.struct("captured_at", "record_id", "headers"))
    order = F.struct("captured_at", "record_id")
    last = facts.where(~F.col("revisit")).groupBy("page", "slot").agg(
        F.max_by(F.struct("captured_at", "record_id", "headers"), order).alias("last"))
    slots = facts.select("page", "slot").distinct().join(last, ["page", "slot"], "left")
    earlier = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("page", "slot", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # revisits sort before responses of the same instant, which are not earlier
    within = Window.partitionBy("page", "slot").orderBy("captured_at", F.desc("revisit"), "record_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    seen = facts.withColumn("inside", F.last(response, ignorenulls=True).over(within)).where("revisit") \
        .join(carried, ["page", "slot"], "left").withColumn("found", F.coalesce("inside", "carried"))
    headers, stored_headers = F.coalesce("headers", F.create_map().cast("map<string,string>")), F.col("found.headers")
    stored_headers = F.coalesce(stored_headers, F.create_map().cast("map<string,string>"))
    news = F.map_filter(headers, lambda k, _: k.isin(UPDATABLE))
    merged = F.map_concat(F.map_filter(stored_headers, lambda k, _: ~F.array_contains(F.map_keys(news), k)), news)
    outcome = F.when(F.col("found").isNull() | F.col("page").isNull() | F.col("captured_at").isNull(), "no_response") \
        .when(_agree(headers, stored_headers), "resolved").otherwise("validator_mismatch")
    judged = seen.select("record_id", "url", "captured_at", outcome.alias("outcome"), F.col("found.record_id").alias("source"),
                         merged.alias("merged"))
    resolved = F.col("outcome") == "resolved"
    judged = judged.select("record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("source")).alias("source_id"),
                           F.when(resolved, F.col("merged")).alias("headers"))
    bodies = captures.where("status = 200 and body is not null").select(F.col("record_id").alias("source_id"), "body")
    return judged.join(bodies, "source_id", "left").select(
        "record_id", "url", "captured_at", "outcome", "source_id", "headers", "body")
