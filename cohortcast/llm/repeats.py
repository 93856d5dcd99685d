"""Removal of long repeated byte strings across a corpus by a distributed suffix sort.

Only suffixes that can start a repeat are sorted. Every string of ``span`` bytes
picks the place of its smallest hash of ``GRAM`` bytes; equal strings pick equal
places, so a repeat shows as a place whose bytes occur at another place too. The
suffixes from these places are sorted in runs, each run is front-coded (a suffix
stores only what follows the prefix it shares with the one before), and the runs
are exchanged and merged by loser trees. A tree's entries know how much they share
with the last suffix put out: the longer prefix wins without looking at a byte, and
bytes that are known to agree are never compared again. The prefix lengths that the
merge hands out with its suffixes then tell which strings around each place occur earlier.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 20
RUN_SUFFIXES = 200_000
RESOLVE_ROWS = 20_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
NO_LIMIT = 1 << 30
NULL_ID = -(1 << 63)
# Places in a text count from a multiple of 2**32 that its hash picks, which keeps texts of one id apart.
TEXT_BITS = 32


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), n, 1 << 64))


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of each GRAM bytes in a row."""
    one = BYTE_CODES[raw]
    two = one[:-1] * _power(1) + one[1:]
    four = two[:-2] * _power(2) + two[2:]
    eight = four[:-4] * _power(4) + four[4:]
    sixteen = eight[:-8] * _power(8) + eight[8:]
    whole = sixteen[:-4] * _power(4) + four[16:]
    return whole ^ whole >> np.uint64(29)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def anchors(text: bytes, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) where some string of ``span`` bytes has its smallest hash."""
    if len(text) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    width = span - GRAM + 1
    lowest = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)
    return chosen, hashes[chosen]


def spread_repeats(codes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same places, with codes that are frequent here replaced by new ones that pairs of places share.

    A place only has to meet one other of its kind to count as repeated. One
    place of each frequent code keeps it too, for those of other tasks to meet.
    So no code gathers more rows than there are batches.
    """
    order = np.argsort(codes, kind="stable")
    codes, docs, places = codes[order], docs[order], places[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
    size = np.diff(np.append(first, len(codes)))
    rank, count = np.arange(len(codes)) - np.repeat(first, size), np.repeat(size, size)
    pair = np.minimum(rank // 2, count // 2 - 1) + 1
    mixed = np.where(count > 2, (codes ^ pair.astype(np.uint64) * BYTE_CODES[0]) * FACTOR, codes)
    kept = first[size > 2]
    return tuple(np.concatenate([x, y[kept]]) for x, y in ((mixed, codes), (docs, docs), (places, places)))


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    a, b = a[known:], b[known:]
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return known + (size - (differ.bit_length() + 7) // 8 if differ else size)


def front_code(suffixes: list[tuple[bytes, bytes, int, int]]) -> dict[str, bytes]:
    """A sorted run of (suffix, bytes before it, document, place) as columns of bytes."""
    shared = [0, *(shared_length(a[0], b[0], 0) for a, b in zip(suffixes, suffixes[1:]))]
    tails = [s[0][n:] for s, n in zip(suffixes, shared)]
    return {"shared": np.array(shared, np.uint32).tobytes(), "sizes": np.array(list(map(len, tails)), np.uint32).tobytes(),
            "tails": b"".join(tails), "before_sizes": np.array([len(s[1]) for s in suffixes], np.uint32).tobytes(),
            "befores": b"".join(s[1] for s in suffixes), "docs": np.array([s[2] for s in suffixes], np.int64).tobytes(),
            "places": np.array([s[3] for s in suffixes], np.int64).tobytes()}


def read_run(run: dict[str, bytes]) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """(bytes shared with the suffix before, suffix, bytes before it, document, place) of a front-coded run."""
    shared, sizes, before_sizes = (np.frombuffer(run[c], np.uint32).tolist() for c in ("shared", "sizes", "before_sizes"))
    docs, places = (np.frombuffer(run[c], np.int64).tolist() for c in ("docs", "places"))
    tails, befores, suffix, at, before = run["tails"], run["befores"], b"", 0, 0
    for same, size, ahead, doc, place in zip(shared, sizes, before_sizes, docs, places):
        suffix = suffix[:same] + tails[at:at + size]
        yield same, suffix, befores[before:before + ahead], doc, place
        at += size
        before += ahead


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Sorted front-coded entries merged into one such sequence by a loser tree.

    An entry starts with the length of the prefix it shares with the entry put
    out last. Of two entries the one that shares more comes first, and the other
    keeps its length; only entries that share equally much are compared, from
    the first unknown byte on.
    """
    feeds = [iter(r) for r in runs]
    width = 1 << max(0, len(feeds) - 1).bit_length()
    heads: list[tuple | None] = [next(f, None) for f in feeds] + [None] * (width - len(feeds))
    shared = [h[0] if h else -1 for h in heads]  # -1: the run has ended

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length becomes that with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        same = shared_length(x, y, shared[a])
        if x[same:same + 1] > y[same:same + 1]:
            a, b = b, a
        shared[b] = same
        return a, b

    winners, losers = [0] * width + list(range(width)), [0] * width
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if width > 1 else 0
    while heads[top] is not None:
        yield (shared[top], *heads[top][1:])
        heads[top] = next(feeds[top], None)
        shared[top] = heads[top][0] if heads[top] else -1
        node = (top + width) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def earlier_strings(rows: list[tuple], span: int) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) of the bytes around each place that lie in strings which occur earlier.

    ``rows`` are entries of the merged order, (bytes shared with the entry before, suffix,
    bytes before it, document, place), with all places that share their first GRAM bytes.
    Entries agree on their first n bytes if no shared length between them is below n. The
    bytes before the places are compared alike, in the order of their reversed strings.
    """
    lead, n = span - GRAM, len(rows)
    shared, docs, places = (np.array([r[i] for r in rows], np.int64) for i in (0, 3, 4))
    ahead, behind = np.array([len(r[2]) for r in rows]), np.array([len(r[1]) for r in rows])
    reverse = [r[2][::-1] for r in rows]
    order = sorted(range(n), key=reverse.__getitem__)
    shared_before = np.array([0, *(shared_length(reverse[a], reverse[b], 0) for a, b in zip(order, order[1:]))])
    seat = np.empty(n, np.int64)
    seat[order] = np.arange(n)
    by_place = np.lexsort((places, docs))
    same_place = (np.diff(docs[by_place]) == 0) & (np.diff(places[by_place]) == 0)  # a row that the input repeats
    by_place = by_place[np.concatenate([[True], ~same_place])]
    ahead, behind, seat = ahead[by_place], behind[by_place], seat[by_place]
    first, last = np.full(len(by_place), NO_LIMIT), np.full(len(by_place), -1)
    for start in range(lead + 1):
        after, before = np.cumsum(shared < start + GRAM)[by_place], np.cumsum(shared_before < lead - start)[seat]
        held = np.flatnonzero((ahead >= lead - start) & (behind >= start + GRAM))
        alike = (after * (n + 1) + before)[held]
        grouped = np.argsort(alike, kind="stable")
        again = held[grouped[1:][alike[grouped[1:]] == alike[grouped[:-1]]]]
        first[again] = np.minimum(first[again], start)
        last[again] = start
    for i in np.flatnonzero(last >= 0).tolist():
        at = int(places[by_place[i]]) - lead
        yield int(docs[by_place[i]]), at + int(first[i]), at + int(last[i]) + span


def joined_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans made one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


RUN_COLUMNS = ["shared", "sizes", "tails", "before_sizes", "befores", "docs", "places"]
RUN_SCHEMA = "bucket int, id long, starts binary, ends binary, " + ", ".join(f"{c} binary" for c in RUN_COLUMNS)
RUN_TYPE = pa.schema([("bucket", pa.int32()), ("id", pa.int64()), ("starts", pa.binary()), ("ends", pa.binary()),
                      *((c, pa.binary()) for c in RUN_COLUMNS)])


def _as_bytes(spans: list[tuple[int, int]]) -> dict[str, bytes]:
    return {"starts": np.array([s for s, _ in spans], np.int64).tobytes(),
            "ends": np.array([e for _, e in spans], np.int64).tobytes()}


def sorted_runs(held: dict[bytes, tuple], done: dict[int, list], buckets: int) -> Iterator[pa.RecordBatch]:
    """One front-coded run per bucket, and what was already found to repeat inside this task."""
    parts: dict[int, list] = {}
    for row in held.values():
        parts.setdefault(zlib.crc32(row[0][:GRAM]) % buckets, []).append(row)
    for bucket, rows in parts.items():
        rows.sort()
        yield pa.RecordBatch.from_pylist([{"bucket": bucket} | front_code(rows)], RUN_TYPE)
    if done:
        yield pa.RecordBatch.from_pylist([{"bucket": doc % buckets, "id": doc} | _as_bytes(joined_spans(spans))
                                          for doc, spans in done.items()], RUN_TYPE)


def repeated_spans(docs: DataFrame, span: int) -> DataFrame:
    """(id, starts, ends): per document, byte spans that lie in strings of ``span`` bytes which occur earlier.

    ``docs`` has the columns id, text and base, from which the text's places count.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merges = max(1, parts // 2)  # a task merges more bytes than it sorts, and fewer merges cut a document's result less
    buckets = 8 * merges

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, places + base, codes) for doc, text, base in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "base")))
                     for places, codes in [anchors((text or "").encode("utf-8", "replace"), span)]]
            if found:
                code, doc, place = spread_repeats(np.concatenate([c for _, _, c in found]),
                                                  np.concatenate([np.full(len(at), doc) for doc, at, _ in found]),
                                                  np.concatenate([at for _, at, _ in found]))
                for i in range(0, len(code), 1 << 16):
                    yield pa.RecordBatch.from_arrays([pa.array(x[i:i + (1 << 16)]) for x in (
                        code.view(np.int64), doc.astype(np.int64), place)], ["code", "id", "place"])

    same = Window.partitionBy("code").orderBy("code")
    shared = docs.mapInArrow(places, "code long, id long, place long") \
        .select("code", "id", "place", F.lag("code").over(same).alias("a"), F.lead("code").over(same).alias("b")) \
        .where("a is not null or b is not null") \
        .groupBy("id").agg(F.collect_list("place").alias("places"))
    # A left join, so that its shuffle of the texts is the one that the final join of texts and spans reuses.
    texts = docs.join(shared, "id", "left").select("id", "text", "base", "places")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple] = {}
        done: dict[int, list] = {}
        for batch in batches:
            for doc, text, base, at in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode("utf-8", "replace") if at and text else b""
                for place in set(at or ()):
                    start = place - base
                    if not 0 <= start < len(raw):
                        continue  # of another text with this id
                    before, suffix = raw[max(0, start - span + GRAM):start], raw[start:start + span]
                    around = len(before).to_bytes(2) + before + suffix
                    new, old = (suffix, before, doc, place), held.get(around)
                    if old is not None and old[2:4] == (doc, place):
                        continue
                    if old is not None and old[2:4] < (doc, place):
                        new, old = old, new
                    held[around] = new
                    if old is not None and len(before) + len(suffix) >= span:
                        done.setdefault(old[2], []).append((old[3] - len(before), old[3] + len(suffix)))
            if len(held) >= RUN_SUFFIXES:
                yield from sorted_runs(held, done, buckets)
                held, done = {}, {}
        yield from sorted_runs(held, done, buckets)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        found: dict[int, list] = {}

        def out() -> pa.RecordBatch:
            rows = [{"id": doc} | _as_bytes(joined_spans(spans)) for doc, spans in found.items()]
            found.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema([RUN_TYPE.field(c) for c in ("id", "starts", "ends")]))

        for batch in batches:
            runs_only = batch.filter(batch.column(4).is_valid())
            yield batch.filter(batch.column(4).is_null()).select(["id", "starts", "ends"])
            for run in runs_only.to_pylist():
                waiting.setdefault(run["bucket"], []).append(run)
        for bucket in list(waiting):
            ready, group = [], []
            for shared_bytes, *entry in merge_runs([read_run(r) for r in waiting.pop(bucket)]):
                if shared_bytes < GRAM:
                    if len(group) > 1:
                        ready += group
                    group = []
                    if len(ready) >= RESOLVE_ROWS:
                        for doc, start, end in earlier_strings(ready, span):
                            found.setdefault(doc, []).append((start, end))
                        ready = []
                group.append((shared_bytes, *entry))
            ready += group if len(group) > 1 else []
            for doc, start, end in earlier_strings(ready, span) if ready else ():
                found.setdefault(doc, []).append((start, end))
        yield out()

    return texts.mapInArrow(runs, RUN_SCHEMA).repartition(merges, "bucket") \
        .mapInArrow(merged, "id long, starts binary, ends binary")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 100) -> DataFrame:
    """(id, n_bytes, removed, kept): each text's UTF-8 bytes without those in strings that occur earlier.

    A string of ``span`` bytes occurs earlier if it also starts in a document of
    smaller id, or further ahead in the same one. ``removed`` lists the removed
    spans (start, end) in order, ``kept`` holds the other bytes in one piece. A null
    text counts as empty; texts shorter than ``span`` stay whole. Ids are integers, null
    the smallest. Different texts of one id count as documents one after the other, in
    an order that their hashes fix; equal rows count as one document.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("id"), F.col(text_col).alias("text"),
                       F.shiftleft(F.hash(text_col).cast("long"), TEXT_BITS).alias("base"))
    spans = repeated_spans(rows, span).groupBy("id").agg(F.collect_list(F.struct("starts", "ends")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, base, found in zip(*(c.to_pylist() for c in batch.columns)):
                raw = (text or "").encode("utf-8", "replace")
                removed = joined_spans((start - base, end - base) for s in found or () for start, end in zip(
                    np.frombuffer(s["starts"], np.int64).tolist(), np.frombuffer(s["ends"], np.int64).tolist())
                    if base <= start < base + len(raw))
                edges = [0, *(x for pair in removed for x in pair), len(raw)]
                out.append({id_col: None if doc == NULL_ID else doc, "n_bytes": len(raw), "removed": [{"start": s, "end": e} for s, e in removed],
                            "kept": b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                (id_col, pa.int64()), ("n_bytes", pa.int64()),
                ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    return rows.join(spans, "id", "left").select("id", "text", "base", "spans").mapInArrow(
        cut, f"`{id_col}` long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
