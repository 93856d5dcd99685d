"""Near-duplicate documents by SimHash, compared on bit planes.

A fingerprint has one bit per bit of the shingle hashes: the majority's. Two
fingerprints within ``radius`` bits agree on at least one of ``radius + 1``
blocks of bits, and within the rest on one of ``radius + 1`` smaller blocks, so
candidates meet under keys made of two such blocks and no link is missed.

Inside the sorted candidates, bit b of all fingerprints lies in one packed bit
plane. Shifting the planes against themselves lines up 64 pairs per machine
word; a carry-save counter of bit planes adds up their differences, and a block
of pairs is abandoned once all of its counters have passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.columns import fresh_name, stored, with_text_columns
from cohortcast.llm.components import connected_components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PLANE_WORDS = 256
CHUNK_ROWS = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "replace").translate(LOWER).split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        span = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in zip(starts[span], ends[span])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprints(docs: DataFrame, text_col: str, name: str, shingle: int) -> DataFrame:
    return with_text_columns(docs, text_col, [(name, T.LongType())],
                             lambda: lambda texts: ([_signed(fingerprint(t, shingle)) for t in texts],))


def block_masks(radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one."""
    parts = radius + 1
    masks = []
    for block in np.array_split(np.arange(BITS), parts):
        rest = np.setdiff1d(np.arange(BITS), block)
        masks += [sum(1 << int(b) for b in (*block, *some)) for some in np.array_split(rest, parts)]
    return masks


def _shifted(plane: np.ndarray, by: int, words: int) -> np.ndarray:
    """``words`` words of a packed plane from bit ``by`` on."""
    at, bit = divmod(by, 64)
    if not bit:
        return plane[at:at + words]
    return plane[at:at + words] >> np.uint64(bit) | plane[at + 1:at + words + 1] << np.uint64(64 - bit)


def near_pairs(planes: np.ndarray, shift: int, alive: np.ndarray, radius: int) -> np.ndarray:
    """Which rows i (as packed bits) are within ``radius`` of row i + shift, among those ``alive``."""
    out = np.zeros_like(alive)
    levels = radius.bit_length()
    for at in range(0, len(alive), PLANE_WORDS):
        part = alive[at:at + PLANE_WORDS]
        over = ~part
        counter = [np.zeros_like(part) for _ in range(levels)]
        for plane in planes:
            if (over == ~np.uint64(0)).all():
                break
            carry = plane[at:at + len(part)] ^ _shifted(plane, at * 64 + shift, len(part))
            for k in range(levels):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
        else:
            more, same = np.zeros_like(part), ~np.zeros_like(part)
            for k in reversed(range(levels)):
                limit = ~np.uint64(0) if radius >> k & 1 else np.uint64(0)
                more |= same & counter[k] & ~limit
                same &= ~(counter[k] ^ limit)
            out[at:at + len(part)] = ~(over | more)
    return out


def linked_in_chunk(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by key: the row index each one is joined to by links between rows of equal key."""
    n = len(prints)
    label = np.arange(n)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    words = -(-n // 64)
    pack = lambda flags: np.packbits(np.pad(flags, (0, words * 64 - n)), bitorder="little").view("<u8")
    planes = np.zeros((BITS, 2 * words + 2), np.uint64)
    for b in range(BITS):
        planes[b, :words] = pack(bits[:, b])
    for shift in range(1, n):
        same = keys[:-shift] == keys[shift:]
        if not same.any():
            break
        apart = np.zeros(n, bool)
        apart[:-shift] = same & (label[:-shift] != label[shift:])
        if not apart.any():
            continue
        near = np.unpackbits(near_pairs(planes, shift, pack(apart), radius).view(np.uint8), bitorder="little")
        for i in np.flatnonzero(near[:n]):
            a, b = sorted((label[i], label[i + shift]))
            while label[a] != a:
                a = label[a]
            while label[b] != b:
                b = label[b]
            label[max(a, b)] = min(a, b)
        while (up := label[label]).tobytes() != label.tobytes():
            label = up
    return label


def near_links(prints: DataFrame, name: str, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all of those within ``radius`` bits.

    Each group of candidates gives a spanning forest of its links, not all pairs.
    """
    masks = F.array(*(F.lit(_signed(m)) for m in block_masks(radius)))
    keyed = prints.select(F.col(name).alias("print"), F.posexplode(masks).alias("block", "mask")) \
        .select("block", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(block, key, value):
            group = np.cumsum(np.concatenate([[True], (block[1:] != block[:-1]) | (key[1:] != key[:-1])]))
            counts = np.bincount(group)[group]
            group, value = group[counts > 1], value[counts > 1]
            if len(value):
                root = linked_in_chunk(group, value.view(np.uint64), radius)
                joined = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(value[joined]), pa.array(value[root[joined]])], ["a", "b"])

        held = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if len(held[0]) >= CHUNK_ROWS:  # all groups but the last, which may go on
                done = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
                if len(done):
                    cut = done[-1] + 1
                    yield from links(*(h[:cut] for h in held))
                    held = [h[cut:] for h in held]
        if len(held[0]):
            yield from links(*held)

    return (keyed.repartition("block", "key").sortWithinPartitions("block", "key", "print")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """(id, fingerprint, component): documents whose fingerprints link at ``radius`` or fewer bits.

    component is the smallest id that a document reaches over links, its own
    included. Null and wordless texts have fingerprint 0, which links like any
    other. Rows with a null id get a fingerprint but never name a component.
    """
    prints = stored(with_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text",
                                      "print", shingle).select("id", "print"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    members = connected_components(near_links(distinct, "print", radius))
    first = distinct.join(members, distinct["print"] == members["node"], "left") \
        .select("print", "first", F.coalesce("root", "print").alias("root"))
    components = first.join(first.groupBy("root").agg(F.min("first").alias("component")), "root") \
        .select("print", "component")
    return prints.join(components, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     radius: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each component, the document with the smallest id stays.

    Rows with a null id stay, as nothing tells which of them to keep.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    key = fresh_name(docs, "dropped_id")
    dropped = found.where(F.col(id_col) != F.col("component")).select(F.col(id_col).alias(key)).distinct()
    return docs.join(dropped, docs[id_col] == dropped[key], "left_anti")
