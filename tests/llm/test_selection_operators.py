"""Weighted draws, vector codes and address rules against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from cohortcast.llm import codes, resample, urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def buckets_of(text):
    words = WORD.findall((text or "").translate(UPPER))
    found = [*words, *(" ".join(p) for p in zip(words, words[1:]))]
    return [crc32(f.encode()) % 10000 for f in found]


def expected_ranks(docs, target, percent=25, least=20):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(buckets_of(text))
    for text in target:
        t.update(buckets_of(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for key, text in docs:
        found = buckets_of(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 2 * least - 1), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[:percent * len(able) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("segment_rows", [7, 10_000])
def test_draw_equals_sorting_everything(spark, segment_rows):
    rng = random.Random(3)
    word = lambda: rng.choice(["Öl", "tea", "SHIP", "a1", "rain", "x", "日本", "moon"])
    docs = [(i, " ".join(word() for _ in range(rng.choice([5, 19, 20, 21, 60])))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "tea " * 200_000), (904, docs[0][1]), (905, docs[0][1])]
    target = ["tea moon tea moon", None, "rain"]
    table = spark.createDataFrame([(i, t, "x", 1.0) for i, t in docs], "doc_id long, text string, rank string, score double")
    found = resample.importance_ranks(table.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                                      segment_rows=segment_rows)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == expected_ranks(docs, target)


def test_draw_with_one_id_on_most_rows_and_none_on_others(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, text)] * 200 + [(2, text)] * 40 + [(None, text)] * 3, "doc_id long, text string").repartition(4)
    rows = resample.importance_ranks(docs, docs.select("text"), segment_rows=10).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 61))
    assert len(rows) == 243 and all(r["score"] is None and r["rank"] is None for r in rows if r["doc_id"] is None)


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample.importance_ranks(empty, empty).collect() == []


def expected_codes(vectors, parts, entries, rounds):
    """Plain rounds of nearest entries and means; ``vectors`` are integers by id."""
    ids = sorted(vectors)
    data = np.array([vectors[i] for i in ids], object).reshape(len(ids), parts, -1)
    books = [data[:entries, p].copy() for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [near(x, book)[1] for x in data[:, p]]
            books[p] = np.array([[sum(c) // len(c) for c in zip(*(x for x, j in zip(data[:, p], chosen) if j == i))]
                                 if i in chosen else list(e) for i, e in enumerate(book)], object)
    last = [[near(x, books[p]) for p, x in enumerate(row)] for row in data]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{j:02x}" for _, j in row), sum(d for d, _ in row)) for i, row in zip(ids, last)}, digest


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = {int(i): rng.normal(0, 0.3, 8).astype(np.float32).tolist() for i in rng.permutation(3000)[:400]}
    for i in range(3000, 3150):
        vectors[i] = vectors[min(vectors)]  # many copies of one vector
    vectors |= {4000: [0.0] * 8, 4001: [9000.0] * 8}
    odd = [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5003, [1.0] * 7 + [float("inf")]), (5004, []),
           (5005, [1.0] * 4), (5006, [1e30] * 8)]
    rows = [(i, v, i % 3) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int").repartition(4)
    found, books = codes.compress_vectors(table, parts=4, entries=20, rounds=3, pivots=3)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    expected, digest = expected_codes(whole, 4, 20, 3)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == expected
    assert codes.codebook_digest(books) == digest


def test_codes_of_nothing_and_of_repeated_ids(spark):
    schema = "vec_id long, embedding array<float>, label int"
    found, books = codes.compress_vectors(spark.createDataFrame([], schema), keep=("label",))
    assert found.collect() == [] and books == []
    rows = [(1, [1.0, 2.0, 3.0, 4.0], None), (1, [1.0, 2.0, 3.0, 4.0], None), (None, [0.0] * 4, 3)]
    found, _ = codes.compress_vectors(spark.createDataFrame(rows, schema), keep=("label",))
    assert [(r["label"], r["error"]) for r in found.orderBy("label").collect()] == [(None, 0), (None, 0), (3, 0)]


def test_pivots_spare_comparisons():
    rng = np.random.default_rng(1)
    centres = rng.integers(-5000, 5000, (64, 4))
    parts = centres[rng.integers(0, 64, 500)] + rng.integers(-50, 50, (500, 4))
    pivots = codes.spread_points(centres, 8)
    book, compared = codes.Codebook(centres, pivots), []
    plain = codes.squares
    codes.squares = lambda d: (compared.append(len(d)), plain(d))[1]
    try:
        found, _ = book.nearest(parts, codes.pivot_distances(parts, pivots))
    finally:
        codes.squares = plain
    assert (found == ((parts[:, None] - centres[None]) ** 2).sum(2).argmin(1)).all()
    assert sum(compared) < 500 * 64 / 4


RULES = [urls.Rule(urls.ALLOW, "com"), urls.Rule(urls.BLOCK, "example.com", "/en/"),
         urls.Rule(urls.ALLOW, "www.example.com", "/en/"), urls.Rule(urls.BLOCK, "net", "/es/")]


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://A.Example.COM/en/1?x=/#y", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://m.www.example.com/en/1", "m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("https://news.example.com?en/", "news.example.com", "", None, "allow"),
    ("x://garden.net/es/://b.com/", "garden.net", "/es/://b.com/", "net/es/", "block"),
    ("HTTPS://GARDENÄ.org#a/b", "gardenÄ.org", "", None, "allow"),
    ("garden.com/en", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("http://m.best-casino-bets.org/slots/5", "m.best-casino-bets.org", "/slots/5", None, "block"),
    ("http://a.com/\n" + "long/" * 300_000, "a.com", "/\n" + "long/" * 300_000, "com/", "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, host string")
    rows = urls.judge_urls(pages, RULES).collect()
    assert [tuple(r)[:5] for r in rows] == [(1, host, path, rule, verdict)] * 2
    assert all((r["score"] is None) == (rule is not None) for r in rows)


def test_address_model_on_addresses_held_out():
    addresses, unwanted = urls.labelled_addresses()
    right = 0
    for fold in range(5):
        held = [i % 5 == fold for i in range(len(addresses))]
        model = urls.train_addresses([a for a, h in zip(addresses, held) if not h], [y for y, h in zip(unwanted, held) if not h])
        chances = model.chances([a for a, h in zip(addresses, held) if h])
        right += sum((c >= 0.5) == y for c, y in zip(chances, [y for y, h in zip(unwanted, held) if h]))
    assert right / len(addresses) >= 0.75
