"""Hard negatives, lexical search and repeated passages on small made-up rows, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormpanel.llm import hard_negatives, lexical_search, repeated_passages


def brute_force_negatives(rows, anchor):
    """Every anchor's and positive's negatives: all scores, sorted."""
    usable = [(i, y, np.floor(256 * np.array(x, float)).astype(int)) for i, x, y in rows
              if None not in (i, x, y) and None not in x and np.isfinite(x).all()]
    found = set()
    for i, a in enumerate(usable):
        if anchor(a[0]):
            scored = sorted((-int(a[2] @ b[2]), b[0], b[1]) for j, b in enumerate(usable) if j != i)
            for p, positive, _ in [s for s in scored if s[2] == a[1]][:5]:
                inside = [s for s in scored if s[2] != a[1] and 80 * -p <= 100 * -s[0] <= 100 * -p]
                found |= {(a[0], positive, n + 1, s[1], -p, -s[0]) for n, s in enumerate(inside[:5])}
    return found


@pytest.mark.parametrize("blocks", [{}, {"ANCHOR_BLOCK": 3, "ROW_BLOCK": 40, "ANCHOR_SLICE": 2}])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    for name, value in blocks.items():
        monkeypatch.setattr(hard_negatives, name, value)
    draw = random.Random(4)
    rows = [(i, [draw.choice([0.1, 0.5, 0.9]) + draw.random() / 50 for _ in range(4)], i % 3) for i in range(150)]
    rows += [(200 + i, [0.5] * 4, i % 2) for i in range(60)]  # ties
    rows += [(300, None, 1), (301, [None, 1.0, 1.0, 1.0], 1), (302, [float("nan")] * 4, 1), (303, [1.0] * 4, None), (310, [-1.0] * 4, 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    found = hard_negatives.mine_hard_negatives(vectors, "vec_id % 10 = 0").collect()
    assert len(found) > 300 and {tuple(r) for r in found} == brute_force_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), "true").count() == 0


def test_landed_hard_negatives_equal_brute_force(spark, small_dir):
    rows = [(r.vec_id, r.embedding, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10)
            for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    found = hard_negatives.embedding_negatives(spark, small_dir).collect()
    assert {tuple(r) for r in found} == brute_force_negatives(rows, lambda i: i % 100 == 0) and len(found) > 0


def brute_force_ranking(documents, items, k=20):
    """Every document's score for every item, sorted."""
    terms = lambda t: [x.translate({c: c + 32 for c in range(65, 91)})
                       for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in documents]
    count, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c, n in held:
            m = 75 + 25 * n * count // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            scored += [(-score, i)] if score > 0 else []
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize("settings", [{}, {"SLICE_CHARS": 2000, "STRIDE": 3, "QUERY_CHARS": 300}, {"SHORT_SHARE": 1.0}, {"SHORT_SHARE": 0.0}])
def test_ranking_equals_brute_force(spark, documents, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(lexical_search, name, value)
    draw = random.Random(5)
    text = lambda n: " ".join(f"W{int(draw.paretovariate(0.6)) % 97}" for _ in range(n))
    texts = [(i, text(draw.randrange(1, 60))) for i in range(300)]
    texts += [(400 + i, "the same Été, text_w1") for i in range(30)] + [(500, None), (501, ""), (502, " .,"), (503, "w1 " * 3000)]
    items = [(i, text(12)) for i in range(25)] + [(30, "été TEXT the the the"), (31, None), (32, "unknown")]
    queries = spark.createDataFrame([(*q, 0) for q in items], "item_id long, text string, query int")
    found = lexical_search.rank_documents(documents(texts), queries, 7).collect()
    assert {tuple(r) for r in found} == brute_force_ranking(texts, items, 7) and len(found) > 100
    assert lexical_search.rank_documents(documents([]), queries).count() == 0
    assert lexical_search.rank_documents(documents(texts), queries.limit(0)).count() == 0


def test_landed_benchmark_items_rank_as_by_brute_force(spark, small_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(
        "item_id" if name == "benchmark" else "doc_id", "text").collect()]
    found = lexical_search.benchmark_matches(spark, small_dir).collect()
    assert {tuple(r) for r in found} == brute_force_ranking(read("documents"), read("benchmark"))


def brute_force_kept(texts, window):
    """Words of each text that lie in no window whose words start anywhere else."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_equal_brute_force(documents, monkeypatch, seed):
    draw = random.Random(seed)
    text = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    shared, texts = [text(n) for n in (34, 35, 36, 90, 300)], [None, "", " \t", "one", "a " * 200, "a b " * 90, "a b c d " * 11]
    for _ in range(60):
        parts = [p if draw.random() < 0.7 else [*p[:20], "new", *p[20:]] for p in draw.sample(shared, draw.randrange(3))]
        texts.append((" ", "\n")[draw.randrange(2)].join(w for p in parts for w in [*text(draw.randrange(60)), *p]))
    texts += texts[-8:]
    monkeypatch.setattr(repeated_passages, "SLICE_CHARS", 3000)
    found = repeated_passages.remove_repeated_passages(documents(enumerate(texts)), F.col("text")).collect()
    want = brute_force_kept(texts, repeated_passages.WINDOW)
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(want)) and len(found) == len(texts)


def test_repeated_rows_lose_their_words_and_an_empty_table_has_no_rows(documents):
    long = " ".join(f"w{i}" for i in range(40))
    rows = documents([(1, long), (1, long), (None, "short"), (None, "short")])
    found = repeated_passages.remove_repeated_passages(rows, F.col("text")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.result) for r in found) == [(0, 0, "short")] * 2 + [(1, 40, "")] * 2
    assert repeated_passages.remove_repeated_passages(documents([]), F.col("text")).count() == 0


def test_landed_documents_without_repeated_passages(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    found = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_passages.distinct_passages(spark, small_dir).collect()}
    assert found == {r.doc_id: w[:2] for r, w in zip(rows, brute_force_kept([r.text for r in rows], 35), strict=True)}
