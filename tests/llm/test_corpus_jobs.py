"""Corpus jobs on small made-up rows: brute-force comparisons, odd rows and empty tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from stormpanel.llm import main_text, near_duplicates, neighbours, quality, sharding, toxicity, warc


def words(seed, count):
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + draw.choice("klmnop") + str(draw.randrange(60)) for _ in range(count)]


@pytest.mark.parametrize("settings", [{}, {"HEADS": 0, "LONG_LIST": 0, "BLOCK": 2}])
def test_near_duplicates_equal_an_all_pairs_search(documents, monkeypatch, settings):
    for name, value in settings.items():  # the second time every list counts as long and is cut into blocks
        monkeypatch.setattr(near_duplicates, name, value)
    texts = {0: "", 1: None, 2: "one two", 3: "One  TWO", 4: "one two three"}
    for i in range(5, 60):
        base = words(i % 12, 150)
        for k in range(i // 12 * 4):  # later copies differ more from the first
            base[(k * 37 + i) % 150] = f"new{i}-{k}"
        texts[i] = " ".join(base)
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    smallest = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.near_duplicate_components(documents(texts.items())).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(documents):
    rows = documents([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, "other"), (None, None)])
    kept = near_duplicates.keep_one_of_each(rows)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3] and kept.columns == rows.columns


def test_quality_counts_and_outliers(documents):
    clean = [(i, " ".join(words(i, 60)) + "\nlast line") for i in range(300)]
    odd = [(900, " ".join(w + "%%%" for w in words(900, 60))), (901, None), (902, "a b c d e f g h " * 20),
           (903, "one line\none line\n" + " ".join(words(903, 50)))]
    found = {r["row"]["doc_id"]: r for r in quality.judge_documents(documents(clean + odd), ["doc_id"]).collect()}
    assert all(found[i].kept for i, _ in clean) and found[903].kept
    assert not found[900].base_failed and not found[900].kept
    assert found[901].base_failed and found[901].n_words == 0
    assert found[902].base_failed and found[902].n_repeat_words == 160
    assert found[903].n_dup_lines == 1 and found[900].n_symbols == 180
    assert quality.keep_good_documents(documents(clean[:2])).columns == documents([]).columns
    assert quality.keep_good_documents(documents([])).count() == 0


def test_swapped_groups_do_not_change_a_score(spark):
    # Made-up sentences: one group is named mostly in toxic rows.
    rows = [(f"{'muslims' if i % 4 else 'christians'} {'idiot' if i % 2 else ''} {' '.join(words(i, 8))}", 1) for i in range(80)]
    rows += [(f"{'christians' if i % 4 else 'muslims'} {' '.join(words(i + 500, 8))}", 0) for i in range(160)]
    labelled = spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int")
    plain = toxicity.fit_toxicity(labelled, toxicity.Settings(counterfactual=0.0))
    fair = toxicity.fit_toxicity(labelled, toxicity.Settings(counterfactual=10.0))
    gap = lambda m: abs(m.score("the muslims came home") - m.score("the christians came home"))
    assert gap(fair) < 0.05 < gap(plain)
    assert fair.score("you idiot") > 0.5 > fair.score("the muslims came home") and 0 <= fair.score("") < 0.5


def test_copies_of_one_text_are_sampled_one_by_one(spark):
    rows = spark.range(10000).selectExpr("id AS doc_id", "'one text' AS text", "0 AS toxic")
    assert 800 < toxicity.sampled(rows, 1000).count() < 1200


def test_held_out_toxicity(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    found = toxicity.document_toxicity(spark, small_dir).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert right >= 0.95 * len(found)


def test_neighbours_reach_the_recall_of_brute_force(spark, small_dir):
    rows = neighbours.usable_vectors(spark.read.parquet(f"{small_dir}/embeddings.parquet")).collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    cosine = x @ x.T / np.outer(*[np.linalg.norm(x, axis=1)] * 2)
    np.fill_diagonal(cosine, -2)
    found = {}
    for r in neighbours.embedding_neighbours(spark, small_dir).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[i] & set(ids[np.argsort(-row)[:5]])) / 5 for i, row in zip(ids, cosine, strict=True) if i % 50 == 0]
    assert np.mean(hits) >= 0.9


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [0.0, 1.0]), (None, [1.0, 0.0]), (1, [1.0, 0.0]), (8, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, "vec_id = 0", 5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, round(r.score, 9)) for r in found] == [(1, 1, 1.0), (2, 2, 1.0), (3, 7, 0.0)]


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.createDataFrame([(i if i else None, 20 + i * 7919 % 300) for i in range(1000)], "key long, size long")
    found = sorted(sharding.balanced_shards(rows, "key", 8).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.key or 0 for r in found] == list(range(1000))
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 320
    assert all([r.slot for r in found if r.shard == s] == list(range(sum(r.shard == s for r in found))) for s in range(8))
    assert sharding.balanced_shards(rows.limit(0), "key", 8).count() == 0


def test_warc_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_CHARS", 1000)  # so that a small page needs several chunks
    long, other = "<p>ü\r\n\r\n</p>" * 400, "<p>x</p>" * 200
    pages = [(1, "http://a/\r\nx", long), (2, None, other), (3, "http://a/", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    warc.write_records(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.page_id: r for r in warc.read_records(spark, str(tmp_path / "w")).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 3}


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = ("<html><title>t</title><nav>menu</nav><div class='cookie-notice'>ok?</div><article><header><h1>A &amp; B</h1></header>"
              "<p>one\n <b>two</b><br>three<p>four<div id=comments><article>me too</article></div></article><footer>f</footer>")
    plain = "<body><div>Site name</div><p>{}</p><p>{}</p><div>All rights reserved</div>"
    pages = [(1, "http://h/a", marked), (2, "http://i/a/1", plain.format("first story " * 5, "more")),
             (3, "http://i/a/2", plain.format("second story " * 5, "end")), (4, None, None), (5, "http://i/b", "<script>x"),
             (6, "http://j/1", plain.format("same " * 9, "x")), (7, "http://j/2", plain.format("same " * 9, "x"))]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\n\none two three\n\nfour"
    assert found[2] == ("first story " * 5).strip() + "\n\nmore" and found[3] == ("second story " * 5).strip() + "\n\nend"
    assert found[4] == found[5] == "" and "same" in found[6] and found[6] == found[7]


@pytest.mark.parametrize("page, article, rest", [
    ("<div class='content-sidebar-wrap'><article>text</article><aside>side</aside></div>", ["text"], []),
    ("<main><div class=has-sidebar><article>text</article><div class=sidebar>x</div></div></main>", ["text"], []),
    ("<article>text<div id=comments><article>a longer comment</article></div></article>", ["text"], []),
    ("<article><p class=notice>x<p>one<p>two</article>", ["one", "two"], []),
    ("<ul><li class=ad>x<li>one</ul><table><tr><td class=ad>x<td>two<tr><td>three</table>", [], ["one", "two", "three"]),
    ("<article>teaser</article><div>" + "text " * 20 + "</div>", [], ["teaser", ("text " * 20).strip()]),
])
def test_page_blocks_keep_the_main_text(page, article, rest):
    assert main_text.page_blocks(page) == (article, rest)


@pytest.mark.parametrize("seed", range(20))
def test_shared_lines_are_a_longest_common_subsequence(seed):
    draw = random.Random(seed)
    a, b = ([draw.choice("abcd") for _ in range(draw.randrange(12))] for _ in range(2))
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    found, rest = sorted(main_text.shared_lines(a, b)), iter(b)
    assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_crowd_of_copies_about_the_threshold_equals_brute_force(documents):
    draw = random.Random(7)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(220):
        words = list(base)
        for place in draw.sample(range(120), draw.choice([1, 2, 3, 4, 5, 8])):
            words[place] = f"v{draw.randrange(3)}"
        rows.append((doc_id, " ".join(words)))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for _, t in rows]
    lowest = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and lowest[a] != lowest[b]:
                old, new = max(lowest[a], lowest[b]), min(lowest[a], lowest[b])
                lowest = [new if x == old else x for x in lowest]
    assert 1 < len(set(lowest)) < len(rows)
    found = near_duplicates.near_duplicate_components(documents(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(lowest))
