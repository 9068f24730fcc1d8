"""The corpus pipeline on small made-up documents: repeated ids, nulls and an empty table."""

from __future__ import annotations

import random

import corpus_pipeline


def made_up_text(seed, count=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(["ba", "de", "ki", "lo"]) * draw.randrange(1, 3) + str(draw.randrange(300)) for _ in range(count))


def stages_of(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, i % 2) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(folder))
        kept.append(docs)
    return kept


def test_different_texts_under_one_id_survive_and_copies_go(spark, tmp_path):
    rows = [(i, made_up_text(i) + (" idiot moron" if i % 2 and i < 40 else ""), "en", "web", 1) for i in range(80)]
    rows += [(500, made_up_text(500), "en", "web", 1), (500, made_up_text(501), "en", None, 1), (501, made_up_text(500) + " more", "en", "web", 1),
             (502, None, None, None, None), (None, made_up_text(503), "en", "web", 1), (504, made_up_text(504), "en", "web", 1),
             (504, made_up_text(504), "en", "web", 1)]
    good, civil, distinct = ([r.asDict() for r in x.collect()] for x in stages_of(spark, tmp_path, rows))
    assert all(r["text"] for r in good) and len(good) == len(rows) - 1
    assert {r["doc_id"] for r in good} - {r["doc_id"] for r in civil} == {i for i in range(40) if i % 2}
    ids = sorted(r["doc_id"] or 0 for r in distinct if (r["doc_id"] or 0) >= 500 or r["doc_id"] is None)
    assert ids == [0, 500, 500, 504]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in distinct}


def test_an_empty_table_gives_no_windows(spark, tmp_path):
    stages_of(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
