"""The corpus pipeline's stages on small tables of made-up texts with null, empty and repeated rows."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, doc_tokens string"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels by which texts of letters are good and texts of digits poor, and one benchmark item."""
    path, rng = tmp_path_factory.mktemp("tables"), random.Random(1)
    texts = [_words(rng, 60) if i % 2 else " ".join(str(rng.randint(0, 10**6)) for _ in range(60)) for i in range(400)]
    item = _words(rng, 60)
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame([(i, t, "en", "web", len(t), "") for i, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), item


def _docs(spark, *texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "") for i, t in texts], SCHEMA)


def _kept(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=repr)


def test_poor_documents_go(spark, folder):
    rng = random.Random(2)
    good, poor = _words(rng, 80), " ".join(str(rng.randint(0, 10**6)) for _ in range(80))
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").unionByName(_docs(spark, (1000, good), (1000, good), (1001, poor), (1002, None), (1003, "")))
    kept = [row for row in _kept(pipeline.good_quality, spark, docs, folder[0]) if row[0] >= 1000]
    assert kept[:2] == [(1000, good)] * 2 and (1001, poor) not in kept
    assert len(kept) in (2, 4)  # null and empty texts fare alike


def test_one_copy_and_one_row_an_id_stay(spark, folder):
    rng = random.Random(3)
    text = _words(rng, 100)
    near, other = text.replace(text.split()[50], "changed"), _words(rng, 100)
    docs = _docs(spark, (5, text), (5, text), (7, near), (8, other), (9, None), (9, None), (10, ""), (None, text), (None, other))
    wanted = [(5, text), (8, other), (9, None), (10, ""), (None, text), (None, other)]
    assert _kept(pipeline.one_of_near_copies, spark, docs, folder[0]) == sorted(wanted, key=repr)


def test_only_repeated_passages_go(spark, folder):
    rng = random.Random(4)
    passage, marks = "é" + _words(rng, 20) + "é", "odd � mark"
    docs = _docs(spark, (1, f"Start ü{passage}ä"), (2, f"Other ö{passage}ß and more"), (3, marks), (4, None), (5, ""))
    kept = dict(_kept(pipeline.without_repeated_passages, spark, docs, folder[0]))
    assert kept == {1: f"Start ü{passage}ä", 2: "Other ö" + kept[2][7:], 3: marks, 4: None, 5: ""}
    assert kept[2].endswith(" and more") and passage[5:-5] not in kept[2] and "�" not in kept[2]


def test_benchmark_items_go(spark, folder):
    rng = random.Random(5)
    clean = _words(rng, 80)
    docs = _docs(spark, (1, f"{clean} {folder[1]}"), (2, clean), (2, clean), (3, None), (4, ""))
    assert _kept(pipeline.without_benchmark_items, spark, docs, folder[0]) == [(2, clean), (2, clean), (3, None), (4, "")]


def test_all_stages_in_order(spark, folder):
    packed = pipeline.run(spark, folder[0]).collect()
    ids = {row.doc_id for row in packed}
    assert ids and len([i for i in ids if i % 2]) > 0.9 * len(ids)
    assert len(pipeline.STAGES) == 5
