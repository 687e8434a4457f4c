"""Benchmark items in documents, also edited ones; alignment against the textbook recurrence."""

import random

import numpy as np

from tableaudit.llm.decontamination import align, contaminated_documents, drop_contaminated


def plain_alignment(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            step = 2 if a[i - 1] == b[j - 1] else -1
            table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max()


def test_alignment_scores():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(1, 25)).astype(np.uint64) for _ in range(2))
        assert align(a, b)[0] == plain_alignment(a, b)


def test_items_are_found_exact_and_edited(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(n) for n in (8, 20, 40, 60, 40)]
    edited = [w for k, w in enumerate(items[2]) if k % 9 != 4]  # missing words
    changed = [("other" if k % 8 == 3 else w) for k, w in enumerate(items[3])]
    docs = [
        text(50) + items[0] + text(50), items[1], text(500) + edited + text(10), changed + text(5), text(2000), text(3), items[2][:4] + text(60),
        text(30) + items[4][:20] + text(2) + items[4][20:] + items[1],
    ]
    found = {(0, 0), (1, 1), (2, 2), (3, 3), (7, 4), (7, 1)}
    rows = [(i, " ".join(d), "clash") for i, d in enumerate(docs)] + [(90, None, None), (91, "", None), (1, " ".join(docs[1]).upper(), "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, ""), (52, " ")], "item_id long, text string")
    got = contaminated_documents(frame, tests).collect()
    assert {(r.doc_id, r.item_id) for r in got} == found
    assert len(got) == len(found) + 1
    spans = {(r.doc_id, r.item_id): (r.first_word, r.end_word) for r in got}
    assert spans[0, 0] == (50, 58) and spans[1, 1] == (0, 20)
    clean = drop_contaminated(frame, tests)
    assert clean.schema == frame.schema
    assert sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 90, 91]
    assert contaminated_documents(frame, tests.limit(0)).count() == 0
    assert drop_contaminated(frame, tests.limit(0)).count() == len(rows)
    assert contaminated_documents(frame.limit(0), tests).count() == 0


def test_parts_of_long_items_are_found(spark):
    rng = random.Random(12)
    text = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = [text(59), text(300)]
    edited = [("other" if k % 10 == 7 else w) for k, w in enumerate(items[1][50:110])]
    docs = [text(40) + items[0][20:43] + text(40), text(90) + items[1][150:250] + text(9), text(30) + edited, items[1][7:13] + text(400), text(3000)]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.end_word) for r in contaminated_documents(frame, tests).collect()}
    assert got.keys() == {(0, 0), (1, 1), (2, 1)}
    assert got[0, 0] == (40, 63) and got[1, 1] == (90, 190)
    assert sorted(r.doc_id for r in drop_contaminated(frame, tests).collect()) == [3, 4]
