"""Removed passages against a table of all 50-byte strings; the suffix array against plain sorting."""

import random

import numpy as np
import pytest

from tableaudit.llm.suffix_dedup import drop_repeats, suffix_array, without_repeats


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_is_sorted(letters):
    rng = np.random.default_rng(letters)
    for n in (1, 2, 7, 60, 400):
        text = np.append(rng.integers(1, letters + 1, n), 0).astype(np.uint8)
        order = suffix_array(text, 50)
        raw = text.tobytes()
        assert sorted(order.tolist()) == list(range(n + 1))
        heads = [raw[i : i + 50] for i in order]
        assert heads == sorted(heads)


def brute_force(rows, length=50):
    first = {}
    for i, text in rows:
        b = (text or "").encode()
        for a in range(len(b) - length + 1):
            s = b[a : a + length]
            first[s] = min(first.get(s, i), i)
    out = {}
    for i, text in rows:
        b = (text or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for a in range(len(b) - length + 1):
            if first[b[a : a + length]] < i:
                gone[a : a + length] = True
        runs = int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum())
        out[i] = len(b), int(gone.sum()), runs, bytes(c for c, g in zip(b, gone) if not g)
    return out


def corpus():
    rng = random.Random(11)
    make = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [make(n) for n in (49, 50, 51, 80, 400)]
    texts = [make(rng.randint(0, 300)) + rng.choice(passages) + make(rng.randint(0, 200)) for _ in range(60)]
    texts += [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 5000, "ab" * 700, "ab" * 40, texts[0], texts[0], texts[1] + texts[2]]
    texts += [make(40_000) + passages[4], "x" + "b" * 300 + "a" * 300]
    ids = list(range(-5, len(texts) - 5))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def test_removed_bytes_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, id string, kept string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs.repartition(5)).collect()}
    assert got == brute_force(rows)


def test_documents_keep_their_columns_and_lose_repeats(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, id string")
    kept = drop_repeats(docs)
    assert kept.schema.names == docs.schema.names
    want = {i: k.decode(errors="ignore") for i, (_, n, _, k) in brute_force(rows).items() if not n or k}
    assert {r.doc_id: r.text or "" for r in kept.collect()} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "q" * 60), (1, "q" * 60), (None, "q" * 60), (2, "q" * 60)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert without_repeats(docs.limit(0)).collect() == []
