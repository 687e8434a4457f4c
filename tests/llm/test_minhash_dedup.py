"""Groups of near copies against a comparison of all pairs."""

import random
import re

import pytest

from tableaudit.llm.minhash_dedup import connected_components, near_duplicates


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, percent=80):
    sets = {i: shingle_set(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def corpus():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 4, 8, 30, 200]))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            rows.append(" ".join(words))
            if rng.random() < 0.7:  # a chain of small edits: its ends differ more than its neighbors
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += [None, "", "  \n", "A b C d", "a B c D", "a b c d a b c d", "Äb c d e", "äb c d e", "x\u00a0y", "x y"]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return list(zip(ids, rows))


@pytest.mark.parametrize("size", [4, 5])
def test_components_equal_all_pairs(spark, size):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, keys string, id string")
    got = near_duplicates(docs.repartition(3), shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (1, "a b c d"), (2, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=repr)
    assert got == [(1, 1, True), (2, 2, True), (3, 1, False), (3, 1, False), (None, None, True)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 99), (99, 98), (200, 201), (201, 200)]
    got = dict(connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(61), 0), 98: 98, 99: 98, 100: 98, 200: 200, 201: 200}
