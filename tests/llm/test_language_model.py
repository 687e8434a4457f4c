"""Probabilities of made-up texts against the model's formulas worked out with plain dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tableaudit.llm import language_model, mapped_counts

SCHEMA = "doc_id long, text string, score string, n_tokens string"


def _tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def _discounts(counts):
    n = [sum(1 for c in counts if c == k) for k in (1, 2, 3, 4)]
    if min(n) == 0:
        return [0, 0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            tokens = _tokens(text)
            self.words.update(tokens)
            self.pairs.update(zip([None, *tokens], tokens))
        self.before, self.followers = Counter(w for _, w in self.pairs), defaultdict(list)
        for (first, _), n in self.pairs.items():
            self.followers[first].append(n)
        self.d, self.e = _discounts(self.pairs.values()), _discounts(self.before.values())

    def probability(self, first, second):
        b, spare = self.before[second], sum(self.e[min(n, 3)] for n in self.before.values())
        alone = (b - self.e[min(b, 3)] + spare / (len(self.words) + 1)) / len(self.pairs)
        if first not in self.words:
            return alone
        n, left = self.pairs[first, second], sum(self.d[min(c, 3)] for c in self.followers[first])
        return (n - self.d[min(n, 3)] + left * alone) / self.words[first]

    def row(self, text):
        tokens, total = _tokens(text), sum(self.words.values())
        base = sum(math.log10((self.words[t] + 0.5) / (total + 0.5 * (len(self.words) + 1))) for t in tokens)
        score = sum(math.log10(self.probability(*pair)) for pair in zip([None, *tokens], tokens))
        return len(tokens), sum(t in self.words for t in tokens), pytest.approx(base), pytest.approx(score)


@pytest.mark.parametrize("part_bytes", [1 << 26, 2000])
def test_equals_the_formulas(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    texts = [None, "", " \n", "The THE the", "É é", "x" * 5000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(300)]
    unseen = ["never seen words", "w1 never w1", None, "w1 w2 w3"]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate([*texts, texts[9]])], SCHEMA).repartition(4)
    model = language_model.train(spark, docs)
    plain = PlainModel([*texts, texts[9]])
    assert (model.tokens, model.words, model.pairs) == (sum(plain.words.values()), len(plain.words), len(plain.pairs))
    everything = [*texts, *unseen]
    frame = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(everything)], SCHEMA).repartition(3)
    rows = {r.doc_id: tuple(r)[1:] for r in language_model.text_scores(frame, model).collect()}
    assert len(rows) == len(everything)
    for i, text in enumerate(everything):
        assert rows[i] == plain.row(text), text
    seen = [*plain.words, "unseen"]
    assert sum(plain.probability("w1", w) for w in seen) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_model.train(spark, empty)
    assert language_model.text_scores(empty, model).collect() == []
    (row,) = language_model.text_scores(spark.createDataFrame([(None, "a b", "", "")], SCHEMA), model).collect()
    assert tuple(row) == (None, 3, 0, 0.0, 0.0)


def test_the_shared_folder_must_be_mounted(spark, monkeypatch):
    monkeypatch.setattr(mapped_counts, "new_run_dir", lambda *_: "hdfs://cluster/checkpoints/model")
    with pytest.raises(RuntimeError, match="mounted"):
        mapped_counts.shared_folder(spark, "model")
