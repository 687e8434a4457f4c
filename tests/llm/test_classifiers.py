"""Toxicity and quality models: accuracy on texts that training did not see.

The texts are invented for the test; the marked phrases stand for toxic language.
"""

import random

import numpy as np

from tableaudit.llm.quality_cnn import drop_poor, quality_scores
from tableaudit.llm.quality_cnn import train as train_quality
from tableaudit.llm.toxicity import CompressionClassifier, toxicity_scores

STEMS = "ra re ri ro ru ta te ti to tu sa se si so su pa pe pi po pu va ve vi vo".split()
MARKED = ["zugblat norf", "quemmich drosk", "you are a zwiblok"]


def prose(rng, n):
    return " ".join("".join(rng.choice(STEMS) for _ in range(rng.randint(1, 4))) for _ in range(n))


def toxic_corpus(rng, n):
    labels = [i % 3 == 0 for i in range(n)]
    texts = []
    for label in labels:
        words = prose(rng, rng.randint(20, 200)).split()
        for _ in range(2 * label):
            words.insert(rng.randrange(len(words)), rng.choice(MARKED))
        texts.append(" ".join(words))
    return texts, [int(x) for x in labels]


def quality_corpus(rng, n):
    labels = [i % 2 for i in range(n)]
    texts = []
    for label in labels:
        words = prose(rng, rng.randint(20, 300)).split()
        texts.append(" ".join(w if label else w + rng.choice(["$$$", "###", "", "%%"]) for w in words))
    return texts, labels


def _frame(spark, texts):
    odd = [(-1, None, "clash"), (-2, "", "clash"), (-3, "a", "clash"), (-4, "b c " * 60_000, "clash")]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + odd, "doc_id long, text string, score string")


def _check(rows, labels, threshold):
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in rows.values())
    assert len(rows) == len(labels) + 4
    right = np.mean([rows[i].predicted == label for i, label in enumerate(labels)])
    assert right > 0.95, right


def test_toxic_texts_unseen_in_training_are_found(spark):
    rng = random.Random(8)
    texts, labels = toxic_corpus(rng, 600)
    model = CompressionClassifier.train([t.encode() for t in texts], labels, 1 / 3)
    texts, labels = toxic_corpus(rng, 300)
    docs = _frame(spark, texts)
    _check({r.doc_id: r for r in toxicity_scores(docs, model).collect()}, labels, 0.3)
    assert toxicity_scores(docs.limit(0), model).collect() == []


def test_rare_toxic_terms_are_found():
    rng = random.Random(10)
    # Made-up words; each is half as frequent as the one of half its rank.
    terms = ["".join(rng.choice("bcdfghjklmnqwxyz") + rng.choice("aeiouy") for _ in range(5)) for _ in range(60)]

    def corpus(n, known):
        texts = []
        for i in range(n):
            words = prose(rng, rng.randint(20, 200)).split()
            for _ in range(2 * (i % 3 == 0)):
                words.insert(rng.randrange(len(words)), rng.choices(known, [1 / (terms.index(t) + 1) for t in known])[0])
            texts.append(" ".join(words).encode())
        return texts, [int(i % 3 == 0) for i in range(n)]

    model = CompressionClassifier.train(*corpus(3000, terms), 1 / 3)
    texts, labels = corpus(300, terms[20:])
    assert np.mean((model.scores(texts) >= 0.3) == labels) > 0.95


def test_poor_texts_unseen_in_training_are_found(spark):
    rng = random.Random(9)
    texts, labels = quality_corpus(rng, 600)
    model = train_quality([t.encode() for t in texts], labels, 0.5)
    texts, labels = quality_corpus(rng, 300)
    docs = _frame(spark, texts)
    _check({r.doc_id: r for r in quality_scores(docs, model).collect()}, labels, 0.7)
    kept = drop_poor(docs, model)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert np.mean([(i in ids) == label for i, label in enumerate(labels)]) > 0.95


def test_without_labels_of_both_kinds_every_score_is_the_share(spark):
    for model in (CompressionClassifier.train([b"a text"], [0], 0.25), train_quality([b"a text"], [0], 0.25), train_quality([], [], 0.25)):
        assert np.allclose(model.scores([b"", b"any text"]), 0.25)
