"""Text quality by a small convolutional network over bytes.

Each filter gives every byte value a weight at each of its places and slides over the
text. Its largest response in a chunk is kept (max-pooling); chunks overlap by half
and cover the whole document. The mean of the chunks' responses passes through one
logistic unit, so a document gets one probability however long it is.

Training and scoring are plain NumPy. Since only the place of a filter's largest
response gets a gradient, training updates few weights a step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableaudit.llm.frames import text_bytes
from tableaudit.llm.logistic import log_odds_shift
from tableaudit.llm.words import blocks

WIDTH, FILTERS = 5, 12
#: Half a chunk; a chunk starts at every multiple of it.
HALF = 128


@dataclass
class ByteConvolution:
    filters: np.ndarray  # place, byte, filter
    bias: np.ndarray
    output: np.ndarray  # a weight for each filter, then the intercept

    def responses(self, buffer: np.ndarray) -> np.ndarray:
        """All filters at every place of the buffer where they fit."""
        n = len(buffer) - WIDTH + 1
        total = self.filters[0].take(buffer[:n], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(buffer[k : k + n], axis=0)
        return total

    def pooled(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text, the mean over its chunks of each filter's largest response."""
        out = np.zeros((len(texts), FILTERS))
        gap = bytes(WIDTH)
        for first, last in blocks(texts, 1 << 18):
            buffer = np.frombuffer(gap.join([*texts[first:last], b""]), np.uint8)
            responses = self.responses(buffer)
            at = 0
            for i in range(first, last):
                places = max(1, len(texts[i]) - WIDTH + 1)
                halves = np.maximum.reduceat(responses[at : at + places], np.arange(0, places, HALF), axis=0)
                chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
                out[i] = np.maximum(chunks + self.bias, 0).mean(axis=0)
                at += len(texts[i]) + WIDTH
        return out

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        logits = self.pooled(texts) @ self.output[:-1] + self.output[-1]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: Sequence[bytes], labels: Sequence[int], share: float, epochs: int = 10, chunks: int = 12, seed: int = 7) -> ByteConvolution:
    """Fit a network to texts labelled 1 or 0, where ``share`` of all texts have label 1.

    Each step sees some documents with up to ``chunks`` of their chunks, drawn anew every
    time. Without texts of both labels, every score is ``share``.
    """
    rng = np.random.default_rng(seed)
    model = ByteConvolution(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.append(rng.normal(0, 0.5, FILTERS), 0.0),
    )
    wanted = np.array(labels, float)
    if not 0 < wanted.sum() < len(wanted):
        model.output = np.append(np.zeros(FILTERS), np.log(share / (1 - share)))
        return model
    size = 2 * HALF + WIDTH - 1
    padded = [np.frombuffer(t + bytes(max(0, WIDTH - len(t))), np.uint8) for t in texts]
    seen = [np.full_like(p, 1e-6) for p in (model.filters, model.bias, model.output)]
    for epoch in range(epochs):
        rate = 0.1 * (1 - epoch / epochs)
        for picked in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            rows, owner = [], []
            for j, i in enumerate(picked):
                starts = np.arange(0, max(1, len(padded[i]) - WIDTH + 1 - HALF), HALF)
                if len(starts) > chunks:
                    starts = rng.choice(starts, chunks, replace=False)
                # Some chunks are cut short, since short texts are as good as long ones.
                ends = np.where(rng.random(len(starts)) < 0.25, rng.integers(4 * WIDTH, size, len(starts)), size)
                rows += [padded[i][s : s + n] for s, n in zip(starts, ends)]
                owner += [j] * len(starts)
            owner = np.array(owner)
            lengths = np.array([len(r) for r in rows])
            buffer = np.concatenate(rows)
            begin = np.cumsum(lengths) - lengths
            responses = model.responses(buffer)
            best = np.array([b + responses[b : b + n - WIDTH + 1].argmax(axis=0) for b, n in zip(begin, lengths)])
            largest = responses[best, np.arange(FILTERS)] + model.bias
            each = 1 / np.bincount(owner, minlength=len(picked))
            hidden = np.zeros((len(picked), FILTERS))
            np.add.at(hidden, owner, np.maximum(largest, 0) * each[owner][:, None])
            p = 1 / (1 + np.exp(-np.clip(hidden @ model.output[:-1] + model.output[-1], -30, 30)))
            error = (p - wanted[picked]) / len(picked)
            back = (error * each)[owner][:, None] * model.output[:-1] * (largest > 0)
            slopes = [np.zeros_like(model.filters), back.sum(axis=0), np.append(hidden.T @ error, error.sum()) + 1e-4 * model.output]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (buffer[best + k], np.arange(FILTERS)), back)
            for weights, slope, square in zip((model.filters, model.bias, model.output), slopes, seen):
                square += slope**2
                weights -= (rate * slope / np.sqrt(square)).astype(weights.dtype)
    model.output[-1] += log_odds_shift(share, labels)
    return model


def quality_scores(
    docs: DataFrame, model: ByteConvolution, threshold: float = 0.7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id, probability of good quality and the prediction of every row; a null text counts as empty."""
    rows = docs.select(docs[id_column], docs[text_column].alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text_bytes(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[id_column, "score", "predicted"],
            )

    return rows.mapInArrow(run, f"`{id_column}` {kind}, score double, predicted int")


def drop_poor(docs: DataFrame, model: ByteConvolution, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts reach ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(text_bytes(batch, text_column)) >= threshold))

    return docs.mapInArrow(run, docs.schema)
