"""Finding training documents that hold test items of a benchmark, also edited ones.

1. Each item is cut into overlapping word n-grams, and a pass over the corpus counts the
   documents that hold each of them.
2. Of every few neighboring n-grams of an item, the rarest becomes a seed. A copied stretch
   thus holds a seed wherever it lies in the item, even if the whole item is widespread,
   and common phrases join nothing.
3. A second pass joins documents and items on the seeds, and Smith-Waterman alignment
   scores the words around them. Changed, missing and added words lower the score a
   little; a chance match of a few words stays far below the threshold. A part of an item
   counts however long the item is, if so many of its words stand nearly unchanged in
   a row that chance is ruled out.

The benchmark is the small side. It is sent to the workers in blocks of bounded size, and
a larger benchmark takes more passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.frames import text_bytes
from tableaudit.llm.words import shingles, word_hashes

SEED_WORDS = 3
#: One seed is chosen from each run of so many neighboring n-grams.
NEIGHBORS = 5
#: Bytes of benchmark text sent to the workers at once.
BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, 1
#: Chance matches stay below 0.2 and copies with a tenth of the words changed above 0.7.
LEAST_SCORE = 0.4
#: Score from which a copied part counts, that of a dozen words in a row. Chance matches are
#: full of gaps and changes, so these cost more here.
PART_SCORE, PART_PENALTY = 24, 3


def align(item: np.ndarray, text: np.ndarray, penalty: int = 1) -> tuple[int, int]:
    """Score of the best local alignment, and the place in ``text`` after its last word.

    Changed, missing and added words cost ``penalty`` times as much as usual.
    """
    mismatch, gap = MISMATCH * penalty, GAP * penalty
    steps = gap * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - gap, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, mismatch), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


@dataclass
class Seeds:
    grams: np.ndarray  # sorted
    item: np.ndarray
    place: np.ndarray
    words: list[np.ndarray]
    ids: list[int]

    def matches(self, text: np.ndarray, least: float) -> Iterator[tuple[int, float, int, int]]:
        """Item id, score and word span of the best alignment with each item that reaches ``least`` or is a sure part of it."""
        grams = shingles(text, SEED_WORDS)
        low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, "right")
        hits = np.flatnonzero(high > low)
        if len(hits) == 0:
            return
        count = (high - low)[hits]
        seed = np.repeat(low[hits] - np.cumsum(count) + count, count) + np.arange(count.sum())
        # Where the item would start if it stood there unchanged.
        start = np.repeat(hits, count) - self.place[seed]
        order = np.lexsort((start, self.item[seed]))
        items, start = self.item[seed][order], start[order]
        size = np.array([len(self.words[i]) for i in items])
        apart = np.concatenate(([True], (items[1:] != items[:-1]) | (start[1:] - start[:-1] > size[1:])))
        first = np.flatnonzero(apart)
        found: dict[int, tuple[float, int, int]] = {}
        for a, b in zip(first, np.append(first[1:], len(items))):
            item, n = int(items[a]), int(size[a])
            begin = max(0, int(start[a]) - n // 2)
            region = text[begin : int(start[b - 1]) + n + n // 2]
            penalty = 1
            score, end = align(self.words[item], region)
            if score < least * MATCH * n and score >= PART_SCORE:
                penalty = PART_PENALTY
                score, end = align(self.words[item], region, penalty)
            share = score / (MATCH * n)
            if (share >= least or score >= PART_SCORE) and share > found.get(item, (0.0,))[0]:
                _, length = align(self.words[item][::-1], region[:end][::-1], penalty)
                found[item] = (share, begin + end - length, begin + end)
        for item, (share, begin, end) in found.items():
            yield self.ids[item], share, begin, end


def _document_counts(texts: DataFrame, grams: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``grams`` stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(grams), np.int64)
        for batch in batches:
            for words in word_hashes(text_bytes(batch)):
                found = shingles(words, SEED_WORDS)
                at = np.searchsorted(grams, found)
                at = at[grams[np.minimum(at, len(grams) - 1)] == found]
                counts[np.unique(at)] += 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["gram", "n"])

    total = np.zeros(len(grams), np.int64)
    for row in texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        total[row.gram] = row.n
    return total


def _seeds(texts: DataFrame, ids: list[int], items: list[bytes]) -> Seeds | None:
    words = list(word_hashes(items))
    grams = [shingles(w, SEED_WORDS) for w in words]
    known = np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)
    if len(known) == 0:
        return None
    counts = _document_counts(texts, known)
    chosen = []
    for item, own in enumerate(grams):
        rarity = counts[np.searchsorted(known, own)]
        runs = range(max(1, len(own) - NEIGHBORS + 1)) if len(own) else ()
        places = sorted({a + int(rarity[a : a + NEIGHBORS].argmin()) for a in runs})
        chosen += [(int(own[p]), item, p) for p in places]
    chosen.sort()
    gram, item, place = zip(*chosen)
    return Seeds(np.array(gram, np.uint64), np.array(item), np.array(place), words, ids)


def _seed_blocks(texts: DataFrame, benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Seeds]:
    """The benchmark's seeds in blocks of about ``BLOCK_BYTES`` of its text."""
    tests = benchmark.select(benchmark[item_column].cast("long").alias("item_id"), benchmark[text_column].alias("text"))
    tests = tests.where("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        items = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        seeds = _seeds(texts, [row.item_id for row in items], [row.text.encode() for row in items])
        if seeds is not None:
            yield seeds


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    least_score: float = LEAST_SCORE,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``(id, item_id, score, first_word, end_word)``: the items found in each document.

    The score is the alignment's, as a share of what the unchanged item would reach. It is
    at least ``least_score``, or less for a part of a dozen words or more in a row. Each
    document and item have one row, that of the best place. Items and documents without
    text match nothing. Repeated documents are reported once each, repeated items too.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("text is not null")
    schema = f"id {texts.schema[0].dataType.simpleString()}, item_id long, score double, first_word long, end_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for seeds in _seed_blocks(texts, benchmark, item_column, item_text_column):

        def run(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for i, words in zip(batch.column("id").to_pylist(), word_hashes(text_bytes(batch))):
                    rows += [(i, *match) for match in seeds.matches(words, least_score)]
                columns = list(zip(*rows)) or [()] * 5
                types = [batch.column("id").type, pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=["id", "item_id", "score", "first_word", "end_word"]
                )

        result = result.union(texts.mapInArrow(run, schema))
    return result.withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    least_score: float = LEAST_SCORE,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` in which no item of the benchmark is found, with all their columns."""
    texts = docs.select(docs[text_column].alias("text")).where("text is not null")
    for seeds in _seed_blocks(texts, benchmark, item_column, item_text_column):

        def run(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [next(seeds.matches(w, least_score), None) is None for w in word_hashes(text_bytes(batch, text_column))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
