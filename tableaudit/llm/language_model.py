"""An interpolated modified Kneser-Ney model of word pairs, and the probability of texts under it.

A text's tokens are its words, with A-Z as a-z, and then one end. Spark counts all words and
pairs of the training texts. The model lies in the shared folder as sorted arrays: words by
hash, each with its number, and pairs by the numbers of both words. Workers map the arrays into
memory and look up all tokens of a block of texts at once.

The model grows with the corpus: nothing is sampled, cut off or sent to the driver but totals.
Pairs lie with others of the same first word, so each word's followers are counted in one
place; those of a frequent word are spread over as many places as its share of all tokens asks for.

Defined cases: a null text counts as empty and is one end; a repeated row counts again; a null id
is kept. Other columns are ignored. Without training texts, every token has probability 1. The
training texts may have up to 2**32 different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm import mapped_counts as mc
from tableaudit.llm.frames import sliced, text_bytes
from tableaudit.llm.words import blocks, mix, word_hashes

#: The end of a text has this hash; a word that had it would count as an end.
END = np.uint64(0x9D5C0F5B3A7E1C42)
#: Each part of the model comes from about this much text.
PART_BYTES = 1 << 25
BLOCK_BYTES = 1 << 21
#: Texts that a task takes from a batch at once.
TEXTS = 500
HALF = np.uint64(32)


def _tokens(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the hashes of all tokens in order, and where each text starts."""
    for first, last in blocks(texts, BLOCK_BYTES):
        words = [part for words in word_hashes(texts[first:last]) for part in (words, END)]
        sizes = np.array([np.size(w) + 1 for w in words[::2]])
        yield np.hstack(words), np.cumsum(sizes) - sizes


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each. A text starts after an end, and since each text has one, so does the first."""
    return np.roll(tokens, 1)


@dataclass(frozen=True)
class Discounts:
    """What is taken from keys counted once, twice and more often, and given to rarer ones."""

    one: float
    two: float
    more: float

    @classmethod
    def from_counts(cls, n: list[int]) -> Discounts:
        """``n``: how many keys were counted once, twice, three and four times."""
        if min(n) <= 0:
            return cls(0.5, 1.0, 1.5)  # too few texts to estimate them
        y = n[0] / (n[0] + 2 * n[1])
        return cls(*(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), k) for k in (1, 2, 3)))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, self.one, self.two, self.more])[np.minimum(counts, 3)]


@dataclass(frozen=True)
class PairModel:
    """The files of a trained model and its totals."""

    folder: str
    parts: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: Discounts
    word_discounts: Discounts
    #: Words that follow one, two or more others, whose discounts go to unseen words.
    followers: tuple[int, int, int]

    def word_part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> HALF) * np.uint64(self.parts) >> HALF).astype(np.int64)

    def offsets(self) -> np.ndarray:
        """The number of the first word of each part."""
        return np.cumsum([0] + [len(mc.mapped(self.folder + "/words", p, "keys", np.uint64)) for p in range(self.parts)])

    def pair_part(self, first: np.ndarray, second: np.ndarray, count: np.ndarray) -> np.ndarray:
        """``count`` is the first word's; it tells over how many parts its followers are spread."""
        spread = (1 + count * self.parts // max(1, self.tokens)).astype(np.uint64)
        return ((mix(first + np.uint64(1)) % np.uint64(self.parts) + mix(second) % spread) % np.uint64(self.parts)).astype(np.int64)

    def numbered(self, hashes: np.ndarray, offsets: np.ndarray, columns: dict[str, type]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Number and values of each of the ascending ``hashes``; unknown words follow the last number."""
        part = self.word_part(hashes)
        place, values = mc.look_up(self.folder + "/words", part, hashes, columns)
        return np.where(place < 0, offsets[-1], place + offsets[part]).astype(np.uint64), values

    def scores(self, texts: list[bytes], offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Tokens, known tokens, and log10 probabilities by word counts and by the model, in blocks of texts."""
        stats = {"counts": np.int64, "before": np.uint32, "once": np.uint32, "twice": np.uint32, "more": np.uint32}
        given = float(np.dot(self.followers, (self.word_discounts.one, self.word_discounts.two, self.word_discounts.more)))
        for hashes, starts in _tokens(texts):
            distinct, which = np.unique(hashes, return_inverse=True)
            number, of = self.numbered(distinct, offsets, stats)
            count = of["counts"]
            base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
            if self.pairs:
                alone = (of["before"] - self.word_discounts.of(of["before"]) + given / (self.words + 1)) / self.pairs
            else:
                alone = np.ones(len(distinct))
            pairs, pair_of = np.unique(_before(which).astype(np.uint64) << HALF | which.astype(np.uint64), return_inverse=True)
            first, second = (pairs >> HALF).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
            keys = number[first] << HALF | number[second]
            order = np.argsort(keys)
            seen = np.zeros(len(pairs), np.int64)
            part = self.pair_part(number[first], number[second], count[first])[order]
            seen[order] = mc.look_up(self.folder + "/pairs", part, keys[order], {"counts": np.uint32})[1]["counts"]
            d = self.pair_discounts
            left = np.where(count > 0, (d.one * of["once"] + d.two * of["twice"] + d.more * of["more"]) / np.maximum(count, 1), 1.0)
            together = (seen - d.of(seen)) / np.maximum(count[first], 1) + left[first] * alone[second]
            sums = [np.add.reduceat(v, starts) for v in ((count > 0).astype(np.int64)[which], base[which], np.log10(together)[pair_of])]
            yield np.diff(np.append(starts, len(hashes))), *sums


def train(spark: SparkSession, docs: DataFrame, text_column: str = "text") -> PairModel:
    """Count the words and word pairs of all texts of ``docs``."""
    texts = docs.select(docs[text_column].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = mc.shared_folder(spark, "language-model", "words", "pairs")
    none = Discounts(0.0, 0.0, 0.0)
    model = PairModel(folder, 1 + size // PART_BYTES, 0, 0, 0, none, none, (0, 0, 0))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return mc.counted_blocks((h for b in sliced(batches, TEXTS) for h, _ in _tokens(text_bytes(b))), model.word_part)

    def save_words(blocks: pa.Table) -> pa.Table:
        keys, counts = mc.merged(blocks)
        mc.save(f"{folder}/words", blocks.column("part")[0].as_py(), keys=keys, counts=counts.astype(np.int64))
        return pa.table({"tokens": pa.array([int(counts.sum())], pa.int64()), "words": pa.array([len(keys)], pa.int64())})

    counted = texts.mapInArrow(words, mc.BLOCKS).groupBy("part").applyInArrow(save_words, "tokens long, words long")
    totals = counted.agg(F.sum("tokens"), F.sum("words")).first()
    if not totals[0]:
        return model
    if totals[1] >= 1 << 32:
        raise ValueError("more than 2**32 different words")
    model = PairModel(folder, model.parts, *totals, 0, none, none, (0, 0, 0))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = model.offsets()

        def keys() -> Iterator[np.ndarray]:
            for batch in sliced(batches, TEXTS):
                for hashes, _ in _tokens(text_bytes(batch)):
                    distinct, which = np.unique(hashes, return_inverse=True)
                    number = model.numbered(distinct, offsets, {})[0]
                    yield number[_before(which)] << HALF | number[which]

        def part_of(keys: np.ndarray) -> np.ndarray:
            first = keys >> HALF
            distinct, which = np.unique(first, return_inverse=True)
            part = np.searchsorted(offsets, distinct, "right") - 1
            count = np.zeros(len(distinct), np.int64)
            for p in np.unique(part):
                of_part = part == p
                counts = mc.mapped(f"{folder}/words", p, "counts", np.int64)
                count[of_part] = counts[distinct[of_part].astype(np.int64) - offsets[p]]
            return model.pair_part(first, keys & np.uint64(0xFFFFFFFF), count[which])

        return mc.counted_blocks(keys(), part_of)

    def save_pairs(blocks: pa.Table) -> pa.Table:
        """Also returns, by part of the word table: words, how often each, and what it is that was counted."""
        keys, counts = mc.merged(blocks)
        mc.save(f"{folder}/pairs", blocks.column("part")[0].as_py(), keys=keys, counts=counts.astype(np.uint32))
        first, second, offsets = keys >> HALF, keys & np.uint64(0xFFFFFFFF), model.offsets()
        rows = []
        for kind, members in (("before", second), ("once", first[counts == 1]), ("twice", first[counts == 2]), ("more", first[counts > 2])):
            ids, times = np.unique(members, return_counts=True)
            cuts = np.searchsorted(ids, offsets.astype(np.uint64))
            rows += [(p, kind, mc.pack_keys(ids[a:b]), mc.pack(times[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.string(), pa.binary(), pa.binary()))]
        table = pa.table(columns, names=["part", "kind", "keys", "counts"])
        for k in (3, 4):
            table = table.append_column(f"pairs{k}", pa.array([int((counts == k).sum())] + [0] * (len(rows) - 1), pa.int64()))
        return table

    measured = ["pairs3", "pairs4", "pairs", "pairs1", "pairs2", "before1", "before2", "before3", "before4", "before_more"]

    def save_followers(blocks: pa.Table) -> pa.Table:
        part, offsets = blocks.column("part")[0].as_py(), model.offsets()
        stats = {kind: np.zeros(offsets[part + 1] - offsets[part], np.uint32) for kind in ("before", "once", "twice", "more")}
        for row in blocks.select(["kind", "keys", "counts"]).to_pylist():
            # A block names each word once.
            stats[row["kind"]][mc.unpack_keys(row["keys"]).astype(np.int64) - offsets[part]] += mc.unpack(row["counts"]).astype(np.uint32)
        mc.save(f"{folder}/words", part, **stats)
        before = stats["before"]
        values = [
            *(sum(blocks.column(name).to_pylist()) for name in ("pairs3", "pairs4")),
            *(int(stats[kind].sum(dtype=np.int64)) if kind else int(before.sum(dtype=np.int64)) for kind in ("", "once", "twice")),
            *(int((before == k).sum()) for k in (1, 2, 3, 4)),
            int((before > 2).sum()),
        ]
        return pa.table({name: pa.array([value], pa.int64()) for name, value in zip(measured, values)})

    followers = texts.mapInArrow(pairs, mc.BLOCKS).groupBy("part").applyInArrow(
        save_pairs, "part int, kind string, keys binary, counts binary, pairs3 long, pairs4 long"
    )
    sums = followers.groupBy("part").applyInArrow(save_followers, ", ".join(f"{name} long" for name in measured))
    n = sums.agg(*(F.sum(name).alias(name) for name in measured)).first()
    return PairModel(
        folder, model.parts, *totals, n.pairs,
        Discounts.from_counts([n.pairs1, n.pairs2, n.pairs3, n.pairs4]),
        Discounts.from_counts([n.before1, n.before2, n.before3, n.before4]),
        (n.before1, n.before2, n.before_more),
    )


def text_scores(docs: DataFrame, model: PairModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens, known tokens and log10 probability of every text, by word counts alone and by the model."""
    rows = docs.select(docs[id_column], docs[text_column].alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = model.offsets()
        for batch in sliced(batches, TEXTS):
            columns = [np.concatenate(c) for c in zip(*model.scores(text_bytes(batch), offsets))]
            names = [id_column, "n_tokens", "n_known", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=names)

    return rows.mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, n_known long, base_score double, score double")
