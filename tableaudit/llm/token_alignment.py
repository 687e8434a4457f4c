"""Alignment of two tokenizers over the same texts, and how well each link is supported by the corpus.

Both tokenizers split the bytes of a space and the text, so their tokens can be laid side by
side. The end offsets of both form two ascending arrays. Most stretches pair one token with one:
there both arrays agree at a constant shift of their indices, and exponential probing compares
ever longer slices to jump over them. Where they differ, the tokens up to the next common end form one
group, and the shift changes by its surplus. Tokens of a group are linked where their bytes overlap.

No token of either kind reaches from a word into the space or line break after it. So the words that
a worker hasn't seen are laid end to end and aligned in one go, and a text's alignment is put together
from those of its words.

Links are counted over the whole corpus in one shuffle of packed counts, into sorted arrays that
workers map into memory.

Defined cases: a null or empty text has no tokens, nor has one whose pieces don't spell a space
and the text, such as one with U+2581 in it. Repeated rows count again, and a null id is kept. Other
columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm import mapped_counts as mc
from tableaudit.llm.frames import settle, sliced
from tableaudit.llm.packing import SPLIT_PATTERN

#: White space from a space or line break on, and all up to the next space or line break after a word.
WORD = re.compile(r"[ \n]\s*(?:\S+(?:[^\S \n]\s*)?)*")
#: The same where text has no other white space.
PLAIN_WORD = re.compile(r"[ \n]+[^ \n]*")
OTHER_SPACE = re.compile(r"[^\S \n]")
LONGEST_KEPT, KEPT_WORDS = 64, 200_000
#: Texts that are looked at together, which bounds what a task holds.
TEXTS = 250
#: Parts of the table of links; both vocabularies are fixed, so its size has a bound.
LINK_PARTS = 16


def align(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Stretches ``(left start, left end, right start, right end)`` from two lists of token ends.

    A stretch with as many tokens on both sides, whose ends all agree, pairs one with one.
    Any other is one group.
    """
    stretches, i, n = [], 0, len(left)
    shift = 0  # of the index in ``right`` against that in ``left``
    while i < n:
        if left[i] == right[i + shift]:
            start, step = i, 1
            while i < n and left[i : i + step] == right[i + shift : i + shift + step]:
                i = min(i + step, n)
                step *= 2
            while step > 1 and i < n:
                step //= 2
                if left[i : i + step] == right[i + shift : i + shift + step]:
                    i = min(i + step, n)
            stretches.append((start, i, start + shift, i + shift))
        if i < n:
            a, b = i, i + shift
            while left[a] != right[b]:
                if left[a] < right[b]:
                    a += 1
                else:
                    b += 1
            stretches.append((i, a + 1, i + shift, b + 1))
            i, shift = a + 1, b - a
    return stretches


def _links(left: Sequence[int], right: Sequence[int], stretch: tuple[int, int, int, int]) -> Iterator[tuple[int, int]]:
    """Indices of the overlapping tokens of one group."""
    a, end, b, _ = stretch
    while a < end:
        yield a, b
        x, y = left[a], right[b]
        a += x <= y
        b += y <= x


class WordAligner:
    """Aligned words by a file of byte-level BPE ranks (left) and a SentencePiece model (right).

    A word is known by its numbers of left tokens, right tokens and groups, its groups as text and its links,
    or as ``None`` if its right pieces don't spell it.
    """

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.left = tiktoken.Encoding("left", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(self.right.get_piece_size())
        pieces = [self.right.id_to_piece(i) for i in ids]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]
        self.left_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.left_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.right_sizes = np.array([len(piece) for piece in self.pieces])
        self.digits = [str(i) for i in range(max(len(self.left_sizes), len(self.pieces)))]
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}

    def learn(self, words: list[str]) -> Iterator[tuple[int, int, int, str, bytes] | None]:
        """What is to be known of each word."""
        joined = "".join(words)
        left = self.left.encode_ordinary(joined)
        right = self.right.encode("\n" + joined)[2:]  # without the space that the model puts in front
        if b"".join([self.pieces[i] for i in right]) != joined.encode():
            if len(words) == 1:
                yield None
            else:
                yield from self.learn(words[: len(words) // 2])
                yield from self.learn(words[len(words) // 2 :])
            return
        left_ends, right_ends = self.left_sizes[left].cumsum().tolist(), self.right_sizes[right].cumsum().tolist()
        left_text, right_text = ([self.digits[i] for i in ids] for ids in (left, right))
        groups, group_ends, of_left, of_right, link_ends = [], [], [], [], []
        for stretch in align(left_ends, right_ends):
            a, a_end, b, b_end = stretch
            if a_end - a == b_end - b and left_ends[a:a_end] == right_ends[b:b_end]:
                groups += map("|".join, zip(left_text[a:a_end], right_text[b:b_end]))
                group_ends += left_ends[a:a_end]
                of_left += left[a:a_end]
                of_right += right[b:b_end]
                link_ends += left_ends[a:a_end]
            else:
                groups.append(",".join(left_text[a:a_end]) + "|" + ",".join(right_text[b:b_end]))
                group_ends.append(left_ends[a_end - 1])
                for x, y in _links(left_ends, right_ends, stretch):
                    of_left.append(left[x])
                    of_right.append(right[y])
                    link_ends.append(min(left_ends[x], right_ends[y]))
        links = np.array([of_right, of_left], "<u4").T.tobytes()
        word_ends = np.cumsum([0] + [len(word.encode()) for word in words])
        cuts = (np.searchsorted(ends, word_ends, "right").tolist() for ends in (left_ends, right_ends, group_ends, link_ends))
        for (a, b, g, n), (a_end, b_end, g_end, n_end) in pairwise(zip(*cuts)):
            yield a_end - a, b_end - b, g_end - g, ";".join(groups[g:g_end]), links[8 * n : 8 * n_end]

    def texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """The same of whole texts, each with a space in front."""
        split = [(WORD if OTHER_SPACE.search(text) else PLAIN_WORD).findall(" " + text) if text else [] for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known = self.known
        new = {word for words in split for word in words if word not in known}
        # White space at the end of a text would join that of the next word.
        last = [word for word in new if word[-1].isspace()]
        for some in ([*new.difference(last)], *([word] for word in last)):
            if some:
                known.update(zip(some, self.learn(some)))
        for words in split:
            found = [known[word] for word in words]
            if not found or None in found:
                yield 0, 0, 0, "", b""
            else:
                n_left, n_right, n_groups, groups, links = zip(*found)
                yield sum(n_left), sum(n_right), sum(n_groups), ";".join(groups), b"".join(links)
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]


@lru_cache(maxsize=1)
def _aligner(ranks_path: str, model_path: str) -> WordAligner:
    return WordAligner(ranks_path, model_path)


ALIGNED = "n_left long, n_right long, n_groups long, groups string, links binary"


def aligned_tokens(docs: DataFrame, ranks_path: str, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every text its numbers of tokens and groups, its groups and its links.

    ``groups`` reads like ``a1,a2|b1;a3|b2,b3``: ids of the left and the right tokens of each group. ``links``
    holds the left and the right id of each link as little-endian unsigned 32-bit numbers, right ids first.
    """
    rows = docs.select(docs[id_column], docs[text_column].alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_path, model_path)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = [id_column, "n_left", "n_right", "n_groups", "groups", "links"]
        for batch in sliced(batches, TEXTS):
            columns = zip(*aligner.texts(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=names)

    return rows.mapInArrow(run, f"`{id_column}` {kind}, {ALIGNED}")


def _link_keys(links: list[bytes]) -> np.ndarray:
    """Links as numbers with the right id in the upper half."""
    pairs = np.frombuffer(b"".join(links), "<u4").reshape(-1, 2).astype(np.uint64)
    return pairs[:, 0] << np.uint64(32) | pairs[:, 1]


def _link_part(keys: np.ndarray) -> np.ndarray:
    """All links of a right id lie in one part."""
    return ((keys >> np.uint64(32)) % np.uint64(LINK_PARTS)).astype(np.int64)


def link_support(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` with each text's number of links and their support instead of the links.

    A pair of ids has as many links as the whole corpus shows. ``n_best`` counts the links whose pair has the
    most of all pairs with the same right id, and ``count_sum`` adds up the links of all links' pairs.
    """
    aligned = settle(spark, aligned, "aligned-tokens")
    folder = mc.shared_folder(spark, "token-links")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return mc.counted_blocks((_link_keys(b.column(0).to_pylist()) for b in sliced(batches, TEXTS)), _link_part)

    def save(blocks: pa.Table) -> pa.Table:
        keys, counts = mc.merged(blocks)
        right = keys >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], right[1:] != right[:-1])))
        most = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(keys))))
        part = blocks.column("part")[0].as_py()
        mc.save(folder, part, keys=keys, counts=counts.astype(np.int64), best=(counts == most).astype(np.int64))
        return pa.table({"pairs": pa.array([len(keys)], pa.int64())})

    aligned.where("n_left > 0").select("links").mapInArrow(count, mc.BLOCKS).groupBy("part").applyInArrow(save, "pairs long").agg(F.sum("pairs")).first()

    def support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = {"counts": np.int64, "best": np.int64}
        for batch in sliced(batches, TEXTS):
            links = batch.column("links").to_pylist()
            ends = np.cumsum([0] + [len(some) // 8 for some in links])
            distinct, which = np.unique(_link_keys(links), return_inverse=True)
            of = mc.look_up(folder, _link_part(distinct), distinct, columns)[1]
            sums = [np.diff(np.concatenate(([0], np.cumsum(of[name][which])))[ends]) for name in ("best", "counts")]
            kept = [(name, batch.column(name)) for name in batch.schema.names if name != "links"]
            kept += zip(("n_links", "n_best", "count_sum"), map(pa.array, (np.diff(ends), *sums)))
            yield pa.RecordBatch.from_arrays([values for _, values in kept], names=[name for name, _ in kept])

    schema = aligned.drop("links").schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return aligned.mapInArrow(support, schema)
