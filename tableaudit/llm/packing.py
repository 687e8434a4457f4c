"""Packing documents into training sequences by harmonic classes.

A document belongs to class ``k`` if ``k`` of its length fit into a sequence but not ``k + 1``.
A sequence takes exactly ``k`` whole documents of class ``k``, so no document has to be compared
with another, and each worker packs the documents it reads on its own, in one pass and without a
shuffle.

The room that is left takes short documents, which form the last class, and pieces of documents
that are cut anyway because they are longer than a sequence. Only where a worker has too few of
these does it cut a document that would have fitted. At most ``capacity // 64`` tokens of a
sequence stay empty, and when a worker has read everything, its last tokens go into sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 1024
#: How byte-level BPE vocabularies of this family split text before they encode it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

SCHEMA = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=4)
def rank_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encoder for a file of byte-level BPE ranks; the id after the last rank is the end-of-text token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


#: Documents of which at least this many fit into a sequence form the last class, which fills gaps.
SHORT_CLASS = 8
#: Sequences a worker keeps open until it has something to fill their gaps.
MOST_WAITING = 64


class HarmonicPacker:
    """Takes documents one by one and yields their placed pieces.

    A piece is ``(row, start, ids, doc_tokens, sequence, offset)``. What is kept in memory is a few
    dozen sequences, however many documents come.
    """

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.waiting: deque[list[tuple]] = deque()
        self.short: deque[tuple] = deque()
        self.cut: deque[tuple] = deque()
        self.stock = 0
        self.sequences = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for row, start, ids, total in pieces:
            yield row, start, ids, total, self.sequences, offset
            offset += len(ids)
        self.sequences += 1

    def _gap(self, pieces: list[tuple]) -> int:
        return self.capacity - sum(len(piece[2]) for piece in pieces)

    def _keep(self, piece: tuple, queue: deque[tuple]) -> None:
        queue.append(piece)
        self.stock += len(piece[2])

    def _take(self, queue: deque[tuple], room: int) -> tuple:
        """The next piece of ``queue``, or as much of it as there is room for."""
        row, start, ids, total = queue.popleft()
        if len(ids) > room:
            queue.appendleft((row, start + room, ids[room:], total))
        self.stock -= min(room, len(ids))
        return row, start, ids[:room], total

    def _filled(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Closes a sequence after filling its gap, for which the stock must suffice."""
        gap = self._gap(pieces)
        while gap > self.capacity // 64:
            whole = self.short and len(self.short[0][2]) <= gap
            # A large gap takes a long piece of a cut document, a small one whole documents where they fit.
            queue = self.cut if self.cut and (gap * SHORT_CLASS > self.capacity or not whole) else self.short
            pieces.append(self._take(queue, gap))
            gap -= len(pieces[-1][2])
        return self._close(pieces)

    def _settle(self, most_waiting: int, most_stock: int) -> Iterator[tuple]:
        while self.waiting:
            if self.stock >= self._gap(self.waiting[0]):
                yield from self._filled(self.waiting.popleft())
            elif len(self.waiting) > most_waiting:
                for piece in self.waiting.pop():
                    self._keep(piece, self.cut)
            else:
                break
        while self.stock > most_stock:
            yield from self._filled([])

    def add(self, row: object, ids: np.ndarray) -> Iterator[tuple]:
        total = len(ids)
        start = total - total % self.capacity
        for at in range(0, start, self.capacity):
            yield from self._close([(row, at, ids[at : at + self.capacity], total)])
        if start == total:
            return
        rest = (row, start, ids[start:], total)
        count = self.capacity // (total - start)
        if start:
            self._keep(rest, self.cut)
        elif count >= SHORT_CLASS:
            self._keep(rest, self.short)
        else:
            self.open[count].append(rest)
            if len(self.open[count]) == count:
                self.waiting.append(self.open.pop(count))
        yield from self._settle(MOST_WAITING, MOST_WAITING * self.capacity)

    def finish(self) -> Iterator[tuple]:
        yield from self._settle(0, self.capacity)
        rest = deque(piece for count in sorted(self.open) for piece in self.open[count])
        rest.extend(self.short)
        rest.extend(self.cut)
        self.open.clear()
        self.short.clear()
        self.cut.clear()
        self.stock = left = sum(len(piece[2]) for piece in rest)
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1))
            taken, room = [], size
            while room:
                taken.append(self._take(rest, room))
                room -= len(taken[-1][2])
            left -= size
            yield from self._close(taken)


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document's tokens, each in exactly one piece of one sequence.

    A document is its text's ids, then ``end_id``; a null text counts as empty, so
    its document is that one id. ``token_ids`` holds a piece's ids as little-endian
    unsigned 32-bit numbers. Repeated rows are packed once each. ``sequence_id`` is
    unique in the result but has gaps.
    """
    rows = docs.select(docs[id_column], docs[text_column].alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    names = [id_column, *(part.split()[0] for part in SCHEMA.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoder(ranks_path)
        packer = HarmonicPacker(capacity)
        first = TaskContext.get().partitionId() << 40
        id_type = None

        def placed(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([p[0] for p in pieces], id_type),
                    pa.array([p[1] for p in pieces], pa.int64()),
                    pa.array([len(p[2]) for p in pieces], pa.int64()),
                    pa.array([p[2].astype("<u4").tobytes() for p in pieces], pa.binary()),
                    pa.array([p[3] for p in pieces], pa.int64()),
                    pa.array([first + p[4] for p in pieces], pa.int64()),
                    pa.array([p[5] for p in pieces], pa.int64()),
                ],
                names=names,
            )

        for batch in batches:
            id_type = batch.column(0).type
            ready: list[tuple] = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text or "").astype(np.uint32), np.uint32(end_id))
                ready.extend(packer.add(row, ids))
                if len(ready) >= 4096:
                    yield placed(ready)
                    ready = []
            yield placed(ready)
        if id_type is not None:
            yield placed(list(packer.finish()))

    return rows.mapInArrow(run, f"`{id_column}` {kind}, {SCHEMA}")
