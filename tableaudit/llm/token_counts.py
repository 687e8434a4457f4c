"""Token counts of texts by a finite-state transducer compiled from a BPE vocabulary.

A SentencePiece BPE model joins neighboring pieces, best score first. The result
has a local test: a split is the model's own split exactly if each pair of
neighboring pieces is what the model makes of those two pieces' text alone. So the
split of a text can be followed from left to right, character by character, and
what must be remembered is finite: the unfinished pieces that may still grow, and
for each, the piece before it. Those memories are the transducer's states. Each
transition carries the change in the number of tokens.

States are compiled when a text first needs them and kept for all later texts of
the worker. No piece reaches from one word into the next, so at each word the
transducer is back in its start state. Words are therefore chunks whose state maps
compose by adding their counts, and a document's count is a difference of two
entries of one prefix scan over all chunks of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Chunks whose counts a worker keeps; it then starts over, which changes speed alone.
KEPT_CHUNKS = 400_000
#: States a worker keeps before it compiles them anew.
KEPT_STATES = 300_000

_OTHER = ""  # the piece before a position is a character outside the vocabulary, or none


class CountingTransducer:
    """Counts the tokens of texts as the model at ``model_path`` splits them.

    The model must be a BPE model with byte fallback that leaves text as it is, apart
    from writing spaces as U+2581 and putting one in front.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.reachable = {p for p in self.score if self._split(p) == [p]}
        self.grows = {p[:n] for p in self.reachable for n in range(1, len(p))}
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            self.chunks = re.compile(r"(?s).+")
        else:
            self.chunks = re.compile(rf"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
        self.counts: dict[str, int] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self._restart()

    def _restart(self) -> None:
        start = (("", _OTHER, 0),)
        self.states: dict[tuple, int] = {start: 0}
        self.memories: list[tuple] = [start]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _split(self, text: str) -> list[str]:
        """The model's split of a short text: join the best-scored pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _neighbors(self, left: str, right: str) -> bool:
        if left == _OTHER:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self._split(left + right) == [left, right]
        return known

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The state after ``char`` and the change in the token count.

        A state lists the unfinished pieces at its position: their text so far, the
        piece before them, and the count there relative to the position's own.
        """
        memory = self.memories[state]
        if char not in self.score:
            change, last, grown = len(char.encode("utf-8", "surrogatepass")), _OTHER, []
        else:
            ended = [(text + char, before, n) for text, before, n in memory]
            last, change = next((t, n + 1) for t, before, n in ended if t in self.reachable and self._neighbors(before, t))
            grown = [(t, before, n - change) for t, before, n in ended if t in self.grows]
        key = (*grown, ("", last, 0))
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = len(self.memories)
            self.memories.append(key)
            self.moves.append({})
        move = self.moves[state][char] = (target, change)
        return move

    def chunk_count(self, chunk: str) -> int:
        """Tokens of a chunk entered in the start state."""
        if len(self.memories) > KEPT_STATES:
            self._restart()
            self.pairs.clear()
        moves, state, total = self.moves, 0, 0
        for char in chunk:
            state, change = moves[state].get(char) or self._compile(state, char)
            total += change
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; 0 for an empty one."""
        known = self.counts
        ends, counts = [0], []
        for text in texts:
            chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else []
            try:
                counts.extend([known[c] for c in chunks])
            except KeyError:
                if len(known) > KEPT_CHUNKS:
                    known.clear()
                for c in chunks:
                    n = known.get(c)
                    if n is None:
                        n = self.chunk_count(c)
                        if len(c) <= 64:
                            known[c] = n
                    counts.append(n)
            ends.append(len(counts))
        scan = np.concatenate(([0], np.cumsum(np.array(counts, np.int64))))
        return np.diff(scan[np.array(ends)])


@lru_cache(maxsize=4)
def _transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def token_counts(
    docs: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id, size in bytes, number of tokens and whether that exceeds ``limit``, for every row.

    No begin, end or padding tokens are counted. A null text counts as empty and has
    no tokens. ``model_path`` must be readable on every worker.
    """
    rows = docs.select(docs[id_column], docs[text_column].alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = transducer.count([t or "" for t in texts])
            sizes = [len(t.encode()) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(counts > limit)],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"],
            )

    return rows.mapInArrow(run, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
