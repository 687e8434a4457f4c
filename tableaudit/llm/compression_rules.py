"""Quality rules for texts: word and line statistics, then compression bands.

A text that zstandard shrinks far more than prose repeats itself; one that it
hardly shrinks is noise. Both are judged on the whole text and on fixed chunks
of it, so that one bad stretch of a long text counts too. The last chunk ends with the
text and may overlap the one before. Short texts compress
worse for any content, so every limit belongs to a range of lengths.

A null text counts as empty. Empty texts have no words and fail the base rules.
Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: (least bytes, lowest ratio, highest ratio) of compressed to plain size. Prose in
#: European languages lies between 0.35 and 0.75 from 256 bytes on.
BANDS = ((4096, 0.25, 0.80), (1024, 0.28, 0.85), (256, 0.30, 0.95), (0, 0.0, 2.0))
CHUNK_BYTES = 4096
CHUNK_BAND = (0.12, 0.90)
#: Share of a text's chunks that may lie outside the chunk band.
BAD_CHUNKS = 0.25

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Number of words that lie in a run of ``size`` words found at least twice in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    runs = codes[:n]
    for k in range(1, size):
        if k > 1:
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(ids) + codes[k : k + n]
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k : k + n] |= again
    return int(covered.sum())


def judge(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    words = text.split()
    n_words = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = n_words < 50 or 100 * repeats > 50 * n_words
    ratio = len(compressor.compress(text)) / len(text) if text else 0.0
    starts = list(range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(text) % CHUNK_BYTES:
        starts.append(len(text) - CHUNK_BYTES)
    low, high = CHUNK_BAND
    outside = sum(not low * CHUNK_BYTES <= len(compressor.compress(c)) <= high * CHUNK_BYTES for c in (text[i : i + CHUNK_BYTES] for i in starts))
    bad_chunks = outside / len(starts) if starts else 0.0
    _, least, most = next(b for b in BANDS if len(text) >= b[0])
    return (
        n_words,
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        not failed and least <= ratio <= most and bad_chunks <= BAD_CHUNKS,
        ratio,
        bad_chunks,
    )


def compression_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its statistics and whether the rules keep it."""
    rows = docs.select(docs[id_column], docs[text_column].alias("text"))
    schema = f"`{id_column}` {rows.schema[0].dataType.simpleString()}, {SCHEMA}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tableaudit.llm.frames import text_bytes

        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            out = list(zip(*(judge(t, compressor) for t in text_bytes(batch)))) or [[]] * 9
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, kind) for values, kind in zip(out, types))],
                names=[id_column, *(part.split()[0] for part in SCHEMA.split(", "))],
            )

    return rows.mapInArrow(run, schema)
