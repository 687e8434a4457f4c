"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, each on the texts of its own class. They hold
phrases that its texts say far more often than the others, also rare ones. A window of text
that is toxic then takes fewer bytes with the toxic dictionary, and most others don't.
Ordinary texts may say toxic phrases as well, but seldom. So a document's score rises with the
largest gain of its windows, with the number of windows that gain, and with their share; how it
does is fitted to labelled documents.

Case is ignored for A-Z. Every window of a text is compressed, however long it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tableaudit.llm.frames import text_bytes
from tableaudit.llm.logistic import fit_logistic, log_odds_shift, probability
from tableaudit.llm.words import mix

WINDOW_BYTES, STEP_BYTES = 128, 112
#: Follows each window, so that even one that can't be compressed shows what a dictionary saves.
FILLER = b"\n" * 200
GRAM_BYTES = 5
SHORTEST_MATCH = 6
#: A gram found after fewer different grams than this may be chance.
LEAST_CONTEXTS = 4
#: Bytes that the toxic dictionary must save in a window.
LEAST_GAIN = 3
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _grams(text: bytes, size: int = GRAM_BYTES) -> np.ndarray:
    """Every run of ``size`` bytes, at most 8, as a number."""
    values = np.frombuffer(text, np.uint8).astype(np.uint64)
    out = np.zeros(max(0, len(values) - size + 1), np.uint64)
    for k in range(size):
        out = (out << np.uint64(8)) | values[k : k + len(out)]
    return out


def _contexts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each gram with the number of different grams found right before it.

    Unlike a count of texts, this doesn't rise with the number of copies of a text.
    """
    grams = [_grams(t) for t in texts]
    own = np.concatenate([g[GRAM_BYTES:] for g in grams])
    before = np.concatenate([g[:-GRAM_BYTES] for g in grams])
    _, first = np.unique(mix(own * np.uint64(0x9FB21C651E98DF25) + before), return_index=True)
    return np.unique(own[first], return_counts=True)


def distinctive_phrases(own: Sequence[bytes], other: Sequence[bytes], size: int, ratio: float = 10.0) -> bytes:
    """What ``own`` texts say far more often than ``other`` ones, most frequent last, up to ``size`` bytes.

    A gram is distinctive if it follows several different grams in the own texts, and
    ``ratio`` times as many a text as in the others. A phrase starts with the most
    frequent gram that no phrase holds yet.
    """
    grams, found = _contexts(own)
    theirs, their_found = _contexts(other)
    at = np.minimum(np.searchsorted(theirs, grams), len(theirs) - 1)
    elsewhere = np.where(theirs[at] == grams, their_found[at], 0) + 1
    chosen = (found >= LEAST_CONTEXTS) & (found / len(own) >= ratio * elsewhere / len(other))
    support = {int(g).to_bytes(GRAM_BYTES, "big"): int(n) for g, n in zip(grams[chosen], found[chosen])}
    joined, phrases, held = b"\0".join(own), [], b""
    for gram in sorted(support, key=lambda g: (-support[g], g)):
        if len(held) >= size:
            break
        if gram not in held:
            phrases.append(_grown(gram, joined))
            held += phrases[-1] + b"\0"
    return b"\0".join(reversed(phrases))


def _grown(phrase: bytes, text: bytes, share: float = 0.7, seen: int = 200, longest: int = 24) -> bytes:
    """The phrase with the bytes that nearly always stand next to it, going by its first places in ``text``."""
    places = [m.start() for m in islice(re.finditer(re.escape(phrase), text), seen)]
    for side in (0, 1):
        while len(phrase) < longest:
            beside = [text[p + len(phrase) : p + len(phrase) + 1] if side else text[max(0, p - 1) : p] for p in places]
            byte, count = Counter(beside).most_common(1)[0]
            if byte in (b"", b"\0") or count < share * len(places):
                break
            places = [p if side else p - 1 for p, b in zip(places, beside) if b == byte]
            phrase = phrase + byte if side else byte + phrase
    return phrase


@dataclass
class CompressionClassifier:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: np.ndarray

    @classmethod
    def train(cls, texts: Sequence[bytes], labels: Sequence[int], share: float, size: int = 8192) -> CompressionClassifier:
        """Fit to texts labelled 1 (toxic) or 0, where ``share`` of all texts are toxic.

        Without texts of both labels, every score is that share.
        """
        lowered = [t.translate(_LOWER) for t in texts]
        toxic = [t for t, label in zip(lowered, labels) if label and len(t) > GRAM_BYTES]
        ordinary = [t for t, label in zip(lowered, labels) if not label and len(t) > GRAM_BYTES]
        if not toxic or not ordinary:
            return cls(b"", b"", np.append(np.zeros(6), np.log(share / (1 - share))))
        phrases = distinctive_phrases(toxic, ordinary, size)
        usual = distinctive_phrases(ordinary, toxic, size)
        # Zstandard finds no match that starts in a dictionary's last bytes.
        model = cls(phrases + bytes(16), usual + bytes(16), np.zeros(7))
        model.weights = fit_logistic(model.features(texts), np.array(labels, float))
        model.weights[-1] += log_odds_shift(share, labels)
        return model

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT, min_match=SHORTEST_MATCH, window_log=15, hash_log=13, chain_log=14, search_log=5,
            target_length=32, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        made = []
        for content in (self.ordinary_dictionary, self.toxic_dictionary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
        return made

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text: how far its largest gain passes 0, 1, 2 and 3 bytes, and how many windows and which share gain."""
        out = np.zeros((len(texts), 6))
        if not self.toxic_dictionary:
            return out
        ordinary, toxic = (c.compress for c in self._compressors())
        for i, text in enumerate(texts):
            text = text.translate(_LOWER)
            windows = [text[a : a + WINDOW_BYTES] for a in range(0, max(1, len(text) - WINDOW_BYTES + STEP_BYTES), STEP_BYTES)]
            gains = np.fromiter((len(ordinary(w + FILLER)) - len(toxic(w + FILLER)) for w in windows), float, len(windows))
            passed = gains.max() - np.arange(4)
            out[i] = *np.clip(passed, 0, (1, 1, 1, 4)), np.log1p((gains >= LEAST_GAIN).sum()), (gains > 0).mean()
        return out

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return probability(self.weights, self.features(texts))


def toxicity_scores(
    docs: DataFrame, model: CompressionClassifier, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id, score between 0 and 1 and the prediction of every row.

    A null text counts as empty, repeated rows are scored once each, and every window of a long
    text counts.
    """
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
