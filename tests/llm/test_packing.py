"""Packed documents read back to exactly their token ids, with little padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableaudit.llm.packing import HarmonicPacker, pack_documents

SCHEMA = "doc_id long, text string, start string, sequence_id string"


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _pack(spark, folder, rows, partitions=3):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(partitions)
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()


def test_every_token_lies_in_one_piece(spark, folder):
    texts = [None, "", " ", "a", "one two three " * 900, "é中😀" * 50, "x<|endoftext|>y", "\x00", " " * 5000]
    texts += [f"number {i} " * (i % 37) for i in range(400)]
    rows = list(enumerate(texts))
    pieces = _pack(spark, folder, rows)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[i], key=lambda p: p.start)
        got = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist()
        assert got == want
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(want)}
    padding = total = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        used = sum(p.length for p in own)
        assert 0 < used <= 1024
        total += used
        padding += 0 if used & (used - 1) == 0 else 1024 - used
    assert padding < 0.02 * total


def test_repeated_rows_are_packed_once_each_and_an_empty_table_gives_nothing(spark, folder):
    assert sum(p.length for p in _pack(spark, folder, [(1, "a b"), (1, "a b"), (None, "a b")])) == 9
    assert _pack(spark, folder, []) == []


@pytest.mark.parametrize("longest", [40, 300, 700, 1024, 5000])
def test_most_documents_stay_whole(longest):
    random = np.random.default_rng(longest)
    lengths = random.integers(1, longest + 1, 4000)
    packer, pieces = HarmonicPacker(), []
    for row, length in enumerate(lengths):
        pieces += packer.add(row, np.arange(length, dtype=np.uint32))
        assert len(packer.waiting) <= 64 and packer.stock <= 65 * 1024
    pieces += packer.finish()
    parts, used = defaultdict(list), defaultdict(int)
    for row, start, ids, total, sequence, offset in pieces:
        assert total == lengths[row] and offset == used[sequence]
        assert ids.tolist() == list(range(start, start + len(ids)))
        parts[row].append((start, len(ids)))
        used[sequence] += len(ids)
    for row, length in enumerate(lengths):
        ends = [0, *(start + n for start, n in sorted(parts[row]))]
        assert [start for start, _ in sorted(parts[row])] == ends[:-1] and ends[-1] == length
    assert max(used.values()) <= 1024
    assert sum(1024 - n for n in used.values() if n & (n - 1)) < 0.016 * lengths.sum()
    fitting = [row for row, length in enumerate(lengths) if length <= 1024]
    assert sum(len(parts[row]) == 1 for row in fitting) > 0.7 * len(fitting)
