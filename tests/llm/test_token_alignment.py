"""Aligned tokens against the tokenizer libraries and a comparison of all pairs of tokens."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tableaudit.llm.token_alignment import align, aligned_tokens, link_support

SCHEMA = "doc_id long, text string, links string, n_left string"


def _spans(pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


def _plain(folder, texts):
    """By text: left ids, right ids, groups and links (left id, right id)."""
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    assert set(letters) == set(ByteLevel.alphabet())
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids
        b = right.encode(text or "")
        a_bytes = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        names = [right.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            yield [], [], "", []
            continue
        a_spans, b_spans = _spans(a_bytes), _spans(b_bytes)
        common = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [
            "|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if low <= s and e <= high) for ids, spans in ((a, a_spans), (b, b_spans)))
            for low, high in zip([0, *common], common)
        ]
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        yield a, b, ";".join(groups), links


def test_equals_a_comparison_of_all_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(6)
    parts = ["the", " ", " ", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "　", "<s>", "<|endoftext|>", "é", "中文", "😀", "12345", "!", "'s", "ation", "Qq"]
    texts = [None, "", " ", "\n", "with ▁ inside", "a" * 300, "Some words. " * 60, "\x00", "trailing  ", " leading"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    texts += [texts[-1]]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    aligned = aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in link_support(spark, aligned).collect()}
    wanted = list(_plain(folder, texts))
    support = Counter(link for *_, links in wanted for link in links)
    most = {}
    for (_, right), n in support.items():
        most[right] = max(n, most.get(right, 0))
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(wanted):
        row = rows[i]
        assert (row.n_left, row.n_right, row.groups) == (len(a), len(b), groups), repr(texts[i])
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (row.n_links, row.count_sum) == (len(links), sum(support[link] for link in links))
        assert row.n_best == sum(support[link] == most[link[1]] for link in links)


def test_stretches_cover_both_sides():
    rng = random.Random(2)
    for _ in range(300):
        ends = [sorted({*rng.sample(range(1, 60), rng.randint(0, 50)), 60}) for _ in range(2)]
        stretches = align(*ends)
        assert [s[0] for s in stretches] == [0, *(s[1] for s in stretches[:-1])]
        assert [s[2] for s in stretches] == [0, *(s[3] for s in stretches[:-1])]
        assert (stretches[-1][1], stretches[-1][3]) == tuple(map(len, ends))


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], SCHEMA)
    aligned = aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    assert link_support(spark, aligned).collect() == []
