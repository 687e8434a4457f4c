"""Token counts against the tokenizer library's own."""

import os
import random

import sentencepiece

from tableaudit.llm.token_counts import token_counts


def test_counts_equal_the_librarys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "\t", "<s>", "</s>", "<unk>", "▁", "\x00", "é", "中文", "😀", "12", "x" * 20, "-", "ation", "Qq"]
    texts = [None, "", " ", "word " * 6000, "a" * 50_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    rows = token_counts(docs.repartition(3), path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)
    assert token_counts(docs.limit(0), path).collect() == []
