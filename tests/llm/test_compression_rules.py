"""Text statistics against plain counting, and the compression verdict on clear cases."""

import random
import re
from collections import Counter

from tableaudit.llm.compression_rules import compression_verdicts

# Invented text for the test.
STEMS = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu na ne ni no nu".split()


def prose(rng, n):
    return " ".join("".join(rng.choice(STEMS) for _ in range(rng.randint(1, 4))) for _ in range(n))


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n


def test_statistics_and_verdicts(spark):
    rng = random.Random(5)
    clean = [prose(rng, n) for n in (60, 100, 300, 1000, 4000)]
    noise = "".join(chr(rng.randrange(33, 127)) + " " * (rng.random() < 0.02) for _ in range(9000))
    texts = [*clean, noise, None, "", " \n ", "a", "a a a", "x\x1cy\x85z\u00a0 w", "é $ # <b>\r\n\r\nsame\nsame\n same\n", prose(rng, 40) + "\n" + "a b c " * 30]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 12))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in compression_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == statistics(text), text
        assert not (r.base_failed and r.kept)
    assert all(rows[i].kept for i in range(len(clean)))
    assert not rows[len(clean)].kept
    assert compression_verdicts(docs.limit(0)).collect() == []


def test_the_end_of_a_text_is_judged(spark):
    advert = "Buy now, only today! "  # Made up for the test.
    start = prose(random.Random(6), 4000)[:8192]
    docs = spark.createDataFrame([(0, start + (advert * 200)[:4080]), (1, start + prose(random.Random(7), 2000)[:4080])], "doc_id long, text string")
    rows = {r.doc_id: r for r in compression_verdicts(docs).collect()}
    assert not rows[0].base_failed and abs(rows[0].bad_chunks - 1 / 3) < 1e-9 and not rows[0].kept
    assert rows[1].kept and rows[1].bad_chunks == 0
