"""Repaired conversations against a plain search over all edits. All chat turns are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from tableaudit.llm.conversation_repair import repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place string"


def _cheapest(codes):
    """Least (cost, edits) by Dijkstra's method over every edit; a code is (initial, fault)."""
    may_follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(codes) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        options = [("I", 2, at, r) for r in "ua"]
        if at < len(codes):
            initial, fault = codes[at]
            options.append(("D", 3, at + 1, ""))
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                options += [("K", cut, at + 1, initial), *(("R", 2 + cut, at + 1, r) for r in "ua")]
        for edit, more, then, role in options:
            if not role or edit == "D" or role in may_follow[last]:
                heapq.heappush(heap, (cost + more, edits + edit, then, role or last))


def _wanted(turns):
    """The report's columns after the id; ``turns`` are (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        text = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not text else "duplicate" if (role, text) in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *_cheapest(list(zip(initials, faults))))


def _random_turns(rng, length):
    turns = []
    for t in range(length):
        role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", " "])
        turns.append((t + (t > 2) * 2, role, rng.choice(["Yes.", "No!", "cut off", "", " \n", f"Number {t}.", f"Part {t}"])))
    return turns


def test_equals_a_search_over_all_edits(spark):
    rng = random.Random(5)
    conversations = {c: _random_turns(rng, rng.randint(1, 9)) for c in range(150)}
    conversations[None] = [(None, "user", "No number."), (0, "assistant", "Fine.")]
    conversations[900] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000) if t % 700]
    rows = [(c, *turn, "clash", "clash") for c, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    reports = {r.conv_id: r for r in repair_reports(frame).collect()}
    assert reports.keys() == conversations.keys()
    for c, turns in conversations.items():
        assert tuple(reports[c])[1:8] == _wanted(turns), (c, turns)
    repaired = defaultdict(list)
    for row in repaired_turns(frame).orderBy("conv_id", "position").collect():
        repaired[row.conv_id].append(row)
    for c, report in reports.items():
        assert [r.position for r in repaired[c]] == list(range(len(repaired[c])))
        assert re.fullmatch(r"(s?(ua)+)?", "".join(r.role[0] for r in repaired[c]))
        assert "".join(r.edit for r in repaired[c]) == report.audit.replace("D", "")
        text = "\n".join(f"{r.role}:{r.text}" for r in repaired[c])
        assert hashlib.sha256(text.encode()).hexdigest() == report.repaired_sha256


def test_long_conversations_are_joined_from_several_tasks(spark):
    # Few distinct messages, so that repeats lie in other tasks than the first of them.
    turns = [(t, ("user", "assistant")[t % 2 if t % 97 else 0], f"Message {t % 1500}.") for t in range(4000)]
    frame = spark.createDataFrame([(7, *t, "", "") for t in turns], SCHEMA)
    whole = repair_reports(frame.coalesce(1)).collect()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        split = repair_reports(frame.repartition(3)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert whole == split
    assert tuple(split[0])[1:8] == _wanted(turns)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, None, None), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, None, "user", "Hi."), (1, 2, "assistant", "Hello.")]
    (report,) = repair_reports(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    assert (report.gaps, report.blank, report.duplicate, report.audit) == (0, 1, 2, "KDDDK")
    assert repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []
