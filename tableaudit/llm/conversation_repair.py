"""Repair of the turn order of chat conversations.

A well-formed conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. The cheapest edits that make a conversation so are found by
iterative-deepening A*: a depth-first search tries the edits of each turn in alphabetical
order under a cost bound, and the bound rises to the least cost that exceeded it. A table
remembers what failed states still need at least. The first path that fits is thus the
cheapest, and the alphabetically first of the cheapest.

====== =================================================== =====
Edit   Meaning                                             Cost
====== =================================================== =====
D      delete the turn; required for blank and repeated    3
I      insert an empty user or assistant turn              2
K      keep the turn                                       0
R      give the turn the role user or assistant            2
====== =================================================== =====

A kept turn that ends without ``.``, ``!`` or ``?`` costs 1 more.

The search sees one character a turn, so texts stay out of it. Turns are sorted by range
over the whole table: tasks hold equal numbers of turns, and a conversation of any length
may span several. Each task finds the cheapest way through its part between any two
states, and a conversation's parts, at most one a task, are then joined. Texts are shuffled
once, to be read in order by conversation.

Defined cases: a null role or text counts as one space, and a role is known by its first
letter. Turns without number come first, and turns of equal number follow by role and
text hash, blank ones first. Repeated rows are repeated turns. A null ``conv_id`` is a
conversation of its own. Other columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: By state: the state that follows a turn of each role. State 0: nothing yet, 1: after the
#: system turn, 2: after a user turn, 3: after an assistant turn. Others fit nowhere.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: By state: the role that an inserted or renamed turn takes.
WANTED = ("user", "user", "assistant", "user")
#: Goal of a search that ends the conversation: complete pairs, or nothing at all.
END = 4
LEGAL_PAIRS = {"su", "ua", "au"}
#: A search covers at most this many turns; longer conversations are joined from several.
SEARCH_TURNS = 32
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _least_cost(turn: str) -> int:
    """What any edit of a turn costs at least."""
    return 3 if turn in "-O" else 2 if turn == "o" else 1 if turn.isupper() else 0


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, state: int, goal: int) -> tuple[int, str] | None:
    """Cost and edits of the best path from ``state`` through all turns to ``goal``, if there is one.

    A turn is ``s``, ``u``, ``a`` or ``o`` (another role), upper-case if its text is cut short,
    or ``-`` if it must be deleted. Unless the goal is the conversation's end, the path ends
    with the edit of the last turn.
    """
    if goal < 2 and state != goal and not (state == 0 and "s" in turns.lower()):
        return None
    if not turns and goal != END:
        return (0, "") if state == goal else None
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + _least_cost(turn))
    ahead.reverse()
    needs: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> str | None:
        if at == len(turns):
            if state == goal or (goal == END and state in (0, 3)):
                return ""
            if goal != END:
                needs[at, state] = 1 << 60
                return None
            moves = [("I", 2, at, FOLLOWS[state][WANTED[state][0]])]
        else:
            turn, renamed = turns[at], FOLLOWS[state][WANTED[state][0]]
            moves = [("D", 3, at + 1, state), ("I", 2, at, renamed)]
            if turn != "-":
                cut = int(turn.isupper())
                if turn.lower() in FOLLOWS[state]:
                    moves.append(("K", cut, at + 1, FOLLOWS[state][turn.lower()]))
                moves.append(("R", 2 + cut, at + 1, renamed))
        least = 1 << 60
        for edit, cost, then, new in moves:
            if cost + needs.get((then, new), ahead[then]) <= budget:
                path = search(then, new, budget - cost)
                if path is not None:
                    return edit + path
            least = min(least, cost + needs.get((then, new), ahead[then]))
        needs[at, state] = max(least, budget + 1)
        return None

    bound = ahead[0]
    while (path := search(0, state, bound)) is None:
        bound = needs[0, state]
    return bound, path


def _through(turns: str, starts: tuple[int, ...], ends: bool) -> list[dict]:
    """The cheapest paths from each of ``starts`` through any number of turns to each state."""
    found = []
    for start in starts:
        best = {start: (0, "")}
        for at in range(0, max(1, len(turns)), SEARCH_TURNS):
            part = turns[at : at + SEARCH_TURNS]
            goals = (END,) if ends and at + SEARCH_TURNS >= len(turns) else (0, 1, 2, 3)
            best = _extend(best, [(s, g, *p) for s in best for g in goals if (p := cheapest_edits(part, s, g))])
        found += [{"start": start, "state": state, "cost": cost, "edits": edits} for state, (cost, edits) in best.items()]
    return found


def _extend(best: dict[int, tuple[int, str]], steps: list[tuple[int, int, int, str]]) -> dict[int, tuple[int, str]]:
    """The best path to each state after one more step ``(from, to, cost, edits)``."""
    reached: dict[int, tuple[int, str]] = {}
    for start, state, cost, edits in steps:
        if start in best:
            path = (best[start][0] + cost, best[start][1] + edits)
            reached[state] = min(reached.get(state, path), path)
    return reached


def _sorted_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The needed columns under fixed names, with those that put turns in order."""
    named = rows.select(
        rows[conversation].alias("conv_id"),
        rows[turn].cast("long").alias("turn"),
        F.coalesce(rows[role].cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(rows[text].cast("string"), F.lit(" ")).alias("text"),
    )
    message = F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256)
    return named.select(
        "conv_id", "turn", "role", (F.rtrim("text", F.lit(WHITE_SPACE)) != "").alias("filled"),
        F.unhex(F.substring(message, 1, 32)).alias("message"), "text",
    )


ORDER = ("turn", "role", "filled", "message")
PART = (
    "place long, blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, "
    "first_turn long, last_turn long, turns long, paths array<struct<start:int,state:int,cost:long,edits:string>>"
)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Consecutive rows of one conversation, read as they come."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _parts(turns: DataFrame) -> DataFrame:
    """For each conversation and task: its faults and the cheapest paths through its turns there."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    known = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    code = F.when(~F.col("filled"), "-").when(last.isin(".", "!", "?"), known).otherwise(F.upper(known))
    # Equal rows are counted before they are shuffled, so even a turn sent millions of times is one row.
    counted = turns.select("conv_id", *ORDER, code.alias("code")).groupBy("conv_id", *ORDER, "code").agg(F.count("*").alias("n"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = counted.groupBy(F.col("conv_id").alias("of"), F.col("message").alias("said")).agg(
        F.min(place).alias("first"), F.count("*").alias("places")
    )
    again = first.where("places > 1")
    marked = counted.join(again, counted["conv_id"].eqNullSafe(again["of"]) & (F.col("message") == F.col("said")), "left")
    codes = marked.select("conv_id", *ORDER, "code", "n", F.coalesce(place != F.col("first"), F.lit(False)).alias("repeated"))
    ordered = codes.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    ordered = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "code", "n", "repeated")
    kind = ordered.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, held = None, None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                yield batch

        def packed(parts: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(parts, pa.schema([("conv_id", id_type), *PART_ARROW]))

        place, done = TaskContext.get().partitionId() << 40, []
        for number, (conversation, rows) in enumerate(_conversations(typed())):
            part = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
            part |= {"conv_id": conversation, "place": place + number, "first_turn": None, "last_turn": None, "last_role": None}
            codes = []
            for _, turn, initial, code, n, repeated in rows:
                if turn is not None and turn != part["last_turn"]:
                    part["turns"] += 1
                    part["first_turn"] = turn if part["first_turn"] is None else part["first_turn"]
                    part["last_turn"] = turn
                if part["last_role"] is None:
                    part["first_role"] = initial
                else:
                    part["illegal"] += part["last_role"] + initial not in LEGAL_PAIRS
                part["illegal"] += n - 1
                part["last_role"] = initial
                if code == "-":
                    part["blank"] += n
                else:
                    part["duplicate"] += n - 1 + repeated
                    part["truncated"] += code.isupper() and not repeated
                codes.append(("-" if repeated else code) + "-" * (n - 1))
            # The first and the last conversation of a task may go on in others.
            if held:
                done.append(held[0] | {"paths": _through(held[1], (0, 1, 2, 3) if held[2] else (0,), True)})
            held = (part, "".join(codes), number == 0)
            if len(done) >= 1024:
                yield packed(done)
                done = []
        if held:
            done.append(held[0] | {"paths": _through(held[1], (0, 1, 2, 3) if held[2] else (0,), False)})
            yield packed(done)

    return ordered.mapInArrow(run, f"conv_id {kind}, {PART}")


PART_ARROW = [
    *((name, pa.int64()) for name in ("place", "blank", "duplicate", "truncated", "illegal")),
    ("first_role", pa.string()), ("last_role", pa.string()),
    *((name, pa.int64()) for name in ("first_turn", "last_turn", "turns")),
    ("paths", pa.list_(pa.struct([("start", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))),
]


def _report(parts: list[dict]) -> dict:
    """A conversation's faults and its cheapest edits, from its parts in order."""
    report = {name: sum(p[name] for p in parts) for name in ("blank", "duplicate", "truncated", "illegal")}
    report["illegal"] += sum(a["last_role"] + b["first_role"] not in LEGAL_PAIRS for a, b in zip(parts, parts[1:]))
    numbered = [p for p in parts if p["turns"]]
    turns = sum(p["turns"] for p in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    report["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns if numbered else 0
    best = {0: (0, "")}
    for part in parts:
        best = _extend(best, [(p["start"], p["state"], p["cost"], p["edits"]) for p in part["paths"]])
    if END not in best:
        best = _extend(best, [(state, END, *cheapest_edits("", state, END)) for state in best])
    report["cost"], report["audit"] = best[END]
    return report


def _edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that a repaired conversation has."""
    state, edits = 0, iter(audit)
    for role, text in turns:
        while (edit := next(edits)) == "I":
            yield edit, WANTED[state], ""
            state = FOLLOWS[state][WANTED[state][0]]
        if edit != "D":
            role = WANTED[state] if edit == "R" else role
            yield edit, role, text
            state = FOLLOWS[state][role[0]]
    for edit in edits:
        yield edit, WANTED[state], ""
        state = FOLLOWS[state][WANTED[state][0]]


def _replayed(rows: DataFrame, names: tuple[str, ...], result: str, output: Callable[[dict, Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """What ``output`` makes of each conversation's report and repaired turns, read in order."""
    turns = _sorted_turns(rows, *names)
    parts = _parts(turns).select("conv_id", F.struct(*(part.split()[0] for part in PART.split(", "))).alias("part"))
    both = parts.unionByName(turns, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("part").isNull(), "part.place", *ORDER)
    both = both.select("conv_id", "part", "role", "text")
    kind = both.schema["conv_id"].dataType.simpleString()
    columns = [names[0], *(column.split()[0] for column in result.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size, types = [], 0, None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal types
            for batch in batches:
                types = types or [batch.column(0).type, *(ARROW_TYPES[column.split()[1]] for column in result.split(", "))]
                yield batch

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(zip(*done), types)], names=columns)

        for conversation, members in _conversations(typed()):
            found, turn = [], None
            for turn in members:
                if turn[1] is None:
                    break
                found.append(turn[1])
            report = _report(found)
            said = ((role, text) for rest in ([turn], members) for _, _, role, text in rest)
            for row in output(report, _edited(report["audit"], said)):
                done.append((conversation, *row))
                size += sum(len(value) for value in row if isinstance(value, str))
                if len(done) >= 4096 or size > 1 << 24:
                    yield packed()
                    done, size = [], 0
        if done:
            yield packed()

    return both.mapInArrow(run, f"`{names[0]}` {kind}, {result}")


ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


def repaired_turns(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of every repaired conversation, numbered from 0, each with the edit that made it."""

    def output(report: dict, turns: Iterator[tuple]) -> Iterator[tuple]:
        for position, edited in enumerate(turns):
            yield position, *edited

    return _replayed(rows, (conversation, turn, role, text), "position long, edit string, role string, text string", output)


def repair_reports(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    Each turn counts for its first fault: blank, then duplicate (role and text seen earlier),
    then truncated. ``gaps`` are turn numbers missing between the first and the last, and
    ``illegal`` counts neighbors whose roles may not follow each other. ``repaired_sha256``
    is the digest of the repaired turns as ``role:text`` lines.
    """

    def output(report: dict, turns: Iterator[tuple]) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), b""
        for _, role, text in turns:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
        yield *(report[name] for name in names), digest.hexdigest()

    result = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _replayed(rows, (conversation, turn, role, text), result, output)
