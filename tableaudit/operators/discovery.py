"""Discovery of keys and functional dependencies from the rows.

The searches run on the driver over column sets, and ask the table only whether one set
determines another (:class:`tableaudit.operators.agreement.Agreement`). Pairs of rows that
agree on many columns refute most sets without a look at the whole table; what is left is
checked on all rows. Pruning is exact: a superset of a unique set is never a minimal key, and
``X -> A`` is tested only when no subset of ``X`` already determines ``A``.

Dependencies take NULL as equal to NULL, so they are the same on the table and on its distinct
rows: no deduplicated copy of the table is ever materialised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.columns import col, require_columns, unique_names
from tableaudit.operators.agreement import Agreement, comparable
from tableaudit.operators.cardinality import DEFAULT_BATCH_SIZE, group_count_table


class LatticeCounter:
    """Exact ``D(X)`` and dependencies for column sets of one table, found out on demand.

    Sets are identified by frozensets of names; what is known already is never
    recomputed. :meth:`count` runs one Spark job for all missing sets.
    """

    def __init__(self, df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
        self.df = df
        self.columns = list(df.columns)
        self.batch_size = batch_size
        self.known: dict[frozenset, int] = {}
        self.jobs = 0
        self.agreement = Agreement(df)

    def count(self, sets: Iterable[Iterable[str]]) -> None:
        missing = []
        for s in sets:
            key = frozenset(s)
            if key not in self.known and key not in missing:
                missing.append(key)
        if not missing:
            return
        counts, canon = group_count_table(self.df, [sorted(s) for s in missing], self.batch_size)
        found = {row["set_index"]: row["n_groups"] for row in counts.select("set_index", "n_groups").collect()}
        self.jobs += 1
        for i, names in enumerate(canon):
            self.known[frozenset(names)] = int(found.get(i, 0))

    def d(self, names: Iterable[str]) -> int:
        key = frozenset(names)
        if key not in self.known:
            self.count([key])
        return self.known[key]

    @property
    def n_distinct_rows(self) -> int:
        return self.d(self.columns)

    def ordered(self, names: Iterable[str]) -> list[str]:
        s = set(names)
        return [c for c in self.columns if c in s]

    def of_projection(self, names: Iterable[str]) -> LatticeCounter:
        """The counter of the table's projection on ``names``; both share what they find out."""
        part = LatticeCounter(self.df, self.batch_size)
        part.columns, part.known, part.agreement = self.ordered(names), self.known, self.agreement
        return part

    def determine(self, tests: Iterable[tuple[Iterable[str], Iterable[str]]]) -> list[bool]:
        """Whether ``X -> Y`` holds for each ``(X, Y)`` of ``tests``."""
        return self.agreement.determine(tests)

    def unique(self, sets: Iterable[Iterable[str]]) -> list[bool]:
        """Whether no two distinct rows agree on each of ``sets``."""
        return self.determine((s, self.columns) for s in sets)


def candidate_keys(counter: LatticeCounter, max_size: int = 3) -> list[tuple[str, ...]]:
    """Every minimal unique column set of at most ``max_size`` columns, in table order.

    Unique means no two distinct rows agree on the set. Sets that contain a smaller key are not tested.
    """
    keys: list[frozenset] = []
    for size in range(1, max_size + 1):
        level = [frozenset(c) for c in combinations(counter.columns, size) if not any(k.issubset(c) for k in keys)]
        keys += [s for s, unique in zip(level, counter.unique(level)) if unique]
    return [tuple(counter.ordered(k)) for k in keys]


@dataclass(frozen=True)
class Dependency:
    lhs: tuple[str, ...]
    rhs: str


def minimal_dependencies(counter: LatticeCounter, max_lhs: int = 2) -> list[Dependency]:
    """Every minimal ``X -> A`` with ``|X| <= max_lhs`` that the rows satisfy.

    ``X -> A`` holds when no two rows agree on ``X`` alone. It is minimal when no proper
    subset of ``X`` determines ``A``; the empty set determines ``A`` when ``A``
    has at most one value, and then ``A`` is reported only with ``X = ()``.
    """
    cols = counter.columns
    found: list[Dependency] = []
    determined: dict[str, list[frozenset]] = {a: [] for a in cols}
    for size in range(max_lhs + 1):
        tests = [
            (frozenset(x), a) for x in combinations(cols, size) for a in cols
            if a not in x and not any(s.issubset(x) for s in determined[a])
        ]
        for (x, a), holds in zip(tests, counter.determine((x, [a]) for x, a in tests)):
            if holds:
                found.append(Dependency(tuple(counter.ordered(x)), a))
                determined[a].append(x)
    return found


def closure(attrs: Iterable[str], fds: Sequence[Dependency]) -> set[str]:
    """All columns the dependencies imply from ``attrs``."""
    out = set(attrs)
    changed = True
    while changed:
        changed = False
        for fd in fds:
            if fd.rhs not in out and set(fd.lhs) <= out:
                out.add(fd.rhs)
                changed = True
    return out


@dataclass
class TextbookVerdict:
    n_rows: int
    n_distinct_rows: int
    candidate_keys: list[tuple[str, ...]]
    prime_columns: list[str]
    atomic: bool
    nf2: bool
    nf3: bool
    bcnf: bool
    violations: list[str]

    @property
    def highest_form(self) -> str:
        if not self.atomic:
            return "NONE"
        if self.bcnf:
            return "BCNF"
        if self.nf3:
            return "3NF"
        if self.nf2:
            return "2NF"
        return "1NF"


def _atomic(df: DataFrame) -> bool:
    from pyspark.sql import types as T

    return not any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in df.schema.fields)


def _reaching(candidates: Sequence[frozenset], outside: frozenset, columns: Sequence[str]) -> list[frozenset]:
    """The minimal sets that hold one of ``candidates`` and a column of ``outside``.

    A candidate grown by a column is minimal unless it holds another one that has this column alone of ``outside``.
    """
    bit = {c: 1 << i for i, c in enumerate(columns)}
    rivals: dict[str, list[int]] = {o: [] for o in columns if o in outside}
    hit, missing = [], []
    for c in candidates:
        (hit if c & outside else missing).append(c)
        if len(c & outside) == 1:
            rivals[next(iter(c & outside))].append(sum(bit[n] for n in c - outside))
    grown = []
    for c in missing:
        others = ~sum(bit[n] for n in c)
        grown += [c | {o} for o, sets in rivals.items() if not any(s & others == 0 for s in sets)]
    return hit + grown


def keys_and_largest_non_keys(counter: LatticeCounter) -> tuple[list[frozenset], list[frozenset]]:
    """Every candidate key, of any size, and every largest column set that isn't unique.

    A set is unique exactly if it holds a column from outside each largest non-key. The
    minimal sets with this property over the non-keys known so far are thus either keys, or
    show non-keys not seen yet. When all of them are keys, both lists are complete.
    """
    columns = frozenset(counter.columns)
    non_keys: list[frozenset] = []
    candidates = [frozenset()]
    while True:
        for shared in counter.agreement.largest_shared(columns):
            if any(shared <= n for n in non_keys):
                continue
            non_keys.append(shared)
            outside = columns - shared
            candidates = _reaching(candidates, outside, counter.columns)
        if all(counter.unique(candidates)):
            largest = [n for n in non_keys if not any(n < other for other in non_keys)]
            in_order = [sorted(sets, key=lambda s: (len(s), counter.ordered(s))) for sets in (candidates, largest)]
            return in_order[0], in_order[1]


def textbook_normal_form(df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> TextbookVerdict:
    """Textbook 2NF, 3NF and BCNF of the relation formed by ``df``'s distinct rows.

    All candidate keys and all dependencies count, whatever their size. A violation is a
    dependency ``X -> A`` with ``X`` not a superkey: of BCNF always, of 3NF when ``A`` is in
    no candidate key, and of 2NF when, in addition, ``X`` is a proper subset of a candidate
    key. If ``X -> A`` violates BCNF, so does ``M - A -> A`` for each largest non-key ``M`` that
    holds ``X``; for 2NF, a key without one of its columns stands for all its subsets. So
    only these are tested and reported. 1NF requires atomic column types (no arrays, maps
    or structs).
    """
    counter = LatticeCounter(df, batch_size)
    keys, non_keys = keys_and_largest_non_keys(counter)
    prime = frozenset(c for k in keys for c in k)
    others = [c for c in counter.columns if c not in prime]
    whole = [(m - {a}, a) for m in non_keys for a in counter.ordered(m)]
    partial = [(k - {c}, a) for k in keys for c in counter.ordered(k) for a in others]
    tests = list(dict.fromkeys(partial + whole))
    violations = []
    nf2 = nf3 = bcnf = True
    for (x, a), holds in zip(tests, counter.determine((x, [a]) for x, a in tests)):
        if not holds:
            continue
        bcnf = False
        kinds = ["BCNF"]
        if a not in prime:
            nf3 = False
            kinds.append("3NF")
            if any(x < k for k in keys):
                nf2 = False
                kinds.append("2NF")
        violations.append(f"{','.join(counter.ordered(x)) or '{}'}->{a} ({'/'.join(sorted(kinds))})")
    return TextbookVerdict(
        n_rows=df.count(),
        n_distinct_rows=counter.n_distinct_rows,
        candidate_keys=[tuple(counter.ordered(k)) for k in keys],
        prime_columns=counter.ordered(prime),
        atomic=_atomic(df),
        nf2=nf2,
        nf3=nf3,
        bcnf=bcnf,
        violations=sorted(violations),
    )


@dataclass
class Relation:
    columns: list[str]
    key: list[str]
    origin: str
    #: Every candidate key, ``key`` included, once these have been looked for.
    all_keys: Sequence[frozenset] = ()


def _minimal_cover(fds: Sequence[Dependency]) -> list[Dependency]:
    """Drop every dependency implied by the others (the determinants are already minimal)."""
    cover = list(fds)
    for fd in sorted(fds, key=lambda f: (-len(f.lhs), f.lhs, f.rhs)):
        rest = [g for g in cover if g != fd]
        if fd.rhs in closure(fd.lhs, rest):
            cover = rest
    return cover


def synthesize_3nf(counter: LatticeCounter, fds: Sequence[Dependency]) -> list[Relation]:
    """Bernstein's synthesis: one relation per determinant of a minimal cover,
    plus a key relation when none holds a key, minus relations contained in
    another. A key here implies every column by ``fds`` alone, so a column that
    only larger determinants imply stays in the key relation. The result
    preserves ``fds`` by construction and is lossless because one relation holds
    such a key."""
    cols = counter.columns
    cover = _minimal_cover([fd for fd in fds if fd.lhs])
    constants = [fd.rhs for fd in fds if not fd.lhs]
    groups: dict[tuple[str, ...], list[str]] = {}
    for fd in cover:
        groups.setdefault(fd.lhs, []).append(fd.rhs)
    relations = [
        Relation(counter.ordered(set(lhs) | set(rhs)), list(lhs), "dependency") for lhs, rhs in groups.items()
    ]
    if constants:
        relations.append(Relation(counter.ordered(constants), [], "constant"))
    all_fds = list(fds)
    if not any(closure(r.columns, all_fds) >= set(cols) for r in relations):
        # Shrink the full column list while it still implies every column.
        key = list(cols)
        for c in cols:
            trial = [k for k in key if k != c]
            if closure(trial, all_fds) >= set(cols):
                key = trial
        relations.append(Relation(counter.ordered(key), counter.ordered(key), "key"))
    kept = []
    for i, r in enumerate(relations):
        s = set(r.columns)
        if any(
            (s < set(o.columns)) or (s == set(o.columns) and j < i)
            for j, o in enumerate(relations)
            if j != i
        ):
            continue
        kept.append(r)
    return kept


def _violation(counter: LatticeCounter, keys: Sequence[frozenset], non_keys: Sequence[frozenset]) -> tuple[frozenset, list[str]] | None:
    """A smallest determinant that breaks 3NF, with all it determines outside every key; ``None`` in 3NF."""
    prime = frozenset(c for k in keys for c in k)
    tests = [(m - {a}, a) for m in non_keys for a in counter.ordered(m - prime)]
    broken = next((t for t, holds in zip(tests, counter.determine((x, [a]) for x, a in tests)) if holds), None)
    if broken is None:
        return None
    x, name = broken
    for c in counter.ordered(x):
        if counter.determine([(x - {c}, [name])])[0]:
            x = x - {c}
    others = counter.ordered(frozenset(counter.columns) - x - prime)
    return x, [a for a, holds in zip(others, counter.determine((x, [a]) for a in others)) if holds]


def split_into_3nf(counter: LatticeCounter, relations: Sequence[Relation]) -> list[Relation]:
    """``relations`` with every one split that isn't in textbook 3NF, by dependencies of any size.

    A part takes a determinant and what it determines; the rest keeps the determinant and loses the
    others. Joined on the determinant, the two give back the relation, since each row finds one partner.
    """
    done, open_ = [], list(relations)
    while open_:
        relation = open_.pop(0)
        part = counter.of_projection(relation.columns)
        keys, non_keys = keys_and_largest_non_keys(part)
        broken = _violation(part, keys, non_keys)
        if broken is None:
            key = relation.key if frozenset(relation.key) in keys else part.ordered(keys[0])
            done.append(Relation(relation.columns, key, relation.origin, keys))
            continue
        x, determined = broken
        open_.append(Relation([c for c in relation.columns if c not in determined], relation.key, relation.origin))
        open_.append(Relation(part.ordered(x.union(determined)), part.ordered(x), "dependency"))
    return [r for i, r in enumerate(done) if not any(set(r.columns) < set(o.columns) or (set(r.columns) == set(o.columns) and j < i) for j, o in enumerate(done))]


def _join_order(relations: Sequence[Relation], start: Relation) -> list[Relation]:
    """``start``, then always a relation of which a key is there already, as far as that leads."""
    order, there = [start], set(start.columns)
    left = [r for r in relations if r is not start]
    while (following := next((r for r in left if any(k <= there for k in r.all_keys)), None)) is not None:
        left.remove(following)
        order.append(following)
        there |= set(following.columns)
    return order


def _digest(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """128 bits, in two halves, of the values of ``names``; those of separate columns combine by XOR."""
    place = {f.name: (i, f.dataType) for i, f in enumerate(df.schema.fields)}
    halves = []
    for half in (0, 1):
        hashes = []
        for n in names:
            value = comparable(col(n), place[n][1])
            hashes.append(F.xxhash64(F.lit(half), F.lit(place[n][0]), value.isNull(), value))
        halves.append(reduce(Column.bitwiseXOR, hashes, F.lit(0).cast("long")))
    return halves


def rejoined(df: DataFrame, relations: Sequence[Relation]) -> DataFrame:
    """The distinct rows of ``df``'s projections on the result of :func:`split_into_3nf`, joined on their shared columns.

    Each row comes as the digest of its values, ``__ta_a`` and ``__ta_b``: a column is carried only as
    long as a later relation joins on it, so the joins move little more than keys. Different rows share a
    digest once in 2**128 cases. NULL equals NULL. The first relation holds a key of the table, and each
    later one joins by one of its own keys, so no row ever finds several partners. Raises ``ValueError``
    if the design has no such order.
    """
    order = max((_join_order(relations, r) for r in relations), key=len)
    if len(order) < len(relations):
        raise ValueError("the relations can't be joined by their keys alone")
    joined, there = None, set()
    for i, relation in enumerate(order):
        shared = [c for c in relation.columns if c in there]
        added = [c for c in relation.columns if c not in there]
        there |= set(added)
        later = {c for r in order[i + 1 :] for c in r.columns}
        # Other names, since both sides come from the same table.
        names = {c: f"__ta_j{i}_{k}" for k, c in enumerate(relation.columns) if c in shared or c in later}
        a, b = _digest(df, added)
        part = df.select(*[col(c).alias(name) for c, name in names.items()], a.alias("__ta_pa"), b.alias("__ta_pb")).distinct()
        carried = [F.col(names[c]).alias(c) for c in added if c in later]
        if joined is None:
            joined = part.select(*carried, F.col("__ta_pa").alias("__ta_a"), F.col("__ta_pb").alias("__ta_b"))
            continue
        on = [col(c).eqNullSafe(F.col(names[c])) for c in shared]
        joined = joined.join(part, reduce(Column.__and__, on, F.lit(True))).select(
            *[col(c) for c in joined.columns if c in later], *carried,
            *[F.col(f"__ta_{half}").bitwiseXOR(F.col(f"__ta_p{half}")).alias(f"__ta_{half}") for half in "ab"],
        )
    return joined


def join_check(df: DataFrame, relations: Sequence[Relation]) -> DataFrame:
    """Whether the projections on ``relations`` give back exactly the distinct rows of ``df`` when joined."""
    a, b = _digest(df, df.columns)
    sides = df.select(a.alias("__ta_a"), b.alias("__ta_b"), F.lit(1).alias("__ta_side")).unionByName(rejoined(df, relations).withColumn("__ta_side", F.lit(2)))
    rows = sides.groupBy("__ta_a", "__ta_b").agg(F.bit_or("__ta_side").alias("__ta_side"))
    side = F.col("__ta_side")
    return rows.agg(
        F.count_if(side != 2).alias("n_rows"), F.count_if(side != 1).alias("n_rejoined"),
        F.count_if(side == 1).alias("n_missing"), F.count_if(side == 2).alias("n_spurious"),
    ).withColumn("is_lossless", F.expr("n_missing = 0 AND n_spurious = 0"))


@dataclass(frozen=True)
class GroupedKey:
    columns: tuple[str, ...]
    n_groups: int
    unique_overall: bool


def keys_within_groups(
    df: DataFrame, by: Sequence[str], max_size: int = 2, batch_size: int = DEFAULT_BATCH_SIZE
) -> list[GroupedKey]:
    """Every minimal set of at most ``max_size`` columns outside ``by`` that
    identifies the distinct rows inside every group of ``by`` values.

    A set holds in a group when no two distinct rows of the group agree on it
    (NULL equal to NULL). It holds in every group exactly if it is unique in the
    whole table together with ``by``. Supersets of a set that holds are not
    tested. ``unique_overall`` tells whether the set also identifies the
    distinct rows of the whole table, groups ignored.
    """
    by = unique_names(by)
    if not by:
        raise ValueError("keys within groups need group columns; use candidate_keys for the whole table")
    require_columns(df, by)
    cols = [c for c in df.columns if c not in by]
    counter = LatticeCounter(df, batch_size)
    found: list[frozenset] = []
    for size in range(1, max_size + 1):
        level = [frozenset(c) for c in combinations(cols, size) if not any(k.issubset(c) for k in found)]
        found += [s for s, unique in zip(level, counter.unique(s.union(by) for s in level)) if unique]
    if not found:
        return []
    n_groups = counter.d(by)
    return [GroupedKey(tuple(counter.ordered(k)), n_groups, unique) for k, unique in zip(found, counter.unique(found))]


def verdict_frame(spark, table_name: str, v: TextbookVerdict) -> DataFrame:
    """The verdict as a one-row DataFrame."""
    row = (
        table_name,
        v.n_rows,
        v.n_distinct_rows,
        [",".join(k) for k in v.candidate_keys],
        v.prime_columns,
        v.atomic,
        v.atomic and v.nf2,
        v.atomic and v.nf3,
        v.atomic and v.bcnf,
        v.highest_form,
        v.violations,
    )
    schema = (
        "table_name string, n_rows bigint, n_distinct_rows bigint, candidate_keys array<string>, "
        "prime_columns array<string>, nf1 boolean, nf2 boolean, nf3 boolean, bcnf boolean, "
        "highest_form string, violations array<string>"
    )
    return spark.createDataFrame([row], schema)


def relation_counts(counter: LatticeCounter, relations: Sequence[Relation]) -> list[int]:
    """Distinct rows of each proposed relation (its projection of the table)."""
    counter.count([r.columns for r in relations])
    return [counter.d(r.columns) for r in relations]


__all__ = [
    "Dependency",
    "GroupedKey",
    "LatticeCounter",
    "Relation",
    "candidate_keys",
    "closure",
    "join_check",
    "keys_and_largest_non_keys",
    "keys_within_groups",
    "minimal_dependencies",
    "rejoined",
    "relation_counts",
    "split_into_3nf",
    "synthesize_3nf",
    "textbook_normal_form",
    "verdict_frame",
]
