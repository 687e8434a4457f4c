"""Allow and block rules for URLs, applied by a sorted sweep.

A rule names a host and a path prefix. It fits that host and all its
subdomains. Written with its labels reversed (``com.example.www``), a host and
its subdomains form one interval in sorted order, and the intervals of two rules
are either nested or apart. A sweep over the sorted hosts therefore needs just a
stack of the rules whose interval is open:

1. The rules' interval bounds are sorted, and each bound gets the stack of rules
   open from there on.
2. URLs and bounds are merged in key order, and each URL takes the stack of the
   last bound before it.
3. Of the stack's rules whose path prefix fits, the longest wins.

URLs are dealt over sweeps by a hash of their row, so a host that holds most rows
spreads over all of them. Only the rules, which are few, are copied to each sweep.
All of it is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sorts before every character that a host may hold, and after the end of a string.
_END = "\x01"
_AFTER = "\x02"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the first ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each closed by a character that sorts first."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as ``(verdict, "host/path")`` as the table :func:`judge_urls` takes."""
    rows = []
    for verdict, text in rules:
        host, _, path = text.partition("/")
        fields = {"rule": text, "rule_host": host.lower(), "rule_path": f"/{path}", "rule_verdict": verdict}
        rows.append(F.struct(*(F.lit(value).alias(name) for name, value in fields.items())))
    return spark.range(1).select(F.inline(F.array(*rows)))


def _bounds(rules: DataFrame) -> DataFrame:
    """Each bound of a rule's interval with the stack of rules that are open from it on."""
    keyed = rules.where("rule_host is not null and rule_path is not null").select(
        host_key(F.col("rule_host")).alias("low"), F.struct("rule", "rule_path", "rule_verdict").alias("entry")
    )
    hosts = keyed.groupBy("low").agg(F.collect_list("entry").alias("entries"))
    # A rule is open at a bound if its host is the bound's host or one above it.
    depth = F.size(F.split(F.col("low"), _END)) - 1
    above = hosts.withColumn("depth", depth).select(
        "low",
        F.explode(F.expr("transform(sequence(1, depth), n -> concat(substring_index(low, char(1), n), char(1)))")).alias("open"),
    )
    entries = hosts.select(F.col("low").alias("open"), "entries")
    stacks = above.join(entries, "open").groupBy("low").agg(F.flatten(F.collect_list("entries")).alias("stack"))
    starts = stacks.select(F.col("low").alias("key"), "stack")
    # Past the interval's end, the rules of the nearest host above are open again.
    parents = above.where("open != low").join(entries, "open").groupBy("low").agg(
        F.flatten(F.collect_list("entries")).alias("stack")
    )
    ends = hosts.select("low").join(parents, "low", "left").select(
        F.concat(F.expr("substring(low, 1, length(low) - 1)"), F.lit(_AFTER)).alias("key"),
        F.coalesce("stack", F.expr("array()").cast(stacks.schema["stack"].dataType)).alias("stack"),
    )
    return starts.unionByName(ends)


def judge_urls(
    urls: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    id_column: str = "page_id",
    default: str = "allow",
    sweeps: int | None = None,
) -> DataFrame:
    """Id, host, path, deciding rule and verdict of every row of ``urls``.

    ``rules`` has the columns of :func:`rule_table`. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and gets ``default``, as does
    every URL that no rule fits. Of equally long rules, the first by name wins.
    Repeated rows each get a result. ``sweeps`` is the number of parallel sweeps,
    by default the session's number of shuffle partitions.
    """
    sweeps = sweeps or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = urls[url_column]
    rows = urls.select(urls[id_column].alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.select(
        F.pmod(F.xxhash64("id", "host", "path"), F.lit(sweeps)).alias("sweep"), host_key(F.col("host")).alias("key"), "*"
    )
    bounds = _bounds(rules).select(F.explode(F.expr(f"sequence(0L, {sweeps - 1}L)")).alias("sweep"), "key", "stack")
    merged = rows.withColumn("is_url", F.lit(True)).unionByName(
        bounds.withColumn("is_url", F.lit(False)), allowMissingColumns=True
    )
    # At equal keys, bounds come first.
    order = Window.partitionBy("sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = merged.withColumn("open", F.last("stack", ignorenulls=True).over(order)).where("is_url")
    fitting = F.filter("open", lambda r: F.col("path").startswith(r["rule_path"]))
    ranked = F.array_sort(F.transform(fitting, lambda r: F.struct((-F.length(r["rule"])).alias("n"), r["rule"], r["rule_verdict"])))
    best = F.get(ranked, F.lit(0))
    return swept.select("id", "host", "path", best.alias("best")).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
