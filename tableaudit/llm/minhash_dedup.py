"""Near-duplicate documents by one-permutation MinHash.

1. Each document becomes its set of word shingles. One hash of each shingle serves
   all bins of the signature: it names the bin and the value, and a bin keeps its
   least value. Empty bins borrow from filled ones, chosen by a hash of the bin
   alone, so that similar sets borrow alike (optimal densification).
2. Documents with equal sets are one class from here on. Classes that agree in all
   bins of a band share a bucket.
3. In each bucket, every class is compared with one center only, the class that shares
   buckets with most others: a star instead of all pairs. Comparisons use the full
   shingle sets.
4. Linked classes form components. Two classes of different components can still
   resemble each other and not the center they share. Then they differ from the center
   in the same shingles, so only classes that share such a difference are compared.

Every link between two documents of one bucket thus takes effect, and a group of
copies costs as many comparisons as it has distinct texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.frames import settle, text_bytes
from tableaudit.llm.words import mix, shingles, word_hashes

#: Two sets of similarity 0.8 share no bucket once in 300,000 pairs.
BANDS, ROWS = 24, 4


def densified(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each row's empty bins from its filled ones; each row needs one filled bin at least."""
    values, bins = values.copy(), values.shape[1]
    row, empty = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        donor = mix(empty.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(bins)
        donor = donor.astype(np.int64)
        found = filled[row, donor]
        values[row[found], empty[found]] = values[row[found], donor[found]]
        row, empty = row[~found], empty[~found]
    return values


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """For each sorted, non-empty set of hashes, one bucket key for each band."""
    bins = bands * rows
    values, filled = np.zeros((len(sets), bins), np.uint64), np.zeros((len(sets), bins), bool)
    for i, hashes in enumerate(sets):
        which = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], which[1:] != which[:-1])))
        values[i, which[first].astype(np.int64)] = hashes[first]
        filled[i, which[first].astype(np.int64)] = True
    signature = densified(values, filled).reshape(len(sets), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + signature[:, :, k])
    return keys.view(np.int64)


def _profiles(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingles(words, size)) for words in word_hashes(text_bytes(batch))]
            some = [s for s in sets if len(s)]
            keys = iter(band_keys(some, bands, rows) if some else ())
            # The sum and the exclusive or of a set's hashes stand for the set.
            marks = [(mix(s).sum(), np.bitwise_xor.reduce(mix(~s))) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([m[0] for m in marks], np.uint64).view(np.int64)),
                    pa.array(np.array([m[1] for m in marks], np.uint64).view(np.int64)),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "mark_sum", "mark_xor", "keys"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, mark_sum long, mark_xor long, keys array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingles(words, size)).view(np.int64) for words in word_hashes(text_bytes(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
            )

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    united = F.size("of_a") + F.size("of_b") - F.col("shared")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b", shared.alias("shared"))
    return joined.where(100 * F.col("shared") >= percent * united).select("a", "b")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of a link ``(a, b)``; a component is named by its smallest node.

    Each step takes the least name among a node's neighbors, then the name that node has
    by then, so the number of steps grows with the logarithm of the longest path.
    """
    both = settle(spark, links.union(links.select("b", "a")).where("a != b").distinct(), "links")
    names = settle(
        spark, both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "names"
    )
    while True:
        near = both.join(names.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near")
        )
        lower = names.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        jump = names.select(F.col("node").alias("lower"), F.col("component").alias("further"))
        step = lower.join(jump, "lower").select("node", F.col("component").alias("was"), F.least("lower", "further").alias("component"))
        step = settle(spark, step, "names")
        names = step.select("node", "component")
        if step.where("was != component").isEmpty():
            return names


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, and a component's smallest id is kept. A
    text with fewer words is one shingle. Null and empty texts have no shingles and are
    linked with nothing. Rows that repeat an id count as one document. Ids are integers;
    a row without one stands alone and is kept.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    profiles = settle(spark, _profiles(texts, shingle_words, bands, rows), "profiles")
    marks = ["mark_sum", "mark_xor", "n_shingles"]
    classes = settle(
        spark,
        profiles.where("n_shingles > 0 and id is not null").groupBy(*marks).agg(F.min("id").alias("class"), F.any_value("keys").alias("keys")),
        "classes",
    )
    placed = classes.select("class", F.explode("keys").alias("bucket"))
    sizes = placed.groupBy("bucket").count().where("count > 1")
    members = settle(spark, placed.join(sizes, "bucket"), "members")
    # The text that a group's copies were made from shares buckets with most of them.
    company = members.groupBy("class").agg(F.sum("count").alias("company"))
    ranked = members.join(company, "class").groupBy("bucket").agg(F.min(F.struct(-F.col("company"), "class")).alias("best"))
    centers = ranked.select("bucket", F.col("best.class").alias("center"))
    # As a table of its own its size is known: while these ids are few, they are broadcast and no text is shuffled.
    wanted = settle(spark, members.select(F.col("class").alias("id")).distinct(), "compared-ids")
    sets = settle(spark, _sets(texts.join(wanted, "id").select("id", "text"), shingle_words), "shingles")

    pointed = members.join(centers, "bucket").where("class != center")
    stars = settle(spark, pointed.select(F.col("center").alias("a"), F.col("class").alias("b")).distinct(), "stars")
    links = settle(spark, _links(stars, sets, percent), "links")
    names = connected_components(spark, links)

    apart = settle(spark, _differences(_divided(stars, names), sets, percent), "differences")
    more = settle(spark, _links(_across(apart, percent), sets, percent), "links")
    if not more.isEmpty():
        names = connected_components(spark, links.union(more))

    found = classes.select(*marks, "class").join(names, F.col("class") == F.col("node"), "left").select(
        *marks, F.coalesce("component", "class").alias("component_id")
    )
    grouped = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    component = F.when(grouped, F.least("component_id", "id")).otherwise(F.col("id"))
    result = profiles.join(found, marks, "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id")
    )
    return result.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def _divided(stars: DataFrame, names: DataFrame) -> DataFrame:
    """``(center, class, component, away)`` of the stars whose classes lie in several components.

    ``away`` tells that the class isn't in its center's component.
    """
    of_center = names.select(F.col("node").alias("a"), F.col("component").alias("of_center"))
    of_class = names.select(F.col("node").alias("b"), "component")
    named = stars.join(of_class, "b", "left").join(of_center, "a", "left").select(
        F.col("a").alias("center"), F.col("b").alias("class"), F.coalesce("component", "b").alias("component"),
        F.coalesce("of_center", "a").alias("of_center"),
    )
    several = named.groupBy("center").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return named.join(several.select("center"), "center").select(
        "center", "class", "component", (F.col("component") != F.col("of_center")).alias("away")
    )


def _differences(divided: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds the shingles in which a class differs from its center, and how many of them to look up.

    With ``q = (100 - percent) / (100 + percent)``, sets A and B are similar if they differ in
    at most ``q (|A| + |B|)`` shingles. If B isn't similar to the center C and A is similar
    to B, then more than half of ``d - q (|A| - |C|)`` of A's ``d`` differences from C are B's
    too. Any choice of the other ones and one more thus holds a common difference.
    """
    centers = sets.select(F.col("id").alias("center"), F.col("shingles").alias("of_center"))
    classes = sets.select(F.col("id").alias("class"), F.col("shingles").alias("own"))
    # Shingles that only the class has come first: few others share them.
    differing = F.concat(F.array_except("own", "of_center"), F.array_except("of_center", "own"))
    found = divided.join(centers, "center").join(classes, "class").select(
        "center", "class", "component", "away", F.size("own").alias("n"), F.size("of_center").alias("n_center"), differing.alias("differing")
    )
    common = F.expr(f"({100 + percent} * size(differing) - {100 - percent} * (n - n_center)) div {2 * (100 + percent)}")
    return found.select("center", "class", "component", "away", "n", "differing", (F.size("differing") - common).cast("int").alias("looked_up"))


def _across(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share enough differences from their center.

    All classes of a center list their differences in the same order. From the first common
    one on, both lists must be long enough to hold as many as similar sets have in common.
    """
    def listed(rows: DataFrame, differing: Column, side: str) -> DataFrame:
        return rows.select("center", F.struct("class", "component", "n", F.size("differing").alias("d")).alias(side), F.posexplode(differing).alias(f"at_{side}", "shingle"))

    left = listed(apart, F.slice("differing", F.lit(1), F.col("looked_up")), "x")
    right = listed(apart.where("away"), F.col("differing"), "y")
    enough = F.expr(
        f"{2 * (100 + percent)} * least(x.d - at_x, y.d - at_y) >= {100 + percent} * (x.d + y.d) - {100 - percent} * (x.n + y.n)"
    )
    same = (left["center"] == right["center"]) & (left["shingle"] == right["shingle"])
    joined = left.join(right, same & (F.col("x.component") != F.col("y.component")) & enough)
    return joined.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()
