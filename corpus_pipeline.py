"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the documents they
keep in the columns they got; the last one returns packed sequences. Between stages the
documents lie as Parquet in the cluster's shared folder, so no stage repeats another's
work when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.decontamination import drop_contaminated
from tableaudit.llm.frames import settle
from tableaudit.llm.jobs import vocabulary
from tableaudit.llm.logistic import labelled_sample
from tableaudit.llm.minhash_dedup import near_duplicates
from tableaudit.llm.packing import pack_documents
from tableaudit.llm.quality_cnn import drop_poor, train
from tableaudit.llm.suffix_dedup import drop_repeats
from tableaudit.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts.

    A null or empty text is scored as an empty one, and repeated rows fare alike.
    """
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality")
    return drop_poor(docs, train(sample.texts, sample.labels, sample.share))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares most of its 5-word shingles.

    Of rows with the same id, one stays. Rows without id all stay. The ids to leave out lie in
    a table, so while they are few, Spark broadcasts them and shuffles no text.
    """
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    rest = docs.join(settle(spark, copies, "near-copies"), "doc_id", "left_anti")
    repeated = settle(spark, docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = rest.join(repeated, "doc_id", "left_anti")
    return once.unionByName(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages of 50 bytes or more that an earlier one has."""
    cut = drop_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, in full or edited; null and empty texts hold none."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_near_copies),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
