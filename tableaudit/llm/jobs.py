"""The operators applied to whole tables of a data folder, one function each.

Each function takes a session and a folder that holds one Parquet table per name, and
returns its result for every row of the table. Vocabulary files come from the folder
in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.compression_rules import compression_verdicts
from tableaudit.llm.decontamination import contaminated_documents
from tableaudit.llm.language_model import text_scores
from tableaudit.llm.language_model import train as train_language_model
from tableaudit.llm.logistic import in_holdout, labelled_sample
from tableaudit.llm.minhash_dedup import near_duplicates
from tableaudit.llm.packing import pack_documents
from tableaudit.llm.quality_cnn import quality_scores
from tableaudit.llm.quality_cnn import train as train_quality
from tableaudit.llm.site_style_tree import page_texts
from tableaudit.llm.suffix_dedup import without_repeats
from tableaudit.llm.token_alignment import aligned_tokens, link_support
from tableaudit.llm.token_counts import token_counts
from tableaudit.llm.toxicity import CompressionClassifier, toxicity_scores
from tableaudit.llm.url_rules import judge_urls, rule_table
from tableaudit.sources.tables import read_table

#: Sections of sites to leave out or take in.
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in 1024-token training sequences."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of each document, and whether it exceeds a 4096-token context."""
    return token_counts(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the site rules allow, and the rule that decided."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, SITE_RULES))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and repetition statistics of each document, and whether the rules keep it."""
    return compression_verdicts(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, by 4-word shingles; the smallest id is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def _with_holdout(scores: DataFrame) -> DataFrame:
    return scores.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, as far as the labels outside the holdout tell."""
    documents = read_table(spark, data_dir, "documents")
    sample = labelled_sample(documents, read_table(spark, data_dir, "labels"), "toxic")
    model = CompressionClassifier.train(sample.texts, sample.labels, sample.share)
    return _with_holdout(toxicity_scores(documents, model))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, as far as the labels outside the holdout tell."""
    documents = read_table(spark, data_dir, "documents")
    sample = labelled_sample(documents, read_table(spark, data_dir, "labels"), "quality")
    return _with_holdout(quality_scores(documents, train_quality(sample.texts, sample.labels, sample.share)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 50 bytes or more stay in one document only."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, in full or edited, and where."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each crawled page as plain text."""
    return page_texts(read_table(spark, data_dir, "pages"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model of four fifths of the documents finds each document's words."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = train_language_model(spark, documents.where(~held_out))
    return text_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie side by side in each document, and how usual their links are."""
    aligned = aligned_tokens(
        read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("")
    return link_support(spark, aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"),
        "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
    )
