"""The operators applied to the tables of a data folder, with production parameters.

Each function takes a session and the folder holding ``documents.parquet``, ``embeddings.parquet``,
``pages.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm import classifier, forest, lines, mixing, negatives, packing, pages, ranking, search, simhash, substrings
from velora.llm.statistics import text_statistics
from velora.llm.tokens import count_tokens
from velora.session import stored

TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_json(name: str = TOKENIZER) -> str:
    """The tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 1, 2, 3 in turn."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", "text"), mixing.word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenized document, placed in sequences of at most 4096 tokens."""
    return packing.packed_documents(_table(spark, data_dir, "documents"), tokenizer_json())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    stats = stored(text_statistics(_table(spark, data_dir, "documents")), "statistics")
    return classifier.classify(stats, _table(spark, data_dir, "labels"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass fixed rules on repetition and length and are no anomaly among good ones."""
    stats = stored(text_statistics(_table(spark, data_dir, "documents")), "statistics")
    judged = forest.with_rules(forest.judge(stats, _table(spark, data_dir, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", text, "component_id")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that resemble an earlier line of the corpus, and their numbers."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of an earlier one, and the checksum of the others."""
    cut = substrings.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of each vector whose id is divisible by 50."""
    return search.top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return pages.extract(_table(spark, data_dir, "pages"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it has over 1024 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_json(COUNTED_TOKENIZER))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of another label that score nearly as high as the best matches of each vector whose id is divisible by 100.

    Every seventh row first gets the next label, as if it were mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
