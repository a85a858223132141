"""From raw documents to packed training sequences.

Each stage takes a session, the documents and the folder of the tables, and returns the documents it keeps, with
the same columns. The last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm import classifier, lines, mixing, packing, simhash
from velora.llm.queries import tokenizer_json
from velora.llm.statistics import text_statistics
from velora.llm.stored import small_side
from velora.session import stored


def _without(docs: DataFrame, others: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the others. A short list goes to every task, so the texts stay where they are."""
    return docs.join(small_side(stored(others.select("doc_id"), "left-out")), "doc_id", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts, trained on those with labels."""
    stats = stored(text_statistics(docs), "statistics")
    judged = classifier.classify(stats, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, judged.where("predicted = 0"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that resemble an earlier one; a text may end up empty."""
    return lines.remove_repeated_lines(docs).drop("removed_lines").withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as a mix takes them that weighs the sources 1, 2, 3 in turn."""
    mixed = mixing.repeated(mixing.mix(docs, mixing.word_count(F.col("text"))))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most 4096 tokens."""
    return packing.packed_documents(docs, tokenizer_json())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
