"""A training corpus from the documents table, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.  All but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.decontamination import find_benchmark_questions
from tickfold.llm.near_duplicates import near_duplicate_classes
from tickfold.llm.quality_rules import apply_quality_rules
from tickfold.llm.repeated_passages import remove_repeated_passages
from tickfold.llm.source_mixing import mix_sources
from tickfold.llm.tables import staged
from tickfold.sources.tables import read_table

# Passages of over 50 words count as repeated.  In the languages of the corpus, 99 of 100
# runs of 51 words are longer than this.
PASSAGE_BYTES = 200


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, in the given columns."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    kept = apply_quality_rules(docs).filter("kept")
    return _with_text(kept, F.col("clean_text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate class: the one with the least id.

    Rows are told apart by id and text, so that no text is lost to a null or repeated id.
    """
    docs = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("code")))
    first = near_duplicate_classes(docs, id_col="_row").filter("_row = class_id").select("_row").distinct()
    return docs.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that others hold too; those with nothing left go."""
    rest = remove_repeated_passages(docs, PASSAGE_BYTES).filter("n_removed = 0 or n_removed < n_bytes")
    return _with_text(rest, F.col("clean_text"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))  # ids may be null or repeated
    found = find_benchmark_questions(docs, read_table(spark, data_dir, "benchmark"), id_col="_row")
    return docs.join(found.select("_row").distinct(), "_row", "left_anti").drop("_row")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of text in training order: by shard, and by position within a shard."""
    return mix_sources(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
