"""The corpus operators on the tables of a folder: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm import repeated_passages as passages
from tickfold.llm.chat_format import format_conversations, read_back
from tickfold.llm.common_lines import find_common_lines
from tickfold.llm.decontamination import find_benchmark_questions
from tickfold.llm.fill_in_middle import fill_in_middle, restore_text
from tickfold.llm.language_id import fit_language_model, predict_language
from tickfold.llm.license_scan import fit_license_model, scan_licenses
from tickfold.llm.near_duplicates import near_duplicate_classes
from tickfold.llm.passage_quality import fit_quality_model, score_quality
from tickfold.llm.quality_rules import apply_quality_rules
from tickfold.llm.source_mixing import WORD, mix_sources, source_targets
from tickfold.llm.tables import staged
from tickfold.llm.toxicity import fit_toxicity_model, score_toxicity
from tickfold.llm.vector_codes import encode_vectors, fit_codebooks, whole_vectors
from tickfold.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256", F.col("clean_text").alias("text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return apply_quality_rules(docs, common_lines=find_common_lines(docs)).select("doc_id", *columns)


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.filter(_fold(5) != 0))
    predicted = predict_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    known = docs.filter(_fold(5) != 0)
    model = fit_toxicity_model(known, labels.filter(_fold(5) != 0), fit_language_model(known))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def passage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality_model(docs.filter(_fold(3) != 1).join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    taken = mix_sources(docs).groupBy("id").agg(F.sum("n_words").alias("taken"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"))
    # One row for each source.
    targets = source_targets(sized).select(F.col("source").alias("s"), "source_size", "target")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("s"))).join(taken, F.col("doc_id") == F.col("id"), "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def benchmark_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark question that a document holds, verbatim or with other values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_questions(docs, read_table(spark, data_dir, "benchmark"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, fit_license_model(docs)).select("doc_id", "paragraph", "family", "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read their digests back from the examples."""
    return read_back(format_conversations(turns))


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, and the text read back from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    restored = restore_text(F.col("fim_text"), F.col("form"))
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all vectors with its label."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    books = fit_codebooks(vectors)
    coded = staged(encode_vectors(vectors, books), "vector-codes")
    # A table, so that Spark knows its size when it plans the join.
    errors = staged(coded.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("l"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
