"""Document jobs over a table folder: ``job(spark, location)`` returns the full result.

``location`` holds ``documents.parquet`` (doc_id, text, and more columns), and
for some jobs ``labels.parquet``, ``benchmark.parquet`` or ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    language_id,
    language_model,
    license_scan,
    line_dedup,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    ranked_search,
    token_lengths,
    toxicity,
    whitening,
)
from shelfwise.llm.common import fold, read_documents
from shelfwise.sources.tables import materialise, table_path


def shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """Per document, its lines, how many are dropped because at least ten
    documents hold them, and the SHA-256 of what stays."""
    kept = line_dedup.drop_shared_lines(read_documents(spark, location).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def licenses(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and labels found in every document."""
    return license_scan.scan_licenses(read_documents(spark, location))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts per fixed kind, the SHA-256 of
    their spans, and all spans with the learned identifiers."""
    found = personal_data.personal_data(read_documents(spark, location))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def token_lengths_by_limit(spark: SparkSession, location: str) -> DataFrame:
    """Documents and tokens within and beyond every context limit."""
    histogram = token_lengths.length_histogram(read_documents(spark, location), pieces.read_model())
    return token_lengths.context_limits(histogram)


def piece_ids(spark: SparkSession, location: str) -> DataFrame:
    """Every document encoded and decoded again: its number of ids and the SHA-256 of ids and text."""
    docs = read_documents(spark, location).select("doc_id", "text")
    coded = pieces.encode_documents(docs, pieces.read_model(), decode=True)
    return coded.select("doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    benchmark = spark.read.parquet(table_path(location, "benchmark"))
    return decontamination.benchmark_passages(read_documents(spark, location), benchmark).drop("_text_hash")


def similar_texts(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links to other texts."""
    found = near_duplicates.similar_documents(read_documents(spark, location))
    return found.select("doc_id", "class_id", "n_links", "text_id")


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = read_documents(spark, location)
    labels = spark.read.parquet(table_path(location, "labels"))
    model = toxicity.fit(docs, labels.filter(fold("doc_id", 3) != 1))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, location: str) -> DataFrame:
    """log10 probabilities of every text under models of six sevenths of the documents."""
    docs = read_documents(spark, location).select("doc_id", "text")
    return language_model.score_documents(docs.withColumn("held_out", fold("doc_id", 7) == 2))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Measures of every text, and whether it passes the fixed and the learned quality rules.

    Too few words, or too many in repeated passages, fail any text; the other
    rules take their cutoffs from the labels, per language.
    """
    docs = read_documents(spark, location).select("doc_id", "text", F.col("lang").alias("stratum"))
    measured = materialise(quality.measures(docs), "text-measures")
    labels = spark.read.parquet(table_path(location, "labels"))
    # the labels tell nothing about texts that the fixed rules reject anyway
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    cutoffs = quality.choose_cutoffs(measured.filter(~failed), labels)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & quality.passes(cutoffs)).alias("kept"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding along the eight leading components of their covariance, scaled to unit variance."""
    vectors = spark.read.parquet(table_path(location, "embeddings"))
    return whitening.whiten(whitening.fixed_point(vectors))


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    benchmark = spark.read.parquet(table_path(location, "benchmark"))
    return ranked_search.rank_documents(read_documents(spark, location), benchmark)


def languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from four fifths of the marked ones."""
    docs = read_documents(spark, location)
    model = language_id.fit(docs.filter(fold("doc_id", 5) != 0), "lang")
    return language_id.label_languages(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score")
