"""The operators applied to whole tables: functions of ``(spark, data_dir)``.

Each reads ``<data_dir>/<table>.parquet`` and returns one table of results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.llm import (
    captures, decontamination, jaccard_join, language_id, language_model, lexical_search, manifest, neighbours, packing, quality,
    secret_scan, simhash, toxicity,
)
from periodmart.llm.common import ascii_lower, fold, written
from periodmart.session import new_work_dir, read_table


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible secret in ``documents`` with the forest's verdict; values only as digests."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "position", F.char_length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret"
    )


def benchmark_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages shared with ``benchmark``."""
    rows = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"))


def near_duplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality.fit_quality(documents.where(~held_out), labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    model = language_model.fit_language_model(documents.where(~held_out))
    return language_model.score_texts(model, documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), packing.tokenizer_file())


def capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as web archives, read the archives back and assemble their captures."""
    path = new_work_dir(spark, "archives")
    captures.write_archives(read_table(spark, data_dir, "pages"), path)
    records = written(captures.read_archives(spark, path), "records")  # without payloads; each archive is read once
    rows = captures.assemble_captures(records)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"<urn:x-page:capture:(-?\d+)>", 1).try_cast("long")

    return rows.select(
        page("capture.record_id").alias("page_id"), "capture.payload_bytes", "capture.payload_digest",
        "capture.record_type", page("capture.refers_to").alias("refers_to"), "capture.target_uri",
        F.col("request.record_id").alias("request_id"), F.col("metadata.fields").alias("metadata"),
    )


def similar_document_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of ``documents`` by language, each document's proof, and a check of it
    with every third document changed."""
    documents = read_table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    changed = F.when(fold(F.col("doc_id"), 3) == 0, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    rows = documents.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(changed).alias("presented"))
    built = manifest.build_manifest(rows, "lang", "doc_id")
    proved = manifest.prove(built).withColumn("root", F.lit(built.root))
    folded = manifest.folded_root(F.col("presented"), F.col("path"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
