"""The operators over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` of a
folder, each returning one row per document or page."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import decontamination, language_id, licences, mixture, near_duplicates, page_text, pseudonyms, quality_rules, secret_scan, toxicity
from modelyard.llm.held_out import is_held_out
from modelyard.sources.tables import read_table


def secrets_in_documents(spark: SparkSession, path: str) -> DataFrame:
    """Credentials found in each document: counts by fixed pattern, and all spans."""
    found = secret_scan.secret_spans(read_table(spark, path, "documents"))
    secrets = F.col("secrets")

    def of(*kinds: str):
        return F.filter(secrets, lambda s: s["kind"].isin(*kinds))

    return found.select(
        "row.doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        secret_scan.listed(secrets).alias("spans"),
        F.size(of("novel")).cast("long").alias("n_novel"),
    )


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """A toxicity score for each document, from a model fitted on the labels not held out."""
    docs = read_table(spark, path, "documents")
    model = toxicity.train(docs, read_table(spark, path, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "row.doc_id", F.col("score"), (F.col("score") >= 0.5).cast("int").alias("predicted")
    ).select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document enter a mix of all sources by weight."""
    return mixture.mixture(read_table(spark, path, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, path, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which ones."""
    hits = decontamination.benchmark_hits(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
    return hits.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        decontamination.digest(F.col("items")).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"), "spans",
    )


def document_language(spark: SparkSession, path: str) -> DataFrame:
    """The language of each document, from byte statistics of the documents not held out."""
    docs = read_table(spark, path, "documents")
    return language_id.detect_language(docs, language_id.train(docs)).select("row.doc_id", "lang_pred", "score").select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality counts of each document and whether fixed limits and proven cutoffs keep it."""
    return quality_rules.quality_verdicts(read_table(spark, path, "documents"), read_table(spark, path, "labels"))


def document_licences(spark: SparkSession, path: str) -> DataFrame:
    """Licences that each document names, by phrases that settle it alone and by known notices."""
    found = licences.licence_notices(read_table(spark, path, "documents"))
    at = F.col("phrase_at")
    return found.select(
        "row.doc_id", "n_words", F.size(at).cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"), "score",
    )


def page_main_text(spark: SparkSession, path: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.main_text(read_table(spark, path, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def pseudonymous_documents(spark: SparkSession, path: str, key: bytes | None = None) -> DataFrame:
    """Each document with personal numbers, dates and addresses replaced by pseudonyms.

    The secret key is taken from the setting ``spark.modelyard.pseudonymKey``. Without one, a new
    key is drawn: then values are linked within this result, and nobody can undo it."""
    setting = spark.conf.get("spark.modelyard.pseudonymKey", None)
    key = key or (setting.encode() if setting else secrets.token_bytes(32))
    done = pseudonyms.pseudonymised(read_table(spark, path, "documents"), key)
    return done.select("row.doc_id", F.col("pseudonymous").alias("text"), "n_replaced")
