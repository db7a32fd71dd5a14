"""From raw documents to a training mix, in stages that each write their result.

``run(spark, path)`` reads ``documents`` (and ``labels`` and ``benchmark`` beside it) and applies
STAGES in order. A stage takes (spark, docs, path) and returns the documents that go on;
all but the last keep the columns of ``documents``. Its result is written as Parquet to the
shared checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import decontamination, mixture, near_duplicates, secret_scan, toxicity
from modelyard.sources.lake import ensure_checkpoint_dir, new_workspace
from modelyard.sources.tables import read_table


def _with_text(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` with another text and its length."""
    changed = {"text": F.col(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = toxicity.train(docs, read_table(spark, path, "labels"))
    return toxicity.toxicity_scores(docs, model, keep=None).filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that aren't contaminated, without the benchmark passages that remain in them."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, path, "benchmark"), keep=None, cut=True)
    return _with_text(hits.filter(~decontamination.contaminated()), docs, "rest")


def redact_secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return _with_text(secret_scan.redacted_texts(docs), docs, "redacted")


def mix_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixture.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    folder = new_workspace(spark, "corpus")
    docs = read_table(spark, path, "documents")
    for name, stage in STAGES:
        stage(spark, docs, path).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
