"""modelyard: Spark-native data work around a binary classifier.

Ingest each landed file version once, enforce the data contract, deduplicate, derive
features, split and train with Spark ML, score with lineage, compute exact quality
metrics and drift, and keep release and monitoring decisions in append-only tables.
"""

from modelyard.spec import FEATURES, REQUIRED_RAW_COLUMNS

__all__ = ["FEATURES", "REQUIRED_RAW_COLUMNS"]
