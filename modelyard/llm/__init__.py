"""Preparation of text corpora for language-model training: filters, deduplication,
extraction, counting and mixing, each as a Spark job over whole tables."""
