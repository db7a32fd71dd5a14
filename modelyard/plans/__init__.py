"""Composite jobs and the report functions of (spark, tables_path)."""
