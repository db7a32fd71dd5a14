"""SQL restatements of deterministic reports, used to test the DataFrame plans.

Each ``<report>.sql`` file states what a report returns over the tables registered as
views under their own names, in a dialect shared by DuckDB and Spark SQL where possible.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
