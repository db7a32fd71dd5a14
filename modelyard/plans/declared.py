"""The declared-contract gate over datasets of a folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.declared import DataContract, contract_violations
from modelyard.sources.lake import Lake, new_workspace, stored
from modelyard.sources.tables import read_table

EXAMPLE_CONTRACTS = (
    DataContract(
        "events", ("event_id", "user_id", "event_type", "value"), "event_id",
        {"event_type": ("click", "error", "purchase", "signup", "view")}, {"value": 0},
    ),
    DataContract(
        "customer", ("c_custkey", "c_name", "c_mktsegment", "c_acctbal"), "c_custkey",
        {"c_mktsegment": ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")}, {"c_acctbal": 0},
    ),
)


def declared_contract_gate(
    spark: SparkSession, path: str, contracts: Sequence[DataContract] = EXAMPLE_CONTRACTS, lake: Lake | None = None
) -> DataFrame:
    """What each dataset's rules found. An accepted dataset is written to the lake with one
    row per key; a failing one is rejected whole."""
    lake = lake or Lake(spark, new_workspace(spark))
    found = []
    for contract in contracts:
        data = read_table(spark, path, contract.dataset)
        rules = stored(contract_violations(data, contract))
        if rules.first()["accepted"]:
            lake.write_batch(data.dropDuplicates([contract.key]), "accepted", "all", contract.dataset)
        found.append(rules)
    return reduce(DataFrame.unionByName, found)
