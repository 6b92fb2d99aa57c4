"""Snapshot validation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsledger.operators import validation
from partsledger.session import materialize
from partsledger.sources.erp import load_tables
from partsledger.sources.sinks import write_snapshot


def erp_snapshot_validation(spark: SparkSession, source: str) -> DataFrame:
    return validation.snapshot_violations(load_tables(spark, source))


def write_clean_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Writes every checked table's clean rows to ``target`` and its violating
    rows to ``target/quarantine``; returns the violations."""
    tables = load_tables(spark, source)
    violations = materialize(validation.snapshot_violations(tables), "violations")
    for table in validation.ID_TABLES:
        clean, bad = validation.clean_snapshot(getattr(tables, table), table, violations)
        write_snapshot(clean, target, table, [source])
        write_snapshot(bad, f"{target}/quarantine", table, [source])
    write_snapshot(violations, f"{target}/quarantine", "violations", [source])
    return violations
