"""Registry change requests: the new snapshot and the outcome of every request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import changes as ch
from quarry.plans.registry import KEY, REGISTRY_RULES, VALUE_COLUMNS, passengers
from quarry.session import ensure_checkpoint_dir, run_dir
from quarry.sources.tables import read_table


def resolved_changes(spark: SparkSession, base: str) -> DataFrame:
    table = passengers(spark, base)
    requests = read_table(spark, base, "passenger_changes")
    return ch.resolve_changes(table, requests, KEY, VALUE_COLUMNS, REGISTRY_RULES)


def apply_passenger_changes(spark: SparkSession, base: str) -> DataFrame:
    """Apply every change request in arrival order; returns the new registry.

    The new snapshot and the status of every request are written to a new folder.
    """
    folder = run_dir(spark, "registry-changes")
    write_change_results(spark, base, f"{folder}/registry", f"{folder}/status")
    return spark.read.parquet(f"{folder}/registry")


def passenger_change_status(spark: SparkSession, base: str) -> DataFrame:
    """applied, not_found, invalid or unknown_op for every change request."""
    return ch.change_status(resolved_changes(spark, base))


def write_change_results(spark: SparkSession, base: str, snapshot_path: str, status_path: str) -> None:
    """Write the new registry snapshot and the status table to new folders.

    The previous snapshot is never touched, so readers keep a consistent
    view until they switch to the new path.
    """
    ensure_checkpoint_dir(spark)
    resolved = resolved_changes(spark, base).checkpoint()
    table = passengers(spark, base)
    ch.apply_resolved(table, resolved, KEY, VALUE_COLUMNS).write.mode("errorifexists").parquet(snapshot_path)
    ch.change_status(resolved).write.mode("errorifexists").parquet(status_path)
