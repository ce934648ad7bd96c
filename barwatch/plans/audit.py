"""The run audit table: one appended row per run of the whole job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.operators.reports import ntz_literal
from barwatch.plans.storage import TableStore
from barwatch.schema import PIPELINE_RUNS

AUDIT_TABLE = "pipeline_runs"


def seed_audit(store: TableStore, history: DataFrame) -> None:
    """Start the audit table from an existing history, once."""
    if not store.exists(AUDIT_TABLE):
        store.append(AUDIT_TABLE, history.select(*PIPELINE_RUNS.names))


def next_run_id(store: TableStore) -> int:
    """Largest stored run_id + 1 (1 for an empty or missing table); gaps are kept."""
    if not store.exists(AUDIT_TABLE):
        return 1
    top = store.read(AUDIT_TABLE).agg(F.max("run_id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def append_run(
    store: TableStore,
    run_at: dt.datetime | str,
    status: str,
    rows_processed: int,
    anomalies_found: int,
    duration_s: float,
    notes: str | None,
) -> DataFrame:
    """Append one audit row and return the whole table.

    A FAILED run records zero counts and the error text as notes. Old rows
    are never rewritten: the row is added with an append-only write.
    """
    if status == "FAILED":
        rows_processed, anomalies_found = 0, 0
    spark = store.spark
    row = spark.range(1).select(
        F.lit(next_run_id(store)).cast("long").alias("run_id"),
        ntz_literal(run_at).alias("run_at"),
        F.lit(status).alias("status"),
        F.lit(int(rows_processed)).cast("long").alias("rows_processed"),
        F.lit(int(anomalies_found)).cast("long").alias("anomalies_found"),
        F.lit(float(duration_s)).cast("double").alias("duration_s"),
        F.lit(notes).cast("string").alias("notes"),
    )
    return store.append(AUDIT_TABLE, row.coalesce(1))
