"""Named tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "pay_records",
    "title_changes",
    "org_assignments",
    "pay_bands",
    "staff",
    "time_entries",
    "org_roster",
    "leave_records",
    "deal_schedule",
    "deal_changes",
    "work_calendar",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``.

    Parquet keeps the scan lazy: the jobs' filters and column choices are
    pushed into it by the optimizer.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
