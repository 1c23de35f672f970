"""Reading CSV exports and the regional calendar files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffwise.plans.calendar import HOLIDAY_COLUMNS
from staffwise.sources.exports import CSV_READ_OPTIONS


def snake(name: str) -> str:
    """Header to snake_case: ``Net Working Hours`` to ``net_working_hours``."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return s or "column"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """A header CSV with snake_case column names.

    Columns are found by their header, in whatever order the file has them. With
    a schema, each is cast to its type (NULL where the text doesn't fit) and a
    missing one fails the read; without one, every column is text, so nothing
    is guessed from a sample. ``multiline`` allows quoted line breaks
    (some headers carry one) but makes each file a single split.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multiline).csv(path)
    df = df.toDF(*[snake(c) for c in df.columns])
    if schema is None:
        return df
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return df.select(*[F.col(snake(f.name)).try_cast(f.dataType).alias(f.name) for f in fields])


def read_calendars(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Monthly working-hour calendars of several regions in one table.

    Each region's file has its own layout (the number of holiday columns and
    the unnamed spare columns differ); each is conformed to the same columns
    before the union. Stray text in numeric columns reads as NULL. Some rows hold
    the first closure day under a spare column; it is the value that looks like
    one (``MM-dd-yyyy``).
    """
    frames = []
    for region, path in paths.items():
        raw = read_csv(spark, path)
        cols = set(raw.columns)

        def date(c: str):
            return F.try_to_date(F.trim(F.col(c)), "yyyy-MM-dd") if c in cols else F.lit(None).cast("date")

        def whole(c: str):
            return F.col(c).try_cast("int") if c in cols else F.lit(None).cast("int")

        # The named column first, then the spare ones.
        day = r"^\s*(\d{2}-\d{2}-\d{4})\s*$"
        closure = sorted((c for c in raw.columns if c == "first_closure_day" or c.startswith("column_")), key=lambda c: (c != "first_closure_day", c))
        closures = [F.when(F.col(c).rlike(day), F.regexp_extract(c, day, 1)) for c in closure]
        holidays = {f"holiday_{i}": date(f"holiday_{i}") for i in range(1, 6)}
        frames.append(
            raw.select(
                F.lit(region).alias("region"),
                date("month").alias("month"),
                date("start_date").alias("start_date"),
                date("end_date").alias("end_date"),
                *[holidays[c].alias(c) for c in HOLIDAY_COLUMNS],
                whole("net_working_hours").alias("net_working_hours"),
                whole("working_days").alias("working_days"),
                F.coalesce(*closures, F.lit(None).cast("string")).alias("first_closure_day"),
                whole("billable_days").alias("billable_days"),
                whole("total_closures").alias("total_closures"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("month").isNotNull())
