"""Writing results: stamped snapshots, bundles with a manifest, round trips
in CSV or JSON lines, and appends that keep the earlier version."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


# Text comes back from CSV as it was: padding stays, quotes are doubled.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# NULL is written as nothing and empty text as "". Reading keeps them apart only
# if the marker for NULL isn't the empty text itself.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}


def stamp(run_ts: dt.datetime) -> str:
    """Run stamp used in export names: ``yyyyMMdd_HHmmss``."""
    return run_ts.strftime("%Y%m%d_%H%M%S")


def write_snapshot(df: DataFrame, out_dir: str, name: str, run_ts: dt.datetime, fmt: str = "csv") -> str:
    """Write ``df`` to ``<out_dir>/<name>_<stamp>`` and return the folder.

    CSV gets a header. The write fails, rather than replacing anything, if the
    folder exists; errors propagate so a failed export fails the run.
    """
    path = f"{out_dir.rstrip('/')}/{name}_{stamp(run_ts)}"
    export(df, path, fmt)
    return path


def export(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write as ``csv`` (with header) or ``json`` (one object per line)."""
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        w.json(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unknown export format: {fmt}")


def read_export(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "csv", multiline: bool = False
) -> DataFrame:
    """Read an export back with the schema it was written from.

    ``multiline`` reads CSV values that span lines (quoted line breaks); it
    makes each file a single split.
    """
    if fmt == "csv":
        return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multiline).schema(schema).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown export format: {fmt}")


@dataclass(frozen=True)
class BundleItem:
    """One table of an export bundle, built lazily so a failure can be skipped."""

    name: str
    description: str
    build: Callable[[], DataFrame]


def export_bundle(
    spark: SparkSession, items: list[BundleItem], out_dir: str, run_ts: dt.datetime, fmt: str = "csv",
    complete: bool = False,
) -> DataFrame:
    """Write every table under one run stamp and a manifest beside them.

    A table that cannot be built (missing input or column) is skipped and is
    absent from the manifest; with ``complete`` it fails the run instead. Rows
    are counted by an aggregation of their own, which reads few columns, so no
    table is held in memory. The manifest (name, description, rows, columns,
    file) is written as ``manifest_<stamp>`` and returned.
    """
    entries = []
    for item in items:
        try:
            df = item.build()
        except AnalysisException:
            if complete:
                raise
            continue
        path = write_snapshot(df, out_dir, item.name, run_ts, fmt)
        entries.append((item.name, item.description, df.count(), len(df.columns), path))
    manifest = spark.createDataFrame(
        entries, "name string, description string, rows bigint, columns int, file string"
    )
    write_snapshot(manifest, out_dir, "manifest", run_ts, fmt)
    return manifest


def append_rows(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns absent from the new rows are NULL.

    The result keeps the current table's columns and types.
    """
    extra = [c for c in new_rows.columns if c not in current.columns]
    if extra:
        raise ValueError(f"new rows carry unknown columns: {extra}")
    types = dict(current.dtypes)
    aligned = new_rows.select(*[F.col(c).cast(types[c]) for c in new_rows.columns])
    return current.unionByName(aligned, allowMissingColumns=True).select(*current.columns)


def write_version(df: DataFrame, base_dir: str, version: int) -> str:
    """Write a new version folder ``<base_dir>/version=<n>``; earlier ones stay.

    The folder must not exist, so the data being read is never overwritten.
    """
    path = f"{base_dir.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, base_dir: str, version: int, schema: StructType) -> DataFrame:
    """The dataset as of ``version``: the rows of all parts up to it."""
    parts = spark.read.schema(StructType([*schema.fields, StructField("version", IntegerType())])).parquet(base_dir)
    return parts.where(F.col("version") <= version).drop("version")


def append_versioned(current: DataFrame, new_rows: DataFrame, base_dir: str, version: int) -> DataFrame:
    """Append ``new_rows`` to ``current`` as a new version and return it.

    Only the new rows are written, to ``<base_dir>/version=<version>``, with
    the current table's columns and types. Nothing that exists is rewritten,
    so an append costs as much as its own rows and every earlier version stays
    readable with :func:`read_version`.
    """
    only_new = append_rows(current.limit(0), new_rows)
    path = write_version(only_new, base_dir, version)
    return current.unionByName(current.sparkSession.read.schema(current.schema).parquet(path))
