"""Shared steps of the text operators: inputs, written intermediate tables, joins back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.session import new_state_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns the operators read, so scans prune the rest."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def id_remainder(parts: int) -> Column:
    """crc32 of the document id, written as text, modulo ``parts``: a stable fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def written(df: DataFrame, job: str, large_rows: bool = False) -> DataFrame:
    """``df`` as a table in the shared folder, read back.

    This cuts the lineage: a lost executor later costs a re-read, not a new
    computation, and a job that needs a result twice does its work once.

    Parquet holds a group of rows in memory, both to write and to read it, and looks at
    its size only after a hundred rows. With ``large_rows``, for rows of many megabytes,
    each row is a group of its own.
    """
    path = new_state_dir(df.sparkSession, job)
    writer = df.write.option("compression", "zstd")
    if large_rows:
        writer = writer.option("parquet.block.row.count.limit", 1)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``rejected``, all columns kept.

    Rows without an id cannot be rejected by id, so they stay.
    """
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
