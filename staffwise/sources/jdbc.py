"""Parallel reads from a relational database."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class SourceConfigError(ValueError):
    """The database source or its credentials are missing."""


def read_jdbc(
    spark: SparkSession,
    url: str | None,
    table: str | None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int = 8,
    user: str | None = None,
    password: str | None = None,
    user_env: str = "DB_USER",
    password_env: str = "DB_PASSWORD",
    driver: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table over JDBC, split across tasks by a partition column.

    The bounds only decide how the column's range is cut into
    ``num_partitions`` slices; rows outside them still land in the first or
    last slice, so none is lost or read twice. Credentials come from the
    arguments or the named environment variables; a missing URL, table or
    credential raises ``SourceConfigError`` before anything connects.
    """
    if not url or not table:
        raise SourceConfigError("a JDBC url and a table are required")
    user = user if user is not None else os.environ.get(user_env)
    password = password if password is not None else os.environ.get(password_env)
    if user is None or password is None:
        raise SourceConfigError(f"database credentials missing: pass them or set {user_env} and {password_env}")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("user", user)
        .option("password", password)
        .option("fetchsize", fetch_size)
    )
    if driver:
        reader = reader.option("driver", driver)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            raise SourceConfigError("a partition column needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()
