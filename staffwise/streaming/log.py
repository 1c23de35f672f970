"""What arrived in numbered batches, merged in levels.

Every batch writes one run. Each time eight runs of a level are complete they are merged
into one of the next level, so a reader of any number of batches opens at most seven
runs per level. Which runs hold the batches before a given one follows from its number
alone. No list of runs is kept that a failure could leave behind, and a batch that is
repeated after a failure replaces exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FAN = 8


class BatchLog:
    """Runs of rows below ``root``; ``merge`` reduces the rows of several runs to those still needed."""

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.merge = spark, root, merge

    def _path(self, level: int, run: int) -> str:
        return f"{self.root}/level={level}/run={run}"

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """Level and number of the runs that hold all batches before ``batch_id``."""
        runs, level = [], 0
        while batch_id:
            runs += [(level, run) for run in range(batch_id - batch_id % FAN, batch_id)]
            batch_id, level = batch_id // FAN, level + 1
        return runs

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows, complete the levels it completes, and return the rows as written.

        Batches are numbered from 0 without gaps; one without rows is appended as well.
        """
        rows.write.mode("overwrite").parquet(self._path(0, batch_id))
        level, last = 0, batch_id
        while (last + 1) % FAN == 0:
            parts = [self._path(level, run) for run in range(last + 1 - FAN, last + 1)]
            level, last = level + 1, last // FAN
            merged = self.merge(self._read(parts, rows.schema))
            merged.select(*rows.columns).write.mode("overwrite").parquet(self._path(level, last))
        return self._read([self._path(0, batch_id)], rows.schema)

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def before(self, batch_id: int, schema: StructType) -> DataFrame | None:
        """Rows of all batches before ``batch_id``; None for the first batch."""
        runs = self.runs_before(batch_id)
        return self._read([self._path(*run) for run in runs], schema) if runs else None
