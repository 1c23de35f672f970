"""A profile of the time entries that follows them as they arrive.

For every arrival month and column the profile keeps counts, sums and a sketch of the
distinct values. All of them merge, so each batch adds its own summary to the log and
rows are read once only. Late rows change their own month and, through the merged
sketches, what was known by the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions import month_start
from staffwise.session import new_state_dir
from staffwise.streaming.log import BatchLog
from staffwise.streaming.refresh import source_stream, table_path

#: Log2 of the registers of a sketch; the error of a distinct count is about 0.8 %.
SKETCH_SIZE = 14
KEYS = ("arrival_month", "column_name")
SUMMARY = "arrival_month date, column_name string, rows long, nulls long, value_sum double, seen binary"


def summary(rows: DataFrame) -> DataFrame:
    """Counts, sums and sketches per arrival month and column of ``rows``."""
    columns = [f for f in rows.schema.fields]
    found = rows.groupBy(month_start("updated_at").alias("arrival_month")).agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(
            F.lit(f.name).alias("column_name"), F.count_if(F.col(f.name).isNull()).alias("nulls"),
            (F.sum(f.name) if f.dataType.simpleString() == "double" else F.lit(None)).cast("double").alias("value_sum"),
            F.hll_sketch_agg(F.col(f.name).cast("string"), SKETCH_SIZE).alias("seen"),
        ).alias(f"_{i}") for i, f in enumerate(columns)])
    every = F.explode(F.array(*[f"_{i}" for i in range(len(columns))])).alias("c")
    return found.select("arrival_month", "rows", every).select("arrival_month", "c.column_name", "rows", "c.nulls", "c.value_sum", "c.seen")


def merged(summaries: DataFrame) -> DataFrame:
    """One summary per arrival month and column out of those of several batches."""
    return summaries.groupBy(*KEYS).agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.sum("value_sum").alias("value_sum"), F.hll_union_agg("seen").alias("seen"))


def refresh_arrival_profile(spark: SparkSession, source_dir: str, state_root: str, glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> None:
    """Add the entry files that arrived since the last run to the profile under ``state_root``."""
    log = BatchLog(spark, f"{state_root}/summaries", merged)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        done = log.append(batch_id, summary(batch))
        parts = [done, log.before(batch_id, done.schema)]
        whole = merged(parts[0] if parts[1] is None else parts[0].unionByName(parts[1]))
        # Named by its batch, so that a reader never sees a half-written profile.
        whole.write.mode("overwrite").parquet(f"{state_root}/profile/batch={batch_id}")

    query = source_stream(spark, source_dir, glob, max_files_per_trigger).writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def arrival_profile(spark: SparkSession, state_root: str) -> DataFrame:
    """The profile as it stands: per arrival month and column, what came and how much of it was new."""
    profiles = spark.read.schema(f"{SUMMARY}, batch long").parquet(f"{state_root}/profile")
    latest = profiles.where(F.col("batch") == profiles.agg(F.max("batch")).scalar())
    so_far = Window.partitionBy("column_name").orderBy("arrival_month")
    return latest.select(
        *KEYS, "rows", "nulls", "value_sum", F.hll_sketch_estimate("seen").alias("approx_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(so_far)).alias("approx_distinct_so_far"))


def time_entries_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: stream the time entries into a fresh profile, so that months with odd deliveries stand out."""
    root = new_state_dir(spark, "arrival_profile")
    refresh_arrival_profile(spark, table_path(data_dir, "time_entries"), root)
    return arrival_profile(spark, root)
