"""Incremental refresh of booked hours and leave totals as new files arrive.

Both jobs read a folder of Parquet files as a stream and run each time with
``availableNow``, processing whatever arrived since the last run and stopping.
Their progress and operator state live in a checkpoint under the state root,
so a stopped job restarts where it left off.

Exactly once, without a transactional table format: each micro-batch appends
what it changed to a log under its batch id, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it. The totals are then
renewed for the months that batch touched only, as sums over the log, and
written with dynamic partition overwrite so untouched months are left as they
are. The log merges its runs in levels, which keeps the cost of a batch level
however many came before. A batch without rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import leave_category, month_start
from staffwise.operators import latest_by
from staffwise.session import new_state_dir
from staffwise.streaming.log import BatchLog

HOURS = ("incurred_hours", "scheduled_hours", "total_hours")
ENTRY_COLUMNS = ("user_id", "entry_date", *HOURS, "updated_at")


def table_path(data_dir: str, table: str) -> str:
    """Where a stream finds a table, be it one Parquet file or a folder of them.

    File streams take a single file only through a pattern; this one matches nothing else.
    """
    return f"{data_dir}/{table}[.]parquet"


def source_stream(spark: SparkSession, source_dir: str, glob: str | None, max_files: int | None):
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema if glob else spark.read.parquet(
        source_dir
    ).schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _renew_months(changes: BatchLog, batch_id: int, rows: DataFrame, totals_dir: str) -> None:
    """Append a batch's changes and renew the totals of the months they touch.

    The touched months are a short list, so the log is read for these only.
    """
    written = changes.append(batch_id, rows)
    touched = [r.month for r in written.select("month").distinct().collect()]
    if not touched:
        return
    earlier = changes.before(batch_id, written.schema)
    every = written if earlier is None else written.unionByName(earlier)
    (
        changes.merge(every.where(F.col("month").isin(touched)))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(totals_dir)
    )


def refresh_booked_hours(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the person-month booked-hour totals up to date with new entry files.

    The stream's own state (a ``max_by`` aggregation per ``entry_id`` in
    update mode) holds the current version of every entry and emits, per
    batch, the current version of each entry the batch touched. Each batch:

    1. appends those versions to a log, which keeps the newest per entry as it
       merges its runs;
    2. finds the version that each entry had before in the log, reading only
       the range of entries that the batch touched;
    3. sums signed changes per person and month: the previous version's hours
       negated in its month and the new version's hours in its own, so a
       revision moves hours between months and a late row updates an old month;
    4. renews the totals of the touched months from all changes.

    NULL hours count as 0. Everything runs in the JVM.
    """
    entries = source_stream(spark, source_dir, glob, max_files_per_trigger)
    current = (
        entries.groupBy("entry_id")
        .agg(F.max_by(F.struct(*ENTRY_COLUMNS), "updated_at").alias("v"))
        .select("entry_id", "v.*")
    )

    def newest(rows: DataFrame) -> DataFrame:
        # In ranges of entries, so that a batch finds its entries in few places.
        return latest_by(rows, ["entry_id"], ["updated_at"]).repartitionByRange("entry_id").sortWithinPartitions("entry_id")

    def summed(rows: DataFrame) -> DataFrame:
        # Groups whose entries all moved away are kept with 0 entries, so their
        # month partition is rewritten; readers drop them.
        return rows.groupBy("user_id", "month").agg(
            *[F.sum(h).alias(h) for h in HOURS], F.sum("entries").alias("entries")
        )

    versions = BatchLog(spark, f"{state_root}/versions", newest)
    changes = BatchLog(spark, f"{state_root}/changes", summed)

    def side(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            "user_id", month_start("entry_date").alias("month"),
            *[(F.coalesce(F.col(h), F.lit(0.0)) * sign).alias(h) for h in HOURS],
            F.lit(sign).cast("bigint").alias("entries"),
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new = versions.append(batch_id, batch)
        earlier = versions.before(batch_id, new.schema)
        changed = side(new, 1)
        if earlier is not None:
            low, high = new.agg(F.min("entry_id"), F.max("entry_id")).first()
            earlier = earlier.where(F.col("entry_id").between(low, high))
            old = latest_by(earlier.join(new.select("entry_id"), "entry_id", "left_semi"), ["entry_id"], ["updated_at"])
            pair = new.select("entry_id", F.struct(*ENTRY_COLUMNS).alias("n")).join(
                old.select("entry_id", F.struct(*ENTRY_COLUMNS).alias("o")), "entry_id", "left")
            pair = pair.where(F.col("o").isNull() | (F.col("o.updated_at") < F.col("n.updated_at")))
            changed = side(pair.select("n.*"), 1).unionByName(side(pair.where(F.col("o").isNotNull()).select("o.*"), -1))
        _renew_months(changes, batch_id, summed(changed), f"{state_root}/totals")

    q = (
        current.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def booked_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """Current person-month totals kept by :func:`refresh_booked_hours`."""
    t = spark.read.parquet(f"{state_root}/totals")
    return t.where(F.col("entries") > 0).select("user_id", "month", *HOURS, "entries")


def bookings_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: stream the time entries into fresh state and return the totals."""
    root = new_state_dir(spark, "booked_hours")
    refresh_booked_hours(spark, table_path(data_dir, "time_entries"), root)
    return booked_totals(spark, root)


LEAVE_IDENTITY = ["full_name", "employee_number", "leave_type", "start_date", "departure_date", "used", "scheduled"]


def refresh_leave_totals(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring monthly leave totals by category up to date with new export batches.

    A record is its identity columns; a record sent again in a later batch
    under another sequence number is dropped by the stream's de-duplication
    state, which remembers every record seen.
    """
    leave = source_stream(spark, source_dir, glob, max_files_per_trigger)
    records = leave.where(F.col("start_date").isNotNull()).select(*LEAVE_IDENTITY).dropDuplicates(LEAVE_IDENTITY)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("month", "leave_category").agg(
            F.sum("used").alias("used"), F.sum("scheduled").alias("scheduled"), F.sum("records").alias("records")
        )

    changes = BatchLog(spark, f"{state_root}/changes", summed)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            month_start("start_date").alias("month"), leave_category("leave_type").alias("leave_category"),
            "used", "scheduled", F.lit(1).cast("bigint").alias("records"))
        _renew_months(changes, batch_id, summed(rows), f"{state_root}/totals")

    q = (
        records.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def leave_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """Current monthly leave totals kept by :func:`refresh_leave_totals`."""
    return spark.read.parquet(f"{state_root}/totals").select("month", "leave_category", "used", "scheduled", "records")


def leave_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: stream the leave export into fresh state and return the totals."""
    root = new_state_dir(spark, "leave_totals")
    refresh_leave_totals(spark, table_path(data_dir, "leave_records"), root)
    return leave_totals(spark, root)


# The batch results the streams must equal, in DuckDB SQL, for tests.

BOOKINGS_INCREMENTAL_REFRESH_SQL = """
WITH cur AS (SELECT DISTINCT * FROM time_entries t
             WHERE updated_at = (SELECT max(updated_at) FROM time_entries u WHERE u.entry_id = t.entry_id))
SELECT user_id, CAST(date_trunc('month', entry_date) AS DATE) AS month,
  coalesce(sum(incurred_hours), 0) AS incurred_hours, coalesce(sum(scheduled_hours), 0) AS scheduled_hours,
  coalesce(sum(total_hours), 0) AS total_hours, count(*) AS entries
FROM cur GROUP BY 1, 2
"""

LEAVE_BATCHES_STREAM_SQL = """
WITH r AS (SELECT DISTINCT full_name, employee_number, leave_type, start_date, departure_date, used, scheduled
           FROM leave_records WHERE start_date IS NOT NULL)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month,
  CASE WHEN leave_type IN ('Vacation', 'UAE Vacation', 'Work From Anywhere') THEN 'Vacation'
       WHEN leave_type IN ('Sick', 'UAE Sick Time') THEN 'Sick Leave'
       WHEN leave_type IN ('Parental Leave (UAE)', 'Prenatal Leave') THEN 'Parental Leave'
       WHEN leave_type IN ('Family Caregiver Leave', 'Family Caregiver Leave (UAE)', 'Bereavement') THEN 'Family Leave'
       ELSE 'Other' END AS leave_category,
  sum(used) AS used, sum(scheduled) AS scheduled, count(*) AS records
FROM r GROUP BY 1, 2
"""
