"""The streaming refreshes equal the batch computation, across stops and re-sent rows."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffwise.plans.bookings import booked_by_person_month
from staffwise.plans.common import current_entries
from staffwise.streaming import (
    arrival_profile, booked_totals, bookings_incremental_refresh, leave_batches_stream, leave_totals, refresh_arrival_profile,
    refresh_booked_hours, refresh_leave_totals, time_entries_arrival_profile,
)
from staffwise.streaming.log import FAN, BatchLog
from tests.oracle import _key, _norm, assert_same, duck
from staffwise.streaming.refresh import LEAVE_BATCHES_STREAM_SQL


def rows(df):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=_key)


def split_by(table, column, parts):
    """Split an Arrow table into ``parts`` files by ranges of ``column``."""
    order = pc.sort_indices(table, sort_keys=[(column, "ascending")])
    t = table.take(order)
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def test_booked_hours_stream_restarts_without_double_counting(spark, sf_small):
    table = pq.read_table(os.path.join(sf_small, "time_entries.parquet"))
    # Later versions arrive in later files, so revisions move hours between months.
    pieces = split_by(table, "updated_at", 3)
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="state-")
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(src, f"part{i}.parquet"))
    refresh_booked_hours(spark, src, state, max_files_per_trigger=1)
    partial = spark.read.parquet(*[os.path.join(src, f) for f in sorted(os.listdir(src))])
    assert rows(booked_totals(spark, state)) == rows(booked_by_person_month(current_entries(partial)))

    pq.write_table(pieces[2], os.path.join(src, "part2.parquet"))
    refresh_booked_hours(spark, src, state, max_files_per_trigger=1)
    want = rows(booked_by_person_month(current_entries(spark.read.parquet(os.path.join(sf_small, "time_entries.parquet")))))
    assert rows(booked_totals(spark, state)) == want

    # The same rows sent again change nothing.
    shutil.copy(os.path.join(src, "part1.parquet"), os.path.join(src, "part3.parquet"))
    refresh_booked_hours(spark, src, state)
    assert rows(booked_totals(spark, state)) == want


def test_leave_stream_counts_resent_records_once(spark, sf_small):
    table = pq.read_table(os.path.join(sf_small, "leave_records.parquet"))
    pieces = split_by(table, "batch_last_run", 2)
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="state-")
    pq.write_table(pieces[0], os.path.join(src, "b0.parquet"))
    refresh_leave_totals(spark, src, state)
    pq.write_table(pieces[1], os.path.join(src, "b1.parquet"))
    # A later export re-sends the first batch under new sequence numbers.
    resent = pieces[0].set_column(0, "seq", pc.add(pieces[0].column("seq"), 10_000_000))
    pq.write_table(resent, os.path.join(src, "b2.parquet"))
    refresh_leave_totals(spark, src, state, max_files_per_trigger=1)
    assert_same(leave_totals(spark, state), duck(sf_small), LEAVE_BATCHES_STREAM_SQL)


def test_an_empty_file_between_two_good_ones_changes_nothing(spark, sf_tiny):
    table = pq.read_table(os.path.join(sf_tiny, "time_entries.parquet"))
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="state-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "a.parquet"))
    refresh_booked_hours(spark, src, state)
    before = rows(booked_totals(spark, state))
    pq.write_table(table.slice(0, 0), os.path.join(src, "b.parquet"))
    refresh_booked_hours(spark, src, state)
    assert rows(booked_totals(spark, state)) == before
    pq.write_table(table.slice(half), os.path.join(src, "c.parquet"))
    refresh_booked_hours(spark, src, state)
    assert rows(booked_totals(spark, state)) == rows(booked_by_person_month(current_entries(spark.read.parquet(src))))


@pytest.mark.parametrize("job, table", [
    (bookings_incremental_refresh, "time_entries"),
    (leave_batches_stream, "leave_records"),
    (time_entries_arrival_profile, "time_entries"),
])
def test_jobs_stream_a_table_that_is_a_folder_of_files(spark, sf_tiny, scratch, job, table):
    whole = pq.read_table(os.path.join(sf_tiny, f"{table}.parquet"))
    os.makedirs(os.path.join(scratch, f"{table}.parquet"))
    for i, piece in enumerate(split_by(whole, whole.column_names[0], 3)):
        pq.write_table(piece, os.path.join(scratch, f"{table}.parquet", f"part-{i}.parquet"))
    # Merged sketches may estimate a little differently, depending on how rows are dealt.
    exact = F.expr("* EXCEPT (approx_distinct, approx_distinct_so_far)") if job is time_entries_arrival_profile else "*"
    assert rows(job(spark, scratch).select(exact)) == rows(job(spark, sf_tiny).select(exact))


def test_log_reads_every_batch_once_in_few_runs(spark, scratch):
    log = BatchLog(spark, scratch, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for batch in range(1000):
        held = [b for level, run in log.runs_before(batch) for b in range(run * FAN**level, (run + 1) * FAN**level)]
        assert sorted(held) == list(range(batch))
        assert len(log.runs_before(batch)) <= 4 * (FAN - 1)

    def rows_of_batch(b):
        return spark.createDataFrame([(k, b) for k in range(b % 3)], "k int, n long")

    most = 0
    for batch in range(20):
        # A batch repeated after a failure replaces what it wrote before.
        for _ in range(1 + (batch % 7 == 0)):
            schema = log.append(batch, rows_of_batch(batch)).schema
        before = log.before(batch + 1, schema)
        most = max(most, before.count())
        want = {k: sum(b for b in range(batch + 1) if k < b % 3) for k in range(2)}
        assert {r.k: r.n for r in log.merge(before).collect()} == {k: n for k, n in want.items() if n}
    assert most <= 12


def exact_profile(table):
    """The profile by plain counting."""
    out, seen = {}, {}
    months = sorted({str(m)[:7] for m in table.column("updated_at").to_pylist()})
    held = {m: [] for m in months}
    for row in table.to_pylist():
        held[str(row["updated_at"])[:7]].append(row)
    for m in months:
        for c in table.column_names:
            values = [r[c] for r in held[m] if r[c] is not None]
            seen.setdefault(c, set()).update(values)
            total = sum(values) if c.endswith("hours") and values else None
            out[m, c] = len(held[m]), len(held[m]) - len(values), total, len(set(values)), len(seen[c])
    return out


def test_arrival_profile_follows_files_in_any_order(spark, sf_tiny):
    table = pq.read_table(os.path.join(sf_tiny, "time_entries.parquet"))
    # Made-up order of arrival: the newest rows come first, a late file corrects earlier months.
    newer, older = reversed(split_by(table, "updated_at", 2))
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="state-")
    arrived = []
    for i, piece in enumerate([newer.slice(100), older, newer.slice(0, 100)]):
        pq.write_table(piece, os.path.join(src, f"part{i}.parquet"))
        arrived.append(piece)
        refresh_arrival_profile(spark, src, state)
        want = exact_profile(pa.concat_tables(arrived))
        got = {(str(r.arrival_month)[:7], r.column_name): r for r in arrival_profile(spark, state).collect()}
        assert got.keys() == want.keys()
        for key, (n, nulls, total, distinct, so_far) in want.items():
            r = got[key]
            assert (r.rows, r.nulls) == (n, nulls)
            assert r.value_sum == pytest.approx(total) if total is not None else r.value_sum is None
            assert abs(r.approx_distinct - distinct) <= max(2, distinct / 20)
            assert abs(r.approx_distinct_so_far - so_far) <= max(2, so_far / 20)
