"""Round trips and failure modes of the sources and sinks."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staffwise.plans import calendar, privacy
from staffwise.plans.bookings import booked_by_person_month
from staffwise.plans.common import current_entries
from staffwise.plans.roster import bundle_items
from staffwise.sources.exports import (
    BundleItem,
    append_rows,
    append_versioned,
    export,
    export_bundle,
    read_export,
    read_version,
    write_snapshot,
    write_version,
)
from staffwise.sources.files import read_calendars, read_csv
from staffwise.sources.jdbc import SourceConfigError, read_jdbc
from staffwise.sources.tables import read_table
from tests.test_streaming import rows

RUN = dt.datetime(2026, 7, 1, 9, 30, 5)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_round_trip(spark, sf_tiny, scratch, fmt):
    table = booked_by_person_month(current_entries(read_table(spark, sf_tiny, "time_entries")))
    path = os.path.join(scratch, fmt)
    export(table, path, fmt)
    assert rows(read_export(spark, path, table.schema, fmt)) == rows(table)


def test_snapshot_is_stamped_and_never_replaced(spark, scratch):
    df = spark.range(3)
    path = write_snapshot(df, scratch, "report", RUN)
    assert path.endswith("report_20260701_093005")
    assert spark.read.option("header", True).csv(path).count() == 3
    with pytest.raises(Exception):
        write_snapshot(df, scratch, "report", RUN)


def test_bundle_skips_failed_tables_and_counts_rows(spark, sf_tiny, scratch):
    items = bundle_items(lambda name: read_table(spark, sf_tiny, name))
    broken = BundleItem("broken", "needs a column that is not there", lambda: spark.range(2).select("missing"))
    manifest = {r.name: r for r in export_bundle(spark, [*items, broken], scratch, RUN).collect()}
    assert set(manifest) == {"staffed_bookings", "leadership_users", "org_units"}
    for r in manifest.values():
        back = spark.read.option("header", True).csv(r.file)
        assert back.count() == r.rows and len(back.columns) == r.columns
        assert r.file.endswith(f"{r.name}_20260701_093005")
    assert os.path.isdir(os.path.join(scratch, "manifest_20260701_093005"))


def test_append_versioned_keeps_previous_version(spark, sf_tiny, scratch):
    src = os.path.join(scratch, "leave_v1")
    read_table(spark, sf_tiny, "leave_records").select("seq", "full_name", "used").write.parquet(src)
    current = spark.read.parquet(src)
    new = spark.createDataFrame([(10**9, 2.0)], "seq bigint, used double")
    out = append_versioned(current, new, os.path.join(scratch, "leave"), 2)
    assert out.count() == current.count() + 1
    assert out.where(F.col("seq") == 10**9).first().full_name is None
    assert spark.read.parquet(src).count() == current.count()
    empty = append_rows(current, new.limit(0))
    assert rows(empty) == rows(current)
    with pytest.raises(Exception):
        append_versioned(current, new, os.path.join(scratch, "leave"), 2)


def test_append_rejects_unknown_columns(spark):
    cur = spark.createDataFrame([(1,)], "seq bigint")
    with pytest.raises(ValueError):
        append_rows(cur, spark.createDataFrame([(1, "x")], "seq bigint, other string"))


def test_jdbc_fails_clearly_without_source_or_credentials(spark, monkeypatch):
    monkeypatch.delenv("DB_USER", raising=False)
    monkeypatch.delenv("DB_PASSWORD", raising=False)
    with pytest.raises(SourceConfigError):
        read_jdbc(spark, None, "pay_records")
    with pytest.raises(SourceConfigError, match="credentials"):
        read_jdbc(spark, "jdbc:postgresql://db.invalid/hr", "pay_records")
    with pytest.raises(SourceConfigError, match="bounds"):
        read_jdbc(spark, "jdbc:postgresql://db.invalid/hr", "pay_records", partition_column="id", user="u", password="p")


def test_read_calendars_conforms_both_layouts(spark, scratch):
    # Made-up calendar rows in the two regional layouts.
    us = os.path.join(scratch, "us.csv")
    with open(us, "w") as f:
        f.write("Month,Start Date,End Date,Holiday #1,Holiday #2,Holiday #3,Holiday #4,Net Working Hours,Column_9,"
                "First Closure Day,Billable Days,Total Closures,Column_13\n")
        f.write("2025-12-01,2025-12-01,2025-12-31,2025-12-25,,,,153,,12-24-2025,240,1,note\n")
        f.write("2026-01-01,2025-01-01,2025-01-31,2026-01-01,2026-01-19,,,171,,,,,x\n")
    uae = os.path.join(scratch, "uae.csv")
    with open(uae, "w") as f:
        f.write("Month,Start Date,End Date,Holiday #1,Holiday #2,Holiday #3,Holiday #4,Holiday #5,Net Working Hours,"
                "Working Days,Column_11,Column_12,First Closure Day,Billable Days,Total Closures,Column_16\n")
        f.write("2026-01-01,2026-01-01,2026-01-31,2026-01-01,,,,,nineteen,21,,,,,,\n")
    cal = calendar.conform(read_calendars(spark, {"US": us, "UAE": uae}))
    got = {(r.region, r.month): r for r in cal.collect()}
    assert set(got) == {("US", dt.date(2025, 12, 1)), ("US", dt.date(2026, 1, 1)), ("UAE", dt.date(2026, 1, 1))}
    assert got[("US", dt.date(2025, 12, 1))].first_closure_day == dt.date(2025, 12, 24)
    assert got[("US", dt.date(2026, 1, 1))].holidays == [dt.date(2026, 1, 1), dt.date(2026, 1, 19)]
    assert got[("UAE", dt.date(2026, 1, 1))].net_working_hours is None
    assert got[("UAE", dt.date(2026, 1, 1))].working_days == 21


def test_calendar_write_rejects_repeated_months(spark, sf_tiny, scratch):
    cal = calendar.conform(read_table(spark, sf_tiny, "work_calendar"))
    calendar.write_calendar(cal, os.path.join(scratch, "ok"))
    with pytest.raises(calendar.DuplicateMonthError):
        calendar.write_calendar(cal.unionByName(cal.limit(1)), os.path.join(scratch, "bad"))


def test_sanitize_writes_tables_and_report(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "clean")
    cleaned, report = privacy.sanitize({"pay_records": read_table(spark, sf_tiny, "pay_records")}, out_dir=out, dry_run=False)
    back = spark.read.parquet(os.path.join(out, "pay_records"))
    assert "work_email" not in back.columns and back.count() == cleaned["pay_records"].count()
    rep = spark.read.option("header", True).csv(os.path.join(out, "_report")).first()
    assert rep.removed_columns == "employee_number; first_name; last_name; salary_notes; work_email"


def test_report_exports(spark, sf_tiny, scratch):
    from staffwise.plans import bookings, leave, titles

    path = titles.export_misalignment_report(spark, sf_tiny, scratch, RUN)
    assert path.endswith("title_misalignment_report_20260701_093005")
    assert spark.read.option("header", True).option("multiLine", True).csv(path).count() == \
        titles.title_misalignment_report(spark, sf_tiny).count()
    with pytest.raises(Exception):
        titles.export_misalignment_report(spark, sf_tiny, scratch, RUN)
    manifest = leave.export_leave_reports(spark, sf_tiny, os.path.join(scratch, "leave"), RUN)
    assert {r.name for r in manifest.collect()} == {"leave_detail", "leave_person_month", "leave_month_totals"}
    staffed, coverage = bookings.export_staffed_bookings(spark, sf_tiny, os.path.join(scratch, "staffed"), RUN)
    assert {r.name for r in staffed.collect()} == {"staffed_bookings", "leadership_users"}
    assert coverage.count() > 0


def test_role_check_rejects_other_roles(spark):
    from staffwise.plans.bookings import UnexpectedRoleError, check_roles

    check_roles(spark.createDataFrame([("Tech",), ("Design",)], "role string"))
    with pytest.raises(UnexpectedRoleError):
        check_roles(spark.createDataFrame([("Tech",), ("Tech ",)], "role string"))


def test_read_csv_snake_cases_headers_and_keeps_quoted_line_breaks(spark, scratch):
    from staffwise.sources.files import read_csv, snake

    path = os.path.join(scratch, "bands.csv")
    # Made-up band rows; one header holds a line break, as exported sheets can.
    with open(path, "w") as f:
        f.write('Comp Group,"Annual Salary\nUSD",Roles/ Titles\n')
        f.write('G1,"$120,000","Designer, Senior Designer"\n')
        f.write('G2,TBD,"Analyst"\n')
    df = read_csv(spark, path, multiline=True)
    assert df.columns == ["comp_group", "annual_salary_usd", "roles_titles"]
    assert [tuple(r) for r in df.collect()] == [("G1", "$120,000", "Designer, Senior Designer"), ("G2", "TBD", "Analyst")]
    assert snake("Holiday #1") == "holiday_1" and snake("  ") == "column"


def test_bundle_leaves_out_tables_with_a_missing_input_unless_it_must_be_complete(spark, sf_tiny, scratch):
    def table(name):
        return read_table(spark, sf_tiny if name != "org_roster" else scratch, name)

    manifest = export_bundle(spark, bundle_items(table), os.path.join(scratch, "a"), RUN)
    assert [r.name for r in manifest.collect()] == ["leadership_users"]
    with pytest.raises(AnalysisException):
        export_bundle(spark, bundle_items(table), os.path.join(scratch, "b"), RUN, complete=True)


def test_csv_keeps_padding_quotes_tabs_and_empty_text(spark, scratch):
    texts = ["CONSULTING ", "  left", "tab\t", 'say "hi"', "a,b", "back\\slash", "", None, '"']
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    export(table, os.path.join(scratch, "t"), "csv")
    assert rows(read_export(spark, os.path.join(scratch, "t"), table.schema)) == rows(table)


def test_read_csv_finds_columns_by_header(spark, scratch):
    for name, text in {"a": "First Name,Last Name,Pay\nAda,Low,3\n", "b": "Pay,Last Name,First Name\n3,Low,Ada\n"}.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(text)
        got = read_csv(spark, os.path.join(scratch, f"{name}.csv"), "first_name string, last_name string, pay int")
        assert [tuple(r) for r in got.collect()] == [("Ada", "Low", 3)]


def test_calendar_closure_days_are_found_in_spare_columns(spark, scratch):
    # Made-up rows of a calendar whose later columns moved to the left.
    path = os.path.join(scratch, "uae.csv")
    with open(path, "w") as f:
        f.write("Month,Start Date,End Date,Net Working Hours,Working Days,Column_11,Column_12,First Closure Day\n"
                "2024-12-01,2024-12-01,2024-12-31,135,20,12-25-2024,235,\n2023-12-01,2023-12-01,2023-12-31,135,20,,,12-24-2023\n")
    got = {str(r.month): r.first_closure_day for r in read_calendars(spark, {"UAE": path}).collect()}
    assert got == {"2024-12-01": "12-25-2024", "2023-12-01": "12-24-2023"}


def test_appends_write_only_their_rows_and_keep_every_version(spark, scratch):
    base = os.path.join(scratch, "v")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "seq int, name string")
    write_version(first, base, 1)
    second = append_versioned(read_version(spark, base, 1, first.schema), spark.createDataFrame([(3,)], "seq int"), base, 2)
    assert spark.read.parquet(f"{base}/version=2").count() == 1
    assert rows(read_version(spark, base, 1, first.schema)) == rows(first)
    assert rows(read_version(spark, base, 2, first.schema)) == rows(second)
    assert second.count() == 3
