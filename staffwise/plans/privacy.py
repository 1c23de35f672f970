"""Privacy-minded exports: drop excluded rows and sensitive-looking columns.

Columns are removed by name alone: a header that, lower-cased with
underscores read as spaces, contains a sensitive keyword goes. Cell values are
never inspected and salary stays, so this is data minimisation, not
anonymisation. Row filters drop excluded divisions and old hires.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import SENSITIVE_KEYWORDS
from staffwise.sources.tables import read_table


@dataclass(frozen=True)
class SanitizeConfig:
    """What a sanitised export keeps.

    ``include_divisions`` overrides ``exclude_divisions``; both compare
    lower-cased but untrimmed. ``min_start_date`` is inclusive and must be an
    ISO date. ``keep`` names columns never removed.
    """

    exclude_divisions: tuple[str, ...] = ("mlt", "internal partners")
    include_divisions: tuple[str, ...] = ()
    division_column: str = "division"
    date_column: str = "start_date"
    min_start_date: str | dt.date = "2017-01-01"
    keywords: tuple[str, ...] = SENSITIVE_KEYWORDS
    extra_keywords: tuple[str, ...] = ()
    keep: tuple[str, ...] = ()
    whole_words: bool = False

    def cutoff(self) -> dt.date:
        if isinstance(self.min_start_date, dt.date):
            return self.min_start_date
        try:
            return dt.date.fromisoformat(str(self.min_start_date).strip())
        except ValueError as e:
            raise ValueError(f"unparseable cutoff date: {self.min_start_date!r}") from e


def _header(name: str) -> str:
    return name.strip().lower().replace("_", " ")


def sensitive_columns(columns: Iterable[str], config: SanitizeConfig = SanitizeConfig()) -> list[str]:
    """Columns whose normalised header contains a keyword; ``keep`` wins."""
    words = [k.lower() for k in (*config.keywords, *config.extra_keywords)]
    keep = {_header(k) for k in config.keep}
    out = []
    for c in columns:
        h = _header(c)
        if h in keep:
            continue
        if config.whole_words:
            hit = any(re.search(rf"(?<![a-z0-9]){re.escape(w)}(?![a-z0-9])", h) for w in words)
        else:
            hit = any(w in h for w in words)
        if hit:
            out.append(c)
    return out


def row_filter(df: DataFrame, config: SanitizeConfig = SanitizeConfig()) -> Column:
    """Keep condition for the rows of one table; parts apply when the column exists."""
    cond = F.lit(True)
    if config.division_column in df.columns:
        div = F.lower(F.col(config.division_column))
        if config.include_divisions:
            cond = cond & div.isin(*[d.lower() for d in config.include_divisions])
        else:
            # A missing division is kept: NOT IN alone would drop it.
            cond = cond & (div.isNull() | ~div.isin(*[d.lower() for d in config.exclude_divisions]))
    if config.date_column in df.columns:
        c = F.col(config.date_column)
        d = c if dict(df.dtypes)[config.date_column] == "date" else F.try_to_date(F.trim(c.cast("string")), "yyyy-MM-dd")
        cond = cond & F.coalesce(d >= F.lit(config.cutoff()), F.lit(False))
    return cond


def sanitize_table(df: DataFrame, config: SanitizeConfig = SanitizeConfig()) -> tuple[DataFrame, list[str]]:
    """The cleaned table and the names of the removed columns."""
    removed = sensitive_columns(df.columns, config)
    kept = [c for c in df.columns if c not in removed]
    return df.where(row_filter(df, config)).select(*kept), removed


def sanitize(
    tables: dict[str, DataFrame],
    config: SanitizeConfig = SanitizeConfig(),
    out_dir: str | None = None,
    dry_run: bool = True,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Sanitise named tables ("sheets") and report what went from each.

    The report has one row per sheet: removed columns sorted and joined by
    ``'; '``, rows before and rows kept, both counted in one aggregation of
    the sheet. Unless ``dry_run``, the cleaned sheets are written as Parquet
    under ``out_dir/<sheet>`` and the report as CSV under ``out_dir/_report``.
    """
    config.cutoff()
    cleaned, reports = {}, []
    for sheet, df in tables.items():
        out, removed = sanitize_table(df, config)
        cleaned[sheet] = out
        reports.append(
            df.agg(F.count(F.lit(1)).alias("original_rows"), F.count_if(row_filter(df, config)).alias("kept_rows"))
            .select(
                F.lit(sheet).alias("sheet"),
                F.lit("; ".join(sorted(removed))).alias("removed_columns"),
                "original_rows",
                "kept_rows",
            )
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    if not dry_run:
        if not out_dir:
            raise ValueError("out_dir is needed unless dry_run")
        for sheet, df in cleaned.items():
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{sheet}")
        report.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out_dir.rstrip('/')}/_report")
    return cleaned, report


def sanitize_comp_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the pay records as they may leave the HR system."""
    cleaned, _ = sanitize({"pay_records": read_table(spark, data_dir, "pay_records")})
    return cleaned["pay_records"]


def sanitize_report(spark: SparkSession, data_dir: str, sheets: Sequence[str] = ("pay_records", "leave_records", "staff")) -> DataFrame:
    """Job: removal report for a sanitised export of several tables."""
    _, report = sanitize({s: read_table(spark, data_dir, s) for s in sheets})
    return report


# The same results in DuckDB SQL, for tests.

SANITIZE_COMP_EXPORT_SQL = """
SELECT job_title, division, department, office_location, level, step, salary, salary_currency, type,
  employee_type, user_status, start_date, salary_start_date, salary_end_date
FROM pay_records
WHERE (division IS NULL OR lower(division) NOT IN ('mlt', 'internal partners')) AND start_date >= DATE '2017-01-01'
"""

SANITIZE_REPORT_SQL = """
SELECT 'pay_records' AS sheet,
  'employee_number; first_name; last_name; salary_notes; work_email' AS removed_columns,
  count(*) AS original_rows,
  count(*) FILTER (WHERE (division IS NULL OR lower(division) NOT IN ('mlt', 'internal partners'))
                   AND start_date >= DATE '2017-01-01') AS kept_rows
FROM pay_records
UNION ALL
SELECT 'leave_records', 'employee_number; first_name; full_name; last_name', count(*),
  count(*) FILTER (WHERE start_date >= DATE '2017-01-01') FROM leave_records
UNION ALL
SELECT 'staff', 'email; employee_number; first_name; last_name', count(*),
  count(*) FILTER (WHERE division IS NULL OR lower(division) NOT IN ('mlt', 'internal partners')) FROM staff
"""
