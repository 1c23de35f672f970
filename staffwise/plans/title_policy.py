"""Job titles in the HR data against the titles of the pay policy.

A title that the policy doesn't list gets no pay band, so a misspelt one costs its
holders theirs. The check names the title that was probably meant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.text import blank_to_null, norm_key
from staffwise.operators.spelling import closest_spellings
from staffwise.plans.bands import clean
from staffwise.sources.tables import read_table


def titles_in_use(*tables: tuple[DataFrame, str]) -> DataFrame:
    """Rows and people per title, case and spacing aside, over (table, title column) pairs.

    Rows are first counted per title and person, so a title that very many rows hold is
    reduced before it is shuffled.
    """
    rows = reduce(DataFrame.unionByName, [t.select(blank_to_null(norm_key(c)).alias("title"), "employee_number") for t, c in tables])
    held = rows.where(F.col("title").isNotNull()).groupBy("title", "employee_number").agg(F.count(F.lit(1)).alias("rows"))
    return held.groupBy("title").agg(F.sum("rows").alias("rows"), F.count("employee_number").alias("people"))


def check_titles(used: DataFrame, raw_bands: DataFrame) -> DataFrame:
    """A verdict per title: listed in the policy, misspelt (within two edits of one) or unknown."""
    listed = clean(raw_bands).select(F.explode("titles").alias("listed"))
    policy = listed.select(blank_to_null(norm_key("listed")).alias("policy_title")).where(F.col("policy_title").isNotNull()).distinct()
    marked = used.join(policy.withColumn("listed", F.lit(True)), F.col("title") == F.col("policy_title"), "left")
    meant = closest_spellings(marked.where(F.col("listed").isNull()), policy, "title", "policy_title").select(
        "title", F.col("policy_title").alias("meant"))
    return marked.join(meant, "title", "left").select(
        "title", "rows", "people",
        F.when(F.col("listed"), "listed").when(F.col("meant").isNotNull(), "misspelt").otherwise("unknown").alias("verdict"),
        F.coalesce("policy_title", "meant").alias("policy_title"))


def title_policy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every job title in the HR data, and the policy title it stands for."""
    used = titles_in_use((read_table(spark, data_dir, "pay_records"), "job_title"), (read_table(spark, data_dir, "leave_records"), "job_title"),
                         (read_table(spark, data_dir, "title_changes"), "title"))
    return check_titles(used, read_table(spark, data_dir, "pay_bands"))


TITLE_POLICY_CHECK_SQL = r"""
WITH t AS (SELECT job_title AS title, employee_number FROM pay_records UNION ALL SELECT job_title, employee_number FROM leave_records
           UNION ALL SELECT title, employee_number FROM title_changes),
u AS (SELECT lower(trim(regexp_replace(title, '\s+', ' ', 'g'))) AS title, count(*) AS rows, count(DISTINCT employee_number) AS people
      FROM t WHERE trim(regexp_replace(title, '\s+', ' ', 'g')) <> '' GROUP BY 1),
p AS (SELECT DISTINCT lower(trim(regexp_replace(x, '\s+', ' ', 'g'))) AS policy_title FROM (SELECT unnest(string_split(roles_titles, ',')) AS x FROM pay_bands)
      WHERE trim(x) <> ''),
m AS (SELECT title, policy_title, levenshtein(title, policy_title) AS edits FROM u, p),
b AS (SELECT title, min((edits, policy_title)) AS best FROM m WHERE edits <= 2 GROUP BY 1)
SELECT title, rows, people, CASE WHEN best IS NULL THEN 'unknown' WHEN best[1] = 0 THEN 'listed' ELSE 'misspelt' END AS verdict,
  best[2] AS policy_title FROM u LEFT JOIN b USING (title)
"""
