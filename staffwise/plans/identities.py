"""Who is who across the people tables.

Each table knows people by other identifiers: employee number, email or staff id. Rows
that hold several of them link these, and chains of such rows join up everything that
belongs to one person.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import norm_email
from staffwise.operators.groups import smallest_linked
from staffwise.sources.tables import read_table

#: Kinds of identifier; the first that a person has names them.
KINDS = ("number", "email", "staff_id")
#: Which column holds which kind, per table.
IDENTIFIERS = {
    "pay_records": {"number": "employee_number", "email": "work_email"},
    "staff": {"number": "employee_number", "email": "email", "staff_id": "id"},
    "title_changes": {"number": "employee_number"},
    "leave_records": {"number": "employee_number"},
    "org_assignments": {"email": "email"},
    "org_roster": {"email": "employee_email"},
}


def _node(kind: str, column: str) -> Column:
    """An identifier with its kind in front, so that a person's smallest node is the one that names them."""
    return F.concat(F.lit(f"{KINDS.index(kind)}"), norm_email(F.col(column).cast("string"), all_whitespace=True))


def mentions(tables: dict[str, DataFrame]) -> DataFrame:
    """The distinct sets of identifiers that rows of each table hold: source, nodes."""
    rows = [
        df.select(F.lit(name).alias("source"), F.array_compact(F.array(*[_node(k, c) for k, c in IDENTIFIERS[name].items()])).alias("nodes")).distinct()
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def identity_map(found: DataFrame) -> DataFrame:
    """One row per identifier in ``found`` with the key of its person and the tables that hold it."""
    links = found.where(F.size("nodes") > 1).select(
        F.element_at("nodes", 1).alias("a"), F.explode(F.slice("nodes", 2, len(KINDS))).alias("b")).distinct()
    held = found.select("source", F.explode("nodes").alias("node")).groupBy("node").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    every = held.join(smallest_linked(links), "node", "left").withColumn("person", F.coalesce("label", "node"))
    numbers = every.groupBy("person").agg(F.count_if(F.col("node").startswith("0")).alias("numbers"))

    def kind(node: str) -> Column:
        return F.element_at(F.array(*map(F.lit, KINDS)), F.substring(node, 1, 1).cast("int") + 1)

    return every.join(numbers, "person").select(
        kind("node").alias("kind"), F.expr("substring(node, 2)").alias("identifier"),
        F.concat(kind("person"), F.lit(":"), F.expr("substring(person, 2)")).alias("person_key"), "sources", "numbers")


def person_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: all identifiers of the people tables, and the person each belongs to."""
    return identity_map(mentions({name: read_table(spark, data_dir, name) for name in IDENTIFIERS}))
