"""Pay records for modelling in which nobody can be singled out.

At least ``CROWD`` people share every published combination of traits. All records begin
as one group, and groups are divided for as long as every part keeps enough people. A
trait divides a group by its values: each value that enough people have becomes a part of
its own, the others stay together. In place of a record's own traits the release states
all values that occur in its group.

Groups are divided in parallel, one trait per round. Rounds work on the distinct traits of
each person and count people before anything is joined, so the first group, which holds
everybody, is spread over the cluster like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.text import blank_to_null, strip_ws
from staffwise.plans.common import with_effective_date
from staffwise.plans.privacy import row_filter
from staffwise.session import stored
from staffwise.sources.tables import read_table

CROWD = 10
#: Traits and the lists that state them; those that say most about pay are kept most exact.
TRAITS = {"level": "levels", "department": "departments", "pay_year": "pay_years", "office_location": "office_locations", "hire_year": "hire_years"}


def with_traits(pay: DataFrame) -> DataFrame:
    """Person, pay and traits of each record."""
    rows = with_effective_date(pay, "since")
    return rows.select(
        F.col("employee_number").alias("person"), "salary", "salary_currency",
        *[blank_to_null(strip_ws(c)).alias(c) for c in ("department", "office_location", "level")],
        F.year("start_date").alias("hire_year"), F.year("since").alias("pay_year"))


def _divided(members: DataFrame, crowd: int) -> DataFrame:
    """One round: each group divided by the first trait that can; ``trait`` is NULL where none can."""
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("trait"), F.col(t).cast("string").alias("value")) for i, t in enumerate(TRAITS)]))
    held = members.select("group", "person", values.alias("v")).select("group", "person", "v.trait", F.to_json(F.struct("v.value")).alias("value")).distinct()
    counts = held.groupBy("group", "trait", "value").agg(F.count(F.lit(1)).alias("people"))
    few = counts.where(F.col("people") < crowd)
    others = held.join(few, ["group", "trait", "value"], "left_semi").select("group", "trait", "person").distinct().groupBy(
        "group", "trait").agg(F.count(F.lit(1)).alias("others"))
    enough = counts.where(F.col("people") >= crowd).groupBy("group", "trait").agg(
        F.count(F.lit(1)).alias("parts"), F.min(F.struct("people", "value")).alias("least"), F.collect_list("value").alias("alone"))
    ways = enough.join(others, ["group", "trait"], "left").withColumn("others", F.coalesce("others", F.lit(0)))
    ways = ways.where((F.col("parts") > 1) | (F.col("others") >= crowd))
    # Too few others to stand on their own are joined by the smallest part.
    short = (F.col("others") > 0) & (F.col("others") < crowd)
    alone = F.when(short, F.array_remove("alone", F.col("least.value"))).otherwise(F.col("alone"))
    way = ways.groupBy("group").agg(F.min_by(F.struct("trait", alone.alias("alone")), "trait").alias("way"))
    own = F.element_at(F.array(*[F.to_json(F.struct(F.col(t).cast("string").alias("value"))) for t in TRAITS]), F.col("way.trait") + 1)
    part = F.when(F.array_contains("way.alone", own), own)
    return members.join(way, "group", "left").select(
        F.when(F.col("way").isNull(), F.col("group")).otherwise(F.md5(F.to_json(F.struct("group", "way.trait", part.alias("part"))))).alias("group"),
        *[c for c in members.columns if c != "group"], F.col("way.trait").alias("trait"))


def anonymous_groups(records: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The group of each person's distinct traits: group, person and the traits. Fewer than ``crowd`` people give no rows."""
    members = stored(records.select("person", *TRAITS).distinct().withColumn("group", F.lit("all")), "release_groups")
    if members.select("person").distinct().count() < crowd:
        return members.limit(0)
    while True:
        divided = stored(_divided(members, crowd), "release_groups")
        members = divided.drop("trait")
        if divided.where(F.col("trait").isNotNull()).isEmpty():
            return members


def _values(trait: str) -> Column:
    """All values of a trait in a group, in order, NULL first."""
    return F.transform(F.sort_array(F.collect_set(F.struct(trait))), lambda v: v[trait])


def release(records: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Salaries with the traits of their groups; raises if a group has fewer than ``crowd`` people."""
    members = anonymous_groups(records, crowd)
    groups = stored(members.groupBy("group").agg(
        F.count_distinct("person").alias("people"), *[_values(t).alias(name) for t, name in TRAITS.items()]), "release_lists")
    exposed = groups.where(F.col("people") < crowd).count()
    if exposed:
        raise ValueError(f"{exposed} groups have fewer than {crowd} people; nothing is released")
    same = [records[c].eqNullSafe(members[c]) for c in ("person", *TRAITS)]
    return records.join(members, same).select("group", records["salary"], records["salary_currency"]).join(groups, "group").select(
        "departments", "office_locations", "levels", "hire_years", "pay_years", "salary", "salary_currency")


def pay_release_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the pay records of the sanitised export, written so that at least ten people share all stated traits."""
    pay = read_table(spark, data_dir, "pay_records")
    return stored(release(with_traits(pay.where(row_filter(pay)))), "pay_release")
