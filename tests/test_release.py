"""Released pay records keep every law of the release."""

import os
from collections import defaultdict

import pytest

from staffwise.plans import release
from staffwise.plans.privacy import row_filter
from staffwise.sources.tables import read_table

LISTS = ["departments", "office_locations", "levels", "hire_years", "pay_years"]
TRAITS = ["department", "office_location", "level", "hire_year", "pay_year"]


@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_every_group_is_a_crowd_and_none_can_be_divided(spark, sf_small, which):
    data_dir = os.path.join(os.path.dirname(sf_small), which)
    pay = read_table(spark, data_dir, "pay_records")
    records = release.with_traits(pay.where(row_filter(pay))).collect()
    released = release.pay_release_anonymous(spark, data_dir).collect()
    groups = defaultdict(list)
    for r in released:
        groups[tuple(tuple(r[name]) for name in LISTS)].append((r.salary, r.salary_currency))
    assert len(groups) > 5
    # Each record fits exactly one group.
    fitting, sets = defaultdict(list), {g: [set(values) for values in g] for g in groups}
    for r in records:
        own = [r[t] for t in TRAITS]
        homes = [g for g, held in sets.items() if all(v in values for v, values in zip(own, held, strict=True))]
        assert len(homes) == 1
        fitting[homes[0]].append(r)
    for group, members in fitting.items():
        assert sorted(groups[group], key=str) == sorted([(r.salary, r.salary_currency) for r in members], key=str)
        assert len({r.person for r in members}) >= 10
        for trait, values in zip(TRAITS, group, strict=True):
            assert list(values) == sorted({r[trait] for r in members}, key=lambda v: (v is not None, v))
            for value in values:
                inside = {r.person for r in members if r[trait] == value}
                outside = {r.person for r in members if r[trait] != value}
                assert len(inside) < 10 or len(outside) < 10


def test_too_few_people_release_nothing(spark):
    rows = [(f"E{i % 9}", 1, "USD", "a", "b", "c", 2020, 2021) for i in range(40)]
    records = spark.createDataFrame(rows, "person string, salary int, salary_currency string, department string, office_location string, level string, hire_year int, pay_year int")
    assert release.release(records).collect() == []
