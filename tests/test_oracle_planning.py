"""Deal, calendar and capacity jobs agree with independent DuckDB SQL."""

import pytest

from staffwise.plans import calendar as cal
from staffwise.plans import capacity as cap
from staffwise.plans import deals as dl
from tests.oracle import assert_same, duck

CASES = [
    (dl.weighted_deals_by_month, dl.WEIGHTED_DEALS_BY_MONTH_SQL),
    (dl.deals_by_partner, dl.DEALS_BY_PARTNER_SQL),
    (dl.deal_schedule_monthly_spread, dl.DEAL_SCHEDULE_MONTHLY_SPREAD_SQL),
    (cal.calendar_ingest, cal.CALENDAR_INGEST_SQL),
    (cal.calendar_hours_check, cal.CALENDAR_HOURS_CHECK_SQL),
    (cap.capacity_by_person_month, cap.CAPACITY_BY_PERSON_MONTH_SQL),
    (cap.capacity_rollup, cap.CAPACITY_ROLLUP_SQL),
    (cap.bench_people_month, cap.BENCH_PEOPLE_MONTH_SQL),
    (cap.deals_vs_free_capacity, cap.DEALS_VS_FREE_CAPACITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
