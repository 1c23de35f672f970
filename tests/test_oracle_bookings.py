"""Booking jobs agree with independent DuckDB SQL."""

import pytest

from staffwise.plans import bookings as b
from tests.oracle import assert_same, duck

CASES = [
    (b.time_entries_current, b.TIME_ENTRIES_CURRENT_SQL),
    (b.booked_hours_person_month, b.BOOKED_HOURS_PERSON_MONTH_SQL),
    (b.late_entries_by_month, b.LATE_ENTRIES_BY_MONTH_SQL),
    (b.placeholder_demand_by_month, b.PLACEHOLDER_DEMAND_BY_MONTH_SQL),
    (b.client_hours_by_month, b.CLIENT_HOURS_BY_MONTH_SQL),
    (b.phase_burn, b.PHASE_BURN_SQL),
    (b.top_clients_by_hours, b.TOP_CLIENTS_BY_HOURS_SQL),
    (b.records_per_role, b.RECORDS_PER_ROLE_SQL),
    (b.role_domain_check, b.ROLE_DOMAIN_CHECK_SQL),
    (b.current_org_by_email, b.CURRENT_ORG_BY_EMAIL_SQL),
    (b.staffed_bookings, b.STAFFED_BOOKINGS_SQL),
    (b.org_match_coverage, b.ORG_MATCH_COVERAGE_SQL),
    (b.weekly_hours_by_person, b.WEEKLY_HOURS_BY_PERSON_SQL),
    (b.latest_entries_preview, b.LATEST_ENTRIES_PREVIEW_SQL),
    (b.approx_users_by_client_month, b.APPROX_USERS_BY_CLIENT_MONTH_SQL),
    (b.data_quality_report, b.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
