"""Title and org-history jobs agree with independent DuckDB SQL."""

import pytest

from staffwise.plans import org, titles
from tests.oracle import assert_same, duck

CASES = [
    (titles.comp_title_override, titles.COMP_TITLE_OVERRIDE_SQL),
    (titles.title_asof_backward, titles.TITLE_ASOF_BACKWARD_SQL),
    (titles.title_asof_forward, titles.TITLE_ASOF_FORWARD_SQL),
    (titles.title_neighbors, titles.TITLE_NEIGHBORS_SQL),
    (titles.title_misalignment_report, titles.TITLE_MISALIGNMENT_REPORT_SQL),
    (titles.employee_title_attributes, titles.EMPLOYEE_TITLE_ATTRIBUTES_SQL),
    (titles.title_normalization, titles.TITLE_NORMALIZATION_SQL),
    (titles.title_tenure, titles.TITLE_TENURE_SQL),
    (org.org_interval_coalesce, org.ORG_INTERVAL_COALESCE_SQL),
    (org.comp_org_units_at_date, org.COMP_ORG_UNITS_AT_DATE_SQL),
    (org.org_coverage_flags, org.ORG_COVERAGE_FLAGS_SQL),
    (org.mlt_transition_dates, org.MLT_TRANSITION_DATES_SQL),
    (org.comp_rows_before_transition, org.COMP_ROWS_BEFORE_TRANSITION_SQL),
    (org.org_intervals_closed, org.ORG_INTERVALS_CLOSED_SQL),
    (org.headcount_by_month_division, org.HEADCOUNT_BY_MONTH_DIVISION_SQL),
    (org.department_transfers_by_year, org.DEPARTMENT_TRANSFERS_BY_YEAR_SQL),
    (org.mlt_transition_pay, org.MLT_TRANSITION_PAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
