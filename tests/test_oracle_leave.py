"""Leave jobs agree with independent DuckDB SQL."""

import pytest

from staffwise.plans import leave as lv
from tests.oracle import assert_same, duck

CASES = [
    (lv.leave_detail, lv.LEAVE_DETAIL_SQL),
    (lv.leave_month_window, lv.LEAVE_MONTH_WINDOW_SQL),
    (lv.leave_person_month, lv.LEAVE_PERSON_MONTH_SQL),
    (lv.leave_month_totals, lv.LEAVE_MONTH_TOTALS_SQL),
    (lv.leave_person_month_clock, lv.LEAVE_PERSON_MONTH_CLOCK_SQL),
    (lv.leave_prorated_person_month, lv.LEAVE_PRORATED_PERSON_MONTH_SQL),
    (lv.leave_overlap_report, lv.LEAVE_OVERLAP_REPORT_SQL),
    (lv.leave_absence_spells, lv.LEAVE_ABSENCE_SPELLS_SQL),
    (lv.leave_type_counts, lv.LEAVE_TYPE_COUNTS_SQL),
    (lv.leave_roster_match_counts, lv.LEAVE_ROSTER_MATCH_COUNTS_SQL),
    (lv.leave_balance_by_year, lv.LEAVE_BALANCE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
