"""Audit, validation and look-back jobs agree with independent DuckDB SQL."""

import pytest

from staffwise.plans import bookings, capacity, deals
from tests.oracle import assert_same, duck

CASES = [
    (bookings.time_entries_history, bookings.TIME_ENTRIES_HISTORY_SQL),
    (bookings.time_entries_validation, bookings.TIME_ENTRIES_VALIDATION_SQL),
    (deals.deal_forecast_accuracy, deals.DEAL_FORECAST_ACCURACY_SQL),
    (capacity.pipeline_coverage_ratio, capacity.PIPELINE_COVERAGE_RATIO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
