"""Labour cost and pay adjustments agree with independent DuckDB SQL."""

import pytest

from staffwise.plans import costs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (costs.client_labour_cost, costs.CLIENT_LABOUR_COST_SQL), (costs.pay_adjustment_budget, costs.PAY_ADJUSTMENT_BUDGET_SQL),
], ids=["cost", "budget"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    assert df.count() > 10
    assert_same(df, duck(data_dir), sql)
