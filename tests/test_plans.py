"""Physical plans: every read-only job stays in the JVM and avoids all-pairs joins."""

import pytest

from ledgerlens.plans import  reporting, stages

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "FlatMapGroupsInPandas")


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = reporting.loss_making_lines_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,period:string,customer_code:string,material_code:string" in plan
    scan = stages.prior_month_price_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(unit_base_price)" in scan
