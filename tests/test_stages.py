"""Forecast stage jobs against their DuckDB statements."""

import pytest

from ledgerlens.plans import stages as st
from tests.conftest import assert_same_rows

NAMES = [
    "restore_revenue", "base_price_revenue", "markup_revenue", "two_invoice_revenue", "two_invoice_fee",
    "two_invoice_by_province", "effective_fee_overrides", "base_price_winner", "base_price_history",
    "prior_month_price", "customer_switch_price", "unpriced_general_lines", "current_discount_totals",
    "allocate_current_discount", "cross_period_totals", "allocate_cross_discount", "allocate_freight",
    "unallocated_pools", "margin_basis", "agri_deduction", "cost_of_sales", "period_expenses",
    "selling_expenses", "source_restatements", "late_source_lines", "source_link", "orphan_srcid_lines",
    "customer_name_variants", "source_link_recovery", "price_match_precheck", "period_expense_reconcile", "pool_coverage",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stage_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job = getattr(st, f"{name}_job")
    sql = getattr(st, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_reconcile_reports_one_sided_and_null_differences(spark):
    from ledgerlens.operators.checks import reconcile

    e = spark.createDataFrame([(1, 5, None), (2, 6, 1), (3, 7, 2)], "k long, a int, b int")
    a = spark.createDataFrame([(1, 5, None), (2, 6, None), (4, 8, 3)], "k long, a int, b int")
    got = {r.k: (r.side, list(r.differing_columns)) for r in reconcile(e, a, "k", ["a", "b"]).collect()}
    assert got == {2: ("both", ["b"]), 3: ("expected_only", ["a", "b"]), 4: ("actual_only", ["a", "b"])}


def test_late_lines_do_not_depend_on_the_session_time_zone(spark, sf_small):
    base = {tuple(r) for r in st.late_source_lines_job(spark, sf_small).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        shifted = {(r.id, r.period, r.days_late) for r in st.late_source_lines_job(spark, sf_small).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(i, p, d) for i, _t, p, d in base} == shifted


def test_category_scope_keeps_only_named_categories(spark):
    from ledgerlens.operators.pricing import category_scope

    df = spark.createDataFrame([(1, "普药非新特药"), (2, "新特药"), (3, None), (4, "other")], "line_id long, category string")
    assert sorted(r.line_id for r in category_scope(df).collect()) == [1, 2]
    assert [r.line_id for r in category_scope(df, ["新特药"]).collect()] == [2]
