"""Approximate summaries stay within their stated error of the exact answers."""

import pytest

from ledgerlens.plans import reporting as rp
from tests.conftest import duck_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir", "sf_medium"])
def test_distinct_customers_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {
        (p, m): n
        for p, m, n in duck_rows(
            data_dir, "SELECT period, material_code, count(DISTINCT customer_code) FROM ledger_lines GROUP BY ALL"
        )
    }
    got = {(r.period, r.material_code): r.customers_estimate for r in rp.distinct_customers_approx_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, n, got[key])


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rate_percentiles_are_group_values_near_the_exact_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = rp.profitability_report_job(spark, data_dir).dropDuplicates(["line_id"])
    rates = {}
    for r in report.select("period", "category", "base_margin_rate").where("base_margin_rate IS NOT NULL").collect():
        rates.setdefault((r.period, r.category), []).append(r.base_margin_rate)
    got = {(r.period, r.category): r for r in rp.margin_rate_quantiles_job(spark, data_dir).collect()}
    assert set(got) == set(rates)
    for key, values in rates.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        slack = max(1, 0.01 * n)
        for q, p in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert p in values
            first = values.index(p) + 1
            last = n - values[::-1].index(p)
            assert first - slack <= q * n <= last + slack, (key, q, p, first, last, n)
