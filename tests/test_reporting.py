"""Report and summary jobs against their DuckDB statements, plus golden cases."""

from decimal import Decimal

import pytest
from pyspark.sql import Row

from ledgerlens.operators import report
from ledgerlens.plans import reporting as rp
from ledgerlens.sources.schemas import LEDGER
from tests.conftest import assert_same_rows

PAIRS = [
    (rp.ledger_scan_job, rp.LEDGER_SCAN_SQL),
    (rp.deduction_totals_job, rp.DEDUCTION_TOTALS_SQL),
    (rp.margin_band_summary_job, rp.MARGIN_BAND_SUMMARY_SQL),
    (rp.customer_profitability_job, rp.CUSTOMER_PROFITABILITY_SQL),
    (rp.material_profitability_job, rp.MATERIAL_PROFITABILITY_SQL),
    (rp.sales_rep_top_profit_job, rp.SALES_REP_TOP_PROFIT_SQL),
    (rp.monthly_profit_trend_job, rp.MONTHLY_PROFIT_TREND_SQL),
    (rp.loss_making_lines_job, rp.LOSS_MAKING_LINES_SQL),
    (rp.profit_rollup_job, rp.PROFIT_ROLLUP_SQL),
    (rp.channel_category_cube_job, rp.CHANNEL_CATEGORY_CUBE_SQL),
    (rp.void_line_summary_job, rp.VOID_LINE_SUMMARY_SQL),
    (rp.duplicate_ledger_lines_job, rp.DUPLICATE_LEDGER_LINES_SQL),
    (rp.discount_total_reconcile_job, rp.DISCOUNT_TOTAL_RECONCILE_SQL),
    (rp.margin_rate_trend_job, rp.MARGIN_RATE_TREND_SQL),
    (rp.forecast_accuracy_job, rp.FORECAST_ACCURACY_SQL),
    (rp.profit_change_drivers_job, rp.PROFIT_CHANGE_DRIVERS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_report_matches_sql_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = rp.profitability_report_job(spark, data_dir)
    assert_same_rows(df, data_dir, rp.PROFITABILITY_REPORT_SQL, ordered=True)
    labelled = spark.table(rp.REPORT_VIEW)
    assert labelled.columns == list(report.REPORT_LABELS.values())
    assert labelled.count() == df.count()


def _ledger_rows(spark, rows):
    full = [{f.name: r.get(f.name) for f in LEDGER.fields} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], LEDGER)


def _dec(x):
    return None if x is None else Decimal(x)


MARGIN_CASES = [
    ("100", "40", "60", "0.6", "高"),
    ("100", "55", "45", "0.45", "中"),
    ("1000000", "549999.99999999", "450000.00000001", "0.45", "高"),
    ("100", "70", "30", "0.3", "中"),
    ("100", "70.00000001", "29.99999999", "0.3", "低"),
    ("100", "100", "0", "0", None),
    ("100", "120", "-20", "-0.2", "负"),
    ("100", None, "100", "1", "高"),
    ("100", "-10", "110", "1.1", "负"),
    ("-100", "-60", "-40", "0.4", "中"),
    ("0", "10", "-10", None, None),
    (None, "10", "-10", None, None),
    (None, None, "0", None, None),
]


def test_margin_rate_and_band_golden_cases(spark):
    rows = [
        {"line_id": i, "margin_basis": _dec(b), "cogs": _dec(c)} for i, (b, c, *_rest) in enumerate(MARGIN_CASES)
    ]
    out = {r.line_id: r for r in report.profitability_lines(_ledger_rows(spark, rows)).collect()}
    for i, (_b, _c, margin, rate, band) in enumerate(MARGIN_CASES):
        got = out[i]
        assert got.base_margin == Decimal(margin), i
        assert got.base_margin_rate == _dec(rate), i
        assert got.margin_band == band, i


def test_unit_freight_golden_cases(spark):
    cases = [
        ("10", "3", "3.33333333"), ("20", "3", "6.66666667"), ("10", "0", "0"), ("10", None, "0"),
        (None, "4", "0"), ("-1", "200000000", "-0.00000001"), ("0.99999999", "200000000", "0"),
    ]
    rows = [{"line_id": i, "freight": _dec(f), "qty": _dec(q)} for i, (f, q, _) in enumerate(cases)]
    out = {r.line_id: r.unit_freight for r in report.profitability_lines(_ledger_rows(spark, rows)).collect()}
    for i, (_f, _q, want) in enumerate(cases):
        assert out[i] == Decimal(want), i


def test_expenses_and_profit_golden_cases(spark):
    cols = ["revenue", "cogs", "selling_expense", "surtax", "admin_expense", "rd_expense", "finance_expense"]
    cases = [
        (["1000", "400", "100", "10", "50", "30", "5"], ("95", "500", "405")),
        ([None, "400", None, None, None, None, "-5"], ("-5", "-400", "-395")),
        ([None] * 7, ("0", "0", "0")),
    ]
    rows = [dict(line_id=i, **{c: _dec(v) for c, v in zip(cols, vals)}) for i, (vals, _) in enumerate(cases)]
    out = {r.line_id: r for r in report.profitability_lines(_ledger_rows(spark, rows)).collect()}
    for i, (_vals, (oe, sp, pr)) in enumerate(cases):
        assert (out[i].other_expenses, out[i].sales_profit, out[i].profit) == (Decimal(oe), Decimal(sp), Decimal(pr))


def test_deduction_total_keeps_null_category_group(spark):
    rows = [
        {"line_id": 1, "period": "2026-01", "category": "A", "agri_deduction": Decimal(1)},
        {"line_id": 2, "period": "2026-01", "category": "A", "agri_deduction": Decimal(2)},
        {"line_id": 3, "period": "2026-01", "category": "A", "agri_deduction": None},
        {"line_id": 4, "period": "2026-01", "category": None, "agri_deduction": Decimal(4)},
        {"line_id": 5, "period": "2026-01", "category": None, "agri_deduction": Decimal(5)},
        {"line_id": 6, "period": "2026-02", "category": "A", "agri_deduction": None},
    ]
    out = {r.line_id: r.agri_deduction_total for r in report.profitability_lines(_ledger_rows(spark, rows)).collect()}
    assert out == {1: 3, 2: 3, 3: 3, 4: 9, 5: 9, 6: 0}


def test_report_order_puts_nulls_first(spark):
    import datetime as dt

    d = dt.date(2026, 1, 2)
    rows = [
        {"line_id": 1, "invoice_date": d, "material_code": "A"},
        {"line_id": 2, "invoice_date": None, "material_code": "B"},
        {"line_id": 3, "invoice_date": d, "material_code": None},
        {"line_id": 4, "invoice_date": None, "material_code": None},
    ]
    got = [r.line_id for r in report.profitability_report(_ledger_rows(spark, rows)).collect()]
    assert got == [4, 2, 3, 1]


def test_report_plan_has_no_python_and_no_window(spark, sf_small):
    plan = rp.profitability_report_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan


def _band_by_fraction(b, c):
    from fractions import Fraction

    basis = Fraction(b or 0)
    margin = basis - Fraction(c or 0)
    if margin == 0 or basis == 0:
        return None
    r = margin / basis
    if r > 1 or r < 0:
        return "负"
    if r > Fraction(45, 100):
        return "高"
    if r >= Fraction(30, 100):
        return "中"
    return "低"


def test_band_matches_exact_fractions_on_random_lines(spark):
    import random

    rng = random.Random(3)
    rows = []
    for i in range(3000):
        b = Decimal(rng.randint(-10**9, 10**9)) / Decimal(10**rng.randint(0, 8)) if rng.random() > 0.05 else None
        if b is not None and rng.random() < 0.3:
            ratio = Decimal(rng.choice(["0.45", "0.3", "1", "0", "-0.1", "1.1", "0.44999999", "0.30000001"]))
            c = (b * (1 - ratio)).quantize(Decimal("0.00000001"))
        else:
            c = Decimal(rng.randint(-10**9, 10**9)) / Decimal(10**rng.randint(0, 8)) if rng.random() > 0.05 else None
        rows.append({"line_id": i, "margin_basis": b, "cogs": c})
    out = {r.line_id: r.margin_band for r in report.profitability_lines(_ledger_rows(spark, rows)).collect()}
    for r in rows:
        assert out[r["line_id"]] == _band_by_fraction(r["margin_basis"], r["cogs"]), r


def test_profit_is_sales_profit_less_other_expenses(spark, sf_small):
    rows = rp.profitability_report_job(spark, sf_small).collect()
    assert all(r.profit == r.sales_profit - r.other_expenses for r in rows)
