"""Report and summary jobs over a data folder.

Each job takes a session and a folder of forecast tables, reads what it needs
under the declared schemas and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered as
views under their own names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions import duck as q
from ledgerlens.operators import analytics, comparison, line_report, report
from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import ledger_scan, read_table, table_path

REPORT_VIEW = "profitability_report"


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_scan(spark, table_path(data_dir, "ledger_lines"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_lines(_ledger(spark, data_dir))


def profitability_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-level profitability report, published as a labelled view."""
    rep = report.profitability_report(_ledger(spark, data_dir))
    report.publish_report_view(rep, REPORT_VIEW)
    return rep


def line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line once, with all stored and derived figures under their display labels, in report order."""
    names = ("discount_docs", "period_rates", "material_costs", "fee_overrides", "revenue_adjustments", "line_details")
    docs, rates, costs, overrides, adjustments, details = (read_table(spark, data_dir, name) for name in names)
    run_dir = new_run_dir(spark, "line-report")
    stored = _ledger(spark, data_dir)
    lines = analytics.distinct_lines(stored, stage(analytics.repeated_line_ids(stored), f"{run_dir}/repeated_line_ids"))
    shares = stage(line_report.report_shares(lines, docs, rates, costs), f"{run_dir}/shares")
    rows = line_report.line_report(lines, docs, rates, costs, overrides, adjustments, shares, details)
    return report.label_columns(rows, line_report.LINE_REPORT_LABELS)


def ledger_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger under its declared schema."""
    return _ledger(spark, data_dir)


def deduction_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm-product extra deduction per period and category (NULL category its own group), unrounded, with line counts."""
    return report.deduction_totals(_lines(spark, data_dir))


def margin_band_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, summed base margin and summed margin basis per period, category and margin band."""
    return analytics.margin_band_summary(_lines(spark, data_dir))


def customer_profitability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss per period and customer code, with the profit rate on revenue."""
    return analytics.profitability_by(_lines(spark, data_dir), "customer_code")


def material_profitability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss per period and material code, with the profit rate on revenue."""
    return analytics.profitability_by(_lines(spark, data_dir), "material_code")


def sales_rep_top_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most profitable sales representatives of each period, ranked."""
    return analytics.top_sales_reps(_lines(spark, data_dir), 10)


def monthly_profit_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit per category and month, with the change from the calendar month before."""
    return analytics.monthly_profit_trend(_lines(spark, data_dir))


def forecast_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period's last forecast against the stored results, in revenue, cost and profit per material."""
    return comparison.forecast_accuracy(read_table(spark, data_dir, "forecast_lines"), _lines(spark, data_dir))


def profit_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each material's profit change from the month before by volume, price, unit cost and expenses."""
    return comparison.profit_change_drivers(_lines(spark, data_dir))


def loss_making_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose profit is below zero, voided lines left out."""
    return analytics.loss_making_lines(_lines(spark, data_dir))


def profit_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per period rolled up from customer to customer group to province to the whole period."""
    return analytics.profit_rollup(_lines(spark, data_dir))


def channel_category_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line counts per period over every channel and category grouping, subtotals included."""
    return analytics.channel_category_cube(_lines(spark, data_dir))


def void_line_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voided lines and their amount without tax per period and category."""
    return analytics.void_line_summary(_lines(spark, data_dir))


def duplicate_ledger_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids stored on more than one ledger row, with the number of copies."""
    return analytics.duplicate_ledger_lines(_ledger(spark, data_dir))


def discount_total_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stored discount total is NULL or differs from the sum of its stored parts."""
    return analytics.discount_total_reconcile(_lines(spark, data_dir))


def distinct_customers_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct customers per period and material (HyperLogLog, 1% standard error)."""
    return analytics.distinct_customers_approx(_ledger(spark, data_dir))


def margin_rate_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the base margin rate per period and category."""
    return analytics.margin_rate_quantiles(_lines(spark, data_dir))


def margin_rate_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base margin rate per material and month, with the change from the month before."""
    return analytics.margin_rate_trend(_lines(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL

_LINES = "lines AS (SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)"
_OTHER = "(coalesce(surtax, 0) + coalesce(admin_expense, 0) + coalesce(rd_expense, 0) + coalesce(finance_expense, 0))"
_PROFIT = f"CAST(coalesce(revenue, 0) - coalesce(cogs, 0) - coalesce(selling_expense, 0) - {_OTHER} AS DECIMAL(24,8))"
_BAND = (
    "CASE WHEN m = 0 THEN NULL WHEN b = 0 THEN NULL "
    "WHEN mm > ab OR mm < 0 THEN '负' WHEN mm * 100 > ab * 45 THEN '高' "
    "WHEN mm * 100 >= ab * 30 THEN '中' ELSE '低' END"
)
_MARGIN_PARTS = (
    "coalesce(margin_basis, 0) AS b, coalesce(margin_basis, 0) - coalesce(cogs, 0) AS m, "
    "CASE WHEN coalesce(margin_basis, 0) < 0 THEN -(coalesce(margin_basis, 0) - coalesce(cogs, 0)) "
    "ELSE coalesce(margin_basis, 0) - coalesce(cogs, 0) END AS mm, abs(coalesce(margin_basis, 0)) AS ab"
)

PROFITABILITY_REPORT_SQL = f"""
WITH x AS (SELECT *, {_MARGIN_PARTS} FROM ledger_lines)
SELECT line_id, period, category, invoice_date, material_code, customer_code, qty, freight,
       margin_basis, cogs, revenue, selling_expense, surtax, admin_expense, rd_expense,
       finance_expense, agri_deduction,
       CAST(sum(coalesce(agri_deduction, 0)) OVER (PARTITION BY period, category) AS DECIMAL(34,8))
           AS agri_deduction_total,
       CASE WHEN coalesce(qty, 0) = 0 THEN CAST(0 AS DECIMAL(24,8))
            ELSE {q.div8('coalesce(freight, 0)', 'qty')} END AS unit_freight,
       CAST(m AS DECIMAL(24,8)) AS base_margin,
       {q.div8('m', 'b')} AS base_margin_rate,
       {_BAND} AS margin_band,
       CAST({_OTHER} AS DECIMAL(24,8)) AS other_expenses,
       CAST(coalesce(revenue, 0) - coalesce(cogs, 0) - coalesce(selling_expense, 0) AS DECIMAL(24,8))
           AS sales_profit,
       {_PROFIT} AS profit
FROM x
ORDER BY invoice_date NULLS FIRST, material_code NULLS FIRST, line_id
"""

LEDGER_SCAN_SQL = "SELECT * FROM ledger_lines"

DEDUCTION_TOTALS_SQL = f"""
WITH {_LINES}
SELECT period, category, CAST(sum(coalesce(agri_deduction, 0)) AS DECIMAL(34,8)) AS agri_deduction_total,
       count(*) AS lines
FROM lines GROUP BY period, category
"""

MARGIN_BAND_SUMMARY_SQL = f"""
WITH {_LINES}, x AS (SELECT *, {_MARGIN_PARTS} FROM lines)
SELECT period, category, {_BAND} AS margin_band, count(*) AS lines,
       CAST(sum(m) AS DECIMAL(24,8)) AS base_margin, CAST(sum(b) AS DECIMAL(24,8)) AS margin_basis
FROM x GROUP BY ALL
"""


def _profitability_sql(key: str) -> str:
    return f"""
WITH {_LINES}, x AS (SELECT *, CAST({_OTHER} AS DECIMAL(24,8)) AS oe, {_PROFIT} AS pr FROM lines),
g AS (
  SELECT period, {key}, count(*) AS lines,
         CAST(sum(coalesce(revenue, 0)) AS DECIMAL(24,8)) AS revenue,
         CAST(sum(coalesce(cogs, 0)) AS DECIMAL(24,8)) AS cogs,
         CAST(sum(coalesce(selling_expense, 0)) AS DECIMAL(24,8)) AS selling_expense,
         CAST(sum(oe) AS DECIMAL(24,8)) AS other_expenses,
         CAST(sum(pr) AS DECIMAL(24,8)) AS profit
  FROM x GROUP BY period, {key})
SELECT *, {q.div8('profit', 'revenue')} AS profit_rate FROM g
"""


CUSTOMER_PROFITABILITY_SQL = _profitability_sql("customer_code")
MATERIAL_PROFITABILITY_SQL = _profitability_sql("material_code")

SALES_REP_TOP_PROFIT_SQL = f"""
WITH {_LINES},
g AS (SELECT period, sales_rep, CAST(sum({_PROFIT}) AS DECIMAL(24,8)) AS profit, count(*) AS lines
      FROM lines WHERE sales_rep IS NOT NULL GROUP BY period, sales_rep),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY profit DESC, sales_rep) AS INTEGER) AS rank
      FROM g)
SELECT period, rank, sales_rep, profit, lines FROM r WHERE rank <= 10
"""

MONTHLY_PROFIT_TREND_SQL = f"""
WITH {_LINES},
g AS (SELECT category, period, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(24,8)) AS revenue,
             CAST(sum({_PROFIT}) AS DECIMAL(24,8)) AS profit
      FROM lines GROUP BY category, period)
SELECT a.category, a.period, a.revenue, a.profit, p.profit AS prev_profit,
       CAST(a.profit - p.profit AS DECIMAL(24,8)) AS profit_change
FROM g a LEFT JOIN g p
  ON a.category IS NOT DISTINCT FROM p.category AND p.period = {q.prev_period('a.period')}
"""

LOSS_MAKING_LINES_SQL = f"""
WITH {_LINES}
SELECT line_id, period, customer_code, material_code, {_PROFIT} AS profit
FROM lines WHERE coalesce(is_void = 1, false) = false AND {_PROFIT} < 0
"""

PROFIT_ROLLUP_SQL = f"""
WITH {_LINES}, x AS (SELECT *, {_PROFIT} AS pr FROM lines)
SELECT period,
       CASE grouping(province, customer_group, customer_code)
            WHEN 0 THEN 'customer' WHEN 1 THEN 'group' WHEN 3 THEN 'province' ELSE 'total' END AS level,
       province, customer_group, customer_code,
       CAST(sum(coalesce(revenue, 0)) AS DECIMAL(24,8)) AS revenue,
       CAST(sum(pr) AS DECIMAL(24,8)) AS profit, count(*) AS lines
FROM x
GROUP BY GROUPING SETS ((period, province, customer_group, customer_code),
                        (period, province, customer_group), (period, province), (period))
"""

CHANNEL_CATEGORY_CUBE_SQL = f"""
WITH {_LINES}
SELECT period, channel, category, grouping(channel) = 1 AS channel_all, grouping(category) = 1 AS category_all,
       CAST(sum(coalesce(revenue, 0)) AS DECIMAL(24,8)) AS revenue, count(*) AS lines
FROM lines
GROUP BY GROUPING SETS ((period, channel, category), (period, channel), (period, category), (period))
"""

VOID_LINE_SUMMARY_SQL = f"""
WITH {_LINES}
SELECT period, category, count(*) AS lines, count(*) FILTER (WHERE is_void = 1) AS void_lines,
       CAST(coalesce(sum(coalesce(amount_ex_tax, 0)) FILTER (WHERE is_void = 1), 0) AS DECIMAL(24,8))
           AS void_amount_ex_tax
FROM lines GROUP BY period, category
"""

DUPLICATE_LEDGER_LINES_SQL = """
SELECT line_id, count(*) AS copies FROM ledger_lines GROUP BY line_id HAVING count(*) > 1
"""

DISCOUNT_TOTAL_RECONCILE_SQL = f"""
WITH {_LINES},
x AS (SELECT line_id, period, discount_total AS stored,
             CAST(coalesce(cur_discount, 0) + coalesce(topup_total, 0) + coalesce(cross_total, 0)
                  AS DECIMAL(24,8)) AS recomputed
      FROM lines)
SELECT line_id, period, stored, recomputed, CAST(stored - recomputed AS DECIMAL(24,8)) AS difference
FROM x WHERE stored IS NULL OR stored <> recomputed
"""

_PROFIT = " - ".join(f"coalesce({c}, 0)" for c in (
    "revenue", "cogs", "selling_expense", "surtax", "admin_expense", "rd_expense", "finance_expense"))

FORECAST_ACCURACY_SQL = f"""
WITH {_LINES},
last AS (SELECT * FROM forecast_lines QUALIFY run_at = max(run_at) OVER (PARTITION BY period)),
f AS (SELECT period, material_code, sum(coalesce(revenue, 0)) AS r, sum(coalesce(cogs, 0)) AS c, sum({_PROFIT}) AS p FROM last GROUP BY ALL),
a AS (SELECT period, material_code, sum(coalesce(revenue, 0)) AS r, sum(coalesce(cogs, 0)) AS c, sum({_PROFIT}) AS p
      FROM lines WHERE period IN (SELECT period FROM forecast_lines) GROUP BY ALL),
b AS (SELECT coalesce(f.period, a.period) AS period, CASE WHEN f.period IS NULL THEN a.material_code ELSE f.material_code END AS material_code,
             {q.d('coalesce(f.r, 0)')} AS fr, {q.d('coalesce(a.r, 0)')} AS ar, {q.d('coalesce(f.c, 0)')} AS fc,
             {q.d('coalesce(a.c, 0)')} AS ac, {q.d('coalesce(f.p, 0)')} AS fp, {q.d('coalesce(a.p, 0)')} AS ap
      FROM f FULL JOIN a ON f.period = a.period AND f.material_code IS NOT DISTINCT FROM a.material_code)
SELECT period, material_code, fr, ar, {q.d('ar - fr')}, {q.div8(q.d('ar - fr'), 'ar')}, fc, ac, {q.d('ac - fc')}, fp, ap, {q.d('ap - fp')} FROM b
"""

PROFIT_CHANGE_DRIVERS_SQL = f"""
WITH {_LINES},
g AS (SELECT period, material_code, {q.d('sum(coalesce(qty, 0))')} AS q, {q.d('sum(coalesce(revenue, 0))')} AS r,
             {q.d('sum(coalesce(cogs, 0))')} AS c, {q.d(f'sum({_PROFIT})')} AS p FROM lines GROUP BY ALL),
months AS (SELECT DISTINCT period, {q.prev_period('period')} AS before FROM lines),
keys AS (SELECT DISTINCT m.period, m.before, g.material_code FROM months m JOIN g ON g.period IN (m.period, m.before)
         WHERE m.before IN (SELECT period FROM lines)),
v AS (SELECT k.period, k.material_code, coalesce(a.q, 0) AS q0, coalesce(a.r, 0) AS r0, coalesce(a.c, 0) AS c0, coalesce(a.p, 0) AS p0,
             coalesce(b.q, 0) AS q1, coalesce(b.r, 0) AS r1, coalesce(b.c, 0) AS c1, coalesce(b.p, 0) AS p1
      FROM keys k LEFT JOIN g a ON a.period = k.before AND a.material_code IS NOT DISTINCT FROM k.material_code
                  LEFT JOIN g b ON b.period = k.period AND b.material_code IS NOT DISTINCT FROM k.material_code),
e AS (SELECT *, {q.cross_div8('p0', 'q1', 'p0', 'q0', 'q0')} AS volume, {q.cross_div8('r1', 'q0', 'q1', 'r0', 'q0')} AS price,
             {q.cross_div8('q1', 'c0', 'c1', 'q0', 'q0')} AS cost FROM v)
SELECT period, material_code, p0, p1, {q.d('p1 - p0')}, volume, price, cost, {q.d('p1 - p0 - volume - price - cost')} FROM e
"""

MARGIN_RATE_TREND_SQL = f"""
WITH {_LINES},
g AS (SELECT material_code, period, count(*) AS lines,
             CAST(sum(coalesce(margin_basis, 0)) AS DECIMAL(24,8)) AS margin_basis,
             CAST(sum(coalesce(margin_basis, 0) - coalesce(cogs, 0)) AS DECIMAL(24,8)) AS base_margin
      FROM lines GROUP BY material_code, period),
r AS (SELECT *, {q.div8('base_margin', 'margin_basis')} AS margin_rate FROM g)
SELECT a.material_code, a.period, a.lines, a.margin_basis, a.base_margin, a.margin_rate, p.margin_rate AS prev_rate,
       CAST(a.margin_rate - p.margin_rate AS DECIMAL(24,8)) AS rate_change
FROM r a LEFT JOIN r p
  ON a.material_code IS NOT DISTINCT FROM p.material_code AND p.period = {q.prev_period('a.period')}
"""
