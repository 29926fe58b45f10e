"""Forecast stage jobs over a data folder: pricing, discounts, freight, costs, expenses.

Every job reads the forecast tables under their declared schemas and returns a
lazy DataFrame with one row per ledger line (or per pool or group). Ledger
lines are taken once per ``line_id``; rows sharing a ``line_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import duck as q
from ledgerlens.operators import allocation, analytics, checks, costing, linkage, pricing, source
from ledgerlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_lines(read_table(spark, data_dir, "ledger_lines"))


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_lines")


def _current_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return source.current_versions(_source(spark, data_dir))


# ------------------------------------------------------------- revenue


def restore_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount before offsets, its net of tax, and revenue including the cross-period adjustment, per line."""
    return pricing.restore_revenue(_lines(spark, data_dir))


def base_price_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line valued at its unit base price, with and without tax."""
    return pricing.base_price_revenue(_lines(spark, data_dir))


def markup_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markup invoiced above the base price per line, with and without tax."""
    return pricing.markup_revenue(_lines(spark, data_dir))


def two_invoice_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markup revenue routed to home-region or out-of-province two-invoice revenue, and its total, per line."""
    return pricing.two_invoice_revenue(_lines(spark, data_dir))


def two_invoice_fee_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed and final two-invoice fee per line; a manual override replaces the computed fee."""
    return pricing.two_invoice_fee(
        _lines(spark, data_dir), read_table(spark, data_dir, "period_rates"), read_table(spark, data_dir, "fee_overrides")
    )


def two_invoice_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-invoice revenue and fees summed per period and trimmed province."""
    return pricing.two_invoice_by_province(
        _lines(spark, data_dir), read_table(spark, data_dir, "period_rates"), read_table(spark, data_dir, "fee_overrides")
    )


def effective_fee_overrides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective override per line, flagged when some ledger row has that line id."""
    eff = pricing.effective_fee_overrides(read_table(spark, data_dir, "fee_overrides"))
    ids = read_table(spark, data_dir, "ledger_lines").select(F.col("line_id").alias("_l")).distinct()
    joined = eff.join(ids, eff["line_id"] == ids["_l"], "left")
    return joined.select("line_id", "override_id", "fee", "entered_at", F.col("_l").isNotNull().alias("line_found"))


# -------------------------------------------------------------- prices


def base_price_winner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning base-price candidate per period, material and customer."""
    return pricing.base_price_winner(read_table(spark, data_dir, "base_prices")).select(
        "period", "material_code", "customer_code", "price_id", "effective_date", "unit_base_price"
    )


def base_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning base price per material and customer by month, with the change from the month before."""
    return pricing.base_price_history(read_table(spark, data_dir, "base_prices"))


def prior_month_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current general source line with last month's winning base price for its material and customer."""
    priced = pricing.prior_month_price(_current_source(spark, data_dir), read_table(spark, data_dir, "base_prices"))
    return priced.select("id", "period", "price_period", "price_id", "unit_base_price")


def general_line_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current general source line's base price of last month and its revenue, with cross-period adjustments."""
    tables = [read_table(spark, data_dir, name) for name in ("base_prices", "revenue_adjustments")]
    return pricing.general_line_revenue(_current_source(spark, data_dir), *tables)


def customer_switch_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """General lines priced from last month by customer, or by customer group on switched channels."""
    priced = pricing.customer_switch_price(_current_source(spark, data_dir), read_table(spark, data_dir, "base_prices"))
    return priced.select("id", "price_key", "price_id", "unit_base_price")


def price_match_precheck_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: general lines that find, miss or tie on last month's base price, and specialty rows in scope."""
    src = _source(spark, data_dir)
    return pricing.price_match_precheck(
        source.current_versions(src), src, read_table(spark, data_dir, "base_prices"),
        read_table(spark, data_dir, "ledger_lines"),
    )


def unpriced_general_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """General lines without a last-month base price, summed per period and material."""
    return pricing.unpriced_general_lines(_current_source(spark, data_dir), read_table(spark, data_dir, "base_prices"))


# ----------------------------------------------------------- discounts


def current_discount_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset amount, quantity and line count per order and per invoice and material."""
    return allocation.current_discount_totals(_lines(spark, data_dir))


def allocate_current_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's offsets spread over its lines by quantity, with net-of-tax figures."""
    return allocation.allocate_current_discount(_lines(spark, data_dir))


def cross_period_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cross-period or top-up pool with the weight and count of the lines it spreads over."""
    return allocation.cross_period_totals(read_table(spark, data_dir, "discount_docs"), _lines(spark, data_dir))


def allocate_cross_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-period and top-up pools spread over their customer's (and material's) lines, with totals."""
    return allocation.allocate_cross_discount(_lines(spark, data_dir), read_table(spark, data_dir, "discount_docs"))


def allocate_freight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period's freight pool spread over the period's lines by quantity."""
    return allocation.allocate_freight(_lines(spark, data_dir), read_table(spark, data_dir, "period_rates"))


def pool_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, kind and scope: pooled discount amounts and the part that reached ledger lines."""
    return allocation.pool_coverage(read_table(spark, data_dir, "discount_docs"), _lines(spark, data_dir))


def unallocated_pools_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount and freight pools that no line can absorb (no lines, or weights summing to zero)."""
    return allocation.unallocated_pools(
        read_table(spark, data_dir, "discount_docs"), _lines(spark, data_dir), read_table(spark, data_dir, "period_rates")
    )


# ------------------------------------------------------ costs, expenses


def margin_basis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales amount, sales revenue and margin basis at the 0.87115 factor, per line."""
    return costing.margin_basis(_lines(spark, data_dir))


def agri_deduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods cost and farm-product extra deduction per line from its period's material cost row."""
    return costing.agri_deduction(_lines(spark, data_dir), read_table(spark, data_dir, "material_costs"))


def cost_of_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods cost, farm deduction, allocated freight and cost of sales per line."""
    return costing.cost_of_sales(
        _lines(spark, data_dir), read_table(spark, data_dir, "material_costs"), read_table(spark, data_dir, "period_rates")
    )


def selling_expenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routine expense (subledger spread and listed-product rate) and selling expense per line; specialty lines keep theirs."""
    return costing.selling_expenses(
        _lines(spark, data_dir),
        read_table(spark, data_dir, "material_costs"),
        read_table(spark, data_dir, "period_rates"),
        read_table(spark, data_dir, "fee_overrides"),
    )


def period_expenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surtax, administration, R&D and finance expense per line from its period's rates."""
    return costing.period_expenses(_lines(spark, data_dir), read_table(spark, data_dir, "period_rates"))


def period_expense_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stored period expenses differ from a recomputation from the period rates."""
    lines = _lines(spark, data_dir)
    cols = ["surtax", "admin_expense", "rd_expense", "finance_expense"]
    recomputed = costing.with_period_expenses(lines, read_table(spark, data_dir, "period_rates")).select("line_id", *cols)
    return checks.reconcile(recomputed, lines.select("line_id", *cols), "line_id", cols)


# -------------------------------------------------------- source checks


def source_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines restated after their first extract, with the change in quantity and amount."""
    return source.source_restatements(_source(spark, data_dir))


def source_link_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-booked sales with the source line that each describes, if one stands out."""
    return linkage.link_bookings(read_table(spark, data_dir, "hand_bookings"), _source(spark, data_dir))


def late_source_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source line versions loaded after their period closed, with whole days late."""
    return source.late_source_lines(_source(spark, data_dir))


def source_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines joined to the current version of their source line through the text source id."""
    return source.source_link(_lines(spark, data_dir), _source(spark, data_dir))


def orphan_srcid_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines whose source id cannot be followed, with the reason."""
    return source.orphan_srcid_lines(_lines(spark, data_dir), _source(spark, data_dir))


def customer_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose name is written more than one way across ledger and source lines."""
    return source.customer_name_variants(read_table(spark, data_dir, "ledger_lines"), _source(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL

_LINES = "lines AS (SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)"
_CUR = "cur AS (SELECT * FROM source_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1)"
_GENERAL = "gl AS (SELECT * FROM cur WHERE category = '普药非新特药')"
_PRE = "CAST(coalesce(amount_incl_tax, 0) + coalesce(offset_amount, 0) AS DECIMAL(24,8))"
_BASE = q.muldiv8("coalesce(qty, 0)", "coalesce(unit_base_price, 0)", "1")
_MARKUP_AMOUNT = f"CAST({_PRE} - {_BASE} AS DECIMAL(24,8))"
_HOME = "coalesce(trim(province) IN ('四川省', '重庆市'), false)"
_TI = f"""ti AS (
  SELECT *, CASE WHEN {_HOME} THEN mr ELSE CAST(0 AS DECIMAL(24,8)) END AS ti_home_revenue,
            CASE WHEN {_HOME} THEN CAST(0 AS DECIMAL(24,8)) ELSE mr END AS ti_outside_revenue,
            mr AS ti_revenue_total
  FROM (SELECT *, {q.net(_MARKUP_AMOUNT, 'vat_rate')} AS mr FROM lines))"""
_OVERRIDES = """ov AS (SELECT * FROM fee_overrides WHERE fee IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY entered_at DESC, override_id DESC) = 1)"""
_FEE = f"""{_TI}, {_OVERRIDES},
fee AS (
  SELECT ti.*, CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('ti.ti_revenue_total * r.ti_fee_rate')} END AS ti_fee_computed,
         ov.line_id IS NOT NULL AS overridden, ov.fee AS _ov_fee
  FROM ti LEFT JOIN period_rates r ON ti.period = r.period LEFT JOIN ov ON ti.line_id = ov.line_id)"""
_WINNERS = """win AS (SELECT * FROM base_prices WHERE unit_base_price IS NOT NULL AND customer_code IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY period, material_code, customer_code
                                         ORDER BY effective_date DESC NULLS LAST, price_id DESC) = 1)"""


def spread_sql(src: str, keys: str, pool: str, weight: str, out: str) -> str:
    """Exact pro-rata spread with the remainder on the largest |weight|, then lowest line_id."""
    return f"""(SELECT *, CAST(_sh + CASE WHEN _rn = 1 AND _ws <> 0 THEN {pool} - sum(_sh) OVER (PARTITION BY {keys})
                                      ELSE 0 END AS DECIMAL(24,8)) AS {out}
   FROM (SELECT *, CASE WHEN _ws <> 0 THEN {q.muldiv8(pool, weight, '_ws')} ELSE CAST(0 AS DECIMAL(24,8)) END AS _sh
         FROM (SELECT *, sum({weight}) OVER (PARTITION BY {keys}) AS _ws,
                      row_number() OVER (PARTITION BY {keys} ORDER BY abs({weight}) DESC, line_id) AS _rn
               FROM {src})))"""


RESTORE_REVENUE_SQL = f"""
WITH {_LINES}
SELECT line_id, {_PRE} AS pre_offset_amount, {q.net(_PRE, 'vat_rate')} AS pre_offset_ex_tax,
       CAST(coalesce(amount_ex_tax, 0) + coalesce(revenue_adj, 0) AS DECIMAL(24,8)) AS revenue_restored
FROM lines
"""

BASE_PRICE_REVENUE_SQL = f"""
WITH {_LINES}
SELECT line_id, {_BASE} AS base_amount, {q.net(_BASE, 'vat_rate')} AS base_revenue FROM lines
"""

MARKUP_REVENUE_SQL = f"""
WITH {_LINES}
SELECT line_id, {_MARKUP_AMOUNT} AS markup_amount, {q.net(_MARKUP_AMOUNT, 'vat_rate')} AS markup_revenue FROM lines
"""

TWO_INVOICE_REVENUE_SQL = f"""
WITH {_LINES}, {_TI}
SELECT line_id, ti_home_revenue, ti_outside_revenue, ti_revenue_total FROM ti
"""

TWO_INVOICE_FEE_SQL = f"""
WITH {_LINES}, {_FEE}
SELECT line_id, ti_fee_computed, CASE WHEN overridden THEN _ov_fee ELSE ti_fee_computed END AS ti_fee_final, overridden
FROM fee
"""

TWO_INVOICE_BY_PROVINCE_SQL = f"""
WITH {_LINES}, {_FEE}
SELECT period, trim(province) AS province, count(*) AS lines,
       CAST(sum(ti_home_revenue) AS DECIMAL(24,8)) AS ti_home_revenue,
       CAST(sum(ti_outside_revenue) AS DECIMAL(24,8)) AS ti_outside_revenue,
       CAST(sum(ti_revenue_total) AS DECIMAL(24,8)) AS ti_revenue_total,
       CAST(sum(coalesce(CASE WHEN overridden THEN _ov_fee ELSE ti_fee_computed END, 0)) AS DECIMAL(24,8))
           AS ti_fee_final
FROM fee GROUP BY period, trim(province)
"""

EFFECTIVE_FEE_OVERRIDES_SQL = f"""
WITH {_OVERRIDES}
SELECT line_id, override_id, fee, entered_at,
       line_id IN (SELECT line_id FROM ledger_lines) AS line_found
FROM ov
"""

BASE_PRICE_WINNER_SQL = f"""
WITH {_WINNERS}
SELECT period, material_code, customer_code, price_id, effective_date, unit_base_price FROM win
"""

BASE_PRICE_HISTORY_SQL = f"""
WITH {_WINNERS}
SELECT w.material_code, w.customer_code, w.period, w.unit_base_price, p.unit_base_price AS prev_price,
       CAST(w.unit_base_price - p.unit_base_price AS DECIMAL(24,8)) AS change
FROM win w LEFT JOIN win p
  ON w.material_code = p.material_code AND w.customer_code = p.customer_code AND p.period = {q.prev_period('w.period')}
"""

PRIOR_MONTH_PRICE_SQL = f"""
WITH {_CUR}, {_GENERAL}, {_WINNERS}
SELECT gl.id, gl.period, {q.prev_period('gl.period')} AS price_period, win.price_id, win.unit_base_price
FROM gl LEFT JOIN win
  ON win.period = {q.prev_period('gl.period')} AND win.material_code = gl.material_code
 AND win.customer_code = gl.customer_code
"""

GENERAL_LINE_REVENUE_SQL = f"""
WITH {_CUR}, {_GENERAL}, {_WINNERS},
adj AS (SELECT source_id, sum(coalesce(revenue_adj, 0)) AS ra, sum(coalesce(base_revenue_adj, 0)) AS ba,
               sum(coalesce(markup_revenue_adj, 0)) AS ma, sum(coalesce(ti_outside_adj, 0)) AS oa
        FROM revenue_adjustments GROUP BY source_id),
p AS (SELECT gl.*, win.unit_base_price, {q.d('coalesce(ra, 0)')} AS ra, {q.d('coalesce(ba, 0)')} AS ba,
             {q.d('coalesce(ma, 0)')} AS ma, {q.d('coalesce(oa, 0)')} AS oa
      FROM gl LEFT JOIN win ON win.period = {q.prev_period('gl.period')} AND win.material_code = gl.material_code
                           AND win.customer_code = gl.customer_code
      LEFT JOIN adj ON adj.source_id = gl.id),
m AS (SELECT *, {q.net(_BASE, 'vat_rate')} AS br, {q.net(_MARKUP_AMOUNT, 'vat_rate')} AS mr FROM p),
t AS (SELECT *, {q.d(f'CASE WHEN {_HOME} THEN mr ELSE 0 END')} AS home, {q.d(f'CASE WHEN {_HOME} THEN 0 ELSE mr END')} AS outside FROM m)
SELECT id, period, unit_base_price, ra, {q.d('coalesce(amount_ex_tax, 0) + ra')}, br, ba, {q.d('br + ba')},
       mr, ma, {q.d('mr + ma')}, outside, oa, {q.d('outside + oa')}, home, {q.d('home + outside + oa')}
FROM t
"""

CUSTOMER_SWITCH_PRICE_SQL = f"""
WITH {_CUR}, {_GENERAL},
cand AS (SELECT * FROM base_prices WHERE unit_base_price IS NOT NULL),
by_c AS (SELECT period, material_code, 'customer' AS k, customer_code AS v, price_id, unit_base_price FROM cand
         WHERE customer_code IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY period, material_code, customer_code
                                    ORDER BY effective_date DESC NULLS LAST, price_id DESC) = 1),
by_g AS (SELECT period, material_code, 'group' AS k, customer_group AS v, price_id, unit_base_price FROM cand
         WHERE customer_group IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY period, material_code, customer_group
                                    ORDER BY effective_date DESC NULLS LAST, price_id DESC) = 1),
w AS (SELECT * FROM by_c UNION ALL SELECT * FROM by_g),
keyed AS (SELECT *, CASE WHEN coalesce(channel IN ('商业调拨', '连锁药店'), false) THEN 'group' ELSE 'customer' END AS price_key,
                 CASE WHEN coalesce(channel IN ('商业调拨', '连锁药店'), false) THEN customer_group ELSE customer_code END AS kv
          FROM gl)
SELECT keyed.id, keyed.price_key, w.price_id, w.unit_base_price
FROM keyed LEFT JOIN w
  ON w.period = {q.prev_period('keyed.period')} AND w.material_code = keyed.material_code
 AND w.k = keyed.price_key AND w.v = keyed.kv
"""

UNPRICED_GENERAL_LINES_SQL = f"""
WITH {_CUR}, {_GENERAL}
SELECT period, material_code, count(*) AS lines, CAST(sum(coalesce(qty, 0)) AS DECIMAL(24,8)) AS qty,
       CAST(sum(coalesce(amount_ex_tax, 0)) AS DECIMAL(24,8)) AS amount_ex_tax
FROM gl
WHERE NOT EXISTS (SELECT 1 FROM base_prices b WHERE b.unit_base_price IS NOT NULL
                  AND b.period = {q.prev_period('gl.period')} AND b.material_code = gl.material_code
                  AND b.customer_code = gl.customer_code)
GROUP BY period, material_code
"""

CURRENT_DISCOUNT_TOTALS_SQL = f"""
WITH {_LINES}
SELECT CASE WHEN grouping(order_no) = 0 THEN 'order' ELSE 'invoice_material' END AS grain,
       order_no, invoice_id, material_code,
       CAST(sum(coalesce(offset_amount, 0)) AS DECIMAL(24,8)) AS offset_total,
       CAST(sum(coalesce(qty, 0)) AS DECIMAL(24,8)) AS qty_total, count(*) AS lines
FROM lines GROUP BY GROUPING SETS ((order_no), (invoice_id, material_code))
"""

_CUR_POOL = f"""cp AS (
  SELECT * EXCLUDE (cur_discount), coalesce(qty, 0) AS _w,
         CASE WHEN order_no IS NULL THEN '#line:' || line_id ELSE '#order:' || order_no END AS _pk,
         CAST(sum(coalesce(offset_amount, 0)) OVER (PARTITION BY
              CASE WHEN order_no IS NULL THEN '#line:' || line_id ELSE '#order:' || order_no END) AS DECIMAL(24,8)) AS _pool
  FROM lines)"""

ALLOCATE_CURRENT_DISCOUNT_SQL = f"""
WITH {_LINES}, {_CUR_POOL},
s AS {spread_sql('cp', '_pk', '_pool', '_w', 'cur_discount')},
n AS (SELECT *, {q.net('cur_discount', 'vat_rate')} AS cur_ex FROM s)
SELECT line_id, order_no, cur_discount, cur_ex AS cur_discount_ex_tax,
       CAST({q.net(_BASE, 'vat_rate')} - cur_ex AS DECIMAL(24,8)) AS base_revenue_pre_cross
FROM n
"""

_POOLS = """pools AS (SELECT period, customer_code, material_code, kind, CAST(sum(amount) AS DECIMAL(24,8)) AS pool_amount
            FROM discount_docs GROUP BY ALL)"""

_POOL_TOTALS = f"""{_POOLS},
pt AS (
  SELECT p.*,
         CAST(coalesce((SELECT sum(coalesce(l.qty, 0)) FROM lines l WHERE l.period = p.period
                        AND l.customer_code = p.customer_code
                        AND (p.material_code IS NULL OR l.material_code = p.material_code)), 0) AS DECIMAL(24,8))
             AS weight_qty,
         (SELECT count(*) FROM lines l WHERE l.period = p.period AND l.customer_code = p.customer_code
                 AND (p.material_code IS NULL OR l.material_code = p.material_code)) AS lines
  FROM pools p)"""

CROSS_PERIOD_TOTALS_SQL = f"""
WITH {_LINES}, {_POOL_TOTALS}
SELECT period, customer_code, material_code, kind, pool_amount, weight_qty, lines FROM pt
"""

_ASSIGN = f"""{_POOLS},
asg AS (
  SELECT l.line_id, coalesce(l.qty, 0) AS _w, p.period AS pp, p.customer_code AS pc, p.material_code AS pm, p.kind,
         p.pool_amount, CASE WHEN p.material_code IS NULL THEN 'shared' ELSE 'direct' END AS scope
  FROM lines l JOIN pools p
    ON l.period = p.period AND l.customer_code = p.customer_code
   AND (p.material_code IS NULL OR l.material_code = p.material_code)),
sh AS {spread_sql('asg', 'pp, pc, pm, kind', 'pool_amount', '_w', 'share')},
per AS (
  SELECT line_id,
         sum(CASE WHEN kind = 'cross' AND scope = 'direct' THEN share ELSE 0 END) AS cross_direct,
         sum(CASE WHEN kind = 'cross' AND scope = 'shared' THEN share ELSE 0 END) AS cross_pooled,
         sum(CASE WHEN kind = 'topup' AND scope = 'direct' THEN share ELSE 0 END) AS topup_direct,
         sum(CASE WHEN kind = 'topup' AND scope = 'shared' THEN share ELSE 0 END) AS topup_pooled
  FROM sh GROUP BY line_id),
cd AS (
  SELECT l.*, CAST(coalesce(per.cross_direct, 0) AS DECIMAL(24,8)) AS cross_direct,
         CAST(coalesce(per.cross_pooled, 0) AS DECIMAL(24,8)) AS cross_pooled,
         CAST(coalesce(per.topup_direct, 0) AS DECIMAL(24,8)) AS topup_direct,
         CAST(coalesce(per.topup_pooled, 0) AS DECIMAL(24,8)) AS topup_pooled
  FROM lines l LEFT JOIN per ON l.line_id = per.line_id)"""

ALLOCATE_CROSS_DISCOUNT_SQL = f"""
WITH {_LINES}, {_ASSIGN},
t AS (SELECT *, CAST(cross_direct + cross_pooled AS DECIMAL(24,8)) AS ct,
             CAST(topup_direct + topup_pooled AS DECIMAL(24,8)) AS tt FROM cd)
SELECT line_id, cross_direct, cross_pooled, ct AS cross_total, {q.net('ct', 'vat_rate')} AS cross_ex_tax,
       topup_direct, topup_pooled, tt AS topup_total, {q.net('tt', 'vat_rate')} AS topup_ex_tax
FROM t
"""

_FREIGHT = f"""fl AS (SELECT l.*, r.freight_pool, coalesce(l.qty, 0) AS _w FROM lines l LEFT JOIN period_rates r ON l.period = r.period),
fs AS (SELECT * FROM {spread_sql('(SELECT * FROM fl WHERE freight_pool IS NOT NULL)', 'period', 'freight_pool', '_w', 'freight_alloc')}
       UNION ALL BY NAME
       SELECT * FROM fl WHERE freight_pool IS NULL)"""

ALLOCATE_FREIGHT_SQL = f"""
WITH {_LINES}, {_FREIGHT}
SELECT line_id, period, freight_pool, CAST(freight_alloc AS DECIMAL(24,8)) AS freight_alloc FROM fs
"""

UNALLOCATED_POOLS_SQL = f"""
WITH {_LINES}, {_POOL_TOTALS},
fr AS (SELECT r.period, NULL::VARCHAR AS customer_code, NULL::VARCHAR AS material_code, 'freight' AS kind,
              r.freight_pool AS pool_amount,
              (SELECT coalesce(sum(coalesce(qty, 0)), 0) FROM lines l WHERE l.period = r.period) AS weight_qty,
              (SELECT count(*) FROM lines l WHERE l.period = r.period) AS lines
       FROM period_rates r WHERE r.freight_pool IS NOT NULL),
allp AS (SELECT period, customer_code, material_code, kind, pool_amount, weight_qty, lines FROM pt
         UNION ALL SELECT * FROM fr)
SELECT period, customer_code, material_code, kind, pool_amount,
       CASE WHEN lines = 0 THEN 'no_lines' ELSE 'zero_weight' END AS reason
FROM allp WHERE weight_qty = 0
"""

_SALES_AMOUNT = f"CAST({_BASE} - coalesce(discount_total, 0) AS DECIMAL(24,8))"

MARGIN_BASIS_SQL = f"""
WITH {_LINES}, x AS (SELECT *, {_SALES_AMOUNT} AS sa FROM lines)
SELECT line_id, sa AS sales_amount, {q.net('sa', 'vat_rate')} AS sales_revenue,
       {q.r8('sa * CAST(0.87115 AS DECIMAL(6,5))')} AS margin_basis
FROM x
"""

_COSTS = "mc AS (SELECT * FROM material_costs QUALIFY row_number() OVER (PARTITION BY period, material_code) = 1)"
_AGRI = f"""{_COSTS},
ag AS (
  SELECT l.line_id, l.period, l.material_code, l.qty, mc.period AS _cp, mc.agri_share, mc.agri_rate,
         CASE WHEN mc.period IS NULL THEN NULL
              ELSE {q.muldiv8('coalesce(l.qty, 0)', 'coalesce(mc.unit_cost, 0)', '1')} END AS goods_cost
  FROM lines l LEFT JOIN mc ON l.period = mc.period AND l.material_code = mc.material_code),
ag2 AS (SELECT *, CASE WHEN _cp IS NULL THEN NULL ELSE {q.r8('goods_cost * coalesce(agri_share, 0)')} END AS agri_base FROM ag),
ag3 AS (SELECT *, CASE WHEN _cp IS NULL THEN NULL ELSE {q.r8('agri_base * coalesce(agri_rate, 0)')} END AS agri_deduction FROM ag2)"""

AGRI_DEDUCTION_SQL = f"""
WITH {_LINES}, {_AGRI}
SELECT line_id, goods_cost, agri_base, agri_deduction FROM ag3
"""

COST_OF_SALES_SQL = f"""
WITH {_LINES}, {_AGRI}, {_FREIGHT}
SELECT ag3.line_id, ag3.goods_cost, ag3.agri_deduction, CAST(fs.freight_alloc AS DECIMAL(24,8)) AS freight_alloc,
       CAST(coalesce(ag3.goods_cost, 0) - coalesce(ag3.agri_deduction, 0) + coalesce(fs.freight_alloc, 0)
            AS DECIMAL(24,8)) AS cogs
FROM ag3 JOIN fs ON ag3.line_id = fs.line_id
"""

PERIOD_EXPENSES_SQL = f"""
WITH {_LINES}
SELECT l.line_id,
       CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.surtax_rate')} END AS surtax,
       CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.admin_rate')} END AS admin_expense,
       CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.rd_rate')} END AS rd_expense,
       CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.finance_rate')} END AS finance_expense
FROM lines l LEFT JOIN period_rates r ON l.period = r.period
"""

SELLING_EXPENSES_SQL = f"""
WITH {_LINES}, {_FEE}, {_COSTS},
se AS (
  SELECT fee.*, CASE WHEN overridden THEN _ov_fee ELSE ti_fee_computed END AS fee_final,
         {q.net(_SALES_AMOUNT, 'vat_rate')} AS sales_rev,
         CAST(coalesce(mc.subledger_amount, 0) AS DECIMAL(24,8)) AS _pool, coalesce(mc.routine_listed, false) AS listed,
         r.routine_rate AS rr, coalesce(fee.qty, 0) AS _w
  FROM fee LEFT JOIN mc ON fee.period = mc.period AND fee.material_code = mc.material_code
           LEFT JOIN period_rates r ON fee.period = r.period),
sp AS {spread_sql('se', 'period, material_code', '_pool', '_w', 'rs')},
o AS (SELECT *, CASE WHEN listed THEN {q.r8('sales_rev * rr')} ELSE CAST(0 AS DECIMAL(24,8)) END AS ro FROM sp)
SELECT line_id,
       CASE WHEN category = '新特药' THEN NULL ELSE rs END AS routine_subledger,
       CASE WHEN category = '新特药' THEN NULL ELSE ro END AS routine_other,
       CASE WHEN category = '新特药' THEN NULL ELSE CAST(rs + ro AS DECIMAL(24,8)) END AS routine_total,
       CASE WHEN category = '新特药' THEN selling_expense
            ELSE CAST(rs + ro + coalesce(fee_final, 0) AS DECIMAL(24,8)) END AS selling_expense
FROM o
"""

SOURCE_RESTATEMENTS_SQL = """
WITH v AS (SELECT * FROM source_lines QUALIFY row_number() OVER (PARTITION BY id, loaded_at) = 1)
SELECT id, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min_null(qty, loaded_at) AS first_qty, arg_max_null(qty, loaded_at) AS last_qty,
       CAST(coalesce(arg_max_null(amount_ex_tax, loaded_at), 0) - coalesce(arg_min_null(amount_ex_tax, loaded_at), 0)
            AS DECIMAL(24,8)) AS amount_change
FROM v GROUP BY id HAVING count(*) >= 2
"""

_CODES = ", ".join(
    f"nullif(translate(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS {c}"
    for c in linkage.TEXTS
)

SOURCE_LINK_RECOVERY_SQL = f"""
WITH s AS (SELECT id, {_CODES}, invoice_date, qty, amount_incl_tax
           FROM (SELECT * FROM source_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1)
           WHERE category = '普药非新特药'),
b AS (SELECT booking_id, {_CODES}, invoice_date, qty, amount_incl_tax FROM hand_bookings),
p AS (SELECT booking_id, id, {" + ".join(f"coalesce(b.{f} = s.{f}, false)::INT" for f in linkage.FIELDS)} AS agreeing FROM b, s),
m AS (SELECT *, max(agreeing) OVER (PARTITION BY booking_id) AS most, max(agreeing) OVER (PARTITION BY id) AS most_s
      FROM p WHERE agreeing >= 4),
n AS (SELECT *, count(*) FILTER (agreeing = most) OVER (PARTITION BY booking_id) AS ties,
             count(*) FILTER (agreeing = most_s) OVER (PARTITION BY id) AS ties_s FROM m),
r AS (SELECT booking_id, max(most) AS agreeing,
             max(id) FILTER (agreeing = most AND agreeing = most_s AND ties = 1 AND ties_s = 1) AS source_id FROM n GROUP BY booking_id)
SELECT b.booking_id, CASE WHEN source_id IS NOT NULL THEN 'linked' WHEN agreeing IS NOT NULL THEN 'ambiguous' ELSE 'none' END AS status,
       source_id, agreeing
FROM b LEFT JOIN r ON b.booking_id = r.booking_id
"""

LATE_SOURCE_LINES_SQL = """
WITH v AS (SELECT DISTINCT id, loaded_at, period FROM source_lines
           WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')),
c AS (SELECT *, CAST(CAST(strptime(period || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 2 MONTH AS TIMESTAMP) AS close FROM v)
SELECT id, loaded_at, period,
       CAST(floor((epoch(loaded_at) - epoch(close)) / 86400) AS INTEGER) AS days_late
FROM c WHERE epoch(loaded_at) >= epoch(close)
"""

SOURCE_LINK_SQL = f"""
WITH {_LINES}, {_CUR},
k AS (SELECT *, CASE WHEN regexp_full_match(trim(srcid), '[0-9]+') AND length(ltrim(trim(srcid), '0')) <= 19
                     THEN TRY_CAST(trim(srcid) AS DECIMAL(38,0)) END AS key FROM lines)
SELECT k.line_id, cur.id AS source_id, k.period AS ledger_period, cur.period AS source_period,
       k.qty AS ledger_qty, cur.qty AS source_qty, cur.loaded_at
FROM k JOIN cur ON k.key = CAST(cur.id AS DECIMAL(38,0))
"""

ORPHAN_SRCID_LINES_SQL = f"""
WITH {_LINES},
k AS (SELECT line_id, srcid, trim(srcid) AS t,
             CASE WHEN regexp_full_match(trim(srcid), '[0-9]+') AND length(ltrim(trim(srcid), '0')) <= 19
                  THEN TRY_CAST(trim(srcid) AS DECIMAL(38,0)) END AS key FROM lines),
r AS (SELECT line_id, srcid,
             CASE WHEN srcid IS NULL THEN 'null' WHEN t = '' THEN 'empty'
                  WHEN NOT regexp_full_match(t, '[0-9]+') THEN 'not_numeric'
                  WHEN key IS NULL OR key NOT IN (SELECT CAST(id AS DECIMAL(38,0)) FROM source_lines) THEN 'no_source'
             END AS reason
      FROM k)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CUSTOMER_NAME_VARIANTS_SQL = """
WITH n AS (SELECT customer_code, customer FROM ledger_lines WHERE customer IS NOT NULL
           UNION SELECT customer_code, customer FROM source_lines WHERE customer IS NOT NULL)
SELECT customer_code, count(*) AS raw_variants,
       count(DISTINCT replace(replace(regexp_replace(customer, '^\\s+|\\s+$', '', 'g'), '（', '('), '）', ')'))
           AS normal_variants,
       list_sort(list(customer)) AS names
FROM n GROUP BY customer_code HAVING count(*) > 1
"""

# The pool assignment and spread, for reuse by single-period statements.
ASSIGN_PIECE = _ASSIGN

PRICE_MATCH_PRECHECK_SQL = f"""
WITH {_CUR}, {_GENERAL},
cand AS (SELECT * FROM base_prices WHERE unit_base_price IS NOT NULL AND customer_code IS NOT NULL),
st AS (SELECT period, material_code, customer_code, count(*) AS n,
              max(effective_date) AS top_date, count(*) FILTER (WHERE effective_date IS NULL) AS n_null
       FROM cand GROUP BY ALL),
st2 AS (SELECT st.*, CASE WHEN top_date IS NULL THEN n_null
                          ELSE (SELECT count(*) FROM cand c WHERE c.period = st.period AND c.material_code = st.material_code
                                AND c.customer_code = st.customer_code AND c.effective_date = st.top_date) END AS at_top
        FROM st),
j AS (SELECT gl.period, st2.n, st2.at_top FROM gl LEFT JOIN st2
        ON st2.period = {q.prev_period('gl.period')} AND st2.material_code = gl.material_code
       AND st2.customer_code = gl.customer_code),
g AS (SELECT period, count(*) AS general_lines, count(n) AS matched, count(*) - count(n) AS unmatched,
             count(*) FILTER (WHERE n IS NOT NULL AND at_top >= 2) AS ambiguous FROM j GROUP BY period),
s AS (SELECT period, count(DISTINCT line_id) AS specialty_lines FROM ledger_lines WHERE category = '新特药' GROUP BY period),
p AS (SELECT DISTINCT period FROM source_lines)
SELECT p.period, coalesce(g.general_lines, 0) AS general_lines, coalesce(g.matched, 0) AS matched,
       coalesce(g.unmatched, 0) AS unmatched, coalesce(g.ambiguous, 0) AS ambiguous,
       coalesce(s.specialty_lines, 0) AS specialty_lines
FROM p LEFT JOIN g ON p.period = g.period LEFT JOIN s ON p.period = s.period
"""

_PE_COLS = ["surtax", "admin_expense", "rd_expense", "finance_expense"]

PERIOD_EXPENSE_RECONCILE_SQL = f"""
WITH {_LINES},
e AS (SELECT l.line_id,
             CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.surtax_rate')} END AS surtax,
             CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.admin_rate')} END AS admin_expense,
             CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.rd_rate')} END AS rd_expense,
             CASE WHEN r.period IS NULL THEN NULL ELSE {q.r8('coalesce(l.revenue, 0) * r.finance_rate')} END AS finance_expense
      FROM lines l LEFT JOIN period_rates r ON l.period = r.period),
j AS (SELECT e.line_id,
             list_filter([{", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _PE_COLS)}], lambda x: x IS NOT NULL)
                 AS differing_columns,
             {", ".join(f"e.{c} AS expected_{c}" for c in _PE_COLS)},
             {", ".join(f"a.{c} AS actual_{c}" for c in _PE_COLS)}
      FROM e JOIN lines a ON e.line_id = a.line_id)
SELECT line_id, 'both' AS side, differing_columns, {", ".join(f"expected_{c}" for c in _PE_COLS)},
       {", ".join(f"actual_{c}" for c in _PE_COLS)}
FROM j WHERE len(differing_columns) > 0
"""

POOL_COVERAGE_SQL = f"""
WITH {_LINES}, {_POOL_TOTALS},
g AS (SELECT period, kind, CASE WHEN material_code IS NULL THEN 'shared' ELSE 'direct' END AS scope,
             count(*) AS pools, count(*) FILTER (WHERE weight_qty <> 0) AS pools_reached,
             CAST(sum(pool_amount) AS DECIMAL(24,8)) AS pool_amount,
             CAST(coalesce(sum(pool_amount) FILTER (WHERE weight_qty <> 0), 0) AS DECIMAL(24,8)) AS allocated_amount
      FROM pt GROUP BY ALL)
SELECT *, {q.div8('allocated_amount', 'pool_amount')} AS allocated_share FROM g
"""
