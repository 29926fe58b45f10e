"""The line-level profitability report and the per-line measures it derives.

All measures are column expressions evaluated in one projection, so the whole
report is a scan, one small aggregate for the farm-deduction totals and one
sort. The totals are aggregated first and joined back on their group keys
(NULL category included) instead of using a window partitioned by period and
category: such a window would send every row of a period and category to one
task, while the aggregate is combined map-side and its few rows are joined
back (adaptive execution turns that join into a broadcast once it sees the
size of the aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, WIDE_TOTAL, div8, r8, z

# Margin band labels: negative, high, medium, low.
BAND_NEGATIVE = "负"
BAND_HIGH = "高"
BAND_MEDIUM = "中"
BAND_LOW = "低"


def other_expenses_col() -> Column:
    """``r8(z(surtax) + z(admin_expense) + z(rd_expense) + z(finance_expense))``."""
    return r8(z("surtax") + z("admin_expense") + z("rd_expense") + z("finance_expense"))


def sales_profit_col() -> Column:
    """``r8(z(revenue) - z(cogs) - z(selling_expense))``."""
    return r8(z("revenue") - z("cogs") - z("selling_expense"))


def profit_col() -> Column:
    """Sales profit minus other expenses, rounded once."""
    return r8(
        z("revenue") - z("cogs") - z("selling_expense")
        - (z("surtax") + z("admin_expense") + z("rd_expense") + z("finance_expense"))
    )


def with_profit(df: DataFrame) -> DataFrame:
    """Add ``other_expenses``, ``sales_profit`` and ``profit`` to ledger lines."""
    return df.withColumns(
        {
            "other_expenses": other_expenses_col(),
            "sales_profit": sales_profit_col(),
            "profit": profit_col(),
        }
    )


def _margin_parts() -> tuple[Column, Column]:
    basis = z("margin_basis")
    margin = basis - z("cogs")
    return basis, margin


def base_margin_col() -> Column:
    """``r8(z(margin_basis) - z(cogs))``; never NULL."""
    _, margin = _margin_parts()
    return r8(margin)


def base_margin_rate_col() -> Column:
    """``r8(margin / basis)``, exact; NULL when the basis is 0 or NULL."""
    basis, margin = _margin_parts()
    return div8(margin, basis)


def margin_band_col() -> Column:
    """Band of the unrounded margin ratio ``r = m / b``, first match wins.

    NULL when the margin is 0 or the basis is 0; 负 when r > 1 or r < 0;
    高 when r > 0.45; 中 when r >= 0.30; else 低. The ratio is never divided
    out: with ``m'`` the margin signed as if the basis were positive, each
    test is an exact comparison of ``m' * 100`` with ``|b| * 45`` or ``* 30``.
    """
    basis, margin = _margin_parts()
    m = F.when(basis < 0, -margin).otherwise(margin)
    b = F.abs(basis)
    return (
        F.when(margin == 0, F.lit(None).cast("string"))
        .when(basis == 0, F.lit(None).cast("string"))
        .when((m > b) | (m < 0), F.lit(BAND_NEGATIVE))
        .when(m * 100 > b * 45, F.lit(BAND_HIGH))
        .when(m * 100 >= b * 30, F.lit(BAND_MEDIUM))
        .otherwise(F.lit(BAND_LOW))
    )


def unit_freight_col() -> Column:
    """``r8(z(freight) / qty)``; 0 when ``qty`` is 0 or NULL."""
    return F.when(z("qty") == 0, F.lit(0).cast(AMOUNT)).otherwise(div8(z("freight"), F.col("qty")))


def with_margin(df: DataFrame) -> DataFrame:
    """Add ``base_margin``, ``base_margin_rate`` and ``margin_band``."""
    return df.withColumns(
        {
            "base_margin": base_margin_col(),
            "base_margin_rate": base_margin_rate_col(),
            "margin_band": margin_band_col(),
        }
    )


def deduction_totals(df: DataFrame) -> DataFrame:
    """Per period and category: unrounded ``sum(z(agri_deduction))`` and line count.

    NULL category is its own group.
    """
    return df.groupBy("period", "category").agg(
        F.sum(z("agri_deduction")).cast(WIDE_TOTAL).alias("agri_deduction_total"),
        F.count(F.lit(1)).alias("lines"),
    )


def with_deduction_total(df: DataFrame) -> DataFrame:
    """Repeat on each row the farm-deduction total of its period and category."""
    totals = deduction_totals(df).select(
        F.col("period").alias("_t_period"),
        F.col("category").alias("_t_category"),
        "agri_deduction_total",
    )
    cond = df["period"].eqNullSafe(totals["_t_period"]) & df["category"].eqNullSafe(totals["_t_category"])
    return df.join(totals, cond, "left").drop("_t_period", "_t_category")


def report_order(df: DataFrame) -> DataFrame:
    """Sort by invoice date, then material code, ascending with NULLs first.

    ``line_id`` breaks ties, which also lets the range partitioner split a
    date and material that hold a large share of the rows.
    """
    return df.orderBy(
        F.asc_nulls_first("invoice_date"),
        F.asc_nulls_first("material_code"),
        F.asc_nulls_first("line_id"),
    )


REPORT_COLUMNS = [
    "line_id", "period", "category", "invoice_date", "material_code", "customer_code",
    "qty", "freight", "margin_basis", "cogs", "revenue", "selling_expense", "surtax",
    "admin_expense", "rd_expense", "finance_expense", "agri_deduction",
    "agri_deduction_total", "unit_freight", "base_margin", "base_margin_rate",
    "margin_band", "other_expenses", "sales_profit", "profit",
]


def profitability_lines(ledger: DataFrame) -> DataFrame:
    """Every ledger row with the eight derived report measures, unsorted."""
    with_total = with_deduction_total(ledger)
    return with_total.select(
        *[c for c in REPORT_COLUMNS[:17]],
        "agri_deduction_total",
        unit_freight_col().alias("unit_freight"),
        base_margin_col().alias("base_margin"),
        base_margin_rate_col().alias("base_margin_rate"),
        margin_band_col().alias("margin_band"),
        other_expenses_col().alias("other_expenses"),
        sales_profit_col().alias("sales_profit"),
        profit_col().alias("profit"),
    )


# Display labels of the report columns, by column name, in report order.
# line_id and customer_code have no label of their own in the published report;
# 明细行号 and 客户编码 are ours.
REPORT_LABELS = {
    "line_id": "明细行号",
    "period": "会计期间",
    "category": "品种类型",
    "invoice_date": "开票日期",
    "material_code": "物料编码",
    "customer_code": "客户编码",
    "qty": "主数量",
    "freight": "运费",
    "margin_basis": "底价收入（0.87115口径）",
    "cogs": "主营业务成本",
    "revenue": "收入还原不含税",
    "selling_expense": "销售费用",
    "surtax": "税金及附加",
    "admin_expense": "管理费用",
    "rd_expense": "研发费用",
    "finance_expense": "财务费用",
    "agri_deduction": "农产品加计扣除",
    "agri_deduction_total": "农产品加计扣除总额",
    "unit_freight": "单位运费",
    "base_margin": "底价毛利额",
    "base_margin_rate": "底价毛利率",
    "margin_band": "底价毛利区间",
    "other_expenses": "其他费用",
    "sales_profit": "销售利润",
    "profit": "利润",
}


def label_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Pass the labelled columns through under their display labels, in order."""
    return df.select(*[F.col(f"`{name}`").alias(label) for name, label in labels.items()])


def publish_report_view(report: DataFrame, name: str) -> DataFrame:
    """Define (or redefine) the named report view with display labels.

    The view is a temporary view of the current session; its rows stay in
    report order.
    """
    labelled = label_columns(report, REPORT_LABELS)
    labelled.createOrReplaceTempView(name)
    return labelled


def profitability_report(ledger: DataFrame) -> DataFrame:
    """The report in report order, with English column names."""
    return report_order(profitability_lines(ledger))
