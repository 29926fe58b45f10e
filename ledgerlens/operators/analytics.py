"""Profit and loss summaries over ledger lines.

Each summary is a grouped aggregate. Spark combines partial sums map-side
before the shuffle, so a hot customer or material costs one partial row per
task rather than all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, div8, previous_period, sum_amount, z
from ledgerlens.operators.report import (
    base_margin_col,
    base_margin_rate_col,
    margin_band_col,
    other_expenses_col,
    profit_col,
)


def repeated_line_ids(ledger: DataFrame) -> DataFrame:
    """The ``line_id`` of lines that are stored more than once."""
    return ledger.groupBy("line_id").count().where("count > 1").select("line_id")


def distinct_lines(ledger: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per ``line_id``; rows sharing a ``line_id`` are copies.

    With the stored result of :func:`repeated_line_ids` only lines that have copies are shuffled.
    """
    if repeated is None:
        return ledger.dropDuplicates(["line_id"])
    copies = ledger.join(repeated, "line_id", "left_semi").dropDuplicates(["line_id"])
    return ledger.join(repeated, "line_id", "left_anti").unionByName(copies)


def _line_profit(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"other_expenses": other_expenses_col(), "profit": profit_col()})


def margin_band_summary(lines: DataFrame) -> DataFrame:
    """Lines, summed base margin and summed basis per period, category and band."""
    return (
        lines.withColumns({"margin_band": margin_band_col(), "base_margin": base_margin_col()})
        .groupBy("period", "category", "margin_band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("base_margin").cast(AMOUNT).alias("base_margin"),
            sum_amount("margin_basis").alias("margin_basis"),
        )
    )


def profitability_by(lines: DataFrame, key: str) -> DataFrame:
    """Profit and loss per period and ``key`` (``customer_code`` or ``material_code``)."""
    agg = (
        _line_profit(lines)
        .groupBy("period", key)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_amount("revenue").alias("revenue"),
            sum_amount("cogs").alias("cogs"),
            sum_amount("selling_expense").alias("selling_expense"),
            F.sum("other_expenses").cast(AMOUNT).alias("other_expenses"),
            F.sum("profit").cast(AMOUNT).alias("profit"),
        )
    )
    return agg.withColumn("profit_rate", div8("profit", "revenue"))


def top_sales_reps(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most profitable sales representatives of each period.

    Reps are ordered by profit descending, then name in code-point order.
    """
    per_rep = (
        _line_profit(lines.where(F.col("sales_rep").isNotNull()))
        .groupBy("period", "sales_rep")
        .agg(F.sum("profit").cast(AMOUNT).alias("profit"), F.count(F.lit(1)).alias("lines"))
    )
    w = Window.partitionBy("period").orderBy(F.desc("profit"), F.asc("sales_rep"))
    ranked = per_rep.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("period", F.col("rank").cast("int").alias("rank"), "sales_rep", "profit", "lines")


def monthly_profit_trend(lines: DataFrame) -> DataFrame:
    """Revenue and profit per category and month, with the change from the month before."""
    per_month = (
        _line_profit(lines)
        .groupBy("category", "period")
        .agg(sum_amount("revenue").alias("revenue"), F.sum("profit").cast(AMOUNT).alias("profit"))
    )
    prev = per_month.select(
        F.col("category").alias("_p_category"),
        F.col("period").alias("_p_period"),
        F.col("profit").alias("prev_profit"),
    )
    cond = per_month["category"].eqNullSafe(prev["_p_category"]) & (
        previous_period(per_month["period"]) == prev["_p_period"]
    )
    joined = per_month.join(prev, cond, "left")
    return joined.select(
        "category",
        "period",
        "revenue",
        "profit",
        "prev_profit",
        (F.col("profit") - F.col("prev_profit")).cast(AMOUNT).alias("profit_change"),
    )


def loss_making_lines(lines: DataFrame) -> DataFrame:
    """Lines whose profit is below 0, voided lines left out (NULL is not void)."""
    return (
        lines.where(~F.coalesce(F.col("is_void") == 1, F.lit(False)))
        .select("line_id", "period", "customer_code", "material_code", profit_col().alias("profit"))
        .where(F.col("profit") < 0)
    )


def profit_rollup(lines: DataFrame) -> DataFrame:
    """Profit per period rolled up from customer to group to province to total."""
    levels = F.grouping("province") * 4 + F.grouping("customer_group") * 2 + F.grouping("customer_code")
    agg = (
        _line_profit(lines)
        .groupingSets(
            [
                ["period", "province", "customer_group", "customer_code"],
                ["period", "province", "customer_group"],
                ["period", "province"],
                ["period"],
            ],
            "period",
            "province",
            "customer_group",
            "customer_code",
        )
        .agg(
            levels.alias("_gid"),
            sum_amount("revenue").alias("revenue"),
            F.sum("profit").cast(AMOUNT).alias("profit"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "customer")
        .when(F.col("_gid") == 1, "group")
        .when(F.col("_gid") == 3, "province")
        .otherwise("total")
    )
    return agg.select(
        "period", level.alias("level"), "province", "customer_group", "customer_code",
        "revenue", "profit", "lines",
    )


def channel_category_cube(lines: DataFrame) -> DataFrame:
    """Revenue and line counts per period over every channel and category grouping."""
    agg = (
        lines.groupingSets(
            [["period", "channel", "category"], ["period", "channel"], ["period", "category"], ["period"]],
            "period",
            "channel",
            "category",
        )
        .agg(
            F.grouping("channel").alias("_g_channel"),
            F.grouping("category").alias("_g_category"),
            sum_amount("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    return agg.select(
        "period",
        "channel",
        "category",
        (F.col("_g_channel") == 1).alias("channel_all"),
        (F.col("_g_category") == 1).alias("category_all"),
        "revenue",
        "lines",
    )


def void_line_summary(lines: DataFrame) -> DataFrame:
    """Voided lines and their amount per period and category."""
    void = F.coalesce(F.col("is_void") == 1, F.lit(False))
    return lines.groupBy("period", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(void).alias("void_lines"),
        F.sum(F.when(void, z("amount_ex_tax")).otherwise(F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias(
            "void_amount_ex_tax"
        ),
    )


def duplicate_ledger_lines(ledger: DataFrame) -> DataFrame:
    """``line_id`` values stored on more than one ledger row, with their copy count."""
    return (
        ledger.groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def discount_total_reconcile(lines: DataFrame) -> DataFrame:
    """Lines whose stored discount total is NULL or differs from its stored parts."""
    recomputed = (z("cur_discount") + z("topup_total") + z("cross_total")).cast(AMOUNT)
    out = lines.select(
        "line_id",
        "period",
        F.col("discount_total").alias("stored"),
        recomputed.alias("recomputed"),
    )
    return out.where(F.col("stored").isNull() | (F.col("stored") != F.col("recomputed"))).withColumn(
        "difference", (F.col("stored") - F.col("recomputed")).cast(AMOUNT)
    )


def distinct_customers_approx(ledger: DataFrame, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per period and material.

    The sketches are merged map-side, so memory per group stays fixed whatever
    the group size; small groups are counted nearly exactly.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("customer_code", F.lit(log2_registers)))
    return ledger.groupBy("period", "material_code").agg(sketch.cast("double").alias("customers_estimate"))


def margin_rate_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the base margin rate.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error is
    at most ``n / accuracy``; the count of rates is exact.
    """
    rated = lines.select("period", "category", base_margin_rate_col().alias("rate")).where(
        F.col("rate").isNotNull()
    )
    agg = rated.groupBy("period", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rate", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "period",
        "category",
        "n",
        F.col("_q")[0].cast(AMOUNT).alias("p10"),
        F.col("_q")[1].cast(AMOUNT).alias("p50"),
        F.col("_q")[2].cast(AMOUNT).alias("p90"),
    )


def margin_rate_trend(lines: DataFrame) -> DataFrame:
    """Base margin rate per material and month, with the change from the calendar month before.

    ``margin_rate = r8(sum(base_margin) / sum(z(margin_basis)))``, NULL when the
    summed basis is 0; ``rate_change`` is NULL when the month before has no rate.
    """
    per_month = (
        lines.withColumn("base_margin", base_margin_col())
        .groupBy("material_code", "period")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_amount("margin_basis").alias("margin_basis"),
            F.sum("base_margin").cast(AMOUNT).alias("base_margin"),
        )
    )
    per_month = per_month.withColumn("margin_rate", div8("base_margin", "margin_basis"))
    prev = per_month.select(
        F.col("material_code").alias("_p_material"), F.col("period").alias("_p_period"), F.col("margin_rate").alias("prev_rate")
    )
    cond = per_month["material_code"].eqNullSafe(prev["_p_material"]) & (previous_period(per_month["period"]) == prev["_p_period"])
    joined = per_month.join(prev, cond, "left")
    return joined.select(
        "material_code", "period", "lines", "margin_basis", "base_margin", "margin_rate", "prev_rate",
        (F.col("margin_rate") - F.col("prev_rate")).cast(AMOUNT).alias("rate_change"),
    )
