"""Comparisons of results per material: forecast with actual, and a month with the one before.

Lines are first summed per material and period, combined map-side, so a hot
material costs no more than others. Both sides of a comparison are then added up
in one aggregate instead of a full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, cross_div8, div8, next_period, sum_amount, z
from ledgerlens.operators.report import profit_col


def _sum_if(condition: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast(AMOUNT)


def forecast_accuracy(forecasts: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, cost and profit of each period's last forecast and of the ledger, per material, with the errors.

    ``lines`` holds one row per ledger line. Only periods with a forecast are compared.
    """
    measures = [z("revenue").alias("revenue"), z("cogs").alias("cost"), profit_col().alias("profit")]
    last_runs = F.broadcast(forecasts.groupBy("period").agg(F.max("run_at").alias("_last_run")))
    last = forecasts.join(last_runs, "period").where(F.col("run_at") == F.col("_last_run"))
    actual = lines.join(last_runs, "period", "left_semi")
    both = last.select("period", "material_code", F.lit(True).alias("_forecast"), *measures).unionByName(
        actual.select("period", "material_code", F.lit(False).alias("_forecast"), *measures)
    )
    sums = both.groupBy("period", "material_code").agg(
        *[_sum_if(F.col("_forecast"), m).alias(f"forecast_{m}") for m in ("revenue", "cost", "profit")],
        *[_sum_if(~F.col("_forecast"), m).alias(f"actual_{m}") for m in ("revenue", "cost", "profit")],
    )
    errors = {f"{m}_error": (F.col(f"actual_{m}") - F.col(f"forecast_{m}")).cast(AMOUNT) for m in ("revenue", "cost", "profit")}
    return sums.withColumns(errors).select(
        "period", "material_code",
        "forecast_revenue", "actual_revenue", "revenue_error", div8("revenue_error", "actual_revenue").alias("revenue_error_rate"),
        "forecast_cost", "actual_cost", "cost_error",
        "forecast_profit", "actual_profit", "profit_error",
    )


def profit_change_drivers(lines: DataFrame) -> DataFrame:
    """Each material's profit change from the month before, split into volume, price, unit cost and expenses.

    The volume effect is last month's profit at this month's quantity, less last
    month's profit; the price and cost effects are the changes of revenue and cost
    beyond what the quantity explains; expenses take the rest, so the four add up
    exactly. They are NULL when nothing was sold the month before.
    """
    months = lines.groupBy("period", "material_code").agg(
        sum_amount("qty").alias("qty"), sum_amount("revenue").alias("revenue"), sum_amount("cogs").alias("cost"), F.sum(profit_col()).cast(AMOUNT).alias("profit")
    )
    measures = ["qty", "revenue", "cost", "profit"]
    periods = lines.select("period").distinct()
    compared = periods.join(periods.select(next_period("period").alias("period")), "period", "left_semi")
    both = months.withColumn("_now", F.lit(True)).unionByName(months.withColumns({"period": next_period("period"), "_now": F.lit(False)}))
    sums = both.join(F.broadcast(compared), "period", "left_semi").groupBy("period", "material_code").agg(
        *[_sum_if(~F.col("_now"), m).alias(f"prev_{m}") for m in measures], *[_sum_if(F.col("_now"), m).alias(m) for m in measures]
    )
    effects = sums.withColumns(
        {
            "profit_change": (F.col("profit") - F.col("prev_profit")).cast(AMOUNT),
            "volume_effect": cross_div8("prev_profit", "qty", "prev_profit", "prev_qty", "prev_qty"),
            "price_effect": cross_div8("revenue", "prev_qty", "qty", "prev_revenue", "prev_qty"),
            "cost_effect": cross_div8("qty", "prev_cost", "cost", "prev_qty", "prev_qty"),
        }
    )
    rest = F.col("profit_change") - F.col("volume_effect") - F.col("price_effect") - F.col("cost_effect")
    return effects.select(
        "period", "material_code", "prev_profit", "profit", "profit_change", "volume_effect", "price_effect", "cost_effect",
        rest.cast(AMOUNT).alias("expense_effect"),
    )
