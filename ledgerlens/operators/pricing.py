"""Pricing and revenue stages: base prices, markup and the two-invoice scheme.

Price lookups are equi-joins on (previous period, material, customer key)
against one winning candidate per key. The winner is picked with a grouped
``max_by`` rather than a window: the aggregate is combined map-side, so a
material or customer with many candidates never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, mul8, mul_rate8, net, previous_period, sum_amount, z

GENERAL = "普药非新特药"
SPECIALTY = "新特药"

# Provinces whose markup counts as home-region two-invoice revenue.
HOME_PROVINCES = ("四川省", "重庆市")

# Channels priced by customer group instead of customer in the switched lookup.
SWITCHED_CHANNELS = ("商业调拨", "连锁药店")


def pre_offset_amount_col() -> Column:
    """``z(amount_incl_tax) + z(offset_amount)``."""
    return (z("amount_incl_tax") + z("offset_amount")).cast(AMOUNT)


def base_amount_col() -> Column:
    """``r8(z(qty) * z(unit_base_price))``, exact."""
    return mul8(z("qty"), z("unit_base_price"))


def restore_revenue(lines: DataFrame) -> DataFrame:
    """Amount before offsets, its net of tax, and revenue with the cross-period adjustment."""
    pre = lines.withColumn("pre_offset_amount", pre_offset_amount_col())
    return pre.select(
        "line_id",
        "pre_offset_amount",
        net("pre_offset_amount", "vat_rate").alias("pre_offset_ex_tax"),
        (z("amount_ex_tax") + z("revenue_adj")).cast(AMOUNT).alias("revenue_restored"),
    )


def with_base_amount(lines: DataFrame, name: str = "base_amount") -> DataFrame:
    """Add ``r8(z(qty) * z(unit_base_price))`` as a column.

    Exact helpers repeat their inputs inside the expression, so each stage
    first stores its inputs as columns and builds on those.
    """
    return lines.withColumn(name, base_amount_col())


def base_price_revenue(lines: DataFrame) -> DataFrame:
    """Each line valued at its unit base price, with and without tax."""
    base = with_base_amount(lines)
    return base.select("line_id", "base_amount", net("base_amount", "vat_rate").alias("base_revenue"))


def with_markup(lines: DataFrame) -> DataFrame:
    """Add ``markup_amount`` (amount before offsets less the base amount) and its net ``markup_revenue``."""
    base = with_base_amount(lines, "_base_amount")
    amount = base.withColumn("markup_amount", (pre_offset_amount_col() - F.col("_base_amount")).cast(AMOUNT))
    return amount.withColumn("markup_revenue", net("markup_amount", "vat_rate")).drop("_base_amount")


def markup_revenue(lines: DataFrame) -> DataFrame:
    """Markup invoiced above the base price, with and without tax."""
    return with_markup(lines).select("line_id", "markup_amount", "markup_revenue")


def with_two_invoice_revenue(
    lines: DataFrame, home_provinces: Sequence[str] = HOME_PROVINCES, keep_markup: bool = False
) -> DataFrame:
    """Route markup revenue to home-region or out-of-province revenue and total both.

    Province names are compared after trimming; a NULL province is outside.
    """
    zero = F.lit(0).cast(AMOUNT)
    home = F.coalesce(F.trim(F.col("province")).isin(list(home_provinces)), F.lit(False))
    marked = with_markup(lines.drop("markup_amount", "markup_revenue"))
    out = marked.withColumns(
        {
            "ti_home_revenue": F.when(home, F.col("markup_revenue")).otherwise(zero),
            "ti_outside_revenue": F.when(home, zero).otherwise(F.col("markup_revenue")),
        }
    )
    out = out.withColumn("ti_revenue_total", (F.col("ti_home_revenue") + F.col("ti_outside_revenue")).cast(AMOUNT))
    return out if keep_markup else out.drop("markup_amount", "markup_revenue")


def two_invoice_revenue(lines: DataFrame, home_provinces: Sequence[str] = HOME_PROVINCES) -> DataFrame:
    """Per line: home-region, out-of-province and total two-invoice revenue."""
    return with_two_invoice_revenue(lines, home_provinces).select(
        "line_id", "ti_home_revenue", "ti_outside_revenue", "ti_revenue_total"
    )


def effective_fee_overrides(overrides: DataFrame) -> DataFrame:
    """Per line, the override with non-NULL fee entered last (then highest id)."""
    best = (
        overrides.where(F.col("fee").isNotNull())
        .groupBy("line_id")
        .agg(
            F.max_by(
                F.struct("override_id", "fee", "entered_at"),
                F.struct("entered_at", "override_id"),
            ).alias("_o")
        )
    )
    return best.select("line_id", "_o.override_id", "_o.fee", "_o.entered_at")


def with_two_invoice_fee(
    lines: DataFrame,
    rates: DataFrame,
    overrides: DataFrame,
    home_provinces: Sequence[str] = HOME_PROVINCES,
) -> DataFrame:
    """Add the computed fee (revenue times the period rate), the final fee and the override flag.

    ``rates`` has one row per period, so it is broadcast; the overrides are
    one row per overridden line and join on ``line_id``.
    """
    period_rate = F.broadcast(rates.select(F.col("period").alias("_r_period"), "ti_fee_rate"))
    eff = effective_fee_overrides(overrides).select(
        F.col("line_id").alias("_o_line_id"), F.col("fee").alias("_o_fee")
    )
    with_rev = with_two_invoice_revenue(lines, home_provinces)
    joined = with_rev.join(period_rate, with_rev["period"] == period_rate["_r_period"], "left").join(
        eff, with_rev["line_id"] == eff["_o_line_id"], "left"
    )
    computed = F.when(F.col("_r_period").isNotNull(), mul_rate8("ti_revenue_total", "ti_fee_rate"))
    return (
        joined.withColumn("ti_fee_computed", computed)
        .withColumn("overridden", F.col("_o_line_id").isNotNull())
        .withColumn("ti_fee_final", F.when(F.col("overridden"), F.col("_o_fee")).otherwise(F.col("ti_fee_computed")))
        .drop("_r_period", "ti_fee_rate", "_o_line_id", "_o_fee")
    )


def two_invoice_fee(lines: DataFrame, rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per line: computed and final two-invoice fee, and whether an override was used."""
    return with_two_invoice_fee(lines, rates, overrides).select(
        "line_id", "ti_fee_computed", "ti_fee_final", "overridden"
    )


def two_invoice_by_province(lines: DataFrame, rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Two-invoice revenue and fees per period and trimmed province."""
    per_line = with_two_invoice_fee(lines, rates, overrides)
    return per_line.groupBy("period", F.trim(F.col("province")).alias("province")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(z(c)).cast(AMOUNT).alias(c) for c in ("ti_home_revenue", "ti_outside_revenue", "ti_revenue_total", "ti_fee_final")],
    )


# ------------------------------------------------------------ base prices


def _winner_order() -> Column:
    """Latest effective date first (NULL dates last), then the highest price id."""
    return F.struct(F.col("effective_date").isNotNull(), F.col("effective_date"), F.col("price_id"))


def pick_winner(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One winning candidate per key: latest date (NULL last), then highest ``price_id``."""
    best = candidates.groupBy(*keys).agg(
        F.max_by(F.struct("price_id", "effective_date", "unit_base_price"), _winner_order()).alias("_w")
    )
    return best.select(*keys, "_w.price_id", "_w.effective_date", "_w.unit_base_price")


def priced_candidates(prices: DataFrame) -> DataFrame:
    """Candidates that carry a price."""
    return prices.where(F.col("unit_base_price").isNotNull())


def base_price_winner(prices: DataFrame) -> DataFrame:
    """Winning candidate per period, material and customer."""
    cands = priced_candidates(prices).where(F.col("customer_code").isNotNull())
    return pick_winner(cands, ["period", "material_code", "customer_code"])


def base_price_history(prices: DataFrame) -> DataFrame:
    """Winning price per material and customer by month, with the change from the month before."""
    w = base_price_winner(prices)
    prev = w.select(
        F.col("material_code").alias("_m"),
        F.col("customer_code").alias("_c"),
        F.col("period").alias("_p"),
        F.col("unit_base_price").alias("prev_price"),
    )
    cond = (w["material_code"] == prev["_m"]) & (w["customer_code"] == prev["_c"]) & (
        previous_period(w["period"]) == prev["_p"]
    )
    j = w.join(prev, cond, "left")
    return j.select(
        "material_code",
        "customer_code",
        "period",
        "unit_base_price",
        "prev_price",
        (F.col("unit_base_price") - F.col("prev_price")).cast(AMOUNT).alias("change"),
    )


def category_scope(df: DataFrame, categories: Sequence[str] = (GENERAL, SPECIALTY)) -> DataFrame:
    """Rows of the given drug categories only; NULL-category rows are never in scope."""
    return df.where(F.col("category").isin(list(categories)))


def general_lines(lines: DataFrame) -> DataFrame:
    """General-drug lines only; specialty and NULL-category lines are not priced."""
    return category_scope(lines, [GENERAL])


def prior_month_price(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Each general line with last month's winning price for its material and customer.

    Misses keep the line with NULL price; the row count equals the number of
    general lines because winners are unique per key.
    """
    winners = pick_winner(priced_candidates(prices), ["period", "material_code", "customer_code"]).select(
        F.col("period").alias("_w_period"),
        F.col("material_code").alias("_w_material"),
        F.col("customer_code").alias("_w_customer"),
        "price_id",
        "unit_base_price",
    )
    gl = general_lines(lines).withColumn("price_period", previous_period("period"))
    cond = (
        (gl["price_period"] == winners["_w_period"])
        & (gl["material_code"] == winners["_w_material"])
        & (gl["customer_code"] == winners["_w_customer"])
    )
    return gl.join(winners, cond, "left").drop("_w_period", "_w_material", "_w_customer")


ADJUSTMENTS = ["revenue_adj", "base_revenue_adj", "markup_revenue_adj", "ti_outside_adj"]


def general_line_revenue(lines: DataFrame, prices: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per general source line: last month's base price, and its revenue with cross-period adjustments.

    Revenue is split into the part at base price and the markup above it; the
    markup is two-invoice revenue, at home or out of the province. A line
    without a price last month counts as priced 0, without adjustments as adjusted by 0.
    """
    return with_adjusted_revenue(prior_month_price(lines, prices), adjustments).select(
        "id", "period", "unit_base_price", "revenue_adj", "revenue", "base_revenue", "base_revenue_adj", "base_revenue_total",
        "markup_revenue", "markup_revenue_adj", "markup_revenue_total", "ti_outside_revenue", "ti_outside_adj", "ti_outside_total",
        "ti_home_revenue", "ti_revenue_total",
    )


def with_adjusted_revenue(priced: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Add the revenue figures of ``general_line_revenue`` to source lines that have their ``unit_base_price``."""
    sums = adjustments.groupBy("source_id").agg(*[sum_amount(c).alias(c) for c in ADJUSTMENTS])
    out = priced.join(sums, priced["id"] == sums["source_id"], "left").withColumns({c: z(c) for c in ADJUSTMENTS})
    out = with_base_amount(out).withColumn("base_revenue", net("base_amount", "vat_rate"))
    out = with_two_invoice_revenue(out, keep_markup=True)
    totals = {
        "revenue": z("amount_ex_tax") + F.col("revenue_adj"),
        "base_revenue_total": F.col("base_revenue") + F.col("base_revenue_adj"),
        "markup_revenue_total": F.col("markup_revenue") + F.col("markup_revenue_adj"),
        "ti_outside_total": F.col("ti_outside_revenue") + F.col("ti_outside_adj"),
        "ti_revenue_total": F.col("ti_home_revenue") + F.col("ti_outside_revenue") + F.col("ti_outside_adj"),
    }
    return out.withColumns({name: total.cast(AMOUNT) for name, total in totals.items()})


def customer_switch_price(
    lines: DataFrame, prices: DataFrame, switched_channels: Sequence[str] = SWITCHED_CHANNELS
) -> DataFrame:
    """Price general lines by customer, or by customer group on switched channels.

    Winners by customer and by group are put in one table keyed by
    (period, material, key kind, key value), so the lookup is a single
    equi-join rather than a join on an OR condition.
    """
    cands = priced_candidates(prices)
    by_customer = pick_winner(cands.where(F.col("customer_code").isNotNull()), ["period", "material_code", "customer_code"])
    by_group = pick_winner(cands.where(F.col("customer_group").isNotNull()), ["period", "material_code", "customer_group"])
    winners = by_customer.select(
        "period", "material_code", F.lit("customer").alias("price_key"), F.col("customer_code").alias("key_value"),
        "price_id", "unit_base_price",
    ).unionByName(
        by_group.select(
            "period", "material_code", F.lit("group").alias("price_key"), F.col("customer_group").alias("key_value"),
            "price_id", "unit_base_price",
        )
    ).select(
        F.col("period").alias("_w_period"),
        F.col("material_code").alias("_w_material"),
        F.col("price_key").alias("_w_key"),
        F.col("key_value").alias("_w_value"),
        "price_id",
        "unit_base_price",
    )
    switched = F.coalesce(F.col("channel").isin(list(switched_channels)), F.lit(False))
    gl = general_lines(lines).withColumns(
        {
            "price_period": previous_period("period"),
            "price_key": F.when(switched, F.lit("group")).otherwise(F.lit("customer")),
            "_key_value": F.when(switched, F.col("customer_group")).otherwise(F.col("customer_code")),
        }
    )
    cond = (
        (gl["price_period"] == winners["_w_period"])
        & (gl["material_code"] == winners["_w_material"])
        & (gl["price_key"] == winners["_w_key"])
        & (gl["_key_value"] == winners["_w_value"])
    )
    return gl.join(winners, cond, "left").drop("_w_period", "_w_material", "_w_key", "_w_value", "_key_value")


def candidate_stats(prices: DataFrame) -> DataFrame:
    """Per (period, material, customer): candidate count and how many share the latest date."""
    cands = priced_candidates(prices).where(F.col("customer_code").isNotNull())
    per_date = cands.groupBy("period", "material_code", "customer_code", "effective_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_date.groupBy("period", "material_code", "customer_code").agg(
        F.sum("_n").alias("candidates"),
        F.max_by(
            F.col("_n"),
            F.struct(F.col("effective_date").isNotNull(), F.col("effective_date")),
        ).alias("at_latest"),
    )


def unpriced_general_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """General lines without any priced candidate last month, per period and material."""
    keys = priced_candidates(prices).select(
        F.col("period").alias("_k_period"),
        F.col("material_code").alias("_k_material"),
        F.col("customer_code").alias("_k_customer"),
    ).distinct()
    gl = general_lines(lines)
    cond = (
        (previous_period(gl["period"]) == keys["_k_period"])
        & (gl["material_code"] == keys["_k_material"])
        & (gl["customer_code"] == keys["_k_customer"])
    )
    missing = gl.join(keys, cond, "left_anti")
    return missing.groupBy("period", "material_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(z("qty")).cast(AMOUNT).alias("qty"),
        F.sum(z("amount_ex_tax")).cast(AMOUNT).alias("amount_ex_tax"),
    )


def price_match_precheck(current_lines: DataFrame, all_periods: DataFrame, prices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per period: general lines that find, miss or tie on last month's price; specialty rows in scope.

    ``ambiguous`` counts matched lines whose latest candidate date (NULL last)
    is shared by two or more candidates.
    """
    stats = candidate_stats(prices).select(
        F.col("period").alias("_s_period"),
        F.col("material_code").alias("_s_material"),
        F.col("customer_code").alias("_s_customer"),
        "candidates",
        "at_latest",
    )
    gl = general_lines(current_lines)
    cond = (
        (previous_period(gl["period"]) == stats["_s_period"])
        & (gl["material_code"] == stats["_s_material"])
        & (gl["customer_code"] == stats["_s_customer"])
    )
    joined = gl.join(stats, cond, "left")
    matched = F.col("candidates").isNotNull()
    per_period = joined.groupBy("period").agg(
        F.count(F.lit(1)).alias("general_lines"),
        F.count_if(matched).alias("matched"),
        F.count_if(~matched).alias("unmatched"),
        F.count_if(matched & (F.col("at_latest") >= 2)).alias("ambiguous"),
    )
    specialty = (
        ledger.where(F.col("category") == SPECIALTY)
        .groupBy("period")
        .agg(F.count_distinct("line_id").alias("specialty_lines"))
    )
    periods = all_periods.select("period").distinct()
    out = periods.join(per_period, "period", "left").join(specialty, "period", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "period",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("general_lines", "matched", "unmatched", "ambiguous", "specialty_lines")],
    )
