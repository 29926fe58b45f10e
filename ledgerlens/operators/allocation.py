"""Pro-rata allocation of discount, freight and expense pools over ledger lines.

``spread`` shares a pool over its lines by weight: each line gets
``r8(pool * w / W)`` exactly, and the line with the largest ``|w|`` (then the
lowest ``line_id``) also takes the rounding remainder, so the shares of a pool
add up to the pool exactly. A pool whose weights sum to 0 gives every line 0.

The per-pool figures (weight sum, remainder holder, line count, sum of
rounded shares) are grouped aggregates, combined map-side before any
shuffle, and are joined back to the lines. No window is partitioned by a pool
key; adaptive execution splits the lines of a pool that is very large (a hot
customer or material). The remainder join is keyed by line id as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, div8, muldiv8, net, z
from ledgerlens.operators.pricing import with_base_amount


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for lcol, rcol in pairs:
        cond = cond & left[lcol].eqNullSafe(right[rcol])
    return cond


def spread(
    df: DataFrame,
    pool_keys: Sequence[str],
    amount_col: str,
    weight_col: str,
    out_col: str = "share",
    id_col: str = "line_id",
    fixed_pools: bool = False,
) -> DataFrame:
    """Add ``out_col``: each row's exact share of its pool.

    ``df`` holds one row per (pool, line) with the pool amount repeated on each
    row. Pool keys are compared NULL-safe, so a NULL key value is its own pool.
    ``fixed_pools`` says there is one pool a period at most: their figures are
    then broadcast outright and the lines are never shuffled.
    """
    keys = list(pool_keys)
    renamed = [(k, f"_pk_{i}") for i, k in enumerate(keys)]
    stats = df.groupBy(*keys).agg(
        F.sum(F.col(weight_col)).alias("_wsum"),
        F.max(F.struct(F.abs(F.col(weight_col)).alias("a"), (-F.col(id_col)).alias("n"))).alias("_h"),
    )
    stats = stats.select(
        *[F.col(k).alias(r) for k, r in renamed],
        F.col("_wsum").cast("decimal(34,8)").alias("_wsum"),
        (-F.col("_h.n")).alias("_holder"),
    )
    figures = F.broadcast(stats) if fixed_pools else stats
    joined = df.join(figures, _null_safe_on(df, stats, renamed), "left").drop(*[r for _, r in renamed])
    share = F.when(F.col("_wsum") != 0, muldiv8(F.col(amount_col), F.col(weight_col), F.col("_wsum"))).otherwise(
        F.lit(0).cast(AMOUNT)
    )
    with_share = joined.withColumn("_share", share)
    rest = with_share.groupBy(*keys).agg(
        F.first(F.col(amount_col)).alias("_pool"),
        F.sum("_share").alias("_given"),
        F.first("_holder").alias("_rest_holder"),
        F.first("_wsum").alias("_rest_wsum"),
    )
    rest = rest.where(F.col("_rest_wsum") != 0).select(
        *[F.col(k).alias(r) for k, r in renamed],
        "_rest_holder",
        (F.col("_pool") - F.col("_given")).alias("_remainder"),
    )
    # The remainder goes to one line per pool; keying the join on the line id
    # as well keeps every shuffle partition small, hot pools included.
    if fixed_pools:
        rest = F.broadcast(rest)
    cond = _null_safe_on(with_share, rest, renamed) & (with_share[id_col] == rest["_rest_holder"])
    final = with_share.join(rest, cond, "left")
    return final.withColumn(
        out_col, (F.col("_share") + F.coalesce(F.col("_remainder"), F.lit(0))).cast(AMOUNT)
    ).drop("_wsum", "_holder", "_share", "_rest_holder", "_remainder", *[r for _, r in renamed])


def weight_col() -> Column:
    """Allocation weight of a line: its quantity with NULL as 0."""
    return z("qty")


# ------------------------------------------------------- current discounts


def current_discount_totals(lines: DataFrame) -> DataFrame:
    """Offset amount, quantity and line count per order and per invoice-material pair."""
    agg = lines.groupingSets(
        [["order_no"], ["invoice_id", "material_code"]], "order_no", "invoice_id", "material_code"
    ).agg(
        F.grouping("order_no").alias("_g_order"),
        F.sum(z("offset_amount")).cast(AMOUNT).alias("offset_total"),
        F.sum(z("qty")).cast(AMOUNT).alias("qty_total"),
        F.count(F.lit(1)).alias("lines"),
    )
    grain = F.when(F.col("_g_order") == 0, F.lit("order")).otherwise(F.lit("invoice_material"))
    return agg.select(grain.alias("grain"), "order_no", "invoice_id", "material_code", "offset_total", "qty_total", "lines")


def allocate_current_discount(lines: DataFrame) -> DataFrame:
    """Spread each order's summed offset over its lines by quantity, with net figures.

    A line with NULL ``order_no`` is its own pool.
    """
    keyed = lines.withColumn(
        "_order_pool", F.when(F.col("order_no").isNull(), F.concat(F.lit("#line:"), F.col("line_id").cast("string")))
        .otherwise(F.concat(F.lit("#order:"), F.col("order_no")))
    ).withColumn("_w", weight_col())
    pools = keyed.groupBy("_order_pool").agg(F.sum(z("offset_amount")).cast(AMOUNT).alias("_pool_amount"))
    pools = pools.withColumnRenamed("_order_pool", "_pool_key")
    with_pool = keyed.join(pools, keyed["_order_pool"] == pools["_pool_key"], "left").drop("_pool_key")
    spread_df = spread(with_pool, ["_order_pool"], "_pool_amount", "_w", "cur_discount")
    nets = with_base_amount(spread_df, "_base_amount").withColumns(
        {"cur_discount_ex_tax": net("cur_discount", "vat_rate"), "_base_revenue": net("_base_amount", "vat_rate")}
    )
    return nets.select(
        "line_id",
        "order_no",
        "cur_discount",
        "cur_discount_ex_tax",
        (F.col("_base_revenue") - F.col("cur_discount_ex_tax")).cast(AMOUNT).alias("base_revenue_pre_cross"),
    )


def _with_group_totals(lines: DataFrame, keys: Sequence[str], offset_name: str, qty_name: str) -> DataFrame:
    renamed = [(k, f"_group_{k}") for k in keys]
    totals = lines.groupBy(*[F.col(k).alias(r) for k, r in renamed]).agg(
        F.sum(z("offset_amount")).cast(AMOUNT).alias(offset_name), F.sum(weight_col()).cast(AMOUNT).alias(qty_name)
    )
    return lines.join(totals, _null_safe_on(lines, totals, renamed), "left").drop(*[r for _, r in renamed])


def with_current_discount(lines: DataFrame) -> DataFrame:
    """Add each line's share of its order's offsets (``cur_discount``), and the totals it rests on.

    ``order_offset`` and ``order_qty`` are those of the line's order,
    ``item_offset`` and ``item_qty`` those of its invoice and material. A line
    with a NULL key is a group of its own.
    """
    alone = {
        "_order_line": F.when(F.col("order_no").isNull(), F.col("line_id")),
        "_item_line": F.when(F.col("invoice_id").isNull() | F.col("material_code").isNull(), F.col("line_id")),
    }
    keyed = lines.drop("cur_discount").withColumns(alone | {"_w": weight_col()})
    keyed = _with_group_totals(keyed, ["order_no", "_order_line"], "order_offset", "order_qty")
    keyed = _with_group_totals(keyed, ["invoice_id", "material_code", "_item_line"], "item_offset", "item_qty")
    return spread(keyed, ["order_no", "_order_line"], "order_offset", "_w", "cur_discount").drop("_w", *alone)


# ------------------------------------------------- cross-period discounts

POOL_KEYS = ["period", "customer_code", "material_code", "kind"]


def discount_pools(docs: DataFrame) -> DataFrame:
    """Discount documents summed per (period, customer, material, kind).

    A NULL material is the customer's shared pool.
    """
    return docs.groupBy(*POOL_KEYS).agg(F.sum("amount").cast(AMOUNT).alias("pool_amount"))


def pool_weights(lines: DataFrame) -> DataFrame:
    """Weight sum and line count per (period, customer, material) and per (period, customer).

    ``scope`` is ``direct`` for the per-material rows and ``shared`` for the
    per-customer rows; both come from one pass over the lines.
    """
    agg = lines.groupingSets(
        [["period", "customer_code", "material_code"], ["period", "customer_code"]],
        "period",
        "customer_code",
        "material_code",
    ).agg(
        F.grouping("material_code").alias("_g_material"),
        F.sum(weight_col()).cast(AMOUNT).alias("weight_qty"),
        F.count(F.lit(1)).alias("lines"),
    )
    scope = F.when(F.col("_g_material") == 0, F.lit("direct")).otherwise(F.lit("shared"))
    return agg.select(scope.alias("scope"), "period", "customer_code", "material_code", "weight_qty", "lines")


def cross_period_totals(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each pool's amount with the weight and count of the lines it spreads over."""
    pools = discount_pools(docs).withColumn(
        "_scope", F.when(F.col("material_code").isNull(), F.lit("shared")).otherwise(F.lit("direct"))
    )
    weights = pool_weights(lines).select(
        F.col("scope").alias("_w_scope"),
        F.col("period").alias("_w_period"),
        F.col("customer_code").alias("_w_customer"),
        F.col("material_code").alias("_w_material"),
        "weight_qty",
        "lines",
    )
    cond = (
        (pools["_scope"] == weights["_w_scope"])
        & (pools["period"] == weights["_w_period"])
        & (pools["customer_code"] == weights["_w_customer"])
        & pools["material_code"].eqNullSafe(weights["_w_material"])
    )
    joined = pools.join(weights, cond, "left")
    return joined.select(
        *POOL_KEYS,
        "pool_amount",
        F.coalesce("weight_qty", F.lit(0).cast(AMOUNT)).alias("weight_qty"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
    )


def pool_assignments(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per (line, pool reaching it): direct pools by material, shared by customer."""
    pools = discount_pools(docs)
    direct = pools.where(F.col("material_code").isNotNull()).select(
        F.col("period").alias("_p_period"),
        F.col("customer_code").alias("_p_customer"),
        F.col("material_code").alias("_p_material"),
        F.col("kind").alias("_p_kind"),
        "pool_amount",
    )
    shared = pools.where(F.col("material_code").isNull()).select(
        F.col("period").alias("_p_period"),
        F.col("customer_code").alias("_p_customer"),
        F.col("material_code").alias("_p_material"),
        F.col("kind").alias("_p_kind"),
        "pool_amount",
    )
    base = lines.select("line_id", "period", "customer_code", "material_code", weight_col().alias("_w"))
    d = base.join(
        direct,
        (base["period"] == direct["_p_period"])
        & (base["customer_code"] == direct["_p_customer"])
        & (base["material_code"] == direct["_p_material"]),
        "inner",
    ).withColumn("_scope", F.lit("direct"))
    s = base.join(
        shared,
        (base["period"] == shared["_p_period"]) & (base["customer_code"] == shared["_p_customer"]),
        "inner",
    ).withColumn("_scope", F.lit("shared"))
    return d.unionByName(s).select(
        "line_id", "_w", "_scope", "_p_period", "_p_customer", "_p_material", "_p_kind", "pool_amount"
    )


def cross_discount_shares(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Per line: direct and shared shares of cross and top-up pools, 0 when none reach it."""
    assigned = pool_assignments(lines, docs)
    shares = spread(assigned, ["_p_period", "_p_customer", "_p_material", "_p_kind"], "pool_amount", "_w", "_share_out")
    zero = F.lit(0).cast(AMOUNT)

    def part(kind: str, scope: str) -> Column:
        hit = (F.col("_p_kind") == kind) & (F.col("_scope") == scope)
        return F.sum(F.when(hit, F.col("_share_out")).otherwise(zero)).cast(AMOUNT)

    return shares.groupBy("line_id").agg(
        part("cross", "direct").alias("cross_direct"),
        part("cross", "shared").alias("cross_pooled"),
        part("topup", "direct").alias("topup_direct"),
        part("topup", "shared").alias("topup_pooled"),
    )


def with_cross_discounts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Lines with cross-period and top-up shares, totals and net-of-tax figures."""
    shares = cross_discount_shares(lines, docs).withColumnRenamed("line_id", "_s_line_id")
    joined = lines.join(shares, lines["line_id"] == shares["_s_line_id"], "left").drop("_s_line_id")
    zero = F.lit(0).cast(AMOUNT)
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c), zero) for c in ("cross_direct", "cross_pooled", "topup_direct", "topup_pooled")}
    )
    filled = filled.withColumns(
        {
            "cross_total": (F.col("cross_direct") + F.col("cross_pooled")).cast(AMOUNT),
            "topup_total": (F.col("topup_direct") + F.col("topup_pooled")).cast(AMOUNT),
        }
    )
    return filled.withColumns(
        {"cross_ex_tax": net("cross_total", "vat_rate"), "topup_ex_tax": net("topup_total", "vat_rate")}
    )


def allocate_cross_discount(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Per line: cross-period and top-up shares (direct and shared), their totals and net-of-tax figures."""
    return with_cross_discounts(lines, docs).select(
        "line_id", "cross_direct", "cross_pooled", "cross_total", "cross_ex_tax",
        "topup_direct", "topup_pooled", "topup_total", "topup_ex_tax",
    )


# ------------------------------------------------------------------ freight


def with_freight_allocation(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``freight_pool`` and ``freight_alloc``: the period's pool spread by quantity.

    ``rates`` holds one row per period, so it is broadcast. Lines of a period
    without a pool get NULL.
    """
    pools = F.broadcast(rates.select(F.col("period").alias("_f_period"), "freight_pool"))
    joined = lines.join(pools, lines["period"] == pools["_f_period"], "left").drop("_f_period")
    joined = joined.withColumn("_w", weight_col())
    has_pool = joined.where(F.col("freight_pool").isNotNull())
    no_pool = joined.where(F.col("freight_pool").isNull()).withColumn("freight_alloc", F.lit(None).cast(AMOUNT))
    allocated = spread(has_pool, ["period"], "freight_pool", "_w", "freight_alloc", fixed_pools=True)
    return allocated.unionByName(no_pool).drop("_w")


def allocate_freight(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Per line: the period's freight pool and the line's exact share of it."""
    return with_freight_allocation(lines, rates).select("line_id", "period", "freight_pool", "freight_alloc")


def unallocated_pools(docs: DataFrame, lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Discount and freight pools whose weight sum is 0, with the reason."""
    disc = cross_period_totals(docs, lines).select(*POOL_KEYS, "pool_amount", "weight_qty", "lines")
    per_period = lines.groupBy("period").agg(
        F.sum(weight_col()).cast(AMOUNT).alias("weight_qty"), F.count(F.lit(1)).alias("lines")
    )
    fp = rates.where(F.col("freight_pool").isNotNull()).select("period", "freight_pool")
    freight = fp.join(per_period, "period", "left").select(
        "period",
        F.lit(None).cast("string").alias("customer_code"),
        F.lit(None).cast("string").alias("material_code"),
        F.lit("freight").alias("kind"),
        F.col("freight_pool").alias("pool_amount"),
        F.coalesce("weight_qty", F.lit(0).cast(AMOUNT)).alias("weight_qty"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
    )
    both = disc.unionByName(freight).where(F.col("weight_qty") == 0)
    reason = F.when(F.col("lines") == 0, F.lit("no_lines")).otherwise(F.lit("zero_weight"))
    return both.select(*POOL_KEYS, "pool_amount", reason.alias("reason"))


def pool_coverage(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per period, kind and scope: pooled amount, the part that reached lines and its share."""
    totals = cross_period_totals(docs, lines).withColumn(
        "scope", F.when(F.col("material_code").isNull(), F.lit("shared")).otherwise(F.lit("direct"))
    )
    reached = F.col("weight_qty") != 0
    agg = totals.groupBy("period", "kind", "scope").agg(
        F.count(F.lit(1)).alias("pools"),
        F.count_if(reached).alias("pools_reached"),
        F.sum("pool_amount").cast(AMOUNT).alias("pool_amount"),
        F.sum(F.when(reached, F.col("pool_amount")).otherwise(F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias("allocated_amount"),
    )
    return agg.withColumn("allocated_share", div8("allocated_amount", "pool_amount"))
