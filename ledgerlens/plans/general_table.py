"""The forecast run that keeps its results in the general-drug table instead of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, mul_rate8, net
from ledgerlens.operators import allocation, migrate, pricing
from ledgerlens.operators.pricing import GENERAL
from ledgerlens.operators.source import current_versions
from ledgerlens.plans.ledger_jobs import DEFAULT_PERIOD, DISCOUNT_TOTAL_NAMES
from ledgerlens.plans.migration import GENERAL_ADDED_COLUMNS
from ledgerlens.sources.schemas import GENERAL_AMOUNT_COLUMNS
from ledgerlens.sources.storage import current_version, new_run_dir, publish_version, stage
from ledgerlens.sources.tables import read_table

# Stored columns of a sale, with the names that the discount stages use.
SALE_COLUMNS = {
    "id": "line_id",
    "srcid": "srcid",
    "orderno": "order_no",
    "fapiaoqijian": "period",
    "csaleinvoicecode": "invoice_id",
    "cinvoicecustid": "customer_code",
    "cmaterialvid": "material_code",
    "nnum": "qty",
    "norigdiscount1": "offset_amount",
}

# Stored columns of the discounts, with the names that the discount stages use.
DISCOUNT_COLUMNS = {stored: name for name, stored in DISCOUNT_TOTAL_NAMES.items()} | {
    "dq_pz": "cur_discount",
    "fdq_pz": "cross_direct",
    "fdq_pz_jt": "cross_pooled",
    "fdq_pz_hj": "cross_total",
    "fdq_pz_bcdq": "topup_direct",
    "fdq_pz_bcdq_jt": "topup_pooled",
    "fdq_pz_bcdq_hj": "topup_total",
    "pz_hj": "discount_total",
}


def typed_general_table(staging: DataFrame) -> DataFrame:
    """The staging table with its numeric text converted, bad text as NULL, and all columns of a run."""
    typed = migrate.clean_and_convert(staging, GENERAL_AMOUNT_COLUMNS, ["srcid"])
    return migrate.add_missing_columns(typed, GENERAL_ADDED_COLUMNS).withColumn("srcid", F.col("srcid").cast("bigint"))


def new_general_sales(table: DataFrame, source: DataFrame, period: str) -> DataFrame:
    """The period's current general source lines that the table lacks, in the names of the discount stages.

    A new id is the largest one stored plus the source id: unique, and the same when a task is recomputed.
    """
    known = table.select(F.col("srcid").alias("id")).where("id is not null")
    lines = current_versions(source).where((F.col("period") == period) & (F.col("category") == GENERAL)).join(known, "id", "left_anti")
    top = table.agg(F.max("id")).collect()[0][0] or 0
    return lines.select(
        (F.lit(top).cast("bigint") + F.col("id")).alias("line_id"), F.col("id").alias("srcid"), "order_no", "period",
        F.col("invoice_code").alias("invoice_id"), "customer_code", "material_code", "qty", "offset_amount",
    )


def general_table_forecast(table: DataFrame, source: DataFrame, docs: DataFrame, period: str, run_dir: str) -> DataFrame:
    """Insert the period's new general sales into the typed table, and settle the discounts of all its rows.

    Writes the next table, the pools left unallocated and the results under
    ``run_dir``; returns the results. Running it again on the table it wrote changes nothing.
    """
    stored = table.where(F.col("fapiaoqijian") == period).select(*[F.col(c).alias(name) for c, name in SALE_COLUMNS.items()])
    sales = stage(stored.unionByName(new_general_sales(table, source, period)), f"{run_dir}/sales")
    pools = docs.where(F.col("period") == period)
    shares = allocation.cross_discount_shares(sales, pools)
    settled = allocation.with_current_discount(sales).join(shares, "line_id", "left")
    settled = settled.fillna(0, ["cross_direct", "cross_pooled", "topup_direct", "topup_pooled"]).withColumns(
        {"cross_total": F.col("cross_direct") + F.col("cross_pooled"), "topup_total": F.col("topup_direct") + F.col("topup_pooled")}
    )
    settled = settled.withColumn("discount_total", F.col("cur_discount") + F.col("cross_total") + F.col("topup_total"))
    results = stage(
        settled.select(
            *[F.col(name).alias(c) for c, name in SALE_COLUMNS.items()],
            *[F.col(name).cast(AMOUNT).alias(c) for c, name in DISCOUNT_COLUMNS.items()],
        ),
        f"{run_dir}/results",
    )
    no_freight = table.sparkSession.createDataFrame([], "period string, freight_pool decimal(24,8)")
    allocation.unallocated_pools(pools, sales, no_freight).write.mode("errorifexists").parquet(f"{run_dir}/unallocated_pools")

    in_period = F.coalesce(F.col("fapiaoqijian") == period, F.lit(False))
    kept = table.where(in_period).drop(*[c for c in results.columns if c != "id"])
    publish_version(
        table.where(~in_period).unionByName(results.join(kept, "id", "left").select(*table.columns)),
        f"{run_dir}/general_drug_lines",
    )
    return results


def general_table_forecast_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """A period's general sales with their current and cross-period discounts, written to the general-drug table."""
    run_dir = new_run_dir(spark, "general_table_forecast")
    table = stage(typed_general_table(read_table(spark, data_dir, "general_drug_lines")), f"{run_dir}/typed")
    tables = [read_table(spark, data_dir, name) for name in ("source_lines", "discount_docs")]
    return general_table_forecast(table, *tables, period, run_dir)


# Two-invoice and net discount columns, filled after the discounts.
TWO_INVOICE_COLUMNS = ["sw_lpz_sr", "sw_lpz_sr_hj", "lpz_sr_hj", "js_lpz_fy", "zs_lpz_fy", "bhdq_pz_cdq_bhs", "fdq_pz_bhs", "fdq_pz_bcdq_bhs"]


def with_two_invoice_figures(sales: DataFrame, source: DataFrame, prices: DataFrame, adjustments: DataFrame, rates: DataFrame) -> DataFrame:
    """Fill the two-invoice revenue and fees and the net discounts of settled general sales.

    Revenue is that of the current source line named by ``srcid``, priced by
    customer, or by customer group on switched channels. All columns are NULL for a
    sale without such a line; the fees also in a period without a rate.
    """
    priced = pricing.customer_switch_price(current_versions(source), prices)
    lines = pricing.with_adjusted_revenue(priced, adjustments).select(
        F.col("id").alias("srcid"), F.lit(True).alias("_found"), F.col("vat_rate").alias("_vat"), F.col("base_revenue").alias("_base"),
        F.col("ti_outside_revenue").alias("_outside"), F.col("ti_outside_total").alias("_outside_total"), F.col("ti_revenue_total").alias("_total"),
    )
    fee_rates = rates.select(F.col("period").alias("fapiaoqijian"), F.col("ti_fee_rate").alias("_rate"))
    fee = mul_rate8("_total", "_rate")
    values = [
        F.col("_outside"), F.col("_outside_total"), F.col("_total"), fee, fee,
        F.col("_base") - net("dq_pz", "_vat"), net("fdq_pz_hj", "_vat"), net("fdq_pz_bcdq_hj", "_vat"),
    ]
    found = sales.join(lines, "srcid", "left").join(fee_rates, "fapiaoqijian", "left")
    filled = {name: F.when(F.col("_found"), value).cast(AMOUNT) for name, value in zip(TWO_INVOICE_COLUMNS, values)}
    return found.withColumns(filled).select(*sales.columns)


def general_two_invoice_run(
    table: DataFrame, source: DataFrame, prices: DataFrame, adjustments: DataFrame, rates: DataFrame, period: str, run_dir: str
) -> DataFrame:
    """Finish the period's rows of a table whose discounts are settled; other periods stay as they are.

    Writes the finished rows and the next table under ``run_dir`` and returns the
    finished rows. Running it again on the table it wrote changes nothing.
    """
    in_period = F.coalesce(F.col("fapiaoqijian") == period, F.lit(False))
    finished = stage(with_two_invoice_figures(table.where(in_period), source, prices, adjustments, rates), f"{run_dir}/finished")
    publish_version(table.where(~in_period).unionByName(finished), f"{run_dir}/general_drug_lines")
    return finished


def general_two_invoice_run_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """A period's general sales with two-invoice revenue, fees and net discounts, once their discounts are settled."""
    run_dir = new_run_dir(spark, "general_two_invoice_run")
    staging, source, docs, prices, adjustments, rates = (
        read_table(spark, data_dir, name)
        for name in ("general_drug_lines", "source_lines", "discount_docs", "base_prices", "revenue_adjustments", "period_rates")
    )
    table = stage(typed_general_table(staging), f"{run_dir}/typed")
    general_table_forecast(table, source, docs, period, f"{run_dir}/discounts")
    settled = f"{run_dir}/discounts/general_drug_lines"
    table = spark.read.schema(table.schema).parquet(f"{settled}/{current_version(spark, settled)}")
    finished = general_two_invoice_run(table, source, prices, adjustments, rates, period, f"{run_dir}/two_invoice")
    return finished.select("id", "srcid", "orderno", "fapiaoqijian", "cmaterialvid", *TWO_INVOICE_COLUMNS)
