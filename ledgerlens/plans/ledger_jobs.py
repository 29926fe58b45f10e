"""Ledger maintenance jobs: lookups, run inputs, inserts, updates and rewrites.

Jobs that change the ledger write the next ledger as a new table version in a
fresh run folder below ``spark.checkpoint.dir`` and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, z
from ledgerlens.operators import allocation, analytics, audit, ledger, source
from ledgerlens.plans import stages as _stages_sql
from ledgerlens.sources.schemas import LEDGER, LEDGER_COLUMNS
from ledgerlens.sources.storage import new_run_dir, publish_version, read_current, replace_partitions, stage
from ledgerlens.sources.tables import ledger_scan, read_table, table_path

# Period used when a job is run without naming one.
DEFAULT_PERIOD = "2026-03"
SPECIALTY_LOOKUP = ("2026-03", "新特药")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_scan(spark, table_path(data_dir, "ledger_lines"))


def ledger_lookup_job(spark: SparkSession, data_dir: str, **keys: str) -> DataFrame:
    """Ledger rows on one access path; by default the specialty rows of one period."""
    if not keys:
        keys = {"period": SPECIALTY_LOOKUP[0], "category": SPECIALTY_LOOKUP[1]}
    return ledger.ledger_lookup(_ledger(spark, data_dir), **keys)


def load_specialty_rows_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The period's specialty rows, one per line id, for a forecast run."""
    return ledger.load_specialty_rows(_ledger(spark, data_dir), period)


def working_set_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """A period's new general source lines and loaded specialty rows in one set."""
    return ledger.working_set(_ledger(spark, data_dir), read_table(spark, data_dir, "source_lines"), period)


def write_ledger_version(next_ledger: DataFrame, table_root: str, clustered: bool = True) -> DataFrame:
    """Publish a ledger as the new current version and read it back."""
    spark = next_ledger.sparkSession
    if clustered:
        publish_version(
            ledger.clustered_layout(next_ledger.select(*LEDGER_COLUMNS)),
            table_root,
            partition_by=ledger.CLUSTER_PARTITIONS,
            options=ledger.CLUSTERED_WRITE_OPTIONS,
        )
    else:
        publish_version(next_ledger.select(*LEDGER_COLUMNS), table_root)
    return read_current(spark, table_root, LEDGER)


def clustered_ledger_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ledger partitioned by period and category, sorted by material."""
    root = f"{new_run_dir(spark, 'clustered_ledger_write')}/ledger"
    return write_ledger_version(_ledger(spark, data_dir), root)


def append_general_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert current general source lines that the ledger lacks, as a new ledger version."""
    current = _ledger(spark, data_dir)
    max_id = current.agg(F.max("line_id")).collect()[0][0] or 0
    nxt = ledger.append_general(current, read_table(spark, data_dir, "source_lines"), int(max_id))
    root = f"{new_run_dir(spark, 'append_general')}/ledger"
    return write_ledger_version(nxt, root)


def append_general_in_place(spark: SparkSession, table_path: str, source_lines: DataFrame, run_dir: str) -> DataFrame:
    """Insert new general source lines into a ledger kept at ``table_path`` by adding files only.

    The new rows are first written under ``run_dir`` and returned from there.
    Running it again adds nothing, as their source ids are then known.
    """
    current = ledger_scan(spark, table_path)
    top = current.agg(F.max("line_id")).collect()[0][0] or 0
    new_lines = ledger.new_general_lines(current, source_lines)
    rows = stage(ledger.source_to_ledger_rows(new_lines, F.lit(int(top)).cast("bigint"), F.current_timestamp()), f"{run_dir}/new_rows")
    writer = ledger.clustered_layout(rows).write.mode("append").options(**ledger.CLUSTERED_WRITE_OPTIONS)
    writer.partitionBy(*ledger.CLUSTER_PARTITIONS).parquet(table_path)
    return rows


def cross_period_results(lines: DataFrame, docs: DataFrame, period: str) -> DataFrame:
    """Per line of ``period``: cross and top-up shares, totals and the new discount total."""
    scoped = lines.where(F.col("period") == period)
    pools = docs.where(F.col("period") == period)
    out = allocation.with_cross_discounts(scoped, pools)
    out = out.withColumn(
        "discount_total", (z("cur_discount") + F.col("topup_total") + F.col("cross_total")).cast(AMOUNT)
    )
    return out.select(
        "line_id", "period", "category", "cross_direct", "cross_pooled", "cross_total",
        "topup_direct", "topup_pooled", "topup_total", "discount_total",
    )


def cross_period_run(spark: SparkSession, ledger_df: DataFrame, docs: DataFrame, period: str, run_dir: str) -> DataFrame:
    """Compute a period's cross-period discounts, write them back and report unallocated pools.

    Writes the results, the unallocated-pool report and the next ledger under
    ``run_dir``; returns the results read back.
    """
    lines = analytics.distinct_lines(ledger_df)
    results = stage(cross_period_results(lines, docs, period), f"{run_dir}/results")
    unallocated = allocation.unallocated_pools(
        docs.where(F.col("period") == period),
        lines.where(F.col("period") == period),
        spark.createDataFrame([], "period string, freight_pool decimal(24,8)"),
    )
    unallocated.write.mode("errorifexists").parquet(f"{run_dir}/unallocated_pools")
    nxt = ledger.write_back_discounts(ledger_df, results, period)
    write_ledger_version(nxt, f"{run_dir}/ledger")
    return results


def cross_period_run_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """A period's cross-period and top-up discounts per line, written back onto the ledger as a new version."""
    run_dir = new_run_dir(spark, "cross_period_run")
    return cross_period_run(spark, _ledger(spark, data_dir), read_table(spark, data_dir, "discount_docs"), period, run_dir)


def current_discount_run(ledger_df: DataFrame, period: str, run_dir: str) -> DataFrame:
    """Spread the period's order offsets over their lines and write the shares back to the ledger.

    Writes the results, the orders whose offset no line can take (their
    quantities add up to 0) and the next ledger under ``run_dir``; returns the results.
    """
    lines = analytics.distinct_lines(ledger_df.where(F.col("period") == period))
    total = (F.col("cur_discount") + z("topup_total") + z("cross_total")).cast(AMOUNT)
    shared = allocation.with_current_discount(lines).withColumn("discount_total", total)
    results = stage(
        shared.select("line_id", "period", "category", "order_no", "order_offset", "order_qty", "item_offset", "item_qty", "cur_discount", "discount_total"),
        f"{run_dir}/results",
    )
    left = results.where((F.col("order_qty") == 0) & (F.col("order_offset") != 0))
    by_order = left.groupBy("order_no", F.when(F.col("order_no").isNull(), F.col("line_id")).alias("line_id"), "order_offset")
    by_order.agg(F.count(F.lit(1)).alias("lines")).write.mode("errorifexists").parquet(f"{run_dir}/unallocated_orders")
    write_ledger_version(ledger.apply_updates(ledger_df, results, ["cur_discount", "discount_total"], F.col("period") == period), f"{run_dir}/ledger")
    return results


# Published names of the order totals and of the invoice and material totals.
DISCOUNT_TOTAL_NAMES = {
    "order_offset": "dingdanchongdijine",
    "order_qty": "dingdanshuliang",
    "item_offset": "fpwlhzchongdijine",
    "item_qty": "fpwlhzshuliang",
}


def current_discount_run_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """A period's current discounts per line with the totals they rest on, written back onto the ledger."""
    results = current_discount_run(_ledger(spark, data_dir), period, new_run_dir(spark, "current_discount_run"))
    return results.drop("order_no").withColumnsRenamed(DISCOUNT_TOTAL_NAMES)


def ledger_restatement_run(ledger_df: DataFrame, source_lines: DataFrame, run_dir: str) -> DataFrame:
    """Carry restated source lines into the ledger; returns one row per changed line."""
    changes = stage(source.restated_ledger_lines(analytics.distinct_lines(ledger_df), source_lines), f"{run_dir}/results")
    # Few lines are restated: only they are joined with their new values.
    ids = changes.select("line_id")
    restated = ledger.apply_updates(ledger_df.join(ids, "line_id", "left_semi"), changes, [*source.RESTATED_COLUMNS, "revenue"], F.lit(True))
    nxt = restated.unionByName(ledger_df.join(ids, "line_id", "left_anti"))
    write_ledger_version(nxt, f"{run_dir}/ledger")
    return changes


def ledger_restatement_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """General ledger lines that take the quantity and amounts of a source line restated after booking."""
    run_dir = new_run_dir(spark, "ledger_restatement_run")
    return ledger_restatement_run(_ledger(spark, data_dir), read_table(spark, data_dir, "source_lines"), run_dir)


def ledger_change_audit_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Every value that a restatement and the period's discount run change in the ledger, and no other."""
    run_dir = new_run_dir(spark, "ledger_change_audit")
    before = _ledger(spark, data_dir)
    ledger_restatement_run(before, read_table(spark, data_dir, "source_lines"), f"{run_dir}/restated")
    restated = read_current(spark, f"{run_dir}/restated/ledger", LEDGER)
    cross_period_run(spark, restated, read_table(spark, data_dir, "discount_docs"), period, f"{run_dir}/settled")
    return audit.ledger_changes(before, read_current(spark, f"{run_dir}/settled/ledger", LEDGER), run_dir)


def replace_ledger_period(rows: DataFrame, table_path: str, staging_path: str) -> None:
    """Replace the partitions of a ledger kept at ``table_path`` that ``rows`` fall in."""
    replace_partitions(
        ledger.clustered_layout(rows.select(*LEDGER_COLUMNS)),
        table_path,
        ledger.CLUSTER_PARTITIONS,
        staging_path,
        ledger.CLUSTERED_WRITE_OPTIONS,
    )


def cross_period_run_in_place(spark: SparkSession, table_path: str, docs: DataFrame, period: str, run_dir: str) -> DataFrame:
    """Cross-period write-back for a ledger kept at ``table_path``, rewriting only ``period``.

    Only the period's rows are read and rewritten; the results and the
    unallocated-pool report are kept under ``run_dir``. Returns the results.
    """
    period_rows = ledger_scan(spark, table_path).where(F.col("period") == period)
    lines = analytics.distinct_lines(period_rows)
    results = stage(cross_period_results(lines, docs, period), f"{run_dir}/results")
    unallocated = allocation.unallocated_pools(
        docs.where(F.col("period") == period), lines, spark.createDataFrame([], "period string, freight_pool decimal(24,8)")
    )
    unallocated.write.mode("errorifexists").parquet(f"{run_dir}/unallocated_pools")
    nxt = ledger.write_back_discounts(period_rows, results, period)
    replace_ledger_period(nxt, table_path, f"{run_dir}/next_period_rows")
    return results


def update_shared_in_place(spark: SparkSession, table_path: str, results: DataFrame, period: str, run_dir: str) -> None:
    """Overwrite the shared fields of ``period``'s specialty rows in a ledger kept at ``table_path``."""
    period_rows = ledger_scan(spark, table_path).where(F.col("period") == period)
    nxt = ledger.update_shared(period_rows, results, period)
    replace_ledger_period(nxt, table_path, f"{run_dir}/next_period_rows")


UPDATE_SHARED_COLUMNS = [
    "line_id", "period", "category", "cross_total", "topup_total", "discount_total", "selling_expense", "amount_ex_tax",
]


def update_shared_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Write a period's shared discount results onto its specialty rows only."""
    current = _ledger(spark, data_dir)
    lines = analytics.distinct_lines(current)
    results = cross_period_results(lines, read_table(spark, data_dir, "discount_docs"), period)
    nxt = ledger.update_shared(current, results.select("line_id", *ledger.SHARED_DISCOUNT_COLUMNS), period)
    root = f"{new_run_dir(spark, 'update_shared')}/ledger"
    return write_ledger_version(nxt, root).select(*UPDATE_SHARED_COLUMNS)


# ---------------------------------------------------------------- DuckDB SQL

_LEDGER_COLS = ", ".join(LEDGER_COLUMNS)

LEDGER_LOOKUP_SQL = f"SELECT {_LEDGER_COLS} FROM ledger_lines WHERE period = '2026-03' AND category = '新特药'"

LOAD_SPECIALTY_ROWS_SQL = f"""
SELECT {_LEDGER_COLS} FROM ledger_lines WHERE period = '2026-03' AND category = '新特药'
QUALIFY row_number() OVER (PARTITION BY line_id) = 1
"""

_WS_COLS = ("period, category, customer_code, customer_group, province, material_code, qty, vat_rate, "
            "amount_incl_tax, amount_ex_tax, offset_amount")

WORKING_SET_SQL = f"""
WITH cur AS (SELECT * FROM source_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1)
SELECT 'source' AS origin, CAST(NULL AS BIGINT) AS line_id, id AS source_id, {_WS_COLS}
FROM cur WHERE period = '2026-03' AND category = '普药非新特药'
UNION ALL
SELECT 'ledger', line_id, CAST(NULL AS BIGINT), {_WS_COLS}
FROM (SELECT * FROM ledger_lines WHERE period = '2026-03' AND category = '新特药'
      QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
"""

CLUSTERED_LEDGER_WRITE_SQL = f"SELECT {_LEDGER_COLS} FROM ledger_lines"

_P_LINES = ("lines AS (SELECT * FROM ledger_lines WHERE period = '2026-03' "
            "QUALIFY row_number() OVER (PARTITION BY line_id) = 1)")
_P_DOCS = "docs AS (SELECT * FROM discount_docs WHERE period = '2026-03')"

CROSS_PERIOD_RUN_SQL = (
    "WITH " + _P_LINES + ", " + _P_DOCS + ", "
    + _stages_sql.ASSIGN_PIECE.replace("FROM discount_docs", "FROM docs")
    + """
SELECT line_id, period, category, cross_direct, cross_pooled,
       CAST(cross_direct + cross_pooled AS DECIMAL(24,8)) AS cross_total, topup_direct, topup_pooled,
       CAST(topup_direct + topup_pooled AS DECIMAL(24,8)) AS topup_total,
       CAST(coalesce(cur_discount, 0) + topup_direct + topup_pooled + cross_direct + cross_pooled AS DECIMAL(24,8))
           AS discount_total
FROM cd
"""
)

UPDATE_SHARED_SQL = (
    "WITH " + _P_LINES + ", " + _P_DOCS + ", "
    + _stages_sql.ASSIGN_PIECE.replace("FROM discount_docs", "FROM docs")
    + """,
r AS (SELECT line_id, CAST(cross_direct + cross_pooled AS DECIMAL(24,8)) AS ct,
             CAST(topup_direct + topup_pooled AS DECIMAL(24,8)) AS tt,
             CAST(coalesce(cur_discount, 0) + topup_direct + topup_pooled + cross_direct + cross_pooled
                  AS DECIMAL(24,8)) AS dt FROM cd)
SELECT l.line_id, l.period, l.category,
       CASE WHEN l.category = '新特药' AND l.period = '2026-03' AND r.line_id IS NOT NULL THEN r.ct ELSE l.cross_total END,
       CASE WHEN l.category = '新特药' AND l.period = '2026-03' AND r.line_id IS NOT NULL THEN r.tt ELSE l.topup_total END,
       CASE WHEN l.category = '新特药' AND l.period = '2026-03' AND r.line_id IS NOT NULL THEN r.dt ELSE l.discount_total END,
       l.selling_expense, l.amount_ex_tax
FROM ledger_lines l LEFT JOIN r ON l.line_id = r.line_id
"""
)

_DISCOUNTS = _stages_sql.spread_sql("o", "ok", "order_offset", "_w", "share")

CURRENT_DISCOUNT_RUN_SQL = f"""
WITH {_P_LINES},
k AS (SELECT *, coalesce(qty, 0) AS _w, coalesce('o' || order_no, 'l' || line_id) AS ok,
             CASE WHEN invoice_id IS NULL OR material_code IS NULL THEN line_id END AS ik FROM lines),
o AS (SELECT *, CAST(sum(coalesce(offset_amount, 0)) OVER (PARTITION BY ok) AS DECIMAL(24,8)) AS order_offset,
             CAST(sum(_w) OVER (PARTITION BY ok) AS DECIMAL(24,8)) AS order_qty,
             CAST(sum(coalesce(offset_amount, 0)) OVER (PARTITION BY invoice_id, material_code, ik) AS DECIMAL(24,8)) AS item_offset,
             CAST(sum(_w) OVER (PARTITION BY invoice_id, material_code, ik) AS DECIMAL(24,8)) AS item_qty FROM k)
SELECT line_id, period, category, order_offset, order_qty, item_offset, item_qty, share,
       CAST(share + coalesce(topup_total, 0) + coalesce(cross_total, 0) AS DECIMAL(24,8)) FROM {_DISCOUNTS}
"""

LEDGER_RESTATEMENT_RUN_SQL = """
WITH cur AS (SELECT *, min(loaded_at) OVER (PARTITION BY id) AS first_load FROM source_lines
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
l AS (SELECT * FROM ledger_lines WHERE category = '普药非新特药' AND regexp_full_match(trim(srcid), '[0-9]+')
      QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT l.line_id, cur.id, cur.loaded_at, l.qty, l.revenue, cur.qty, cur.unit_price_incl_tax, cur.vat_rate, cur.amount_incl_tax,
       cur.amount_ex_tax, cur.offset_amount, CAST(coalesce(cur.amount_ex_tax, 0) + coalesce(l.revenue_adj, 0) AS DECIMAL(24,8))
FROM l JOIN cur ON TRY_CAST(trim(l.srcid) AS HUGEINT) = cur.id
WHERE cur.first_load < cur.loaded_at AND cur.loaded_at > l.created_at
"""
