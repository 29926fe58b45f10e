"""Upstream source lines: current versions, restatements, links and data checks.

An ``id`` can arrive several times; the row with the latest ``loaded_at`` is
its current version and rows equal in (``id``, ``loaded_at``) are identical
copies. The current version is taken with a grouped ``max_by``, which Spark
combines map-side, so an id (or a whole extract) repeated many times never
gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, is_period_text, z
from ledgerlens.operators.pricing import GENERAL
from ledgerlens.sources.schemas import SOURCE_COLUMNS


def current_versions(source: DataFrame) -> DataFrame:
    """One row per ``id``: the version with the latest ``loaded_at``."""
    others = [c for c in source.columns if c != "id"]
    best = source.groupBy("id").agg(F.max_by(F.struct(*others), F.col("loaded_at")).alias("_v"))
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in others])


def distinct_versions(source: DataFrame) -> DataFrame:
    """One row per (``id``, ``loaded_at``); identical copies count once."""
    return source.dropDuplicates(["id", "loaded_at"])


def source_restatements(source: DataFrame) -> DataFrame:
    """Ids with two or more versions, their first and last quantity and the amount change."""
    versions = distinct_versions(source)
    agg = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("loaded_at", "qty", "amount_ex_tax"), F.col("loaded_at")).alias("_first"),
        F.max_by(F.struct("loaded_at", "qty", "amount_ex_tax"), F.col("loaded_at")).alias("_last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "id",
        "versions",
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("last_loaded_at"),
        F.col("_first.qty").alias("first_qty"),
        F.col("_last.qty").alias("last_qty"),
        (z("_last.amount_ex_tax") - z("_first.amount_ex_tax")).cast(AMOUNT).alias("amount_change"),
    )


def period_close_seconds(period) -> Column:
    """Epoch seconds of 00:00 UTC on the first day of the second month after ``period``.

    Computed from day numbers, so the session time zone plays no part.
    """
    p = F.col(period) if isinstance(period, str) else period
    first = F.try_to_date(F.concat(p, F.lit("-01")), "yyyy-MM-dd")
    return F.when(is_period_text(p), F.unix_date(F.add_months(first, 2)).cast("long") * 86400)


def late_source_lines(source: DataFrame) -> DataFrame:
    """Versions loaded at or after their period closed, with whole days late."""
    versions = distinct_versions(source).where(is_period_text("period"))
    late_by = F.unix_micros("loaded_at") - period_close_seconds("period") * 1000000
    late = versions.select("id", "loaded_at", "period", late_by.alias("_late_us")).where(F.col("_late_us") >= 0)
    return late.select("id", "loaded_at", "period", F.floor(F.col("_late_us") / 86400000000).cast("int").alias("days_late"))


def srcid_digits(srcid) -> Column:
    """The source id as a number when it is ASCII digits after trimming ASCII blanks, else NULL."""
    s = F.regexp_replace(srcid, r"^[ \t-\r]+|[ \t-\r]+\z", "")
    digits = F.coalesce(s.rlike(r"^[0-9]+\z"), F.lit(False))
    stripped = F.regexp_replace(s, r"^0+(?=[0-9])", "")
    fits = F.length(stripped) <= 19
    return F.when(digits & fits, stripped.try_cast("decimal(20,0)"))


def source_link(lines: DataFrame, source: DataFrame) -> DataFrame:
    """Ledger lines joined to the current version of the source line their srcid names."""
    cur = current_versions(source).select(
        F.col("id").alias("source_id"),
        F.col("period").alias("source_period"),
        F.col("qty").alias("source_qty"),
        "loaded_at",
    )
    keyed = lines.select(
        "line_id",
        F.col("period").alias("ledger_period"),
        F.col("qty").alias("ledger_qty"),
        srcid_digits("srcid").alias("_key"),
    ).where(F.col("_key").isNotNull())
    joined = keyed.join(cur, keyed["_key"] == cur["source_id"].cast("decimal(20,0)"), "inner")
    return joined.select("line_id", "source_id", "ledger_period", "source_period", "ledger_qty", "source_qty", "loaded_at")


RESTATED_COLUMNS = ["qty", "unit_price_incl_tax", "vat_rate", "amount_incl_tax", "amount_ex_tax", "offset_amount"]


def restated_ledger_lines(lines: DataFrame, source: DataFrame) -> DataFrame:
    """General ledger lines whose source line was restated after they were booked, with its current values.

    A source line was restated when it was loaded at two or more times.
    """
    latest = source.groupBy(F.col("id").alias("source_id")).agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("loaded_at"), F.max_by(F.struct(*RESTATED_COLUMNS), "loaded_at").alias("_v")
    )
    restated = latest.where(F.col("_first") < F.col("loaded_at"))
    booked = lines.where(F.col("category") == GENERAL).select(
        "line_id", "created_at", "revenue_adj", F.col("qty").alias("old_qty"), F.col("revenue").alias("old_revenue"), srcid_digits("srcid").alias("_key")
    )
    joined = booked.join(restated, booked["_key"] == restated["source_id"].cast("decimal(20,0)")).where(F.col("loaded_at") > F.col("created_at"))
    revenue = (z("_v.amount_ex_tax") + z("revenue_adj")).cast(AMOUNT)
    return joined.select("line_id", "source_id", "loaded_at", "old_qty", "old_revenue", "_v.*", revenue.alias("revenue"))


def orphan_srcid_lines(lines: DataFrame, source: DataFrame) -> DataFrame:
    """Lines whose srcid cannot be followed to a source line, with the reason."""
    ids = source.select(F.col("id").cast("decimal(20,0)").alias("_id")).distinct()
    trimmed = F.trim(F.col("srcid"))
    checked = lines.select(
        "line_id",
        "srcid",
        srcid_digits("srcid").alias("_key"),
        F.coalesce(trimmed.rlike(r"^[0-9]+$"), F.lit(False)).alias("_digits"),
    )
    found = checked.join(ids, checked["_key"] == ids["_id"], "left")
    reason = (
        F.when(F.col("srcid").isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when(~F.col("_digits"), F.lit("not_numeric"))
        .when(F.col("_id").isNull(), F.lit("no_source"))
    )
    return found.select("line_id", "srcid", reason.alias("reason")).where(F.col("reason").isNotNull())


def normal_name(name) -> Column:
    """Name with outer white space removed and full-width brackets made ASCII."""
    c = F.col(name) if isinstance(name, str) else name
    return F.translate(F.regexp_replace(c, r"^\s+|\s+$", ""), "（）", "()")


def customer_name_variants(ledger: DataFrame, source: DataFrame) -> DataFrame:
    """Customers whose name is written more than one way across ledger and source."""
    names = (
        ledger.select("customer_code", "customer")
        .unionByName(source.select("customer_code", "customer"))
        .where(F.col("customer").isNotNull())
        .distinct()
    )
    agg = names.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("raw_variants"),
        F.count_distinct(normal_name("customer")).alias("normal_variants"),
        F.array_sort(F.collect_list("customer")).alias("names"),
    )
    return agg.where(F.col("raw_variants") > 1)


def usability_reason(current: DataFrame) -> Column:
    """Why a current source version cannot go to the ledger, or NULL when it can."""
    return (
        F.when(F.col("material_code").isNull(), F.lit("missing_material"))
        .when(F.col("qty").isNull(), F.lit("missing_qty"))
        .when(~is_period_text("period"), F.lit("bad_period"))
    )


def split_usable(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current versions split into ledger-ready rows and a quarantine with reasons."""
    cur = current_versions(source).withColumn("quarantine_reason", usability_reason(source))
    usable = cur.where(F.col("quarantine_reason").isNull()).select(*SOURCE_COLUMNS)
    quarantine = cur.where(F.col("quarantine_reason").isNotNull())
    return usable, quarantine
