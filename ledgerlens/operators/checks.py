"""Checks after a change: compare stored values with a recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(expected: DataFrame, actual: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Keys whose values differ between two tables, with both values of each differing column.

    A full outer join on ``key``; columns compare NULL-safe, so NULL against
    NULL agrees and NULL against a value differs. A key present on one side
    only is reported with ``side`` 'expected_only' or 'actual_only'. Agreeing
    keys are absent.
    """
    e = expected.select(F.col(key).alias("_e_key"), *[F.col(c).alias(f"_e_{c}") for c in cols], F.lit(True).alias("_e_hit"))
    a = actual.select(F.col(key).alias("_a_key"), *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_a_hit"))
    joined = e.join(a, e["_e_key"] == a["_a_key"], "full")
    side = (
        F.when(F.col("_a_hit").isNull(), F.lit("expected_only"))
        .when(F.col("_e_hit").isNull(), F.lit("actual_only"))
        .otherwise(F.lit("both"))
    )
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"_e_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in cols])
    )
    out = joined.select(
        F.coalesce("_e_key", "_a_key").alias(key),
        side.alias("side"),
        diffs.alias("differing_columns"),
        *[F.col(f"_e_{c}").alias(f"expected_{c}") for c in cols],
        *[F.col(f"_a_{c}").alias(f"actual_{c}") for c in cols],
    )
    return out.where((F.col("side") != "both") | (F.size("differing_columns") > 0))
