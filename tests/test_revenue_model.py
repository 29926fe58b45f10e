"""Next-period revenue model: lag features by brute force and held-out accuracy."""

import math

from pyspark.sql import functions as F

from ledgerlens.operators import revenue_model as rm
from ledgerlens.operators.analytics import distinct_lines
from ledgerlens.sources.tables import ledger_scan, table_path


def test_lag_features_match_brute_force(spark):
    rows = [("C1", "M1", "2025-11", 10.0), ("C1", "M1", "2026-01", 30.0), ("C1", "M1", "2026-01", 5.0), ("C2", None, "2026-01", 7.0)]
    df = spark.createDataFrame(rows, "customer_code string, material_code string, period string, revenue double")
    df = df.withColumn("revenue", F.col("revenue").cast("decimal(24,8)"))
    feats = {(r.customer_code, r.material_code, r.idx): r for r in rm.lag_features(rm.monthly_revenue(df)).collect()}
    jan = 2026 * 12
    f = feats[("C1", "M1", jan + 1)]
    assert (f.lag1, f.lag2, f.lag3, f.label) == (35.0, 0.0, 10.0, 0.0)
    assert feats[("C1", "M1", jan)].lag2 == 10.0 and feats[("C1", "M1", jan)].label == 35.0
    assert feats[("C2", None, jan + 3)].lag3 == 7.0


def test_model_beats_naive_forecasts_on_the_held_out_month(spark, sf_small):
    """Fit without the last month, then compare squared error on it with the
    persistence forecast (last month's revenue) and the three-month mean."""
    lines = distinct_lines(ledger_scan(spark, table_path(sf_small, "ledger_lines")))
    monthly = rm.monthly_revenue(lines)
    last = monthly.agg(F.max("idx")).collect()[0][0]
    feats = rm.lag_features(monthly)
    fitted = rm.fit_revenue_model(feats, last - 1)
    held = fitted.predict(feats.where((F.col("idx") == last) & (F.col("_has_history") == 1)))
    err = held.select(
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("model"),
        F.avg((F.col("lag1") - F.col("label")) ** 2).alias("persistence"),
        F.avg((F.col("lag_mean") - F.col("label")) ** 2).alias("moving_mean"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert err.n > 0 and math.isfinite(err.model)
    assert err.model < err.persistence and err.model < err.moving_mean
