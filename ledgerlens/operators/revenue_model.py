"""Next-period revenue per customer and material from a model trained on past periods.

Monthly revenue per (customer, material) is turned into lag features: each
month's revenue is sent forward to the next three months with one ``explode``
and summed per target month, so no self-join or window over a key is needed
and a hot customer or material is combined map-side. A missing month counts
as zero revenue. A linear regression (Spark ML) is fitted on every
(key, month) whose features are known, and predicts the month after the last
one in the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT, is_period_text, z

LAGS = 3
FEATURES = ["lag1", "lag2", "lag3", "lag_mean", "month_sin", "month_cos"]


def month_index(period) -> F.Column:
    """Months since year 0 for ``yyyy-MM`` text."""
    p = F.col(period) if isinstance(period, str) else period
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int") - 1


def index_period(idx) -> F.Column:
    """``yyyy-MM`` text for a month index."""
    i = F.col(idx) if isinstance(idx, str) else idx
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per customer, material and month (valid periods only)."""
    return (
        lines.where(is_period_text("period"))
        .groupBy("customer_code", "material_code", month_index("period").alias("idx"))
        .agg(F.sum(z("revenue")).cast("double").alias("revenue"))
    )


def lag_features(monthly: DataFrame) -> DataFrame:
    """Per key and target month: revenue of the three months before, their mean, the season and the label."""
    sent = monthly.select(
        "customer_code",
        "material_code",
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), (F.col("idx") + k).alias("t")) for k in range(LAGS + 1)])).alias("s"),
        "revenue",
    )
    feats = sent.groupBy("customer_code", "material_code", F.col("s.t").alias("idx")).agg(
        *[F.sum(F.when(F.col("s.k") == k, F.col("revenue")).otherwise(0.0)).alias(f"lag{k}" if k else "label") for k in range(LAGS + 1)],
        F.max(F.when(F.col("s.k") == 0, F.lit(1)).otherwise(0)).alias("_has_label"),
        F.max(F.when(F.col("s.k") > 0, F.lit(1)).otherwise(0)).alias("_has_history"),
    )
    angle = (F.col("idx") % 12) * (2.0 * 3.141592653589793 / 12.0)
    return feats.withColumns(
        {
            "lag_mean": (F.col("lag1") + F.col("lag2") + F.col("lag3")) / LAGS,
            "month_sin": F.sin(angle),
            "month_cos": F.cos(angle),
        }
    )


@dataclass
class RevenueForecast:
    model: LinearRegressionModel
    last_idx: int

    def predict(self, features: DataFrame) -> DataFrame:
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
        return self.model.transform(assembled)


def fit_revenue_model(features: DataFrame, train_until: int, reg: float = 0.01) -> RevenueForecast:
    """Fit on keys with history, target months up to ``train_until`` (their label is known)."""
    train = features.where((F.col("idx") <= train_until) & (F.col("_has_history") == 1))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0).fit(assembled)
    return RevenueForecast(model, train_until)


def next_period_revenue_forecast(lines: DataFrame) -> DataFrame:
    """Predicted revenue of the month after the ledger's last month, per customer and material."""
    monthly = monthly_revenue(lines)
    last_idx = monthly.agg(F.max("idx")).collect()[0][0]
    features = lag_features(monthly)
    fitted = fit_revenue_model(features, last_idx)
    target = features.where((F.col("idx") == last_idx + 1) & (F.col("_has_history") == 1))
    scored = fitted.predict(target)
    return scored.select(
        "customer_code",
        "material_code",
        index_period("idx").alias("period"),
        F.round(F.col("prediction"), 8).cast(AMOUNT).alias("predicted_revenue"),
        F.col("lag1").cast(AMOUNT).alias("last_period_revenue"),
    )
