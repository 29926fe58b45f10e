"""Spark session settings for ledger jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "ledgerlens", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins from measured stage sizes (a small
    aggregate joined back to the ledger becomes a broadcast) and splits skewed
    join partitions; timestamps are UTC; the web UI stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
