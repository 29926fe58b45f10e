"""Readers for the forecast tables, always under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import LEDGER, TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` under its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def ledger_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole ledger at ``path`` under its declared schema.

    Every stored row is returned, repeated rows included. Columns are exactly
    the declared ledger columns in declared order (also when the files are
    partitioned, whose partition columns Spark would otherwise put last); a
    declared column missing from the files reads as NULL and undeclared
    columns are dropped.
    """
    return spark.read.schema(LEDGER).parquet(path).select(*LEDGER.fieldNames())
