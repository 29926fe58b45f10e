"""Columns added to stored tables without touching their files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType
from ledgerlens.sources.schema_history import add_columns, current_schema, read_widened
from ledgerlens.sources.schemas import LEDGER, LEDGER_ADDED
from ledgerlens.sources.storage import new_run_dir

FIRST = StructType([StructField("id", LongType()), StructField("Name", StringType())])


def _files(root):
    return {str(f): f.stat().st_mtime_ns for f in Path(root).rglob("*") if f.is_file()}


def test_all_ledger_columns_appear_and_a_rerun_changes_nothing(spark, sf_tiny):
    run = new_run_dir(spark, "test_ledger_columns")
    table, history = f"{run}/ledger", f"{run}/columns"
    spark.read.schema(LEDGER).parquet(f"{sf_tiny}/ledger_lines.parquet").write.partitionBy("period", "category").parquet(table)
    data = _files(table)
    added = add_columns(spark, history, LEDGER, LEDGER_ADDED.fields)
    log = _files(history)
    assert len(LEDGER_ADDED.fields) == 76 and "material_code" not in added
    assert add_columns(spark, history, LEDGER, LEDGER_ADDED.fields) == []
    assert (_files(table), _files(history)) == (data, log)
    wide = read_widened(spark, table, history, LEDGER)
    types = {f.name: f.dataType for f in wide.schema.fields}
    assert all(types[f.name] == f.dataType for f in LEDGER_ADDED.fields)
    assert wide.columns == [*LEDGER.fieldNames(), *added]
    assert wide.where(F.coalesce(*[F.col(c).cast("string") for c in added]).isNotNull()).count() == 0


def test_later_files_fill_added_columns(spark):
    run = new_run_dir(spark, "test_later_files")
    table, history = f"{run}/table", f"{run}/columns"
    spark.createDataFrame([(1, "a"), (2, None)], FIRST).write.parquet(table)
    amount = StructField("amount", DecimalType(24, 8), False)
    assert add_columns(spark, history, FIRST, [StructField("NAME", IntegerType()), amount, StructField("Amount", StringType())]) == ["amount"]
    assert add_columns(spark, history, FIRST, [StructField("z", StringType()), StructField("b", IntegerType())]) == ["z", "b"]
    schema = current_schema(spark, history, FIRST)
    assert schema.fieldNames() == ["id", "Name", "amount", "z", "b"]
    assert schema["Name"].dataType == StringType() and schema["amount"].nullable
    spark.sql("SELECT 3L AS id, 'c' AS Name, 1.5BD AS amount, 'new' AS z, 7 AS b").select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(table)
    rows = read_widened(spark, table, history, FIRST).orderBy("id").collect()
    assert [(r.id, r.Name, r.amount and float(r.amount), r.z, r.b) for r in rows] == [(1, "a", None, None, None), (2, None, None, None, None), (3, "c", 1.5, "new", 7)]


def test_table_without_history(spark):
    assert current_schema(spark, f"{new_run_dir(spark, 'test_no_history')}/columns", FIRST) == FIRST
