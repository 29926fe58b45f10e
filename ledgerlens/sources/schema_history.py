"""Columns added to a stored table after its files were written.

Widening a table writes one small file, however large the table is: the new
columns are logged beside it. Readers ask for the table's first columns and all
logged ones. Parquet gives NULL where a file lacks a column, and the values where
files written later have it.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from ledgerlens.sources.storage import read_if_present

#: A column as JSON, and its place among those added with it.
ADDED = StructType([StructField("field", StringType()), StructField("place", IntegerType()), StructField("added_at", TimestampType())])


def _with_absent(schema: StructType, fields: Sequence[StructField]) -> StructType:
    """``schema`` and the ``fields`` whose names it lacks in any letter case; of repeated names the first one counts."""
    known = {f.name.lower() for f in schema.fields}
    absent = []
    for field in fields:
        if field.name.lower() not in known:
            known.add(field.name.lower())
            absent.append(StructField(field.name, field.dataType, True))
    return StructType([*schema.fields, *absent])


def current_schema(spark: SparkSession, history: str, first: StructType) -> StructType:
    """The ``first`` schema of a table with all columns that its ``history`` folder logs, in the order they were added."""
    log = read_if_present(spark, history, ADDED)
    rows = log.orderBy("added_at", "place").collect() if log is not None else []
    return _with_absent(first, [StructField.fromJson(json.loads(r["field"])) for r in rows])


def add_columns(spark: SparkSession, history: str, first: StructType, fields: Sequence[StructField]) -> list[str]:
    """Add those ``fields`` that the table lacks and return their names.

    Columns that exist keep their type, so adding them again changes nothing
    and writes nothing. Added columns are nullable.
    """
    known = current_schema(spark, history, first)
    absent = _with_absent(known, fields).fields[len(known.fields) :]
    if absent:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(f.json(), place, now) for place, f in enumerate(absent)]
        spark.createDataFrame(rows, ADDED).coalesce(1).write.mode("append").parquet(history)
    return [f.name for f in absent]


def read_widened(spark: SparkSession, path: str, history: str, first: StructType) -> DataFrame:
    """The table at ``path`` with every column it has by now."""
    schema = current_schema(spark, history, first)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
