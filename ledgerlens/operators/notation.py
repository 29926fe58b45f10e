"""Recover amounts written in another notation, reading separators as the rest of their column does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.decimals import AMOUNT
from ledgerlens.operators.migrate import amount_value

#: Digits in groups of three by comma, and a decimal point; the other notation has both swapped.
POINT = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
COMMA = r"^[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?\z"


def plain_text(text: Column) -> Column:
    """The text in ASCII characters where there are full-width ones, without outer white space and a final 元."""
    wide = "".join(chr(0xFF01 + i) for i in range(94)) + "　−"
    narrow = "".join(chr(0x21 + i) for i in range(94)) + " -"
    return F.regexp_replace(F.translate(text, wide, narrow), r"(?U)^\s+|\s*元?\s*\z", "")


def recover_amounts(rows: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """(key, column_name, text, value) for every text of ``columns`` that isn't a valid amount.

    If only the characters are unusual, the value is that of the plain text. Else it is
    read with decimal point or decimal comma. Where both are possible, the notation
    decides that more texts of the column can only be read in; if there are as many of
    each, and for all other text, ``value`` is NULL.
    """
    cells = rows.select(key, F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns))).alias("c"))
    cells = cells.select(key, "c.*", plain_text(F.col("c.text")).alias("plain")).where("text is not null and text <> ''")
    cells = cells.withColumns({"point": F.col("plain").rlike(POINT), "comma": F.col("plain").rlike(COMMA)})
    votes = cells.groupBy("column_name").agg((F.count_if(F.col("point") & ~F.col("comma")) - F.count_if(F.col("comma") & ~F.col("point"))).alias("lead"))

    def read(group: str, decimal: str) -> Column:
        return F.replace(F.replace("plain", F.lit(group), F.lit("")), F.lit(decimal), F.lit(".")).try_cast(AMOUNT)

    by_point = F.col("point") & (~F.col("comma") | (F.col("lead") > 0))
    by_comma = F.col("comma") & (~F.col("point") | (F.col("lead") < 0))
    valid = amount_value(F.col("plain"))
    value = F.when(valid.isNotNull(), valid).when(by_point, read(",", ".")).when(by_comma, read(".", ","))
    rejected = cells.where(amount_value(F.col("text")).isNull())
    return rejected.join(votes, "column_name").select(key, "column_name", "text", value.alias("value"))
