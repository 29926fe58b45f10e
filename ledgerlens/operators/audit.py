"""List what differs between two states of a ledger.

Most changes touch few lines, so ranges of line ids are first compared by
digest, then the single lines of ranges that differ. Only rows of lines that
differ are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.operators.analytics import distinct_lines
from ledgerlens.sources.schemas import LEDGER, LEDGER_COLUMNS
from ledgerlens.sources.storage import stage

RANGE_LINES = 256


def _range(lines: int) -> Column:
    return F.expr(f"line_id div {lines}")


def range_digests(ledger: DataFrame, lines: int) -> DataFrame:
    """Row count and digest of each range of ``lines`` line ids, added up before any shuffle.

    The two hashes of a row also cover which of its values are NULL, because
    Spark's hash skips NULLs.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in LEDGER_COLUMNS])
    hashes = [F.xxhash64(F.lit(salt), nulls, *LEDGER_COLUMNS).cast("decimal(20,0)") for salt in (1, 2)]
    sums = [F.sum(h).alias(f"digest_{i}") for i, h in enumerate(hashes)]
    return ledger.groupBy(_range(lines).alias("range")).agg(F.count(F.lit(1)).alias("rows"), *sums)


def differing_ranges(before: DataFrame, after: DataFrame, lines: int = RANGE_LINES) -> DataFrame:
    """Ranges of line ids whose rows are not the same in both ledgers."""
    sides = range_digests(before, lines).unionAll(range_digests(after, lines))
    same = [F.min(c) == F.max(c) for c in ("rows", "digest_0", "digest_1")]
    return sides.groupBy("range").agg(F.count(F.lit(1)).alias("sides"), (same[0] & same[1] & same[2]).alias("same")).where(
        "sides < 2 or not same"
    ).select("range")


def differing_lines(before: DataFrame, after: DataFrame, ranges: DataFrame, lines: int = RANGE_LINES) -> DataFrame:
    """(block, bits): the lines of ``ranges`` that differ, one bit for each of the 64 line ids of a block."""
    sides = [ledger.withColumn("range", _range(lines)).join(ranges, "range", "left_semi").drop("range") for ledger in (before, after)]
    ids = differing_ranges(*sides, lines=1).select(F.col("range").alias("line_id"))
    return ids.groupBy(_block().alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, int(line_id & 63))")).alias("bits"))


def _block() -> Column:
    return F.shiftright("line_id", 6)


def _text(column: str) -> Column:
    """A value as text; amounts with all their decimal places and never with an exponent."""
    kind = LEDGER[column].dataType
    if isinstance(kind, DecimalType):
        return F.expr(f"format_number({column}, '0.{'0' * kind.scale}')")
    return F.col(column).cast("string")


def ledger_changes(before: DataFrame, after: DataFrame, run_dir: str, lines: int = RANGE_LINES) -> DataFrame:
    """One row per value that differs, and one per line that only one ledger has.

    Lines are matched by ``line_id``; copies of a line count once. NULL equals
    NULL only. Equal ledgers, two empty ones included, give no rows, and none
    of their rows are joined. The ranges and lines that differ are kept in ``run_dir``.
    """
    ranges = stage(differing_ranges(before, after, lines), f"{run_dir}/differing_ranges")
    blocks = stage(differing_lines(before, after, ranges, lines), f"{run_dir}/differing_lines")
    values = F.struct(*[_text(c).alias(c) for c in LEDGER_COLUMNS])

    def touched(ledger: DataFrame, side: str) -> DataFrame:
        rows = ledger.withColumn("block", _block()).join(blocks, "block").where("getbit(bits, int(line_id & 63)) = 1")
        return distinct_lines(rows.drop("block", "bits")).select("line_id", values.alias(side))

    differing = [
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), _change("changed", c)) for c in LEDGER_COLUMNS if c != "line_id"
    ]
    changes = (
        F.when(F.col("before").isNull(), F.array(_change("added")))
        .when(F.col("after").isNull(), F.array(_change("removed")))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    both = touched(before, "before").join(touched(after, "after"), "line_id", "full")
    return both.select("line_id", F.inline(changes))


def _change(kind: str, column: str | None = None) -> Column:
    values = [F.col(f"{side}.{column}") if column else F.lit(None).cast("string") for side in ("before", "after")]
    return F.struct(
        F.lit(kind).alias("change"), F.lit(column).cast("string").alias("column_name"), values[0].alias("before_value"), values[1].alias("after_value")
    )
