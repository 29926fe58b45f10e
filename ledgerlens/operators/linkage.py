"""Link hand-booked sales, which have no usable source id, to the source lines they describe.

A booking and a source line match if at least four of six fields agree. Every four of
the six fields hold one of the triples in ``BLOCKS`` (the fields form three pairs, and
a triple is a pair with one field of the next), so joining on these triples finds
every match without comparing all bookings with all lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.pricing import general_lines
from ledgerlens.operators.source import current_versions

TEXTS = ["invoice_code", "customer_code", "material_code"]
PAIRS = [("invoice_code", "amount_incl_tax"), ("customer_code", "qty"), ("material_code", "invoice_date")]
FIELDS = [field for pair in PAIRS for field in pair]
BLOCKS = [(*pair, field) for i, pair in enumerate(PAIRS) for field in PAIRS[(i + 1) % len(PAIRS)]]
MIN_AGREEING = 4


def comparable(field: str) -> Column:
    """A field's value for comparison: codes without outer blanks and in ASCII upper case, blank ones NULL."""
    if field not in TEXTS:
        return F.col(field)
    letters = "abcdefghijklmnopqrstuvwxyz"
    code = F.translate(F.regexp_replace(field, r"^[ \t-\r]+|[ \t-\r]+\z", ""), letters, letters.upper())
    return F.when(code != "", code)


def blocked(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """A row for each block whose three fields have a value, with the block's number and key."""
    fields = rows.select(F.col(key).alias(key), *(comparable(f).alias(prefix + f) for f in FIELDS))
    name = lambda block: F.concat_ws("\x1f", *(F.col(prefix + f).cast("string") for f in block))
    present = lambda block: reduce(Column.__and__, (F.col(prefix + f).isNotNull() for f in block))
    keys = F.array(*(F.when(present(block), F.struct(F.lit(i).alias("block"), name(block).alias("value"))) for i, block in enumerate(BLOCKS)))
    return fields.select("*", F.explode(F.array_compact(keys)).alias("b")).select(key, *(prefix + f for f in FIELDS), "b.block", "b.value")


def find_matches(bookings: DataFrame, source: DataFrame) -> DataFrame:
    """(booking_id, source_id, agreeing) for every match, once."""
    pairs = blocked(bookings, "booking_id", "b_").join(blocked(source.withColumnRenamed("id", "source_id"), "source_id", "s_"), ["block", "value"])
    same = {f: F.coalesce(F.col(f"b_{f}") == F.col(f"s_{f}"), F.lit(False)) for f in FIELDS}
    agreeing = reduce(Column.__add__, (s.cast("int") for s in same.values()))
    first = F.coalesce(*(F.when(reduce(Column.__and__, (same[f] for f in block)), F.lit(i)) for i, block in enumerate(BLOCKS)))
    found = pairs.where(first == F.col("block")).select("booking_id", "source_id", agreeing.alias("agreeing"))
    return found.where(F.col("agreeing") >= MIN_AGREEING)


def best_of(matches: DataFrame, key: str, other: str) -> DataFrame:
    """For each ``key`` the most agreeing fields of its matches, and ``other`` of that match if no second one equals it."""
    levels = range(MIN_AGREEING, len(FIELDS) + 1)
    ties = {n: F.count_if(F.col("agreeing") == n).alias(f"n{n}") for n in levels}
    best = matches.groupBy(key).agg(F.max("agreeing").alias("most"), F.max_by(other, "agreeing").alias("best"), *ties.values())
    at_most = F.coalesce(*(F.when(F.col("most") == n, F.col(f"n{n}")) for n in levels))
    return best.select(key, "most", F.when(at_most == 1, F.col("best")).alias("best"))


def link_bookings(bookings: DataFrame, source: DataFrame) -> DataFrame:
    """(booking_id, status, source_id, agreeing) for every booking.

    A match is a link (``linked``) if every other match of its booking, and of its
    source line, has fewer agreeing fields, so nothing is linked twice. A booking
    with matches but no link is ``ambiguous``, one without matches ``none``. Only
    current versions of general source lines count.
    """
    matches = find_matches(bookings, general_lines(current_versions(source)))
    of_booking = best_of(matches, "booking_id", "source_id").withColumnRenamed("best", "wanted")
    of_source = best_of(matches, "source_id", "booking_id").select(F.col("source_id").alias("wanted"), F.col("best").alias("wants"))
    linked = of_booking.join(of_source, "wanted", "left").withColumn("source_id", F.when(F.col("wants") == F.col("booking_id"), F.col("wanted")))
    status = F.when(F.col("source_id").isNotNull(), "linked").when(F.col("most").isNotNull(), "ambiguous").otherwise("none")
    return bookings.select("booking_id").join(linked, "booking_id", "left").select("booking_id", status.alias("status"), "source_id", F.col("most").alias("agreeing"))
