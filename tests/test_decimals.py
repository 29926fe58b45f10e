"""Exact rounding of the decimal helpers against Python's Decimal."""

import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerlens.functions.decimals import div8, mul8, muldiv8, previous_period

getcontext().prec = 80
Q8 = Decimal("0.00000001")
D = DecimalType(24, 8)


def exact(x: Decimal) -> Decimal:
    return x.quantize(Q8, rounding=ROUND_HALF_UP)


def _rand(rng, digits):
    whole = rng.randint(0, 10**digits)
    frac = rng.randint(0, 10**8 - 1)
    sign = -1 if rng.random() < 0.3 else 1
    return sign * (Decimal(whole) + Decimal(frac) * Q8)


def _frame(spark, rows):
    schema = StructType([StructField(n, D) for n in ("a", "b", "c")])
    return spark.createDataFrame(rows, schema)


def test_div8_matches_exact_fractions(spark):
    rng = random.Random(7)
    rows = [(_rand(rng, 9), _rand(rng, 6), Decimal(1)) for _ in range(2000)]
    rows += [
        (Decimal("0.99999999"), Decimal("200000000"), Decimal(1)),
        (Decimal("-1"), Decimal("200000000"), Decimal(1)),
        (Decimal("10"), Decimal("3"), Decimal(1)),
        (Decimal("20"), Decimal("3"), Decimal(1)),
        (Decimal("5"), Decimal("0"), Decimal(1)),
        (None, Decimal("2"), Decimal(1)),
    ]
    out = _frame(spark, rows).select("a", "b", div8("a", "b").alias("q")).collect()
    for a, b, qv in out:
        if a is None or b == 0:
            assert qv is None
        else:
            assert qv == exact(a / b), (a, b, qv)


def test_mul8_and_muldiv8_match_exact(spark):
    rng = random.Random(11)
    rows = [(_rand(rng, 8), _rand(rng, 7), _rand(rng, 6)) for _ in range(2000)]
    rows.append((Decimal("0.00000001"), Decimal("0.5"), Decimal("3")))
    df = _frame(spark, rows).select("a", "b", "c", mul8("a", "b").alias("p"), muldiv8("a", "b", "c").alias("r"))
    for a, b, c, p, r in df.collect():
        assert p == exact(a * b), (a, b, p)
        if c == 0:
            assert r is None
        else:
            assert r == exact(a * b / c), (a, b, c, r)


def test_previous_period_rolls_over_the_year(spark):
    df = spark.createDataFrame([("2026-01",), ("2025-12",), ("2025-13",), (None,)], "p string")
    got = [r[0] for r in df.select(previous_period(F.col("p"))).collect()]
    assert got == ["2025-12", "2025-11", None, None]
