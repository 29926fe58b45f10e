"""Exact decimal helpers for ledger amounts.

Every stored amount is ``decimal(24,8)``. Spark's own decimal operators lose
digits on the widths this ledger uses: ``D * D`` is typed ``decimal(38,6)`` and
``D / D`` is typed ``decimal(38,14)``, so ``round(a / b, 8)`` rounds twice.
The helpers below work on the unscaled integers instead (``decimal(38,0)``),
which Spark evaluates exactly inside whole-stage codegen, and round once,
half away from zero.

Notation used across the package:

* ``z(x)``     -- ``x`` with NULL read as 0;
* ``r8(x)``    -- ``x`` rounded to 8 places, ties away from zero;
* ``div8``     -- the exact ``r8(a / b)``;
* ``mul8``     -- the exact ``r8(a * b)``;
* ``muldiv8``  -- the exact ``r8(a * b / c)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(24, 8)
RATE = DecimalType(12, 8)
WIDE_TOTAL = DecimalType(34, 8)
INT38 = DecimalType(38, 0)


def _int_lit(value: int) -> Column:
    return F.lit(value).cast(DecimalType(len(str(value)), 0))


def _e8() -> Column:
    return _int_lit(100000000)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def z(x) -> Column:
    """NULL as zero, keeping the decimal type of ``x``."""
    x = _c(x)
    return F.coalesce(x, F.lit(0).cast(AMOUNT))


def amount(x) -> Column:
    """Cast to the ledger amount type ``decimal(24,8)``."""
    return _c(x).cast(AMOUNT)


def r8(x) -> Column:
    """Round an exactly computed decimal to 8 places, ties away from zero."""
    return F.round(_c(x), 8).cast(AMOUNT)


def _unscaled(x: Column) -> Column:
    """``|x| * 10^8`` as an integer decimal; exact for values of scale <= 8."""
    return (F.abs(x) * _e8()).cast(INT38)


def _from_unscaled(u: Column, negative: Column) -> Column:
    value = u.cast(DecimalType(29, 0)) * F.lit("0.00000001").cast(DecimalType(8, 8))
    return F.when(negative, -value).otherwise(value).cast(AMOUNT)


def _round_div(n: Column, d: Column) -> Column:
    """``round_half_up(n / d)`` for non-negative integers ``n`` and ``d > 0``."""
    rem = n % d
    whole = ((n - rem) / d).cast(INT38)
    return whole + F.when(rem * 2 >= d, 1).otherwise(0).cast(INT38)


def _negative(*xs: Column) -> Column:
    neg = F.lit(False)
    for x in xs:
        neg = neg != (x < 0)
    return neg


def muldiv8(a, b, c) -> Column:
    """Exact ``r8(a * b / c)``; NULL when ``c`` is 0 or any input is NULL.

    The integer product ``|a| * |b| * 10^16`` must stay below 10^38; beyond it
    Spark raises an arithmetic overflow instead of returning a wrong value.
    """
    a, b, c = _c(a), _c(b), _c(c)
    n = _unscaled(a) * _unscaled(b)
    d = _unscaled(c)
    q = _round_div(n, d)
    out = _from_unscaled(q, _negative(a, b, c))
    return F.when(c != 0, out)


def div8(a, b) -> Column:
    """Exact ``r8(a / b)``; NULL when ``b`` is 0 or NULL."""
    a, b = _c(a), _c(b)
    n = _unscaled(a) * _e8()
    d = _unscaled(b)
    q = _round_div(n, d)
    return F.when(b != 0, _from_unscaled(q, _negative(a, b)))


def cross_div8(a, b, c, d, e) -> Column:
    """Exact ``r8((a * b - c * d) / e)``; NULL when ``e`` is 0 or any input is NULL.

    Like in :func:`muldiv8`, products beyond 10^22 raise an arithmetic overflow.
    """
    a, b, c, d, e = ((_c(x) * _e8()).cast(INT38) for x in (a, b, c, d, e))
    n = a * b - c * d
    q = _round_div(F.abs(n), F.abs(e))
    return F.when(e != 0, _from_unscaled(q, _negative(n, e)))


def mul8(a, b) -> Column:
    """Exact ``r8(a * b)`` for any two operands of scale <= 8.

    ``b`` is split into 12-digit limbs so that no partial product leaves the
    38-digit integer range while the result itself fits ``decimal(24,8)``.
    """
    a, b = _c(a), _c(b)
    ua, ub = _unscaled(a), _unscaled(b)
    e12 = _int_lit(1000000000000)
    b_lo = ub % e12
    b_hi = ((ub - b_lo) / e12).cast(INT38)
    t = ua * b_lo
    t_lo = t % _e8()
    t_hi = ((t - t_lo) / _e8()).cast(INT38)
    carry = F.when(t_lo >= _int_lit(50000000), 1).otherwise(0).cast(INT38)
    u = ua * b_hi * _int_lit(10000) + t_hi + carry
    return _from_unscaled(u, _negative(a, b))


def mul_rate8(x, rate) -> Column:
    """``r8(x * rate)`` for an amount and a ``decimal(12,8)`` rate.

    ``decimal(24,8) * decimal(12,8)`` is typed ``decimal(37,16)``, which Spark
    computes exactly, so the native operator is used.
    """
    return r8(_c(x).cast(AMOUNT) * _c(rate).cast(RATE))


def net(x, vat_rate) -> Column:
    """Amount without tax: ``r8(x / (1 + z(vat_rate)))``."""
    return div8(_c(x), F.lit(1).cast(AMOUNT) + z(vat_rate))


def sum_amount(x) -> Column:
    """Sum of ``z(x)`` returned as ``decimal(24,8)``."""
    return F.sum(z(x)).cast(AMOUNT)


def _shifted_period(period, months: int) -> Column:
    p = _c(period)
    first = F.try_to_date(F.concat(p, F.lit("-01")), "yyyy-MM-dd")
    return F.when(is_period_text(p), F.date_format(F.add_months(first, months), "yyyy-MM"))


def previous_period(period) -> Column:
    """The ``yyyy-MM`` period before ``period`` (January gives last December)."""
    return _shifted_period(period, -1)


def next_period(period) -> Column:
    """The ``yyyy-MM`` period after ``period`` (December gives next January)."""
    return _shifted_period(period, 1)


def is_period_text(period) -> Column:
    """True when ``period`` is ``yyyy-MM`` text with a month from 01 to 12."""
    return F.coalesce(_c(period).rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), F.lit(False))
