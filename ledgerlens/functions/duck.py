"""Exact decimal expressions as DuckDB SQL text.

DuckDB statements kept beside the jobs as tests use these to state the same results as the Spark
jobs. DuckDB divides decimals as DOUBLE, so exact rounding to 8 places is
written on 128-bit integers (``HUGEINT``) with ``//`` and ``%`` over absolute
values, and the sign applied last.
"""

from __future__ import annotations


def z(x: str) -> str:
    """NULL as 0."""
    return f"coalesce({x}, 0)"


def d(x: str) -> str:
    """Cast to decimal(24,8)."""
    return f"CAST({x} AS DECIMAL(24,8))"


def _unscaled(x: str) -> str:
    return f"CAST(abs({x}) * 100000000 AS HUGEINT)"


def _round_div(n: str, m: str) -> str:
    return f"({n} // {m} + CASE WHEN 2 * ({n} % {m}) >= {m} THEN 1 ELSE 0 END)"


def _signed(q: str, negative: str) -> str:
    value = f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(24,8))"
    return f"(CASE WHEN {negative} THEN -{value} ELSE {value} END)"


def div8(a: str, b: str) -> str:
    """Exact r8(a / b); NULL when b is 0 or NULL."""
    n = f"({_unscaled(a)} * 100000000)"
    q = _round_div(n, _unscaled(b))
    return f"(CASE WHEN {b} = 0 OR {b} IS NULL OR {a} IS NULL THEN NULL ELSE {_signed(q, f'(({a}) < 0) <> (({b}) < 0)')} END)"


def muldiv8(a: str, b: str, c: str) -> str:
    """Exact r8(a * b / c); NULL when c is 0 or NULL."""
    n = f"({_unscaled(a)} * {_unscaled(b)})"
    q = _round_div(n, _unscaled(c))
    neg = f"((({a}) < 0) <> (({b}) < 0)) <> (({c}) < 0)"
    return f"(CASE WHEN {c} = 0 OR {c} IS NULL OR {a} IS NULL OR {b} IS NULL THEN NULL ELSE {_signed(q, neg)} END)"


def cross_div8(a: str, b: str, c: str, d: str, e: str) -> str:
    """Exact r8((a * b - c * d) / e); NULL when e is 0 or NULL."""
    ua, ub, uc, ud, ue = (f"CAST({x} * 100000000 AS HUGEINT)" for x in (a, b, c, d, e))
    n = f"({ua} * {ub} - {uc} * {ud})"
    q = _round_div(f"abs({n})", f"abs({ue})")
    return f"(CASE WHEN {e} = 0 OR {e} IS NULL THEN NULL ELSE {_signed(q, f'({n} < 0) <> ({e} < 0)')} END)"


def r8(x: str) -> str:
    """Round an exact decimal to 8 places, ties away from zero."""
    return f"CAST(round({x}, 8) AS DECIMAL(24,8))"


def net(x: str, vat: str) -> str:
    """r8(x / (1 + z(vat)))."""
    return div8(x, f"(1 + {z(vat)})")


def prev_period(p: str) -> str:
    """The yyyy-MM period before p."""
    return f"strftime(CAST(strptime({p} || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"
