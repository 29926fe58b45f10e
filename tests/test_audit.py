"""The list of ledger changes against a plain comparison of all rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.audit import differing_lines, differing_ranges, ledger_changes
from ledgerlens.sources.schemas import LEDGER_COLUMNS
from ledgerlens.sources.storage import new_run_dir
from ledgerlens.sources.tables import ledger_scan, table_path


def text(value):
    return f"{value:.8f}" if isinstance(value, Decimal) else value if value is None else str(value)


def plain_changes(before, after):
    old, new = ({r["line_id"]: r for r in rows.collect()} for rows in (before, after))
    out = {(i, "added", None, None, None) for i in new.keys() - old.keys()} | {(i, "removed", None, None, None) for i in old.keys() - new.keys()}
    for i in old.keys() & new.keys():
        out |= {(i, "changed", c, text(old[i][c]), text(new[i][c])) for c in LEDGER_COLUMNS if old[i][c] != new[i][c]}
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_changes_equal_plain_comparison(spark, request, folder):
    before = ledger_scan(spark, table_path(request.getfixturevalue(folder), "ledger_lines"))
    pick = F.col("line_id") % 97
    after = before.where(pick != 0).withColumns(
        {
            "qty": F.when(pick == 1, F.lit(None)).otherwise(F.col("qty")).cast("decimal(24,8)"),
            "revenue": F.when(pick == 2, F.lit("0.00000001").cast("decimal(24,8)")).otherwise(F.col("revenue")),
            "order_no": F.when(pick == 3, F.concat("order_no", F.lit(" "))).otherwise(F.col("order_no")),
            # Values that move to a neighbouring column.
            "cross_total": F.when(pick == 4, F.col("topup_total")).otherwise(F.col("cross_total")),
            "topup_total": F.when(pick == 4, F.col("cross_total")).otherwise(F.col("topup_total")),
        }
    )
    added = before.where(pick == 5).withColumn("line_id", F.col("line_id") + 10**12)
    after = after.unionByName(added)
    got = [tuple(r) for r in ledger_changes(before, after, new_run_dir(spark, "test-audit"), lines=8).collect()]
    want = plain_changes(before, after)
    assert len(got) == len(set(got)) and set(got) == want
    assert {c for _, c, *_ in want} == {"added", "removed", "changed"}
    swapped = {tuple(r) for r in ledger_changes(after, before, new_run_dir(spark, "test-audit")).collect()}
    kinds = {"added": "removed", "removed": "added", "changed": "changed"}
    assert swapped == {(i, kinds[k], c, b, a) for i, k, c, a, b in want}


def test_equal_and_empty_ledgers_have_no_changes(spark, sf_tiny):
    ledger = ledger_scan(spark, table_path(sf_tiny, "ledger_lines"))
    assert differing_ranges(ledger, ledger.repartition(5)).count() == 0
    assert ledger_changes(ledger, ledger.repartition(5), new_run_dir(spark, "test-audit")).count() == 0
    empty = ledger.limit(0)
    assert ledger_changes(empty, empty, new_run_dir(spark, "test-audit")).count() == 0
    assert {r["change"] for r in ledger_changes(empty, ledger, new_run_dir(spark, "test-audit")).collect()} == {"added"}


def test_only_lines_that_differ_are_joined(spark, sf_tiny):
    before = ledger_scan(spark, table_path(sf_tiny, "ledger_lines"))
    changed = sorted(r["line_id"] for r in before.select("line_id").distinct().orderBy("line_id").limit(70).collect())[::23]
    after = before.withColumn("qty", F.when(F.col("line_id").isin(changed), F.lit(-7)).otherwise(F.col("qty")).cast("decimal(24,8)"))
    blocks = differing_lines(before, after, differing_ranges(before, after)).collect()
    assert sorted(b["block"] * 64 + i for b in blocks for i in range(64) if b["bits"] >> i & 1) == changed
