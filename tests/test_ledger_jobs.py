"""Ledger maintenance jobs: lookups, writes, inserts and updates keep every other cell."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import allocation
from ledgerlens.operators.source import RESTATED_COLUMNS
from ledgerlens.plans import ledger_jobs as lj
from ledgerlens.sources.schemas import LEDGER, LEDGER_COLUMNS
from ledgerlens.sources.storage import new_run_dir, read_current
from ledgerlens.sources.tables import ledger_scan, read_table, table_path
from tests.conftest import assert_same_rows, norm, norm_rows

PAIRS = [
    (lj.ledger_lookup_job, lj.LEDGER_LOOKUP_SQL),
    (lj.load_specialty_rows_job, lj.LOAD_SPECIALTY_ROWS_SQL),
    (lj.working_set_job, lj.WORKING_SET_SQL),
    (lj.clustered_ledger_write_job, lj.CLUSTERED_LEDGER_WRITE_SQL),
    (lj.cross_period_run_job, lj.CROSS_PERIOD_RUN_SQL),
    (lj.update_shared_job, lj.UPDATE_SHARED_SQL),
    (lj.current_discount_run_job, lj.CURRENT_DISCOUNT_RUN_SQL),
    (lj.ledger_restatement_run_job, lj.LEDGER_RESTATEMENT_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_spread_gives_remainder_to_one_line(spark):
    df = spark.createDataFrame(
        [(1, "p", Decimal(100), Decimal(1)), (2, "p", Decimal(100), Decimal(1)), (3, "p", Decimal(100), Decimal(1)),
         (4, "z", Decimal(5), Decimal(2)), (5, "z", Decimal(5), Decimal(-2)), (6, None, Decimal(7), Decimal(3))],
        "line_id long, pool string, amount decimal(24,8), w decimal(24,8)",
    )
    out = {r.line_id: r.share for r in allocation.spread(df, ["pool"], "amount", "w").collect()}
    assert out == {1: Decimal("33.33333334"), 2: Decimal("33.33333333"), 3: Decimal("33.33333333"),
                   4: Decimal(0), 5: Decimal(0), 6: Decimal(7)}


def test_cross_period_shares_conserve_each_reached_pool(spark, sf_small):
    res = lj.cross_period_run_job(spark, sf_small)
    lines = read_table(spark, sf_small, "ledger_lines").dropDuplicates(["line_id"]).where("period = '2026-03'")
    docs = read_table(spark, sf_small, "discount_docs").where("period = '2026-03'")
    totals = allocation.cross_period_totals(docs, lines).where("weight_qty <> 0")
    want = sum((r.pool_amount for r in totals.collect()), Decimal(0))
    got = res.agg(F.sum(F.col("cross_total") + F.col("topup_total"))).collect()[0][0]
    assert got == want


def _written_ledger(spark, run_dir):
    return read_current(spark, f"{run_dir}/ledger", LEDGER)


@pytest.mark.parametrize("job", ["current discounts", "restatements"])
def test_ledger_runs_change_only_their_fields_and_repeat(spark, sf_small, job):
    source = read_table(spark, sf_small, "source_lines")
    before = ledger_scan(spark, table_path(sf_small, "ledger_lines"))

    def run(ledger_df, run_dir):
        if job == "restatements":
            return lj.ledger_restatement_run(ledger_df, source, run_dir)
        return lj.current_discount_run(ledger_df, "2026-03", run_dir)

    first, second = new_run_dir(spark, "test_run"), new_run_dir(spark, "test_run")
    changed = run(before, first)
    after = _written_ledger(spark, first)
    run(after, second)
    assert norm_rows(_written_ledger(spark, second).collect()) == norm_rows(after.collect())
    fields = [*RESTATED_COLUMNS, "revenue"] if job == "restatements" else ["cur_discount", "discount_total"]
    assert norm_rows(after.drop(*fields).collect()) == norm_rows(before.drop(*fields).collect())
    untouched = [df.join(changed.select("line_id"), "line_id", "left_anti") for df in (after, before)]
    assert norm_rows(untouched[0].collect()) == norm_rows(untouched[1].collect())
    stored = after.select("line_id", *fields).distinct()
    assert norm_rows(stored.join(changed.select("line_id"), "line_id", "left_semi").collect()) == norm_rows(changed.select("line_id", *fields).collect())


def test_write_back_is_repeatable(spark, sf_small):
    led = ledger_scan(spark, table_path(sf_small, "ledger_lines"))
    docs = read_table(spark, sf_small, "discount_docs")
    run1 = new_run_dir(spark, "test_write_back")
    lj.cross_period_run(spark, led, docs, "2026-03", run1)
    from ledgerlens.sources.storage import read_current
    from ledgerlens.sources.schemas import LEDGER

    first = read_current(spark, f"{run1}/ledger", LEDGER)
    run2 = new_run_dir(spark, "test_write_back")
    lj.cross_period_run(spark, first, docs, "2026-03", run2)
    second = read_current(spark, f"{run2}/ledger", LEDGER)
    a = Counter(tuple(norm(v) for v in r) for r in first.collect())
    b = Counter(tuple(norm(v) for v in r) for r in second.collect())
    assert a == b
    before = Counter(tuple(norm(v) for v in r) for r in led.where("period <> '2026-03'").collect())
    after = Counter(tuple(norm(v) for v in r) for r in first.where("period <> '2026-03'").collect())
    assert before == after


def test_shares_of_every_pool_add_up_to_the_pool(spark, sf_small):
    from ledgerlens.operators.analytics import distinct_lines

    lines = distinct_lines(read_table(spark, sf_small, "ledger_lines")).withColumn("_w", F.coalesce("qty", F.lit(0)))
    pooled = lines.withColumn("_pool", F.lit(Decimal("1234.56789")).cast("decimal(24,8)"))
    shares = allocation.spread(pooled, ["material_code"], "_pool", "_w")
    assert shares.count() == lines.count()
    per_pool = shares.groupBy("material_code").agg(F.sum("share").alias("s"), F.sum("_w").alias("w")).collect()
    assert all(r.s == Decimal("1234.56789") for r in per_pool if r.w != 0)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lookup_by_each_access_path(spark, request, folder):
    from tests.conftest import duck_rows

    data_dir = request.getfixturevalue(folder)
    top = duck_rows(data_dir, "SELECT material_code FROM ledger_lines WHERE material_code IS NOT NULL "
                              "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1")[0][0]
    cols = ", ".join(LEDGER_COLUMNS)
    for keys, where in [
        ({"srcid": "100"}, "srcid = '100'"),
        ({"invoice_id": "IV0000000001"}, "invoice_id = 'IV0000000001'"),
        ({"material_code": top}, f"material_code = '{top}'"),
    ]:
        assert_same_rows(lj.ledger_lookup_job(spark, data_dir, **keys), data_dir, f"SELECT {cols} FROM ledger_lines WHERE {where}")
    with pytest.raises(ValueError):
        lj.ledger_lookup_job(spark, data_dir, srcid="1", invoice_id="2")
