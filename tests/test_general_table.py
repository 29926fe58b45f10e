"""The general-table forecast against a plain recomputation, and its rerun."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.pricing import GENERAL
from ledgerlens.plans import general_table as gt
from ledgerlens.sources.storage import current_version, new_run_dir, stage
from ledgerlens.sources.tables import read_table
from tests.conftest import norm_rows

PERIOD = "2026-03"


def spread(pool, rows):
    """Exact shares of ``pool`` by quantity; the largest quantity, then the lowest id, takes the remainder."""
    total = sum(r["nnum"] or 0 for r in rows)
    if total == 0:
        return {r["id"]: Decimal(0) for r in rows}
    with localcontext(prec=60):
        shares = {r["id"]: (pool * (r["nnum"] or 0) / total).quantize(Decimal("1e-8"), ROUND_HALF_UP) for r in rows}
        holder = min(rows, key=lambda r: (-abs(r["nnum"] or 0), r["id"]))["id"]
        shares[holder] += pool - sum(shares.values())
    return shares


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        values = tuple(r[k] for k in keys)
        groups[r["id"] if None in values else values].append(r)
    return groups.values()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_run_matches_plain_recomputation_and_repeats(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    run_dir = new_run_dir(spark, "test-general-table")
    table = stage(gt.typed_general_table(read_table(spark, data_dir, "general_drug_lines")), f"{run_dir}/typed")
    source, docs = (read_table(spark, data_dir, name) for name in ("source_lines", "discount_docs"))
    result = gt.general_table_forecast(table, source, docs, PERIOD, f"{run_dir}/first")
    got = {r["id"]: r.asDict() for r in result.collect()}
    rows = list(got.values())

    current = {}
    for s in sorted(source.collect(), key=lambda s: s["loaded_at"]):
        current[s["id"]] = s
    stored = {r["srcid"] for r in table.select("srcid").collect()}
    new = {i for i, s in current.items() if s["period"] == PERIOD and s["category"] == GENERAL and i not in stored}
    old = {r["id"] for r in table.where(F.col("fapiaoqijian") == PERIOD).collect()}
    assert {r["srcid"] for r in rows if r["id"] not in old} == new and len(rows) == len(new) + len(old)

    want = {i: defaultdict(Decimal) for i in got}
    for names, keys in ((("dingdanchongdijine", "dingdanshuliang"), ["orderno"]), (("fpwlhzchongdijine", "fpwlhzshuliang"), ["csaleinvoicecode", "cmaterialvid"])):
        for group in grouped(rows, *keys):
            totals = [sum((r[c] or 0 for r in group), Decimal(0)) for c in ("norigdiscount1", "nnum")]
            for r in group:
                want[r["id"]].update(zip(names, totals))
            if keys == ["orderno"]:
                for i, share in spread(totals[0], group).items():
                    want[i]["dq_pz"] = share
    pools = defaultdict(Decimal)
    for d in docs.where(F.col("period") == PERIOD).collect():
        pools[d["customer_code"], d["material_code"], d["kind"]] += d["amount"]
    for (customer, material, kind), amount in pools.items():
        column = {"cross": "fdq_pz", "topup": "fdq_pz_bcdq"}[kind] + ("_jt" if material is None else "")
        reached = [r for r in rows if r["cinvoicecustid"] == customer and material in (None, r["cmaterialvid"])]
        for i, share in spread(amount, reached).items():
            want[i][column] += share
    for w in want.values():
        w["fdq_pz_hj"] = w["fdq_pz"] + w["fdq_pz_jt"]
        w["fdq_pz_bcdq_hj"] = w["fdq_pz_bcdq"] + w["fdq_pz_bcdq_jt"]
        w["pz_hj"] = w["dq_pz"] + w["fdq_pz_hj"] + w["fdq_pz_bcdq_hj"]
    for i, r in got.items():
        assert {c: r[c] for c in gt.DISCOUNT_COLUMNS} == {c: want[i][c] for c in gt.DISCOUNT_COLUMNS}, i

    root = f"{run_dir}/first/general_drug_lines"
    written = spark.read.parquet(f"{root}/{current_version(spark, root)}")
    others = [F.coalesce(F.col("fapiaoqijian") != PERIOD, F.lit(True))]
    assert norm_rows(written.where(*others).collect()) == norm_rows(table.where(*others).collect())
    again = gt.general_table_forecast(written, source, docs, PERIOD, f"{run_dir}/second")
    assert norm_rows(again.collect()) == norm_rows(result.collect())


def r8(x):
    with localcontext(prec=60):
        return x.quantize(Decimal("1e-8"), ROUND_HALF_UP)


def net(x, vat):
    with localcontext(prec=60):
        return r8(x / (1 + (vat or 0)))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_two_invoice_run_matches_plain_recomputation_and_repeats(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    run_dir = new_run_dir(spark, "test-two-invoice")
    source, docs, prices, adjustments, rates = (
        read_table(spark, data_dir, name) for name in ("source_lines", "discount_docs", "base_prices", "revenue_adjustments", "period_rates")
    )
    table = stage(gt.typed_general_table(read_table(spark, data_dir, "general_drug_lines")), f"{run_dir}/typed")
    gt.general_table_forecast(table, source, docs, PERIOD, f"{run_dir}/discounts")
    root = f"{run_dir}/discounts/general_drug_lines"
    settled = spark.read.parquet(f"{root}/{current_version(spark, root)}")
    got = gt.general_two_invoice_run(settled, source, prices, adjustments, rates, PERIOD, f"{run_dir}/first")
    assert got.columns == settled.columns and got.count() == settled.where(F.col("fapiaoqijian") == PERIOD).count()

    current = {}
    for s in sorted(source.collect(), key=lambda s: s["loaded_at"]):
        current[s["id"]] = s
    candidates = [p for p in prices.collect() if p["unit_base_price"] is not None]
    winners = {}
    for p in sorted(candidates, key=lambda p: (p["effective_date"] is not None, p["effective_date"] or 0, p["price_id"])):
        for key in ("customer_code", "customer_group"):
            winners[p["period"], p["material_code"], key, p[key]] = p["unit_base_price"]
    moved = defaultdict(Decimal)
    for a in adjustments.collect():
        moved[a["source_id"]] += a["ti_outside_adj"] or 0
    rate = {r["period"]: r["ti_fee_rate"] for r in rates.collect()}.get(PERIOD)
    filled = 0
    for r in got.collect():
        s = current.get(r["srcid"])
        if s is None or s["category"] != GENERAL:
            want = [None] * 8
        else:
            year, month = map(int, s["period"].split("-"))
            before = f"{year - (month == 1)}-{(month - 2) % 12 + 1:02d}"
            key = "customer_group" if s["channel"] in ("商业调拨", "连锁药店") else "customer_code"
            price = winners.get((before, s["material_code"], key, s[key]), 0) if s[key] is not None else 0
            base = r8((s["qty"] or Decimal(0)) * price)
            markup = net((s["amount_incl_tax"] or 0) + (s["offset_amount"] or 0) - base, s["vat_rate"])
            outside = Decimal(0) if (s["province"] or "").strip(" ") in ("四川省", "重庆市") else markup
            total = markup + moved[r["srcid"]]
            fee = None if rate is None else r8(total * rate)
            want = [outside, outside + moved[r["srcid"]], total, fee, fee, net(base, s["vat_rate"]) - net(r["dq_pz"], s["vat_rate"])]
            want += [net(r[c], s["vat_rate"]) for c in ("fdq_pz_hj", "fdq_pz_bcdq_hj")]
            filled += 1
        assert [r[c] for c in gt.TWO_INVOICE_COLUMNS] == want, r["id"]
    assert filled

    root = f"{run_dir}/first/general_drug_lines"
    written = spark.read.parquet(f"{root}/{current_version(spark, root)}")
    others = F.coalesce(F.col("fapiaoqijian") != PERIOD, F.lit(True))
    assert norm_rows(written.where(others).collect()) == norm_rows(settled.where(others).collect())
    again = gt.general_two_invoice_run(written, source, prices, adjustments, rates, PERIOD, f"{run_dir}/second")
    assert norm_rows(again.collect()) == norm_rows(got.collect())
