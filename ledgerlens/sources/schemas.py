"""Declared schemas of the forecast tables.

Files are always read under these schemas; no type is inferred. Parquet
columns are matched by name without regard to letter case, a declared column
absent from the files reads as NULL, and undeclared columns are not returned.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

D = DecimalType(24, 8)
R = DecimalType(12, 8)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


def _amounts(*names: str) -> list[tuple[str, object]]:
    return [(n, D) for n in names]


def _texts(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


LEDGER = _struct(
    [("line_id", LongType())]
    + _texts("srcid", "invoice_id", "order_no", "period")
    + [("invoice_date", DateType()), ("ship_date", DateType())]
    + _texts(
        "tax_invoice_no", "customer_code", "customer", "customer_group", "province",
        "sales_dept", "sales_rep", "channel", "trade_type", "category",
        "material_code", "material_name", "spec",
    )
    + _amounts(
        "qty", "packs", "unit_price_incl_tax", "vat_rate", "amount_incl_tax",
        "amount_ex_tax", "offset_amount", "revenue_adj", "revenue", "unit_base_price",
        "margin_basis", "unit_cost", "cogs", "freight", "agri_deduction",
        "cur_discount", "topup_total", "cross_total", "discount_total", "ti_fee_final",
        "routine_rate", "selling_expense", "surtax", "admin_expense", "rd_expense",
        "finance_expense",
    )
    + [("status", ByteType()), ("is_void", ByteType()), ("created_at", TimestampType())]
)

SOURCE = _struct(
    [("id", LongType())]
    + _texts("period", "invoice_id", "invoice_code", "order_no")
    + [("row_no", IntegerType())]
    + _texts(
        "customer_code", "customer", "customer_group", "province", "sales_dept",
        "sales_rep", "channel", "trade_type", "category", "material_code",
        "material_name", "spec",
    )
    + _amounts(
        "qty", "unit_price_incl_tax", "vat_rate", "amount_incl_tax", "amount_ex_tax",
        "offset_amount",
    )
    + [
        ("invoice_date", DateType()), ("ship_date", DateType()),
        ("is_void", ByteType()), ("loaded_at", TimestampType()),
    ]
)

# Columns that the ledger has gained since its first files were written: those
# filled from source lines and by the discount runs, then those of the line report.
LEDGER_ADDED = _struct(
    _texts(
        "orderno", "cperiod", "fapiaoqijian", "csaleinvoiceid", "csaleinvoicecode", "cinvoicecustid",
        "firstvbillcode", "vdef__1", "vdef__2", "vdef__3", "name_2", "name_5", "area_class2", "name_6",
        "sales_channel", "sales_channep", "area_class", "area_name2", "vbillcode", "vdef__5", "drugstype",
        "cmaterialvid", "material_code", "material_name", "material_spec",
    )
    + _amounts(
        "nnum", "quantity", "norigtaxprice1", "norigtaxnetprice", "norigmny1", "ntotalincomemny",
        "norigsubmny1", "ntotalincomemny1", "norigdiscount1", "cdq_je_bhs", "unitbaseprice", "minimumpriceamount",
    )
    + [
        ("rowpknum", IntegerType()), ("status", ByteType()), ("companyid", IntegerType()), ("createid", IntegerType()),
        ("allnode", StringType()), ("createtime", IntegerType()), ("isvoid", ByteType()),
    ]
    + _amounts(
        "dingdanchongdijine", "dingdanshuliang", "fpwlhzchongdijine", "fpwlhzshuliang", "dangqipiaozhefentand",
        "dq_pz", "sw_lpz_sr", "lpz_sr_hj", "sw_lpz_sr_hj", "js_lpz_fy", "zs_lpz_fy", "bhdq_pz_cdq_bhs",
    )
    + _texts("fdq_ftamount", "fdq_ftnum")
    + _amounts("fdq_pz", "fdq_pz_bcdq")
    + _texts("fdqb_ftamount", "fdqb_ftnum")
    + _amounts(
        "fdq_pz_jt", "fdq_pz_bcdq_jt", "fdq_pz_hj", "fdq_pz_bcdq_hj", "fdq_pz_bcdq_bhs", "fdq_pz_bhs", "pz_hj",
    )
    + _texts("xiaoshoubumenduiyingdiqu", "pinzhong")
    + _amounts("dq_pz_bhs", "sw_lpz_sr_tz", "cy_lpz_sr", "kuaqipiaozhexiaoshou")
    + [("orderseq", IntegerType())]
)

# The 29 amount columns of the general-drug staging table that arrive as text
# and are converted to decimal(24,8), in their declared order.
GENERAL_AMOUNT_COLUMNS = [
    "nnum", "quantity", "norigtaxprice1", "norigtaxnetprice", "norigmny1",
    "ntotalincomemny", "norigsubmny1", "ntotalincomemny1", "norigdiscount1",
    "cdq_je_bhs", "unitbaseprice", "minimumpriceamount", "dq_pz", "dq_pz_bhs",
    "sw_lpz_sr", "lpz_sr_hj", "sw_lpz_sr_hj", "js_lpz_fy", "zs_lpz_fy",
    "bhdq_pz_cdq_bhs", "fdq_pz", "fdq_pz_bcdq", "fdq_pz_jt", "fdq_pz_bcdq_jt",
    "fdq_pz_hj", "fdq_pz_bcdq_hj", "fdq_pz_bcdq_bhs", "fdq_pz_bhs", "pz_hj",
]

# Allocation-note columns of the staging table; they stay text.
GENERAL_NOTE_COLUMNS = ["fdq_ftamount", "fdq_ftnum", "fdqb_ftamount", "fdqb_ftnum"]

GENERAL_TEXT = _struct(
    [("id", LongType())]
    + _texts("srcid", "orderno", "fapiaoqijian", "csaleinvoicecode", "cinvoicecustid", "cmaterialvid")
    + _texts(*GENERAL_AMOUNT_COLUMNS)
    + _texts(*GENERAL_NOTE_COLUMNS)
    + [("status", ByteType()), ("isvoid", ByteType())]
)

BASE_PRICES = _struct(
    [("price_id", LongType())]
    + _texts("period", "material_code", "customer_code", "customer_group")
    + [("effective_date", DateType()), ("unit_base_price", D), ("entered_at", TimestampType())]
)

DISCOUNT_DOCS = _struct(
    [("doc_id", LongType())]
    + _texts("period", "customer_code", "material_code", "kind")
    + [("amount", D), ("doc_date", DateType()), ("entered_at", TimestampType())]
)

FEE_OVERRIDES = _struct(
    [("override_id", LongType()), ("line_id", LongType()), ("fee", D), ("entered_at", TimestampType())]
)

PERIOD_RATES = _struct(
    [("period", StringType())]
    + [(n, R) for n in ("routine_rate", "surtax_rate", "admin_rate", "rd_rate", "finance_rate", "ti_fee_rate")]
    + [("freight_pool", D)]
)

MATERIAL_COSTS = _struct(
    _texts("period", "material_code")
    + _amounts("unit_cost", "subledger_amount")
    + [("agri_share", R), ("agri_rate", R), ("routine_listed", BooleanType())]
)

FORECAST_LINES = _struct(
    [("forecast_id", LongType()), ("run_at", TimestampType()), ("line_id", LongType())]
    + _texts("period", "category", "material_code")
    + _amounts("revenue", "cogs", "selling_expense", "surtax", "admin_expense", "rd_expense", "finance_expense")
)

REVENUE_ADJUSTMENTS = _struct(
    [("adjustment_id", LongType()), ("source_id", LongType())]
    + _amounts("revenue_adj", "base_revenue_adj", "markup_revenue_adj", "ti_outside_adj")
    + [("entered_at", TimestampType())]
)

LINE_DETAILS = _struct(
    [("line_id", LongType()), ("tax_invoice_date", DateType())]
    + _texts("channel_rep", "region_class", "voucher_no")
    + _amounts("net_price_incl_tax", "trade_discount")
)

HAND_BOOKINGS = _struct(
    [("booking_id", LongType())]
    + _texts("invoice_code", "customer_code", "material_code")
    + [("invoice_date", DateType())]
    + _amounts("qty", "amount_incl_tax")
    + [("booked_at", TimestampType())]
)

TABLES: dict[str, StructType] = {
    "ledger_lines": LEDGER,
    "source_lines": SOURCE,
    "general_drug_lines": GENERAL_TEXT,
    "base_prices": BASE_PRICES,
    "discount_docs": DISCOUNT_DOCS,
    "fee_overrides": FEE_OVERRIDES,
    "period_rates": PERIOD_RATES,
    "material_costs": MATERIAL_COSTS,
    "forecast_lines": FORECAST_LINES,
    "revenue_adjustments": REVENUE_ADJUSTMENTS,
    "line_details": LINE_DETAILS,
    "hand_bookings": HAND_BOOKINGS,
}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
SOURCE_COLUMNS = [f.name for f in SOURCE.fields]
