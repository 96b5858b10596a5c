"""Values beyond the usual range: one such row never fails a query or changes another row."""

from __future__ import annotations

from decimal import Decimal

from fieldsync.functions.columns import parse_money
from fieldsync.plans.inbound import price_orders

from pyspark.sql import functions as F


def test_money_rounds_once(spark):
    rows = spark.createDataFrame([("12.344999999996",), ("12,345",), ("1.005",), ("99999999.999",), ("7",), (".5",)], "t string")
    got = [r[0] for r in rows.select(parse_money(F.col("t"))).collect()]
    assert got == [Decimal("12.34"), Decimal("12.35"), Decimal("1.01"), None, Decimal("7.00"), Decimal("0.50")]


def test_one_large_order_leaves_the_others_alone(spark):
    headers = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("10.00"))], "msg_id long, order_discount decimal(10,2)")
    large = Decimal("99999999999999.0000")
    items = spark.createDataFrame([(1, Decimal("2.00"), Decimal("4.00"), Decimal("5.0000")),
                                   (2, Decimal("99999999.00"), Decimal("99999999.00"), large)],
                                  "msg_id long, unit_price decimal(10,2), base_price decimal(10,2), quantity decimal(18,4)")
    got = {r["msg_id"]: r for r in price_orders(headers, items).collect()}
    assert (got[1]["order_value"], got[1]["discount_value"], got[1]["effective_pct"]) == (10, 1, 5)
    assert got[2]["order_value"] == Decimal("99999999.00") * large and got[2]["discount_value"] is None
