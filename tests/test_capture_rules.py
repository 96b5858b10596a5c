"""Capture rules of the tables the sample change feed does not carry, on
change rows made up for the test, against the expected signals and the
DuckDB statement of the same rules."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from compare import assert_same
from fieldsync.plans.capture import capture_signals
from fieldsync.plans.queue_sql import CAPTURE_SIGNALS_SQL

SCHEMA = ("seq long, ts timestamp, source string, op string, origin string, row_id long, "
          "before struct<code:string,flag:string,amount:decimal(18,4),ref_id:long,label:string>, "
          "after struct<code:string,flag:string,amount:decimal(18,4),ref_id:long,label:string>")

T0 = dt.datetime(2025, 1, 1)


def img(code=None, flag=None, amount=None, ref=None, label=None):
    return (code, flag, None if amount is None else Decimal(amount), ref, label)


# (source, op, origin, row_id, before, after, expected (feed, key, op) or None)
CASES = [
    ("attachments", "I", None, 1, None, img(label="KONTRAKT"), ("CONTRACT_ATTACHMENT", 1, "UPDATE")),
    ("attachments", "U", None, 2, img(label="INMTR_DKMT"), img(label="INMTR_DKMT", code="x"),
     ("COMMODITY_ATTACHMENT", 2, "UPDATE")),
    ("attachments", "D", None, 3, img(label="KONTRAKT"), None, None),
    ("attachments", "I", None, 4, None, img(label="OTHER"), None),
    ("stock_documents", "U", None, 10, img("WZ", "N", ref=5), img("WZ", "T", ref=5), ("DELIVERIES", 10, "UPDATE")),
    ("stock_documents", "U", None, 11, img("WZ", "N"), img("WZ", "T"), None),            # no order number
    ("stock_documents", "U", None, 12, img("PZ", "N", ref=5), img("PZ", "T", ref=5), None),
    ("stock_documents", "U", None, 13, img("WZ", "T", ref=5), img("WZ", "T", "2", ref=5), None),
    ("discount_assignments", "I", None, 20, None, img(amount="5"), ("DISCOUNTS", 20, "UPDATE")),
    ("discount_assignments", "U", None, 21, img(amount="5"), img(amount="5"), None),     # nothing changed
    ("discount_assignments", "D", None, 22, img(amount="5"), None, ("DISCOUNTS", 22, "DELETE")),
    ("payment_methods", "D", None, 30, img("GOT"), None, ("PAYMENTS_METHODS", 30, "DELETE")),
    ("delivery_methods", "U", None, 31, img("K"), img("K2"), ("DELIVERY_METHODS", 31, "UPDATE")),
    ("loyalty_points", "I", None, 32, None, img(amount="3"), ("LOYALITY_POINTS", 32, "UPDATE")),
    ("order_templates", "I", None, 40, None, img("ZS"), ("ORDERS_PATTERNS", 40, "UPDATE")),
    ("order_templates", "U", None, 41, img("ZE"), img("ZE", "T"), ("ORDERS_PATTERNS", 41, "UPDATE")),
    ("order_templates", "I", None, 42, None, img("ZX"), None),
    ("order_templates", "D", None, 43, img("ZS"), None, None),
    ("reservations", "I", None, 50, None, img("ZASI", amount="1"), ("RESERVATIONS", 50, "UPDATE")),
    ("reservations", "D", None, 51, img("ZASI"), None, ("RESERVATIONS", 51, "DELETE")),
    ("reservations", "I", " import ", 52, None, img("ZASI"), None),                      # our own import
    ("reservations", "I", None, 53, None, img("ZWYD"), None),
    ("kit_components", "D", None, 60, img(ref=7), None, ("SETS_COMPONENTS", 7, "UPDATE")),
    ("kit_components", "I", None, 61, None, img(ref=8), ("SETS_COMPONENTS", 8, "UPDATE")),
    ("item_units", "U", None, 62, img("SZT", ref=9), img("KG", ref=9), ("COMMODITIES", 9, "UPDATE")),
    ("minimum_prices", "U", None, 63, img(amount="1", ref=9), img(amount="2", ref=10),
     ("COMMODITIES", 10, "UPDATE")),
    ("address_uses", "D", None, 64, img(ref=11), None, ("CONTRACTORS", 11, "UPDATE")),
    ("address_uses", "U", "IMPORT", 65, img(ref=11), img("x", ref=11), None),
    ("contracts", "U", None, 70, img(flag="N"), img(flag="T"), ("CONTRACTS", 70, "INSERT")),
    ("contracts", "U", None, 71, img(flag="T"), img(flag=None), ("CONTRACTS", 71, "DELETE")),
    ("contracts", "D", None, 72, img(flag="T"), None, ("CONTRACTS", 72, "DELETE")),
    ("contracts", "U", None, 73, img(flag="T"), img(flag="T", amount="1"), None),
]


def _frame(spark):
    rows = [(i, T0, src, op, origin, rid, before, after)
            for i, (src, op, origin, rid, before, after, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_rule_emits_what_it_should(spark):
    got = {r.seq: (r.feed, r.key, r.op) for r in capture_signals(_frame(spark)).collect()}
    expected = {i: c[-1] for i, c in enumerate(CASES) if c[-1] is not None}
    assert got == expected


def test_rules_match_their_statement(spark, tmp_path):
    folder = str(tmp_path)
    _frame(spark).write.parquet(os.path.join(folder, "row_changes.parquet"))
    changes = spark.read.parquet(os.path.join(folder, "row_changes.parquet"))
    assert_same(capture_signals(changes), folder, CAPTURE_SIGNALS_SQL)
