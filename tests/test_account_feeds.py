"""Contracts, funds, points, approval, rules, discounts and deliveries on
small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldsync.plans import accounts, catalog, logistics

D = dt.date


def test_contract_status_worked_case(spark):
    contracts = spark.createDataFrame(
        [(i, f"U{i}", 1, "STD", D(2015, 6, 1), D(2016, 12, 31), D(2016, 1, 1), 12, "N") for i in (1, 2, 3)]
        + [(4, "U4", 1, "STD", D(2016, 1, 1), D(2016, 12, 31), D(2015, 1, 1), 12, "N"),
           (5, "U5", 1, "STD", D(2016, 1, 1), D(2016, 12, 31), D(2016, 2, 1), None, "N")],
        "id long, symbol string, customer_id long, destination string, start_date date, end_date date, "
        "issued_on date, length_months int, closed string")
    lines = spark.createDataFrame([(10 + i, i, Decimal(1200)) for i in (1, 2, 3, 4)] + [(15, 5, Decimal(1200)),
                                  (16, 5, Decimal(10))], "id long, contract_id long, value decimal(18,4)")
    repayments = spark.createDataFrame([(11, Decimal(200)), (12, Decimal(100)), (12, Decimal(200)),
                                        (13, Decimal(1300))], "line_id long, amount decimal(18,4)")
    customers = spark.createDataFrame([(1, "K1")], "id long, symbol string")
    out = accounts.contract_status(contracts, lines, repayments, customers, "2016-07-15")
    got = {r.id: (r.date_from, r.monthly_installment, r.delayed, r.can_skip_repayment, r.debt, r.quarantined)
           for r in out.collect()}
    assert got["U1"] == (D(2016, 1, 1), Decimal("100.00"), "T", "N", Decimal("-400.00"), False)
    assert got["U2"][2:5] == ("T", "T", Decimal("-300.00"))
    assert got["U3"][2:5] == ("N", "T", Decimal("100.00"))
    assert "U4" not in got                       # issued before the cut-off
    assert got["U5"][5] is True and got["U5"][1] is None   # two lines: quarantined


def test_loyalty_points_worked_case(spark):
    entries = spark.createDataFrame([(1, 7, 100, "T", Decimal(10)), (2, 7, None, "N", Decimal(5))],
                                    "id long, customer_id long, invoice_id long, is_real string, points decimal(18,4)")
    invoices = spark.createDataFrame([(100, D(2016, 3, 10))], "id long, invoice_date date")
    customers = spark.createDataFrame([(7, "K7")], "id long, symbol string")
    rows = accounts.loyalty_points(entries, invoices, customers).collect()
    out = {r.entry_id: r for r in rows if r.record == "ENTRY"}
    r = out[1]
    assert (r.sum_real_points, r.sum_temporary_points, r.sum_points) == (Decimal(10), Decimal(5), Decimal(15))
    assert (r.calculation_date, r.expire_date) == (D(2016, 3, 11), D(2018, 3, 11))
    assert out[2].points_type == "TYMCZASOWE"
    history = [(h.entry_id, h.calculation_date, h.expire_date) for h in rows if h.record == "HISTORY"]
    assert history == [(1, D(2016, 3, 10), D(2018, 3, 10))]


def test_loyalty_points_only_touched_customers(spark):
    entries = spark.createDataFrame([(1, 7, 100, "T", Decimal(10)), (2, 7, 101, "N", Decimal(5)),
                                     (3, 8, 102, "T", Decimal(1)), (4, 9, None, "T", None)],
                                    "id long, customer_id long, invoice_id long, is_real string, points decimal(18,4)")
    invoices = spark.createDataFrame([(100, D(2016, 3, 10)), (101, D(2016, 4, 1)), (102, D(2016, 5, 1))],
                                     "id long, invoice_date date")
    customers = spark.createDataFrame([(7, "K7"), (8, "K8")], "id long, symbol string")
    keys = spark.createDataFrame([(1,), (4,)], "key long")
    rows = accounts.loyalty_points(entries, invoices, customers, keys).collect()
    assert sorted((r.record, r.entry_id) for r in rows) == [("ENTRY", 1), ("ENTRY", 4), ("HISTORY", 1),
                                                            ("HISTORY", 2)]
    undated = [r for r in rows if r.entry_id == 4][0]
    assert undated.calculation_date == D(2000, 1, 1) and undated.client_symbol is None
    assert {r.calculation_date for r in rows if r.entry_id == 1 and r.record == "ENTRY"} == {D(2016, 4, 1)}


def test_support_funds_trailing_months(spark):
    rows = spark.createDataFrame([(1, "K1", D(2024, 12, 1), Decimal(1), Decimal(2)),
                                  (2, "K1", D(2024, 11, 30), Decimal(5), Decimal(5)),
                                  (3, "K2", D(2025, 6, 1), Decimal(1), None)],
                                 "id long, customer_symbol string, invoice_date date, marketing_left decimal(18,4), "
                                 "real_left decimal(18,4)")
    got = {r.customer_symbol: (r.marketing_support_fund, r.sum_support_fund)
           for r in accounts.support_funds(rows, "2025-12-15").collect()}
    assert got == {"K1": (Decimal(1), Decimal(3)), "K2": (Decimal(1), None)}


def test_approve_orders_worked_case(spark):
    orders = spark.createDataFrame([(1, "R"), (2, "R"), (3, "R"), (4, "O"), (5, "R")],
                                   "order_id long, order_type string")
    tasks = spark.createDataFrame([(11, 101, 1, 9, Decimal(10), "ZASI"), (12, 102, 2, 9, Decimal(10), "ZASI"),
                                   (14, 104, 4, 9, Decimal(10), "ZASI"), (15, 105, 5, 9, Decimal(3), "ZASI")],
                                  "id long, order_line_id long, order_id long, item_id long, "
                                  "quantity decimal(18,4), task_type string")
    res = spark.createDataFrame([(1, 11, Decimal(6), Decimal(4)), (2, 12, Decimal(5), None),
                                 (3, 12, Decimal(5), Decimal(0))],
                                "id long, task_id long, reserved decimal(18,4), picked decimal(18,4)")
    got = {r.order_id: r.approved for r in logistics.approve_orders(orders, tasks, res).collect()}
    assert got == {1: "T", 2: "N", 3: "T", 4: "T", 5: "N"}


def test_rule_members_match_brute_force(spark):
    items = spark.createDataFrame([(i, f"B{i % 3}", i % 7) for i in range(60)], "id long, brand string, size int")
    comps = spark.createDataFrame([(1, "brand = 'B1'"), (2, "size BETWEEN 2 AND 3 AND brand <> 'B0'"),
                                   (3, "no_such_column > 1"), (4, None), (5, "brand = 'B1'")],
                                  "id long, rule string")
    members, uses, invalid = catalog.rule_members(comps, items)
    assert members.count() == 20 + 12  # components that share a rule share its members
    got = sorted(tuple(r) for r in uses.join(members, "rule_id").select("component_id", "item_id").collect())
    expected = sorted([(1, i) for i in range(60) if i % 3 == 1] + [(5, i) for i in range(60) if i % 3 == 1]
                      + [(2, i) for i in range(60) if 2 <= i % 7 <= 3 and i % 3 != 0])
    assert got == expected
    assert [r.component_id for r in invalid.collect()] == [3]


def test_discount_matrix_override_and_open_end(spark):
    assignments = spark.createDataFrame(
        [(1, 10, 5, None, None, None, D(2025, 1, 1), None, Decimal(3)),
         (2, 20, 6, None, None, None, D(2025, 1, 1), D(2025, 12, 31), Decimal(4)),
         (3, 20, 7, None, None, None, D(2026, 1, 1), None, Decimal(4))],
        "id long, table_id long, item_id long, customer_id long, product_group_id long, "
        "receiver_group_id long, valid_from date, valid_to date, percent decimal(18,4)")
    tables = spark.createDataFrame([(10, "STD"), (20, "UG01")], "id long, symbol string")
    criteria = spark.createDataFrame([(1, 20, "W"), (2, 20, "K")], "id long, table_id long, usage string")
    values = spark.createDataFrame([(100, 1), (101, 1), (200, 2)], "id long, criterion_id long")
    cells = spark.createDataFrame([(101, 200, Decimal(9)), (100, 200, Decimal(1))],
                                  "row_value_id long, col_value_id long, percent decimal(18,4)")
    got = {r.id: (r.valid_to, r.discount_percent) for r in
           catalog.discounts_feed(assignments, tables, criteria, values, cells, "2025-06-30").collect()}
    assert got == {1: (D(2049, 12, 31), Decimal(3)), 2: (D(2025, 12, 31), Decimal(9))}


def test_delivery_with_two_notes_is_quarantined(spark):
    docs = spark.createDataFrame([(1, "WZ/1", "K1", D(2025, 1, 1), "WZ", "ZM/1", "T"),
                                  (2, "WZ/2", "K1", D(2025, 1, 1), "WZ", "ZM/2", "T"),
                                  (3, "WZ/3", "K1", D(2025, 1, 1), "WZ", None, "T")],
                                 "id long, symbol string, customer_symbol string, delivery_date date, "
                                 "doc_type string, order_number string, approved string")
    lines = spark.createDataFrame([(1, 2, "A", "a", Decimal(1), Decimal(2), Decimal(2)),
                                   (1, 1, "B", "b", Decimal(1), Decimal(2), Decimal(2))],
                                  "document_id long, line_no int, item_symbol string, item_name string, "
                                  "quantity decimal(18,4), price decimal(18,4), value decimal(18,4)")
    tracking = spark.createDataFrame([(1, "WY", "T1", "L1"), (1, "OP", "T0", "L0"), (2, "WY", "T2", "L2"),
                                      (2, "WY", "T3", "L3")],
                                     "document_id long, note_status string, tracking_number string, tracking_link string")
    got = {r.id: (r.tracking_number, r.quarantined, [x.line_no for x in r.lines])
           for r in logistics.deliveries_feed(docs, lines, tracking).collect()}
    assert got == {1: ("T1", False, [1, 2]), 2: (None, True, [])}


def test_kits_feed_counts_rule_items_and_keeps_static_components(spark):
    kits = spark.createDataFrame([(1, "K-1", "Set", Decimal(10), Decimal(8), D(2025, 12, 31)),
                                  (2, "K-2", "Empty set", None, None, None)],
                                 "id long, index_code string, name string, price_before decimal(18,4), "
                                 "price_after decimal(18,4), valid_to date")
    components = spark.createDataFrame([(11, 1, 5, Decimal(2), "N", "N", None),
                                        (12, 1, None, Decimal(1), "T", "T", "size > 1"),
                                        (13, 1, None, Decimal(1), "N", "T", "size > 100")],
                                       "id long, kit_id long, item_id long, quantity decimal(18,4), "
                                       "is_bonus string, is_dynamic string, rule string")
    items = spark.createDataFrame([(5, "I-5", "T", 1), (6, "I-6", None, 2), (7, "I-7", "N", 3)],
                                  "id long, index_code string, contract_flag string, size int")
    stock = spark.createDataFrame([(1, Decimal(3))], "item_id long, available decimal(18,4)")
    members, uses, _ = catalog.rule_members(components.where("is_dynamic = 'T'"), items)
    out = {r.id: r for r in catalog.kits_feed(kits, components, items, stock, members, uses).collect()}
    assert out[2].components == [] and out[2].available is None
    comps = {c.kind + str(c.rule_items): c for c in out[1].components}
    assert set(comps) == {"STATICNone", "DYNAMIC2", "DYNAMIC0"}
    static = comps["STATICNone"]
    assert (static.item_index, static.quantity, static.contract_payment) == ("I-5", "2", "N")
    assert out[1].available == "3"
