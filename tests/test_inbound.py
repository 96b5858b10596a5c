"""Inbound parsing and processing on small hand-built messages.

Every message, customer and register below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldsync.functions.columns import format_decimal, parse_money, shift_months
from fieldsync.plans import inbound

MSG_SCHEMA = "msg_id long, received_at timestamp_ntz, folder string, file_name string, body string, on_time string"


def messages(spark, rows):
    base = dt.datetime(2025, 1, 1)
    full = [(i, base + dt.timedelta(hours=i), folder, name, body, "T")
            for i, folder, name, body in rows]
    return spark.createDataFrame(full, MSG_SCHEMA)


def order_xml(number, buyer, items, discount="", pattern="ZS", order_type="O", ship_to=None):
    lines = "".join(
        f"<Item><ItemNum>{n}</ItemNum><SellerItemID>{code}</SellerItemID><QuantityValue>{q}</QuantityValue>"
        f"<UnitPriceValue>{p}</UnitPriceValue>" + (f"<UnitPriceBase>{b}</UnitPriceBase>" if b is not None else "")
        + "</Item>" for n, (code, q, p, b) in enumerate(items, 1))
    return (f"<Order><OrderHeader><OrderNumber>{number}</OrderNumber><OrderPattern>{pattern}</OrderPattern>"
            f"<OrderType>{order_type}</OrderType><RequestedDeliveryDate>2025-03-04T10:00:00</RequestedDeliveryDate>"
            f"<OrderDiscount>{discount}</OrderDiscount></OrderHeader><OrderParty><BuyerParty>"
            f"<SellerBuyerID>{buyer}</SellerBuyerID></BuyerParty><ShipToParty><CustomerNumber>{ship_to or buyer}"
            f"</CustomerNumber></ShipToParty></OrderParty><OrderDetail>{lines}</OrderDetail></Order>")


def receipt_xml(kp, ext, register, date, items=(("FS/1", "10,00"),), customer=""):
    body = "".join(f"<Item><ItemNumber>{i}</ItemNumber><CollectedAmount>{a}</CollectedAmount>"
                   f"<InvoiceNumber>{inv}</InvoiceNumber></Item>" for i, (inv, a) in enumerate(items, 1))
    return (f"<NewKPConfirmation><DateOfCashCollection>{date}T08:00:00</DateOfCashCollection>"
            f"<CollectedAmountTotal>10.00</CollectedAmountTotal><CustomerID>{customer}</CustomerID>"
            f"<BillingAccountNumber>{register}</BillingAccountNumber><KPNumber>{kp}</KPNumber>"
            f"<ExternalKPNumber>{ext}</ExternalKPNumber><Items>{body}</Items></NewKPConfirmation>")


def test_format_decimals_worked_cases(spark):
    df = spark.createDataFrame([(Decimal("100.0000"),), (Decimal("0.5000"),), (Decimal("-12.3450"),),
                                (Decimal("0.0040"),), (Decimal("-0.0040"),), (None,)], "v decimal(18,4)")
    got = [r[0] for r in df.select(format_decimal("v", 2)).collect()]
    assert got == ["100", "0.5", "-12.35", "0", "0", None]
    assert df.select(format_decimal("v", None)).first()[0] == "100"


def test_parse_money_worked_cases(spark):
    df = spark.createDataFrame([("12,345",), ("12.3",), ("1.234,5",), ("",), (" 7 ",), ("123456789",),
                                ("-1",), ("1e3",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert got == [Decimal("12.35"), Decimal("12.30"), None, None, Decimal("7.00"), None, None, None, None]


def test_shift_months_worked_cases(spark):
    df = spark.createDataFrame([(dt.date(2016, 2, 29), 1), (dt.date(2017, 6, 30), -6), (dt.date(2014, 2, 28), 24),
                                (dt.date(2016, 1, 31), 1), (dt.date(2016, 1, 30), 1)], "d date, n int")
    got = [df.where(F.col("n") == n).select(shift_months("d", n)).collect() for n in (1, -6, 24)]
    assert [r[0] for r in got[0]] == [dt.date(2016, 3, 31), dt.date(2016, 2, 29), dt.date(2016, 2, 29)]
    assert got[1][0][0] == dt.date(2016, 12, 31)
    assert got[2][0][0] == dt.date(2016, 2, 29)


def test_root_and_well_formedness(spark):
    m = messages(spark, [
        (1, "OUT/orders", "a.xml", '<?xml version="1.0" encoding="UTF-8"?>\r\n<Order><X>1</X></Order>'),
        (2, "OUT/orders", "b.xml", "<Order><X>1</X>"),
        (3, "OUT/orders", "c.xml", ""),
        (4, "OUT/orders", "d.xml", "<Invoice><Id>1</Id></Invoice>"),
        (5, "OUT/new_customer", "e.xml", "<NewCustomer><BasicData/></NewCustomer>"),
        (6, "OUT/new_customer", "f.xml", "<CustomerData></CustomerData>"),
        (7, "OUT/orders", "g.xml", "<Order><X>1</X></Order><Y/>"),
    ])
    got = {r.msg_id: (r.well_formed, r.root, r.msg_type) for r in inbound.route_by_root(m).collect()}
    assert got == {1: (True, "Order", "ORDER"), 2: (False, None, None), 3: (False, None, None),
                   4: (True, "Invoice", None), 5: (True, "NewCustomer", "NEW_CONTRACTORS"),
                   6: (True, "CustomerData", "CUSTOMER_DATA"), 7: (False, None, None)}


def test_a_message_is_one_whole_document(spark):
    good = ["<Order><X>1</X></Order >\r\n", "<!-- a --><Order><X>1</X></Order>", "<Order><X>1</X></Order><!-- </Order> -->",
            "<!DOCTYPE Order>\n<Order><X>1</X></Order>", "<Order/>", "<Order a='>'><Order>1</Order></Order>"]
    bad = ["<Order><X>1</X></Order><Order></Order>", "<Order><X>1</X></Order>junk</Order>", "<Order a='1'/><X></Order>",
           "<Order><X>1</Y></Order>", "<Order>1</Order>junk", "no markup"]
    m = messages(spark, [(i, "OUT/orders", f"{i}.xml", body) for i, body in enumerate(good + bad)])
    got = {r.msg_id: (r.well_formed, r.root) for r in inbound.route_by_root(m).collect()}
    assert got == {i: (True, "Order") if i < len(good) else (False, None) for i in range(len(good + bad))}


def test_routing_by_folder_and_name(spark):
    m = messages(spark, [(1, "OUT/new_customer", "customer_data_1.xml", ""),
                         (2, "OUT/new_customer", "new_1.xml", ""), (3, "OUT/other", "x.xml", "")])
    got = {r.msg_id: r.msg_type for r in inbound.route_messages(m).collect()}
    assert got == {1: "CUSTOMER_DATA", 2: "NEW_CONTRACTORS", 3: None}


def test_items_stay_aligned_when_an_element_is_missing(spark):
    body = order_xml("N1", "K1", [("A", "1", "2,50", None), ("B", "2", "3.00", "4.00")])
    items = inbound.order_items(inbound.order_messages(messages(spark, [(1, "OUT/orders", "o.xml", body)])))
    got = sorted((r.pos, r.seller_item_id, r.unit_price, r.base_price, r.money_ok) for r in items.collect())
    assert got == [(0, "A", Decimal("2.50"), None, False), (1, "B", Decimal("3.00"), Decimal("4.00"), True)]


def test_price_orders_worked_case(spark):
    body = order_xml("N1", "K1", [("A", "2", "90", "100"), ("B", "1", "45", "50")], discount="10")
    orders = inbound.order_messages(messages(spark, [(1, "OUT/orders", "o.xml", body)]))
    r = inbound.price_orders(inbound.order_headers(orders), inbound.order_items(orders)).first()
    assert (r.order_value, r.base_value, r.discount_value, r.effective_pct) == (
        Decimal("225"), Decimal("250"), Decimal("22.5"), Decimal("9"))


def test_discount_spread_adds_up(spark):
    body = order_xml("N1", "K1", [("A", "3", "0.33", "1"), ("A", "1", "0.34", "1"), ("A", "7", "1.01", "2")],
                     discount="7")
    orders = inbound.order_messages(messages(spark, [(1, "OUT/orders", "o.xml", body)]))
    commodities = spark.createDataFrame([("A",)], "index_code string")
    lines = inbound.finalise_lines(inbound.order_headers(orders), inbound.order_items(orders), commodities)
    rows = lines.collect()
    total = sum(r.line_value for r in rows)
    d = (total * 7 / 100).quantize(Decimal("0.01"))
    assert sum(r.discount_share for r in rows) == d


def test_order_symbols_and_versions(spark):
    m = messages(spark, [
        (1, "OUT/orders", "1.xml", order_xml("N1", "K1", [("A", "1", "1", "1")])),
        (2, "OUT/orders", "2.xml", order_xml("N2", "K1", [("A", "1", "1", "1")])),
        (3, "OUT/orders", "3.xml", order_xml("N1", "K1", [("A", "1", "1", "1")], order_type="R")),
        (4, "OUT/orders", "4.xml", order_xml("N3", "K2", [("A", "1", "1", "1")], pattern="ZE")),
    ])
    h = inbound.order_headers(inbound.order_messages(m))
    got = {(r.order_number, r.buyer): (r.symbol, r.latest_msg_id, r.versions, r.order_type)
           for r in inbound.upsert_orders(h).collect()}
    assert got == {("N1", "K1"): ("ZS/2025/1", 3, 2, "R"), ("N2", "K1"): ("ZS/2025/2", 2, 1, "O"),
                   ("N3", "K2"): ("ZE/2025/1", 4, 1, "O")}
    # applying the same messages to the snapshot changes nothing
    snapshot = inbound.upsert_orders(h)
    again = {(r.order_number, r.buyer): (r.symbol, r.latest_msg_id, r.versions)
             for r in inbound.upsert_orders(h, snapshot).collect()}
    assert again == {k: v[:3] for k, v in got.items()}
    # a new order continues the numbering of its pattern and year
    more = messages(spark, [(9, "OUT/orders", "9.xml", order_xml("N9", "K9", [("A", "1", "1", "1")]))])
    nxt = inbound.upsert_orders(inbound.order_headers(inbound.order_messages(more)), snapshot)
    assert {r.symbol for r in nxt.where("order_number = 'N9'").collect()} == {"ZS/2025/3"}


def test_order_numbering_continues_for_a_pattern_with_slashes(spark):
    def order(i, number):
        body = order_xml(number, "K1", [("A", "1", "1", "1")], pattern="Z/S")
        return inbound.order_headers(inbound.order_messages(messages(spark, [(i, "OUT/orders", f"{i}.xml", body)])))

    first = inbound.upsert_orders(order(1, "N1"))
    second = inbound.upsert_orders(order(2, "N2"), first)
    assert rows_of(second) == {"N1": "Z/S/2025/1", "N2": "Z/S/2025/2"}


def rows_of(orders):
    return {r.order_number: r.symbol for r in orders.collect()}


def test_receipts_duplicates_and_cash_reports(spark):
    reps = spark.createDataFrame([(1, "KASA-1"), (2, "KASA-1")], "id long, cash_register string")
    contractors = spark.createDataFrame([("K1",)], "symbol string")
    m = messages(spark, [
        (1, "OUT/new_kp", "1.xml", receipt_xml("KP1", "X", "KASA-9", "2025-01-03")),
        (2, "OUT/new_kp", "2.xml", receipt_xml("KP2", "X", "KASA-1", "2025-01-03")),
        (3, "OUT/new_kp", "3.xml", receipt_xml("KP3", "X", "KASA-1", "2025-01-05")),
        (4, "OUT/new_kp", "4.xml", receipt_xml("KP4", "", "KASA-1", "2025-01-04")),
        (5, "OUT/new_kp", "5.xml", receipt_xml("KP5", "", "KASA-1", "2025-01-06")),
        (6, "OUT/new_kp", "6.xml", receipt_xml("KP6", "Y", "KASA-1", "2025-01-06", customer="K0")),
    ])
    rows = inbound.receipt_rows(inbound._typed(m, "OUT/new_kp", "NewKPConfirmation", inbound.RECEIPT_SCHEMA))
    v = inbound.validate_receipts(rows, reps, contractors)
    got = {r.msg_id: (r.status, r.error, r.existing_kp, r.cashier_id) for r in v.collect()}
    assert got == {1: ("ERROR", "UNKNOWN_REGISTER", None, None), 2: ("BOOKED", None, None, 2),
                   3: ("ERROR", "DUPLICATE", "KP2", 2), 4: ("BOOKED", None, None, 2),
                   5: ("BOOKED", None, None, 2), 6: ("ERROR", "UNKNOWN_CUSTOMER", None, 2)}
    reports = {r.msg_id: r.report_date for r in inbound.assign_cash_reports(rows, v).collect()}
    assert reports == {2: dt.date(2025, 1, 3), 4: dt.date(2025, 1, 4), 5: dt.date(2025, 1, 6)}


def test_cash_reports_late_receipt_joins_open_report(spark):
    reps = spark.createDataFrame([(1, "K")], "id long, cash_register string")
    contractors = spark.createDataFrame([("C",)], "symbol string")
    days = ["2025-01-03", "2025-01-05", "2025-01-04", "2025-01-06"]
    m = messages(spark, [(i, "OUT/new_kp", f"{i}.xml", receipt_xml(f"KP{i}", f"E{i}", "K", d))
                         for i, d in enumerate(days, 1)])
    rows = inbound.receipt_rows(inbound._typed(m, "OUT/new_kp", "NewKPConfirmation", inbound.RECEIPT_SCHEMA))
    v = inbound.validate_receipts(rows, reps, contractors)
    got = [r.report_date.day for r in inbound.assign_cash_reports(rows, v).orderBy("msg_id").collect()]
    assert got == [3, 5, 5, 6]


def test_outcomes_valid_malformed_wrong_root(spark):
    reps = spark.createDataFrame([(1, "K")], "id long, cash_register string")
    contractors = spark.createDataFrame([("C",)], "symbol string")
    m = messages(spark, [
        (1, "OUT/new_kp", "1.xml", receipt_xml("KP1", "E1", "K", "2025-01-03")),
        (2, "OUT/new_kp", "2.xml", receipt_xml("KP2", "E2", "K", "2025-01-03")[:-5]),
        (3, "OUT/new_kp", "3.xml", "<Invoice><Id>1</Id></Invoice>"),
    ])
    rows = inbound.receipt_rows(inbound._typed(m, "OUT/new_kp", "NewKPConfirmation", inbound.RECEIPT_SCHEMA))
    v = inbound.validate_receipts(rows, reps, contractors)
    empty = spark.createDataFrame([], "msg_id long, error string, status string")
    out = inbound.message_outcomes(inbound.inbox_log(m), empty, empty, v)
    got = {r.msg_id: (r.status, r.error) for r in out.collect()}
    assert got == {1: ("PROCESSED", None), 2: ("ERROR", "MALFORMED"), 3: ("ERROR", "WRONG_ROOT")}


@pytest.mark.parametrize("name,expected", [("x.xml", "READY"), ("x.xml.part", "READY")])
def test_inbox_log_takes_xml_files(spark, name, expected):
    m = messages(spark, [(1, "OUT/orders", name, "<Order/>"), (2, "OUT/orders", "y.txt", "<Order/>"),
                         (3, "OUT/orders", "z.xml", "")])
    got = {r.msg_id: (r.status, r.error) for r in inbound.inbox_log(m).collect()}
    assert got == {1: (expected, None), 3: ("ERROR", "EMPTY_FILE")}


def customer_xml(root, mobiz, name="", city="", emails=(), rep=""):
    mails = "".join(f"<Email>{e}</Email>" for e in emails)
    return (f"<{root}><BasicData><MobizID>{mobiz}</MobizID><Name>{name}</Name><Address><City>{city}</City>"
            f"</Address>{mails}</BasicData><AdditionalData><SalesRepresentativeID>{rep}"
            f"</SalesRepresentativeID></AdditionalData></{root}>")


def test_new_customer_symbols_continue_from_existing(spark):
    m = messages(spark, [
        (1, "OUT/new_customer", "n1.xml", customer_xml("NewCustomer", "M1", "A", emails=("a@x", "b@x"), rep="PH1")),
        (2, "OUT/new_customer", "n2.xml", customer_xml("NewCustomer", "M2", "B", rep="PH2")),
        (3, "OUT/new_customer", "CUSTOMER_DATA_3.xml", customer_xml("CustomerData", "M1", "A2")),
        (4, "OUT/new_customer", "n4.xml", customer_xml("NewCustomer", "M4", "C", rep="PH3")),
    ])
    contractors = spark.createDataFrame([("NKKX7",), ("NKKX12",), ("K0000000001",), ("NKKXA",)], "symbol string")
    reps = spark.createDataFrame([("PH1", "D01"), ("PH2", "D02"), ("PH2", "D03"), ("PH3", None)],
                                 "code string, district string")
    fields = inbound.customer_messages(m, "NEW_CONTRACTORS")
    got = {r.msg_id: (r.symbol, r.email, r.district) for r in
           inbound.import_new_customers(fields, contractors, reps).collect()}
    assert got == {1: ("NKKX13", "a@x", "D01"), 2: ("NKKX14", None, None), 4: ("NKKX15", None, None)}


def test_customer_updates_take_newest_non_empty_value(spark):
    m = messages(spark, [
        (1, "OUT/new_customer", "CUSTOMER_DATA_1.xml", customer_xml("CustomerData", "M1", "Old", "Ci")),
        (2, "OUT/new_customer", "customer_data_2.xml", customer_xml("CustomerData", "M1", "New", "")),
        (3, "OUT/new_customer", "CUSTOMER_DATA_3.xml", customer_xml("NewCustomer", "M1", "Wrong root")),
    ])
    rows = inbound.update_customers(inbound.customer_messages(m, "CUSTOMER_DATA")).collect()
    assert [(r.symbol, r.name, r.city, r.message_count, r.pays_vat) for r in rows] == [("M1", "New", "Ci", 2, "T")]


def test_a_text_can_not_close_the_root_that_it_is_parsed_under(spark):
    rows = [(1, "<Order></message><message></Order>"), (2, "<Order><message></message></Order>"), (3, "<Order/>")]
    found = inbound.route_by_root(spark.createDataFrame(rows, "msg_id long, body string")).collect()
    assert {r.msg_id: r.well_formed for r in found} == {1: False, 2: True, 3: True}


def test_order_patterns_are_the_templates_of_their_type(spark, data_root):
    from fieldsync.jobs.inbound import feed_order_patterns
    from fieldsync.sources.tables import Tables

    folder = f"{data_root}/sf0.001"
    want = {(r.id, r.code, r.name) for r in Tables(spark, folder).order_templates.where("template_type = 'ZS'").collect()}
    assert {(r.id, r.code, r.name) for r in feed_order_patterns(spark, folder).collect()} == want and len(want) > 1
