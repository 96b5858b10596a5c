"""Inbound jobs over a table folder.

``inbound_messages`` stands for the inbox; the jobs parse, validate and
apply its messages.  :class:`Inbound` builds the shared steps once per
call so the jobs that depend on each other (orders, cancellations,
receipts, outcomes, replies) are composed from one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.plans import inbound, logistics
from fieldsync.jobs.sqlparts import (
    decimal_text, div_round, int_text, iso_date, money, money_ok, xml_raw, xml_text, xml_well_formed,
)
from fieldsync.session import scratch_path
from fieldsync.sources.messages import parse_inbox, typed
from fieldsync.sources.tables import Tables


class Inbound:
    """The inbound pipeline over one table folder, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, mode: str = "all"):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.mode = mode

    @cached_property
    def messages(self) -> DataFrame:
        """Every message parsed once and stored in the shared folder, so the
        jobs below read typed rows instead of parsing bodies again.  The
        table is partitioned by folder: each message type's reader lists and
        reads only its own folder's files."""
        path = scratch_path(self.spark, "parsed-inbox")
        parsed = parse_inbox(self.t.inbound_messages)
        parsed.write.mode("errorifexists").partitionBy("folder").parquet(path)
        return self.spark.read.parquet(path).select(*parsed.columns)

    @cached_property
    def orders(self) -> DataFrame:
        return typed(self.messages, "OUT/orders", "Order", "order_x")

    @cached_property
    def headers(self) -> DataFrame:
        return inbound.order_headers(self.orders)

    @cached_property
    def items(self) -> DataFrame:
        return inbound.order_items(self.orders)

    @cached_property
    def upserted(self) -> DataFrame:
        return inbound.upsert_orders(self.headers)

    @cached_property
    def parties(self) -> DataFrame:
        return inbound.resolve_parties(self.headers, self.t.contractors)

    @cached_property
    def cancellations(self) -> DataFrame:
        msgs = typed(self.messages, "OUT/canceled_reservations", "Order", "order_x")
        return inbound.cancel_orders(msgs, self.upserted)

    @cached_property
    def receipts(self) -> DataFrame:
        return inbound.receipt_rows(typed(self.messages, "OUT/new_kp", "NewKPConfirmation", "receipt_x"))

    @cached_property
    def validation(self) -> DataFrame:
        return inbound.validate_receipts(self.receipts, self.t.sales_reps, self.t.contractors)

    @cached_property
    def new_customers(self) -> DataFrame:
        fields = inbound.customer_messages(self.messages, "NEW_CONTRACTORS")
        return inbound.import_new_customers(fields, self.t.contractors, self.t.sales_reps)

    @cached_property
    def customer_updates(self) -> DataFrame:
        return inbound.update_customers(inbound.customer_messages(self.messages, "CUSTOMER_DATA"))

    @cached_property
    def taken(self) -> DataFrame:
        log = inbound.inbox_log(self.messages).where(F.col("status") == "READY")
        if self.mode == "poll":
            log = log.where(F.col("on_time") == "T")
        return log

    @cached_property
    def outcomes(self) -> DataFrame:
        return inbound.message_outcomes(self.taken, self.parties, self.cancellations, self.validation)

    @cached_property
    def replies(self) -> DataFrame:
        return inbound.replies(self.outcomes, self.messages, self.upserted.join(
            self.headers.select(F.col("msg_id"), "order_number", "buyer"), ["order_number", "buyer"])
            .select("msg_id", "symbol"), self.cancellations, self.new_customers)


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbound.route_messages(Tables(spark, data_dir).inbound_messages)


ROUTE_MESSAGES_SQL = """
SELECT msg_id,
  CASE folder WHEN 'OUT/orders' THEN 'ORDER' WHEN 'OUT/canceled_reservations' THEN 'CANCEL_RESERVATION'
    WHEN 'OUT/new_kp' THEN 'CASH_RECEIPTS'
    WHEN 'OUT/new_customer' THEN CASE WHEN contains(upper(file_name), 'CUSTOMER_DATA') THEN 'CUSTOMER_DATA'
                                      ELSE 'NEW_CONTRACTORS' END END AS msg_type
FROM inbound_messages
"""


def route_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbound.route_by_root(Tables(spark, data_dir).inbound_messages)


def parse_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).headers.select(*inbound.HEADER_COLUMNS)


_ORDERS_SQL = f"""SELECT msg_id, body FROM inbound_messages
  WHERE folder = 'OUT/orders' AND {xml_well_formed('body', 'Order')}"""

PARSE_ORDER_HEADERS_SQL = f"""
WITH m AS ({_ORDERS_SQL})
SELECT msg_id, {xml_text('body', 'OrderNumber')} AS order_number, {xml_text('body', 'OrderPattern')} AS pattern,
       {xml_text('body', 'OrderType')} AS order_type,
       {iso_date(xml_raw('body', 'OrderIssueDate'))} AS issue_date,
       {iso_date(xml_raw('body', 'RequestedDeliveryDate'))} AS delivery_date,
       {xml_text('body', 'Comment')} AS comment,
       {int_text(xml_raw('body', 'PaymentDate'))} AS payment_days,
       {decimal_text(xml_raw('body', 'OrderDiscount'), 'DECIMAL(10,2)')} AS order_discount,
       {xml_text(xml_raw('body', 'PaymentMethod'), 'Code')} AS payment_method,
       {xml_text('body', 'SellerBuyerID')} AS buyer, {xml_text('body', 'CustomerNumber')} AS ship_to,
       {xml_text(xml_raw('body', 'Contact'), 'Tel')} AS phone,
       CAST(len(regexp_extract_all(body, '<Item>')) AS INTEGER) AS item_count
FROM m
"""


def parse_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).items.drop("price_text")


PARSE_ORDER_ITEMS_SQL = f"""
WITH m AS ({_ORDERS_SQL}),
l AS (SELECT msg_id, regexp_extract_all(body, '(?s)<Item>(.*?)</Item>', 1) AS items FROM m),
i AS (SELECT msg_id, unnest(items) AS item, unnest(range(len(items))) AS pos FROM l)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, {int_text(xml_raw('item', 'ItemNum'))} AS item_num,
       {xml_text('item', 'ItemID')} AS item_id, {xml_text('item', 'SellerItemID')} AS seller_item_id,
       {xml_text('item', 'Name')} AS name, {xml_text('item', 'UnitOfMeasure')} AS unit,
       {decimal_text(xml_raw('item', 'QuantityValue'), 'DECIMAL(18,4)')} AS quantity,
       {money(xml_raw('item', 'UnitPriceValue'))} AS unit_price,
       {money(xml_raw('item', 'UnitPriceBase'))} AS base_price,
       {decimal_text(f"coalesce({xml_raw('item', 'UnitDiscount')}, {xml_raw('item', 'UnitDiscountValue')})",
                     'DECIMAL(18,4)')} AS unit_discount,
       {money_ok(xml_raw('item', 'UnitPriceValue'))} AND {money_ok(xml_raw('item', 'UnitPriceBase'))} AS money_ok
FROM i
"""


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbound.money_values(Inbound(spark, data_dir).items)


def parse_cash_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).receipts.select(*inbound.RECEIPT_COLUMNS)


PARSE_CASH_RECEIPTS_SQL = f"""
WITH m AS (SELECT msg_id, body FROM inbound_messages
           WHERE folder = 'OUT/new_kp' AND {xml_well_formed('body', 'NewKPConfirmation')}),
l AS (SELECT msg_id, body, regexp_extract_all(body, '(?s)<Item>(.*?)</Item>', 1) AS items FROM m),
i AS (SELECT msg_id, body,
             unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE items END) AS item,
             unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE range(len(items)) END) AS pos FROM l)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, {xml_raw('body', 'KPNumber')} AS kp_number,
       {xml_text('body', 'ExternalKPNumber')} AS external_number, {xml_text('body', 'CustomerID')} AS customer,
       {xml_raw('body', 'BillingAccountNumber')} AS register,
       {iso_date(xml_raw('body', 'DateOfCashCollection'))} AS collected_on,
       {money(xml_raw('body', 'CollectedAmountTotal'))} AS total,
       {xml_raw('item', 'InvoiceNumber')} AS invoice_number,
       {money(xml_raw('item', 'CollectedAmount'))} AS amount
FROM i
"""


PARSE_MONEY_SQL = f"""
WITH m AS ({_ORDERS_SQL}),
l AS (SELECT msg_id, regexp_extract_all(body, '(?s)<Item>(.*?)</Item>', 1) AS items FROM m),
i AS (SELECT msg_id, unnest(items) AS item, unnest(range(len(items))) AS pos FROM l)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, {xml_raw('item', 'UnitPriceValue')} AS text,
       {money(xml_raw('item', 'UnitPriceValue'))} AS amount, {money_ok(xml_raw('item', 'UnitPriceValue'))} AS ok
FROM i
"""

REPORT_UNKNOWN_ORDER_ITEMS_SQL = f"""
SELECT msg_id, pos, seller_item_id FROM ({PARSE_ORDER_ITEMS_SQL}) i
WHERE seller_item_id IS NULL OR seller_item_id NOT IN (SELECT index_code FROM commodities WHERE index_code IS NOT NULL)
"""


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Inbound(spark, data_dir)
    return inbound.price_orders(p.headers, p.items)


PRICE_ORDERS_SQL = f"""
WITH h AS ({PARSE_ORDER_HEADERS_SQL}),
i AS ({PARSE_ORDER_ITEMS_SQL}),
s AS (SELECT msg_id, sum(unit_price * quantity) AS v, sum(base_price * quantity) AS b FROM i GROUP BY msg_id),
j AS (SELECT h.msg_id, CAST(coalesce(s.v, 0) AS DECIMAL(20,6)) AS v, CAST(coalesce(s.b, 0) AS DECIMAL(20,6)) AS b,
             coalesce(h.order_discount, 0) AS pct FROM h LEFT JOIN s ON s.msg_id = h.msg_id)
SELECT msg_id, CAST(v AS DECIMAL(38,4)) AS order_value, CAST(b AS DECIMAL(38,4)) AS base_value,
       {div_round('v * pct', '100', 8, 4)} AS discount_value,
       CASE WHEN b = 0 THEN CAST(0 AS DECIMAL(38,4)) ELSE {div_round('pct * v', 'b', 8, 4)} END AS effective_pct
FROM j
"""


def report_unknown_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Inbound(spark, data_dir)
    return inbound.unknown_items(p.items, p.t.commodities)


def resolve_order_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).parties


RESOLVE_ORDER_PARTIES_SQL = f"""
WITH h AS ({PARSE_ORDER_HEADERS_SQL})
SELECT h.msg_id, b.id AS buyer_id, CASE WHEN p.id IS NOT NULL THEN p.id ELSE b.id END AS payer_id,
       r.id AS receiver_id,
       CASE WHEN b.id IS NULL THEN 'UNKNOWN_BUYER' WHEN r.id IS NULL THEN 'UNKNOWN_RECEIVER'
            WHEN b.city IS NULL OR (CASE WHEN p.id IS NOT NULL THEN p.city ELSE b.city END) IS NULL
                 OR r.city IS NULL THEN 'NO_ADDRESS' END AS error
FROM h LEFT JOIN contractors b ON b.symbol = h.buyer LEFT JOIN contractors p ON p.id = b.payer_id
     LEFT JOIN contractors r ON r.symbol = h.ship_to
"""


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).upserted.drop("msg_ids")


UPSERT_ORDERS_SQL = f"""
WITH h AS (SELECT p.*, m.received_at FROM ({PARSE_ORDER_HEADERS_SQL}) p JOIN inbound_messages m USING (msg_id)
           WHERE order_number IS NOT NULL AND buyer IS NOT NULL AND pattern IS NOT NULL AND delivery_date IS NOT NULL),
k AS (SELECT order_number, buyer,
             arg_min(pattern, (received_at, msg_id)) AS pattern,
             arg_min(year(delivery_date), (received_at, msg_id)) AS yr,
             min((received_at, msg_id)) AS first_key,
             arg_max(msg_id, (received_at, msg_id)) AS latest_msg_id,
             arg_max(order_type, (received_at, msg_id)) AS order_type,
             count(*) AS versions
      FROM h GROUP BY order_number, buyer),
n AS (SELECT *, row_number() OVER (PARTITION BY pattern, yr ORDER BY first_key) AS n FROM k)
SELECT order_number, buyer, pattern || '/' || CAST(yr AS VARCHAR) || '/' || CAST(n AS VARCHAR) AS symbol,
       latest_msg_id, CAST(versions AS INTEGER) AS versions, order_type, 'N' AS approved
FROM n
"""

CANCEL_ORDERS_SQL = f"""
WITH c AS (SELECT msg_id, {xml_text('body', 'OrderNumber')} AS order_number,
                  {xml_text('body', 'SellerBuyerID')} AS buyer, {xml_raw('body', 'OrderType')} AS t
           FROM inbound_messages
           WHERE folder = 'OUT/canceled_reservations' AND {xml_well_formed('body', 'Order')}),
o AS ({UPSERT_ORDERS_SQL})
SELECT c.msg_id, c.order_number, c.buyer,
       CASE WHEN o.symbol IS NULL THEN 'NOT_FOUND' WHEN coalesce(c.t = 'A', false) THEN 'CANCELLED'
            ELSE 'WRONG_TYPE' END AS status, o.symbol AS order_symbol
FROM c LEFT JOIN o ON o.order_number = c.order_number AND o.buyer = c.buyer
"""


def finalise_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Inbound(spark, data_dir)
    return inbound.finalise_lines(p.headers, p.items, p.t.commodities)


def cancel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).cancellations


def validate_cash_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).validation.select("msg_id", "status", "error", "existing_kp", "cashier_id")


VALIDATE_CASH_RECEIPTS_SQL = f"""
WITH r AS (SELECT DISTINCT p.msg_id, m.received_at, p.kp_number, p.external_number, p.customer, p.register
           FROM ({PARSE_CASH_RECEIPTS_SQL}) p JOIN inbound_messages m USING (msg_id)),
reg AS (SELECT cash_register, max(id) AS cashier_id FROM sales_reps WHERE cash_register IS NOT NULL
        GROUP BY cash_register),
e AS (SELECT r.*, reg.cashier_id,
             CASE WHEN reg.cashier_id IS NULL THEN 'UNKNOWN_REGISTER'
                  WHEN r.customer IS NOT NULL AND r.customer NOT IN (SELECT symbol FROM contractors
                                                                      WHERE symbol IS NOT NULL)
                  THEN 'UNKNOWN_CUSTOMER' END AS err
      FROM r LEFT JOIN reg ON reg.cash_register = r.register),
f AS (SELECT *, CASE WHEN err IS NULL AND external_number IS NOT NULL THEN
                  first_value(kp_number) OVER (PARTITION BY err IS NULL AND external_number IS NOT NULL, external_number
                                               ORDER BY received_at, msg_id) END AS first_kp,
             CASE WHEN err IS NULL AND external_number IS NOT NULL THEN
                  row_number() OVER (PARTITION BY err IS NULL AND external_number IS NOT NULL, external_number
                                     ORDER BY received_at, msg_id) END AS rn
      FROM e)
SELECT msg_id, CASE WHEN coalesce(err, CASE WHEN rn > 1 THEN 'DUPLICATE' END) IS NULL THEN 'BOOKED' ELSE 'ERROR' END
           AS status,
       coalesce(err, CASE WHEN rn > 1 THEN 'DUPLICATE' END) AS error,
       CASE WHEN rn > 1 THEN first_kp END AS existing_kp, cashier_id
FROM f
"""


def assign_cash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Inbound(spark, data_dir)
    return inbound.assign_cash_reports(p.receipts, p.validation)


def allocate_receipt_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Inbound(spark, data_dir)
    return inbound.allocate_payments(p.receipts, p.validation, p.t.sales_invoices, p.t.settlements)


def import_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).new_customers


def update_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).customer_updates


def process_inbound_messages(spark: SparkSession, data_dir: str, mode: str = "all") -> DataFrame:
    return Inbound(spark, data_dir, mode).outcomes.select("msg_id", "msg_type", "status", "error")


_ROOT_SQL = r"nullif(regexp_extract(body, '^\x{FEFF}?\s*(<\?xml[^>]*\?>)?\s*<([A-Za-z_][A-Za-z0-9_.:\-]*)', 2), '')"

PROCESS_INBOUND_MESSAGES_SQL = f"""
WITH t AS (SELECT m.msg_id, m.body, r.msg_type, {_ROOT_SQL} AS root
           FROM inbound_messages m JOIN ({ROUTE_MESSAGES_SQL}) r USING (msg_id)
           WHERE contains(m.file_name, '.xml') AND coalesce(length(m.body), 0) > 0),
w AS (SELECT *, root IS NOT NULL AND ends_with(rtrim(body), '</' || root || '>') AS well_formed FROM t),
p AS ({RESOLVE_ORDER_PARTIES_SQL}),
c AS ({CANCEL_ORDERS_SQL}),
v AS ({VALIDATE_CASH_RECEIPTS_SQL}),
e AS (SELECT w.msg_id, w.msg_type,
             CASE WHEN NOT w.well_formed THEN 'MALFORMED'
                  WHEN w.msg_type IS NOT NULL AND w.root <> CASE w.msg_type WHEN 'ORDER' THEN 'Order'
                       WHEN 'CANCEL_RESERVATION' THEN 'Order' WHEN 'CASH_RECEIPTS' THEN 'NewKPConfirmation'
                       WHEN 'NEW_CONTRACTORS' THEN 'NewCustomer' WHEN 'CUSTOMER_DATA' THEN 'CustomerData' END
                  THEN 'WRONG_ROOT'
                  WHEN w.msg_type IS NULL THEN 'UNKNOWN_TYPE'
                  WHEN w.msg_type = 'ORDER' THEN p.error
                  WHEN w.msg_type = 'CANCEL_RESERVATION' AND c.status <> 'CANCELLED' THEN c.status
                  WHEN w.msg_type = 'CASH_RECEIPTS' THEN v.error END AS error
      FROM w LEFT JOIN p ON p.msg_id = w.msg_id LEFT JOIN c ON c.msg_id = w.msg_id
             LEFT JOIN v ON v.msg_id = w.msg_id)
SELECT msg_id, msg_type, CASE WHEN error IS NULL THEN 'PROCESSED' ELSE 'ERROR' END AS status, error FROM e
"""


_BOOKED_SQL = f"""SELECT DISTINCT p.msg_id, m.received_at, p.register, p.collected_on
  FROM ({PARSE_CASH_RECEIPTS_SQL}) p JOIN inbound_messages m USING (msg_id)
  WHERE p.msg_id IN (SELECT msg_id FROM ({VALIDATE_CASH_RECEIPTS_SQL}) v WHERE status = 'BOOKED')"""

ASSIGN_CASH_REPORTS_SQL = f"""
SELECT msg_id, register, collected_on,
       max(collected_on) OVER (PARTITION BY register ORDER BY received_at, msg_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS report_date
FROM ({_BOOKED_SQL}) b WHERE collected_on IS NOT NULL
"""

ALLOCATE_RECEIPT_PAYMENTS_SQL = f"""
WITH items AS (SELECT * FROM ({PARSE_CASH_RECEIPTS_SQL}) p
               WHERE pos IS NOT NULL
                 AND msg_id IN (SELECT msg_id FROM ({VALIDATE_CASH_RECEIPTS_SQL}) v WHERE status = 'BOOKED')),
r AS (SELECT symbol, id, due_date, pay_form,
             row_number() OVER (PARTITION BY symbol ORDER BY due_date NULLS LAST, id) AS rn
      FROM settlements WHERE doc_type IN ('FAK', 'KOR', 'NOTA')
        AND symbol IN (SELECT symbol FROM sales_invoices))
SELECT i.msg_id, i.pos, i.invoice_number, i.amount, r.id AS receivable_id, r.due_date, r.pay_form
FROM items i LEFT JOIN r ON r.symbol = i.invoice_number AND r.rn = 1
"""

FINALISE_ORDERS_SQL = f"""
WITH h AS ({PARSE_ORDER_HEADERS_SQL}),
l AS (SELECT i.msg_id, i.pos, CAST(round(i.unit_price * i.quantity, 2) AS DECIMAL(20,2)) AS lv
      FROM ({PARSE_ORDER_ITEMS_SQL}) i
      WHERE i.unit_price IS NOT NULL AND i.quantity IS NOT NULL
        AND i.seller_item_id IN (SELECT index_code FROM commodities)),
o AS (SELECT l.*, sum(lv) OVER (PARTITION BY l.msg_id) AS s, max(pos) OVER (PARTITION BY l.msg_id) AS last,
             coalesce(h.order_discount, 0) AS pct
      FROM l JOIN h ON h.msg_id = l.msg_id),
d AS (SELECT *, {div_round('s * pct', '100', 2, 2)} AS dd FROM o),
sh AS (SELECT *, CASE WHEN s = 0 THEN 0 ELSE {div_round('dd * lv', 's', 4, 2)} END AS share FROM d)
SELECT msg_id, pos, lv AS line_value,
       CAST(CASE WHEN s = 0 THEN 0 WHEN pos = last
                 THEN dd - sum(CASE WHEN pos <> last THEN share ELSE 0 END) OVER (PARTITION BY msg_id)
                 ELSE share END AS DECIMAL(20,2)) AS discount_share
FROM sh
"""

_CUSTOMERS_SQL = """SELECT m.msg_id, m.received_at, m.body, r.msg_type
  FROM inbound_messages m JOIN ({route}) r USING (msg_id)
  WHERE r.msg_type = '{msg_type}' AND {well_formed}"""

IMPORT_NEW_CUSTOMERS_SQL = f"""
WITH c AS ({_CUSTOMERS_SQL.format(route=ROUTE_MESSAGES_SQL, msg_type='NEW_CONTRACTORS',
                                   well_formed=xml_well_formed('m.body', 'NewCustomer'))}),
used AS (SELECT coalesce(max(CAST(substr(symbol, 5) AS DECIMAL(38,0))), 0) AS n FROM contractors
         WHERE regexp_full_match(symbol, 'NKKX[0-9]+')),
rep AS (SELECT code, CASE WHEN count(DISTINCT district) = 1 AND count(district) = count(*)
                          THEN min(district) END AS district FROM sales_reps GROUP BY code),
n AS (SELECT c.*, row_number() OVER (ORDER BY received_at, msg_id) AS k FROM c)
SELECT n.msg_id, 'NKKX' || CAST(CAST(used.n + n.k AS DECIMAL(38,0)) AS VARCHAR) AS symbol,
       {xml_text('n.body', 'MobizID')} AS external_id, {xml_text('n.body', 'Name')} AS name,
       {xml_text('n.body', 'Shortcut')} AS short_name, {xml_text('n.body', 'TIN')} AS tin,
       {xml_text('n.body', 'City')} AS city, {xml_text('n.body', 'Street')} AS street,
       {xml_text('n.body', 'Postcode')} AS postcode, {xml_text('n.body', 'Phone')} AS phone,
       {xml_text('n.body', 'Email')} AS email, rep.district, 'T' AS is_prospect, 'N' AS pays_vat
FROM n CROSS JOIN used LEFT JOIN rep ON rep.code = {xml_text('n.body', 'SalesRepresentativeID')}
"""

_UPDATE_FIELDS = {"name": "Name", "short_name": "Shortcut", "tin": "TIN", "city": "City", "street": "Street",
                  "postcode": "Postcode", "phone": "Phone", "email": "Email"}

UPDATE_CUSTOMERS_SQL = f"""
WITH c AS ({_CUSTOMERS_SQL.format(route=ROUTE_MESSAGES_SQL, msg_type='CUSTOMER_DATA',
                                   well_formed=xml_well_formed('m.body', 'CustomerData'))}),
f AS (SELECT msg_id, received_at, {xml_text('body', 'MobizID')} AS symbol,
             {", ".join(f"{xml_text('body', tag)} AS {col}" for col, tag in _UPDATE_FIELDS.items())}
      FROM c)
SELECT symbol, {", ".join(f"arg_max({col}, (received_at, msg_id)) FILTER (WHERE {col} IS NOT NULL) AS {col}"
                          for col in _UPDATE_FIELDS)},
       CAST(count(*) AS INTEGER) AS message_count, 'T' AS pays_vat
FROM f WHERE symbol IS NOT NULL GROUP BY symbol
"""


def acknowledge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inbound(spark, data_dir).replies.drop("received_at")


def unanswered_orders(spark: SparkSession, data_dir: str, answered_before: str = "2025-07-01") -> DataFrame:
    """Order messages with no reply in a reply log holding the replies to
    messages received before ``answered_before``."""
    r = Inbound(spark, data_dir).replies
    log = r.where(F.col("received_at") < F.lit(answered_before).cast("timestamp_ntz")).select("msg_id")
    return (r.where(F.col("reply_type") == "ORDER_RESPONSE").join(log, "msg_id", "left_anti")
            .select("msg_id", "path", "status", "original_id"))


RESERVATION_SCHEMA = "id long, task_id string, reserved decimal(18,4), picked decimal(18,4)"


def feed_order_patterns(spark: SparkSession, data_dir: str, template_type: str = "ZS") -> DataFrame:
    """Order templates of a type (sales orders: ZS), with the number of order
    messages that name their code and the time of the last one."""
    p = Inbound(spark, data_dir)
    templates = p.t.order_templates.where(F.col("template_type") == template_type)
    return (templates.join(inbound.order_templates(p.headers), "code", "left")
            .select("id", "code", "name", F.col("is_active").alias("active"),
                    F.coalesce("orders", F.lit(0)).alias("orders"), "last_used"))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with sales point, currency and payment days of their template,
    the lowest id of the code that names a sales point."""
    p = Inbound(spark, data_dir)
    fields = F.struct("base_currency", "currency", "payment_days", "sales_point")
    templates = (p.t.order_templates.where(F.col("sales_point").isNotNull()).groupBy("code")
                 .agg(F.min_by(fields, F.col("id")).alias("t")).select("code", "t.*"))
    return inbound.enrich_orders(p.headers, templates)


def approve_orders(spark: SparkSession, data_dir: str, reservations: DataFrame | None = None) -> DataFrame:
    """Approval of every imported order; each order line is a reservation
    task.  Without a reservations table no line is covered, so only type O
    orders and orders without lines are approved."""
    p = Inbound(spark, data_dir)
    _, tasks = inbound.order_lines_as_tasks(p.upserted, p.items)
    res = reservations if reservations is not None else spark.createDataFrame([], RESERVATION_SCHEMA)
    orders = p.upserted.select(F.col("symbol").alias("order_id"), "order_type")
    return logistics.approve_orders(orders, tasks, res)


def confirmation_inputs(p: Inbound) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(orders, lines, tasks)`` of every processed order message: one
    reservation task per line, in the shapes the confirmations read."""
    done = p.outcomes.where((F.col("msg_type") == "ORDER") & (F.col("status") == "PROCESSED"))
    orders = done.join(p.headers.select("msg_id", "order_number"), "msg_id") \
        .select(F.col("msg_id").cast("string").alias("order_id"), "msg_id", "order_number", "file_name")
    lines = p.items.select(F.col("msg_id").cast("string").alias("order_id"),
                           F.concat_ws("-", "msg_id", "pos").alias("order_line_id"), "pos",
                           F.col("seller_item_id").alias("item"), "quantity")
    tasks = lines.select(F.col("order_line_id").alias("id"), "order_line_id", "order_id",
                         F.col("item").alias("item_id"), F.coalesce("quantity", F.lit(0)).alias("quantity"),
                         F.lit("ZASI").alias("task_type"))
    return orders, lines, tasks


def order_confirmations(spark: SparkSession, data_dir: str, reservations: DataFrame | None = None) -> DataFrame:
    """The reservation and extended replies of every processed order message."""
    p = Inbound(spark, data_dir)
    orders, lines, tasks = confirmation_inputs(p)
    res = reservations if reservations is not None else spark.createDataFrame([], RESERVATION_SCHEMA)
    return logistics.order_confirmations(orders, lines, tasks, res)
