"""Jobs that apply the inbox to the business tables and return what it leaves.

Every job writes its tables into a new folder below ``spark.checkpoint.dir``
and reads them back, so a rerun never touches the tables of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsync.jobs.capture import write_table
from fieldsync.jobs.inbound import (
    ALLOCATE_RECEIPT_PAYMENTS_SQL, ASSIGN_CASH_REPORTS_SQL, CANCEL_ORDERS_SQL, FINALISE_ORDERS_SQL,
    IMPORT_NEW_CUSTOMERS_SQL, PARSE_CASH_RECEIPTS_SQL, PARSE_ORDER_HEADERS_SQL, PARSE_ORDER_ITEMS_SQL,
    PROCESS_INBOUND_MESSAGES_SQL, UPDATE_CUSTOMERS_SQL, UPSERT_ORDERS_SQL, Inbound,
)
from fieldsync.jobs.sqlparts import div_round
from fieldsync.plans import applying, inbound
from fieldsync.session import scratch_path
from fieldsync.sources.files import write_files


def _orders_and_lines(spark: SparkSession, p: Inbound) -> tuple[DataFrame, DataFrame]:
    """The orders that the messages leave, with ``latest_msg_id``, and the lines of all order messages."""
    finalised = inbound.finalise_lines(p.headers, p.items, p.t.commodities)
    lines = write_table(spark, applying.order_lines(p.items, finalised, p.t.commodities), "message-lines")
    return write_table(spark, applying.orders_after(
        p.headers, p.outcomes, p.upserted, p.t.order_templates, lines, p.cancellations), "orders"), lines


def apply_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders after all valid order and cancellation messages; the order lines are written beside them."""
    orders, lines = _orders_and_lines(spark, Inbound(spark, data_dir))
    write_table(spark, lines.join(orders.select("order_number", "buyer", "symbol", "latest_msg_id"),
                                  lines["msg_id"] == orders["latest_msg_id"]).drop("latest_msg_id"), "order-lines")
    return orders.drop("latest_msg_id")


APPLY_ORDER_MESSAGES_SQL = f"""
WITH done AS (SELECT msg_id FROM ({PROCESS_INBOUND_MESSAGES_SQL}) o WHERE status = 'PROCESSED'),
tpl AS (SELECT code, sales_point, coalesce(base_currency, currency) AS currency, payment_days,
               row_number() OVER (PARTITION BY code ORDER BY id) AS k
        FROM order_templates WHERE sales_point IS NOT NULL),
vat AS (SELECT index_code, arg_max(coalesce(vat_rate, 0), id) AS rate FROM commodities GROUP BY index_code),
lines AS (SELECT f.msg_id, f.line_value - f.discount_share AS net, vat.rate
          FROM ({FINALISE_ORDERS_SQL}) f JOIN ({PARSE_ORDER_ITEMS_SQL}) i ON i.msg_id = f.msg_id AND i.pos = f.pos
          JOIN vat ON vat.index_code = i.seller_item_id),
sums AS (SELECT msg_id, sum(net) AS net, sum({div_round('net * (100 + rate)', '100', 6, 2)}) AS gross
         FROM lines GROUP BY msg_id),
h AS (SELECT h.*, tpl.sales_point, tpl.currency, tpl.payment_days AS template_days,
             row_number() OVER (PARTITION BY h.order_number, h.buyer ORDER BY m.received_at DESC, m.msg_id DESC) AS k
      FROM ({PARSE_ORDER_HEADERS_SQL}) h JOIN inbound_messages m ON m.msg_id = h.msg_id
      JOIN done ON done.msg_id = h.msg_id JOIN tpl ON tpl.code = h.pattern AND tpl.k = 1
      WHERE h.order_number IS NOT NULL AND h.buyer IS NOT NULL AND h.delivery_date IS NOT NULL),
gone AS (SELECT DISTINCT c.order_number, c.buyer FROM ({CANCEL_ORDERS_SQL}) c JOIN done ON done.msg_id = c.msg_id)
SELECT h.order_number, h.buyer, u.symbol, h.order_type, h.currency, h.sales_point,
       CAST(CASE WHEN h.payment_method IN ('GOT', 'POBR', 'KARTA') THEN 0
                 ELSE coalesce(h.payment_days, h.template_days) END AS INTEGER) AS payment_days,
       CAST(coalesce(s.net, 0) AS DECIMAL(38,2)) AS net_value,
       CAST(coalesce(s.gross, 0) AS DECIMAL(38,2)) AS gross_value,
       CASE WHEN h.payment_method = 'POBR' THEN CAST(coalesce(s.gross, 0) AS DECIMAL(38,2)) END AS cash_on_delivery,
       CASE WHEN gone.buyer IS NULL THEN 'N' ELSE 'T' END AS cancelled
FROM h JOIN ({UPSERT_ORDERS_SQL}) u ON u.order_number = h.order_number AND u.buyer = h.buyer
LEFT JOIN sums s ON s.msg_id = h.msg_id
LEFT JOIN gone ON gone.order_number = h.order_number AND gone.buyer = h.buyer
WHERE h.k = 1
"""


def reserve_stock_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free stock reserved for all open order lines, first come first served; no lot is promised twice."""
    p = Inbound(spark, data_dir)
    orders, lines = _orders_and_lines(spark, p)
    open_lines = applying.open_lines(orders, lines, p.headers, p.t.commodities)
    return write_table(spark, applying.reserve_lots(open_lines, p.t.stock_lots), "reservations")


RESERVE_STOCK_LOTS_SQL = f"""
WITH o AS (SELECT order_number, buyer FROM ({APPLY_ORDER_MESSAGES_SQL}) a WHERE cancelled = 'N'),
latest AS (
  SELECT h.msg_id, m.received_at,
         row_number() OVER (PARTITION BY h.order_number, h.buyer ORDER BY m.received_at DESC, m.msg_id DESC) AS k
  FROM ({PARSE_ORDER_HEADERS_SQL}) h JOIN inbound_messages m ON m.msg_id = h.msg_id
  JOIN o ON o.order_number = h.order_number AND o.buyer = h.buyer
  JOIN ({PROCESS_INBOUND_MESSAGES_SQL}) d ON d.msg_id = h.msg_id AND d.status = 'PROCESSED'
  WHERE h.delivery_date IS NOT NULL
    AND h.pattern IN (SELECT code FROM order_templates WHERE sales_point IS NOT NULL)),
item AS (SELECT index_code, max(id) AS id FROM commodities GROUP BY index_code),
d AS (SELECT f.msg_id, f.pos, item.id AS item_id, i.quantity,
             sum(i.quantity) OVER (PARTITION BY item.id ORDER BY l.received_at, f.msg_id, f.pos) AS until
      FROM ({FINALISE_ORDERS_SQL}) f JOIN latest l ON l.msg_id = f.msg_id AND l.k = 1
      JOIN ({PARSE_ORDER_ITEMS_SQL}) i ON i.msg_id = f.msg_id AND i.pos = f.pos
      JOIN item ON item.index_code = i.seller_item_id
      WHERE i.quantity > 0),
s AS (SELECT id, item_id, warehouse_code, available_qty,
             sum(available_qty) OVER (PARTITION BY item_id ORDER BY id) AS until
      FROM stock_lots WHERE available_qty > 0)
SELECT d.msg_id, d.pos, s.id AS lot_id, s.item_id, s.warehouse_code,
       CAST(least(d.until, s.until) - greatest(d.until - d.quantity, s.until - s.available_qty) AS DECIMAL(38,4)) AS quantity
FROM d JOIN s ON s.item_id = d.item_id AND s.until > d.until - d.quantity AND d.until > s.until - s.available_qty
"""


def apply_customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after new-customer and customer-update messages."""
    p = Inbound(spark, data_dir)
    known = applying.stored_customers(p.t.contractors)
    return write_table(spark, applying.next_customers(known, p.new_customers, p.customer_updates), "customers").drop(
        "from_update")


_FIELDS = ("name", "short_name", "tin", "city", "street", "postcode", "phone", "email")

APPLY_CUSTOMER_MESSAGES_SQL = f"""
WITH known AS (
  SELECT id, symbol, {", ".join(_FIELDS)}, credit_limit, NULL AS vat FROM contractors
  UNION ALL
  SELECT NULL, symbol, {", ".join(_FIELDS)}, NULL, 'N' FROM ({IMPORT_NEW_CUSTOMERS_SQL}) n),
u AS ({UPDATE_CUSTOMERS_SQL})
SELECT k.id, coalesce(k.symbol, u.symbol) AS symbol, {", ".join(f"coalesce(u.{c}, k.{c}) AS {c}" for c in _FIELDS)},
       k.credit_limit, CASE WHEN u.symbol IS NOT NULL THEN 'T' ELSE k.vat END AS pays_vat
FROM known k FULL JOIN u ON u.symbol = k.symbol
"""


def apply_cash_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cash reports after all valid receipts; the ledger of booked receipts is written beside them."""
    p = Inbound(spark, data_dir)
    checked = write_table(spark, p.validation, "checked-receipts")
    write_table(spark, checked.where("status = 'BOOKED'").select(
        "msg_id", "received_at", "register", "external_number", "kp_number", "cashier_id"), "cash-ledger")
    assigned = inbound.assign_cash_reports(p.receipts, checked)
    allocated = inbound.allocate_payments(p.receipts, checked, p.t.sales_invoices, p.t.settlements)
    return write_table(spark, applying.cash_reports(p.receipts, assigned, allocated), "cash-reports")


APPLY_CASH_RECEIPTS_SQL = f"""
WITH a AS ({ASSIGN_CASH_REPORTS_SQL}),
t AS (SELECT msg_id, max(total) AS total FROM ({PARSE_CASH_RECEIPTS_SQL}) p GROUP BY msg_id),
p AS (SELECT msg_id, sum(amount) AS paid FROM ({ALLOCATE_RECEIPT_PAYMENTS_SQL}) l
      WHERE receivable_id IS NOT NULL GROUP BY msg_id)
SELECT a.register, a.report_date, count(*) AS receipts, CAST(coalesce(sum(t.total), 0) AS DECIMAL(38,2)) AS total,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS allocated,
       CASE WHEN a.report_date = max(a.report_date) OVER (PARTITION BY a.register) THEN 'T' ELSE 'N' END AS is_open
FROM a JOIN t ON t.msg_id = a.msg_id LEFT JOIN p ON p.msg_id = a.msg_id
GROUP BY a.register, a.report_date
"""


def inbound_reply_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The XML reply to every processed message, written as a file at its path."""
    p = Inbound(spark, data_dir)
    documents = write_table(spark, applying.reply_documents(p.replies, p.outcomes), "reply-documents")
    write_files(documents, scratch_path(spark, "replies"))
    return documents
