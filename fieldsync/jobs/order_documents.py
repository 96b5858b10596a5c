"""Order documents for the ERP's import, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.jobs.capture import write_table
from fieldsync.jobs.inbound import (
    PARSE_ORDER_HEADERS_SQL, PRICE_ORDERS_SQL, PROCESS_INBOUND_MESSAGES_SQL, RESOLVE_ORDER_PARTIES_SQL, Inbound,
)
from fieldsync.jobs.sqlparts import fmt, xml_text
from fieldsync.plans import applying, inbound, order_documents
from fieldsync.session import scratch_path
from fieldsync.sources.files import write_files


def build_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the documents that import the valid orders; one XML file per order is written beside them."""
    p = Inbound(spark, data_dir)
    documents = write_table(spark, order_documents.order_documents(
        p.orders, applying.applied_orders(p.headers, p.outcomes, p.t.order_templates), p.parties,
        inbound.price_orders(p.headers, p.items), p.t.contractors, p.t.commodities), "order-documents")
    texts = order_documents.document_texts(documents)
    write_files(texts.withColumn("path", F.concat("msg_id", F.lit(".xml"))), scratch_path(spark, "order-files"))
    return order_documents.document_fields(documents)


def _inside(body: str, tag: str) -> str:
    return f"regexp_extract({body}, '(?s)<{tag}>(.*?)</{tag}>', 1)"


def _listed(fields: dict[str, str]) -> str:
    return "unnest([" + ",\n  ".join(f"{{'field': '{name}', 'value': {value}}}" for name, value in fields.items()) + "])"


_HEADER = _listed({
    "SYMBOL_ODBIORCY": xml_text("body", "OrderNumber"), "WZORZEC": xml_text("body", "OrderPattern"),
    "UWAGI": xml_text("body", "Comment"),
    "KOD_FORMY_ZAPLATY": xml_text(_inside("body", "PaymentMethod"), "Code"),
    "KOD_SPOSOBU_DOSTAWY": xml_text(_inside("body", "Transportation"), "Code"),
    "WARTOSC_NETTO": xml_text("body", "TotalNetAmount"), "WARTOSC_BRUTTO": xml_text("body", "TotalGrossAmount"),
    "ATRYBUT_T05": xml_text("body", "ContractID"),
    "ATRYBUT_T08": xml_text(_inside("body", "SRParty"), "Description"),
    "DATA_WYSTAWIENIA": "strftime(issue_date, '%Y-%m-%d')", "DATA_REALIZACJI": "strftime(delivery_date, '%Y-%m-%d')",
    "KOD_WALUTY_CENNIKA": "currency", "KOD_PUNKTU_SPRZEDAZY": "sales_point",
    "ILOSC_DNI_DO_ZAPLATY": "CAST(CASE WHEN payment_method IN ('GOT', 'POBR', 'KARTA') THEN 0 "
                            "ELSE coalesce(payment_days, template_days) END AS VARCHAR)",
    "PLATNIK": "payer", "ODBIORCA": "receiver",
    "OPUST_GLOB_KWOTA": f"CASE WHEN order_discount IS NOT NULL THEN {fmt('discount_value', 4)} END",
    "WSKAZNIK_ZATWIERDZENIA": "'N'",
})
_ITEM = _listed({name.split("/")[-1]: xml_text("item", path) for name, path in order_documents.ITEM_FIELDS.items()})

BUILD_ORDER_DOCUMENTS_SQL = f"""
WITH tpl AS (SELECT code, sales_point, coalesce(base_currency, currency) AS currency, payment_days AS template_days
             FROM order_templates WHERE sales_point IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY code ORDER BY id) = 1),
h AS (SELECT h.*, m.body, tpl.*, d.discount_value, payer.symbol AS payer, receiver.symbol AS receiver
      FROM ({PARSE_ORDER_HEADERS_SQL}) h JOIN inbound_messages m ON m.msg_id = h.msg_id
      JOIN ({PROCESS_INBOUND_MESSAGES_SQL}) o ON o.msg_id = h.msg_id AND o.status = 'PROCESSED'
      JOIN tpl ON tpl.code = h.pattern
      JOIN ({PRICE_ORDERS_SQL}) d ON d.msg_id = h.msg_id
      JOIN ({RESOLVE_ORDER_PARTIES_SQL}) r ON r.msg_id = h.msg_id
      LEFT JOIN contractors payer ON payer.id = r.payer_id LEFT JOIN contractors receiver ON receiver.id = r.receiver_id
      WHERE h.order_number IS NOT NULL AND h.buyer IS NOT NULL AND h.delivery_date IS NOT NULL),
l AS (SELECT msg_id, regexp_extract_all(body, '(?s)<Item>(.*?)</Item>', 1) AS items FROM h),
i AS (SELECT msg_id, unnest(items) AS item, unnest(range(len(items))) AS pos FROM l),
f AS (SELECT msg_id, 0 AS line, {_HEADER} AS u FROM h
      UNION ALL
      SELECT msg_id, CAST(pos + 1 AS INTEGER) AS line, {_ITEM} AS u FROM i
      WHERE {xml_text('item', 'SellerItemID')} IN (SELECT index_code FROM commodities))
SELECT msg_id, line, u.field AS field, u.value AS value FROM f WHERE u.value <> ''
"""
