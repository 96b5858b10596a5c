"""Inbound XML messages: well-formedness, root element and typed shredding.

Messages are parsed by Spark's own XML reader (``from_xml``), so parsing
stays on the JVM and is split across tasks like any other column
expression.  Every leaf is read as text and converted afterwards, so codes
such as ``007`` keep their zeros and a bad number fails one field, not the
message.

``from_xml`` accepts any root element and ignores text after the first
element.  The reader is therefore given the text between the document's first
tag and its last closing tag inside a root of our own: a second root or text
between two roots then breaks the nesting and is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keep the text of elements exactly, surrounding blanks included; malformed
# input lands in the corrupt-record column instead of failing the job.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# What may stand around the root element: white space, comments, instructions.
_AROUND = r"(?:\s++|<!--(?:(?!--).)*+-->|<\?(?![xX][mM][lL]\s)(?:(?!\?>).)*+\?>)*+"
# Byte-order mark, declaration and document type; entities that a document type defines are not known later.
_PROLOG = (r"(?s)^\x{FEFF}?(?:<\?xml\s(?:(?!\?>).)*+\?>)?" + _AROUND
           + r"(?:<!DOCTYPE[^\[>]*+(?:\[[^\]]*+\]\s*)?>)?" + _AROUND)
_NAME = r"<([\p{L}_][\p{L}\p{N}_.:\-]*+)"
_ATTRIBUTES = r"(?:\s++[^\s=<>/]++\s*+=\s*+(?:\"[^\"<]*+\"|'[^'<]*+'))*+\s*+"
# Group 2 runs from behind the root's name to its closing tag.
_DOCUMENT = _PROLOG + _NAME + "(" + _ATTRIBUTES + r">.*)</\1\s*+>" + _AROUND + "$"
_EMPTY_DOCUMENT = _PROLOG + _NAME + _ATTRIBUTES + "/>" + _AROUND + "$"

ORDER_SCHEMA = """
OrderHeader STRUCT<OrderNumber: STRING, OrderPattern: STRING, OrderType: STRING,
  OrderIssueDate: STRING, RequestedDeliveryDate: STRING, ContractID: STRING, Comment: STRING,
  PaymentDate: STRING, OrderDiscount: STRING,
  PaymentMethod: STRUCT<Code: STRING>, Transportation: STRUCT<Code: STRING>>,
OrderParty STRUCT<BuyerParty: STRUCT<SellerBuyerID: STRING, Contact: STRUCT<Tel: STRING>>,
  ShipToParty: STRUCT<CustomerNumber: STRING>, SRParty: STRUCT<Description: STRING>>,
OrderDetail STRUCT<Item: ARRAY<STRUCT<ItemNum: STRING, ItemID: STRING, SellerItemID: STRING,
  Name: STRING, UnitOfMeasure: STRING, QuantityValue: STRING, TaxPercent: STRING,
  UnitPriceValue: STRING, UnitPriceBase: STRING, UnitDiscountValue: STRING, UnitDiscount: STRING,
  Description: STRING, PromotionCode: STRING, PromotionName: STRING>>>,
OrderSummary STRUCT<TotalNetAmount: STRING, TotalGrossAmount: STRING>,
_corrupt_record STRING
"""

RECEIPT_SCHEMA = """
PaymentTitle STRING, DateOfCashCollection STRING, CollectedAmountTotal STRING, CustomerID STRING,
BillingAccountNumber STRING, KPNumber STRING, ExternalKPNumber STRING,
Items STRUCT<Item: ARRAY<STRUCT<ItemNumber: STRING, CollectedAmount: STRING, InvoiceNumber: STRING>>>,
_corrupt_record STRING
"""

CUSTOMER_SCHEMA = """
BasicData STRUCT<MobizID: STRING, Name: STRING, Shortcut: STRING, TIN: STRING,
  Address: STRUCT<City: STRING, Street: STRING, Postcode: STRING>,
  Phone: STRING, Fax: STRING, Email: ARRAY<STRING>>,
AdditionalData STRUCT<SalesRepresentativeID: STRING>,
_corrupt_record STRING
"""

# Expected root element for each message type.
ROOT_OF_TYPE = {
    "ORDER": "Order",
    "CANCEL_RESERVATION": "Order",
    "CASH_RECEIPTS": "NewKPConfirmation",
    "NEW_CONTRACTORS": "NewCustomer",
    "CUSTOMER_DATA": "CustomerData",
}

# Message type by the folder a file arrives in.
TYPE_OF_FOLDER = {
    "OUT/orders": "ORDER",
    "OUT/canceled_reservations": "CANCEL_RESERVATION",
    "OUT/new_kp": "CASH_RECEIPTS",
    "OUT/new_customer": "NEW_CONTRACTORS",
}


def root_name(body: Column) -> Column:
    """Name of the document's first element, NULL when there is none."""
    name = F.regexp_extract(body, _PROLOG + _NAME, 1)
    return F.when(name != "", name)


def single_root(body: Column) -> Column:
    """The document under a root of our own, which only parses if the document
    has one root; NULL when no root element spans the whole text.

    The root is named by the text's hash, so the text can't close it."""
    inside = F.nullif(F.regexp_extract(body, _DOCUMENT, 2), F.lit(""))
    name = F.concat(F.lit("m"), F.md5(body))
    return F.coalesce(F.concat(F.lit("<"), name, inside, F.lit("</"), name, F.lit(">")),
                      F.when(body.rlike(_EMPTY_DOCUMENT), F.lit("<message/>")))


def with_xml(messages: DataFrame, schema: str, alias: str = "x") -> DataFrame:
    """Parse ``body`` with ``schema`` into struct ``alias`` and add ``root``
    and ``well_formed`` (the whole text is one XML document)."""
    parsed = (messages.withColumn("_document", single_root(F.col("body")))
              .withColumn(alias, F.from_xml(F.col("_document"), schema, XML_OPTIONS)))
    ok = F.col("_document").isNotNull() & F.col(f"{alias}._corrupt_record").isNull()
    return (parsed.withColumn("well_formed", ok)
            .withColumn("root", F.when(ok, root_name(F.col("body")))).drop("_document"))


def classify(messages: DataFrame) -> DataFrame:
    """Add ``well_formed`` and ``root`` without reading any field."""
    return with_xml(messages, "_corrupt_record STRING", "_probe").drop("_probe")


def type_by_root(root: Column) -> Column:
    """Message type from the root name: NEWCUSTOMER, CUSTOMERDATA, ORDER
    tested in that order on the upper-cased name."""
    r = F.upper(root)
    return (F.when(r.contains("NEWCUSTOMER"), "NEW_CONTRACTORS")
            .when(r.contains("CUSTOMERDATA"), "CUSTOMER_DATA")
            .when(r.contains("ORDER"), "ORDER"))


def type_by_folder(folder: Column, file_name: Column) -> Column:
    """Message type from the inbox folder; customer updates share the
    new-customer folder and are told apart by ``CUSTOMER_DATA`` in the name."""
    expr = None
    for f, t in TYPE_OF_FOLDER.items():
        value = F.lit(t)
        if t == "NEW_CONTRACTORS":
            value = F.when(F.upper(file_name).contains("CUSTOMER_DATA"), "CUSTOMER_DATA").otherwise(t)
        expr = F.when(folder == f, value) if expr is None else expr.when(folder == f, value)
    return expr


def parse_inbox(messages: DataFrame) -> DataFrame:
    """Parse every message once, with the schema of the type its folder
    implies, and classify it.

    Adds ``order_x`` (orders and cancellations), ``receipt_x`` and
    ``customer_x`` (each NULL outside its folders), ``well_formed`` and
    ``root``.  A ``CASE`` branch is evaluated only for rows it selects, so
    each body goes through the XML reader exactly once.
    """
    folder = F.col("folder")
    known = list(TYPE_OF_FOLDER)

    def parsed(schema: str, folders: list[str]) -> Column:
        return F.when(folder.isin(*folders), F.from_xml(F.col("_document"), schema, XML_OPTIONS))

    df = messages.withColumn("_document", single_root(F.col("body"))).withColumns({
        "order_x": parsed(ORDER_SCHEMA, ["OUT/orders", "OUT/canceled_reservations"]),
        "receipt_x": parsed(RECEIPT_SCHEMA, ["OUT/new_kp"]),
        "customer_x": parsed(CUSTOMER_SCHEMA, ["OUT/new_customer"]),
        "_probe": F.when(~folder.isin(*known) | folder.isNull(),
                         F.from_xml(F.col("_document"), "_corrupt_record STRING", XML_OPTIONS)),
    })
    corrupt = F.coalesce(F.col("order_x._corrupt_record"), F.col("receipt_x._corrupt_record"),
                         F.col("customer_x._corrupt_record"), F.col("_probe._corrupt_record"))
    ok = F.col("_document").isNotNull() & corrupt.isNull()
    return (df.withColumn("well_formed", ok).withColumn("root", F.when(ok, root_name(F.col("body"))))
            .drop("_probe", "_document"))


def typed(parsed: DataFrame, folder: str, root: str, column: str) -> DataFrame:
    """Well-formed messages of ``folder`` with root ``root`` from
    :func:`parse_inbox`, their parsed struct as ``x``."""
    return (parsed.where((F.col("folder") == folder) & F.col("well_formed") & (F.col("root") == root))
            .withColumn("x", F.col(column)))
