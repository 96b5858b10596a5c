"""The documents by which the ERP imports orders, made from order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.functions.columns import format_decimal
from fieldsync.operators.remapping import filled_fields, remap
from fieldsync.plans.export import render_rows

# Fields of the document and where an order message holds them.
HEADER_FIELDS = {
    "SYMBOL_ODBIORCY": "OrderHeader.OrderNumber",
    "WZORZEC": "OrderHeader.OrderPattern",
    "UWAGI": "OrderHeader.Comment",
    "KOD_FORMY_ZAPLATY": "OrderHeader.PaymentMethod.Code",
    "KOD_SPOSOBU_DOSTAWY": "OrderHeader.Transportation.Code",
    "WARTOSC_NETTO": "OrderSummary.TotalNetAmount",
    "WARTOSC_BRUTTO": "OrderSummary.TotalGrossAmount",
    "ATRYBUTY/ATRYBUT_T05": "OrderHeader.ContractID",
    "ATRYBUTY/ATRYBUT_T08": "OrderParty.SRParty.Description",
}
ITEM_FIELDS = {
    "LP": "ItemNum",
    "INDEKS": "SellerItemID",
    "NAZWA": "Name",
    "ILOSC": "QuantityValue",
    "CENA": "UnitPriceValue",
    "CENA_Z_CENNIKA": "UnitPriceBase",
    "NAZWA_JEDNOSTKI_MIARY": "UnitOfMeasure",
    "ATRYBUTY/ATRYBUT_T01": "PromotionCode",
    "ATRYBUTY/ATRYBUT_T02": "PromotionName",
    "ATRYBUTY/ATRYBUT_T03": "Description",
    "ATRYBUTY/ATRYBUT_N01": "ItemID",
}


def order_documents(orders: DataFrame, applied: DataFrame, parties: DataFrame, prices: DataFrame,
                    contractors: DataFrame, commodities: DataFrame) -> DataFrame:
    """``(msg_id, header, items)`` of every applied order message.

    ``orders`` are the parsed messages and ``applied`` their headers with the
    template (see :func:`fieldsync.plans.applying.applied_orders`).  ``items``
    lists ``line``, from 1 by place in the message, and ``fields``; items that
    the ERP does not know are left out.  Orders are imported unapproved.
    """
    def symbol(name: str) -> DataFrame:
        return contractors.select(F.col("id").alias(f"{name}_id"), F.col("symbol").alias(name))

    known = commodities.select(F.col("index_code").alias("code")).distinct()
    items = (orders.select("msg_id", F.posexplode("x.OrderDetail.Item").alias("pos", "item"))
             .withColumn("code", F.col("item.SellerItemID")).join(known, "code", "left_semi")
             .groupBy("msg_id").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("pos") + 1).alias("line"), remap(F.col("item"), ITEM_FIELDS).alias("fields")))).alias("items")))
    whole = (applied.join(orders.select("msg_id", "x"), "msg_id")
             .join(parties.select("msg_id", "payer_id", "receiver_id"), "msg_id")
             .join(symbol("payer"), "payer_id", "left").join(symbol("receiver"), "receiver_id", "left")
             .join(prices.select("msg_id", "discount_value"), "msg_id").join(items, "msg_id", "left"))
    header = remap(F.col("x"), HEADER_FIELDS, {
        "DATA_WYSTAWIENIA": F.date_format("issue_date", "yyyy-MM-dd"),
        "DATA_REALIZACJI": F.date_format("delivery_date", "yyyy-MM-dd"),
        "KOD_WALUTY_CENNIKA": F.col("template.currency"),
        "ILOSC_DNI_DO_ZAPLATY": F.col("days").cast("string"),
        "KOD_PUNKTU_SPRZEDAZY": F.col("template.sales_point"),
        "PLATNIK": F.col("payer"),
        "ODBIORCA": F.col("receiver"),
        "OPUST_GLOB_KWOTA": F.when(F.col("order_discount").isNotNull(), format_decimal("discount_value", 4)),
        "WSKAZNIK_ZATWIERDZENIA": F.lit("N"),
    })
    return whole.select("msg_id", header.alias("header"), "items")


def document_fields(documents: DataFrame) -> DataFrame:
    """One row per filled field: ``line`` is 0 in the header, else that of the item."""
    item = documents.schema["items"].dataType.elementType["fields"].dataType
    header = documents.select("msg_id", F.lit(0).alias("line"), F.inline(
        filled_fields(F.col("header"), documents.schema["header"].dataType)))
    lines = documents.select("msg_id", F.inline("items")).select("msg_id", "line", F.inline(filled_fields(F.col("fields"), item)))
    return header.union(lines)


def document_texts(documents: DataFrame) -> DataFrame:
    """``(msg_id, document)``: the XML text of every order, with its items and attributes nested."""
    lines = F.struct(F.transform("items", lambda i: i["fields"]).alias("POZYCJA")).alias("POZYCJE")
    flat = documents.select("msg_id", "header.*", lines)
    return flat.select("msg_id", render_rows(flat.drop("msg_id"), "ZAMOWIENIE").alias("document"))
