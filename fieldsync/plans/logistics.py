"""Reservations, order approval and confirmations, deliveries.

Reservation tasks are the order lines the warehouse must reserve stock for;
each task may have reservation rows with reserved and picked quantities.
These tables are not in the current extract; the functions document the
columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.functions.columns import format_decimal
from fieldsync.operators.nesting import nest

RESERVATION_TASK_TYPE = "ZASI"   # task type of order-line reservations


def reservation_rows(tasks: DataFrame, reservations: DataFrame, keep_unreserved: bool = True) -> DataFrame:
    """One row per reservation of an order-line task (one row for a task
    without any), with ordered and reserved-plus-picked quantities, each 0
    when missing.

    ``tasks``: id, order_line_id, order_id, item_id, quantity, task_type.
    ``reservations``: id, task_id, reserved, picked.
    """
    t = tasks.where(F.col("task_type") == RESERVATION_TASK_TYPE)
    r = reservations.select(F.col("id").alias("reservation_id"), "task_id", "reserved", "picked")
    j = t.join(r, t["id"] == r["task_id"], "left" if keep_unreserved else "inner")
    zero = F.lit(0).cast("decimal(18,4)")
    return j.select(F.col("id").alias("task_id"), "reservation_id", "order_id", "order_line_id", "item_id",
                    F.coalesce("quantity", zero).alias("ordered"),
                    (F.coalesce("reserved", zero) + F.coalesce("picked", zero)).alias("reserved_total"))


def reservations_feed(tasks: DataFrame, reservations: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The reservation feed: reserved rows only (the key filter on the
    reservation makes the ERP's outer join inner), quantities printed."""
    rows = reservation_rows(tasks, reservations, keep_unreserved=False)
    if keys is not None:
        rows = rows.join(keys.select(F.col("key").alias("reservation_id")), "reservation_id", "left_semi")
    return rows.select("reservation_id", "task_id", "order_id", "item_id",
                       format_decimal("ordered", 4).alias("ordered_quantity"),
                       format_decimal("reserved_total", 4).alias("reserved_quantity"))


def approve_orders(orders: DataFrame, tasks: DataFrame, reservations: DataFrame) -> DataFrame:
    """Approval of imported orders.

    ``orders``: order_id, order_type.  Type O is always approved.  Type R is
    approved only when no reservation row of its tasks has
    ``quantity > reserved + picked`` (missing amounts count 0, a task with
    no reservation row is uncovered).  The test is per reservation row, not
    summed over rows; an order without tasks is approved.
    """
    rows = reservation_rows(tasks, reservations)
    short = rows.where(F.col("ordered") > F.col("reserved_total")).select("order_id").distinct() \
        .withColumn("_short", F.lit(True))
    j = orders.join(short, "order_id", "left")
    ok = (F.col("order_type") == "O") | ((F.col("order_type") == "R") & F.col("_short").isNull())
    return j.select("order_id", "order_type", F.when(ok, "T").otherwise("N").alias("approved"))


def order_confirmations(orders: DataFrame, lines: DataFrame, tasks: DataFrame,
                        reservations: DataFrame) -> DataFrame:
    """The two extra replies per order, as rows per line.

    ``orders``: order_id, msg_id, order_number, file_name.
    ``lines``: order_id, order_line_id, pos, item, quantity.

    ``RESERVATIONS`` lists each line's reservations (unreserved tasks
    included, as reserved 0); ``EXTENDED`` has status ESTABLISHED and every
    line's ordered and reserved quantity.
    """
    rows = reservation_rows(tasks, reservations)
    per_line = rows.groupBy("order_line_id").agg(F.sum("reserved_total").alias("reserved"))
    base = lines.join(per_line, "order_line_id", "left").join(orders, "order_id")
    zero = F.lit(0).cast("decimal(18,4)")
    common = [F.col("msg_id"), F.col("order_number"), F.col("pos"), F.col("item"),
              format_decimal("quantity", 4).alias("ordered"),
              format_decimal(F.coalesce("reserved", zero), 4).alias("reserved")]
    reservations_reply = base.select(
        F.lit("RESERVATIONS").alias("reply"),
        F.concat(F.lit("IN/responses/orders/reservations_"), F.col("file_name")).alias("path"),
        F.lit(None).cast("string").alias("status"), *common)
    extended = base.select(
        F.lit("EXTENDED").alias("reply"),
        F.concat(F.lit("IN/responses/orders/orderExtended_"), F.col("file_name")).alias("path"),
        F.lit("ESTABLISHED").alias("status"), *common)
    return reservations_reply.unionByName(extended)


def deliveries_feed(documents: DataFrame, lines: DataFrame, tracking: DataFrame,
                    keys: DataFrame | None = None) -> DataFrame:
    """Approved stock issue documents (type WZ) that carry an order number,
    with their lines by line number and the tracking number and link of the
    consignment note that ships them.

    ``documents``: id, symbol, customer_symbol, delivery_date, doc_type,
    order_number, approved.  ``lines``: document_id, line_no, item_symbol,
    item_name, quantity, price, value.  ``tracking``: document_id,
    note_status, tracking_number, tracking_link (the shipping chain already
    walked).  Notes with status OP are not shipped yet.  A document shipped
    under several notes would fail the ERP's scalar lookup; it is reported
    with ``quarantined`` true and no tracking, and the others are unaffected.
    """
    d = documents.where((F.col("doc_type") == "WZ") & F.col("order_number").isNotNull()
                        & (F.col("approved") == "T"))
    if keys is not None:
        d = d.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    notes = (tracking.where(F.coalesce(F.col("note_status") != "OP", F.lit(True)))
             .groupBy("document_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.first("tracking_number").alias("_tn"),
                  F.first("tracking_link").alias("_tl")))
    j = d.join(notes, d["id"] == notes["document_id"], "left")
    single = F.col("_n") == 1
    j = j.select("id", "symbol", "customer_symbol", "delivery_date", "order_number",
                 F.when(single, F.col("_tn")).alias("tracking_number"),
                 F.when(single, F.col("_tl")).alias("tracking_link"),
                 (F.coalesce(F.col("_n"), F.lit(0)) > 1).alias("quarantined"))
    return nest(j, lines, {"id": "document_id"}, "lines",
                [F.col("line_no"), F.col("item_symbol"), F.col("item_name"),
                 format_decimal("quantity", 4).alias("quantity"), format_decimal("price", 4).alias("price"),
                 format_decimal("value", 2).alias("value")],
                [F.col("line_no")])
