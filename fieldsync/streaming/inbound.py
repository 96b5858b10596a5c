"""Continuous inbound processing: every message is landed, checked, applied and answered once.

Orders, customers, cash reports, booked receipts and the numbers given out are
keyed tables that change together with each micro-batch.  Only messages that
passed their checks change them.  When messages arrive in order, the tables are
those of one run over all messages, however the stream is cut.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.plans import applying, inbound
from fieldsync.sources.files import write_files
from fieldsync.sources.messages import parse_inbox, typed
from fieldsync.sources.tables import Tables
from fieldsync.streaming.jobs import OUTCOME_SCHEMA, read_all, read_table_stream, run_stream
from fieldsync.streaming.keyed import KeyedTables

ORDER_KEY = ["order_number", "buyer"]
# Every order message gives its order a symbol; ``content`` is there once a valid message has been applied.
ORDERS = ("order_number string, buyer string, symbol string, cancelled boolean, content struct<"
          "received_at: timestamp_ntz, msg_id: bigint, order_type: string, currency: string, sales_point: string, "
          "payment_days: int, net_value: decimal(38,2), gross_value: decimal(38,2), cash_on_delivery: decimal(38,2)>")
ORDER_NUMBERS = "pattern string, year int, n long"
CUSTOMER_NUMBER = "symbol string"
BOOKED = "external_number string, kp_number string, msg_id long, register string, cashier_id long"
REPORTS = "register string, report_date date, receipts long, total decimal(38,2), allocated decimal(38,2)"


def _orders(state: KeyedTables, taken: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Headers, cancellations with their status, and the orders that they name, each with a symbol."""
    headers = inbound.order_headers(typed(taken, "OUT/orders", "Order", "order_x"))
    cancels = typed(taken, "OUT/canceled_reservations", "Order", "order_x")
    named = headers.select(*ORDER_KEY).unionByName(inbound.order_headers(cancels).select(*ORDER_KEY))
    known = state.read("orders", ORDERS, named)
    new = inbound.first_messages(headers).join(known.select(*ORDER_KEY), ORDER_KEY, "left_anti")
    used = state.read("order_numbers", ORDER_NUMBERS, new.select("pattern", "year"))
    numbered = inbound.number_orders(new, used)
    last = used.unionByName(numbered.select("pattern", "year", "n")).groupBy("pattern", "year").agg(F.max("n").alias("n"))
    state.write("order_numbers", last, ["pattern", "year"])
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in known.schema if f.name in ("cancelled", "content")]
    orders = known.unionByName(numbered.select(*ORDER_KEY, "symbol", *nothing))
    return headers, inbound.cancel_orders(cancels, orders), orders


def _apply_orders(state: KeyedTables, taken: DataFrame, tables: Tables, headers: DataFrame, cancels: DataFrame,
                  orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Write the orders after the valid messages; an order keeps its latest message by arrival."""
    items = inbound.order_items(typed(taken, "OUT/orders", "Order", "order_x"))
    finalised = inbound.finalise_lines(headers, items, tables.commodities)
    lines = applying.order_lines(items, finalised, tables.commodities)
    applied = applying.orders_after(headers, outcomes, orders, tables.order_templates, lines, cancels).join(
        headers.select(F.col("msg_id").alias("latest_msg_id"), "received_at"), "latest_msg_id").withColumnRenamed(
        "latest_msg_id", "msg_id")
    content = orders.schema["content"].dataType
    valid = outcomes.where("status = 'PROCESSED'").select("msg_id")
    changes = (applied.select(*ORDER_KEY, F.struct(*content.names).cast(content).alias("content"))
               .unionByName(cancels.join(valid, "msg_id", "left_semi").select(*ORDER_KEY, F.lit(True).alias("cancelled")),
                            allowMissingColumns=True))
    merged = orders.unionByName(changes, allowMissingColumns=True).groupBy(*ORDER_KEY).agg(
        *[F.max(c).alias(c) for c in ("symbol", "cancelled", "content")])
    return state.write("orders", merged, ORDER_KEY)


def _apply_customers(state: KeyedTables, taken: DataFrame, tables: Tables) -> DataFrame:
    """Write the customers after new ones and updates; returns the new ones with their symbols."""
    columns = applying.CUSTOMER_SCHEMA
    first = "customers" not in state.current
    in_use = tables.contractors.select("symbol") if first else state.read("customer_number", CUSTOMER_NUMBER)
    new = inbound.import_new_customers(inbound.customer_messages(taken, "NEW_CONTRACTORS"), in_use, tables.sales_reps)
    updates = inbound.update_customers(inbound.customer_messages(taken, "CUSTOMER_DATA"))
    known = (applying.stored_customers(tables.contractors) if first else
             state.read("customers", columns, new.select("symbol").union(updates.select("symbol"))))
    state.write("customers", applying.next_customers(known, new, updates), ["symbol"])
    state.write("customer_number", inbound.last_customer(in_use.unionByName(new.select("symbol"))), [])
    return new


def _apply_receipts(state: KeyedTables, receipts: DataFrame, checked: DataFrame, booked: DataFrame,
                    tables: Tables) -> None:
    """Book valid receipts and add them to the daily reports of their registers."""
    numbered = checked.where("status = 'BOOKED' and external_number is not null")
    state.write("booked", booked.unionByName(numbered.select(*booked.columns)), ["external_number"])
    assigned = inbound.assign_cash_reports(receipts, checked)
    before = state.read("cash_reports", REPORTS, assigned.select("register"))
    latest = before.groupBy("register").agg(F.max("report_date").alias("latest"))
    assigned = assigned.join(latest, "register", "left").withColumn("report_date", F.greatest("report_date", "latest"))
    allocated = inbound.allocate_payments(receipts, checked, tables.sales_invoices, tables.settlements)
    reports = before.unionByName(applying.cash_reports(receipts, assigned, allocated).drop("is_open"))
    state.write("cash_reports", reports.groupBy("register", "report_date").agg(
        F.sum("receipts").alias("receipts"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("total", "allocated")]),
        ["register"])


def process_batch(batch: DataFrame, batch_id: int, tables: Tables, state_dir: str) -> None:
    """Land, check, apply and answer the messages of one micro-batch."""
    state = KeyedTables(batch.sparkSession, state_dir, batch_id)
    landed = state.append("inbox", parse_inbox(inbound.inbox_log(batch)))
    taken = landed.where("status = 'READY'")
    headers, cancels, orders = _orders(state, taken)
    receipts = inbound.receipt_rows(typed(taken, "OUT/new_kp", "NewKPConfirmation", "receipt_x"))
    booked = state.read("booked", BOOKED, receipts.select("external_number"))
    checked = state.append("receipts", inbound.validate_receipts(
        receipts, tables.sales_reps, tables.contractors, booked))
    outcomes = state.append("outcomes", inbound.message_outcomes(
        taken, inbound.resolve_parties(headers, tables.contractors), cancels, checked))

    orders = _apply_orders(state, taken, tables, headers, cancels, orders, outcomes)
    new_customers = _apply_customers(state, taken, tables)
    _apply_receipts(state, receipts, checked, booked, tables)

    symbols = headers.select("msg_id", *ORDER_KEY).join(orders, ORDER_KEY).select("msg_id", "symbol")
    replies = state.append("replies", inbound.replies(outcomes, taken, symbols, cancels, new_customers))
    write_files(applying.reply_documents(replies, outcomes), os.path.join(state_dir, "reply-files"))
    state.commit()


def inbound_processing_stream(spark: SparkSession, inbox_path: str, tables: Tables, state_dir: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived in a table and return the outcomes of all messages so far."""
    return process_stream(read_table_stream(spark, inbox_path, files_per_trigger), tables, state_dir)


def process_stream(messages: DataFrame, tables: Tables, state_dir: str) -> DataFrame:
    """As :func:`inbound_processing_stream`, for any stream of messages, such as
    that of :func:`fieldsync.sources.files.inbox_files_stream`."""
    run_stream(messages, lambda batch, batch_id: process_batch(batch, batch_id, tables, state_dir),
               os.path.join(state_dir, "checkpoint"))
    return read_all(messages.sparkSession, state_dir, "outcomes", OUTCOME_SCHEMA)


def orders_now(spark: SparkSession, state_dir: str) -> DataFrame:
    """The orders that valid messages have left so far."""
    orders = KeyedTables(spark, state_dir).read("orders", ORDERS).where("content is not null")
    return orders.select(*ORDER_KEY, "symbol", "content.*", F.when(F.col("cancelled"), "T").otherwise("N").alias(
        "cancelled")).drop("received_at", "msg_id")


def customers_now(spark: SparkSession, state_dir: str) -> DataFrame:
    """The customers so far."""
    return KeyedTables(spark, state_dir).read("customers", applying.CUSTOMER_SCHEMA).drop("from_update")


def cash_reports_now(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily cash reports so far; the latest of a register is open."""
    reports = KeyedTables(spark, state_dir).read("cash_reports", REPORTS)
    latest = reports.groupBy("register").agg(F.max("report_date").alias("latest"))
    return reports.join(latest, "register").withColumn(
        "is_open", F.when(F.col("report_date") == F.col("latest"), "T").otherwise("N")).drop("latest")
