"""Structured Streaming jobs: inbox, receipts and export.

Every job reads its source as a file stream and does its work in
``foreachBatch``.  Each micro-batch writes its outputs under
``<state>/<table>/batch_id=<n>`` with ``overwrite``: Structured Streaming
replays the last uncommitted batch after a restart with the same id and the
same input, so a replay rewrites the same folder and nothing is counted
twice.  State carried between batches (the pending queue, the
booked-receipt ledger) is itself one of those tables, read
back from the previous batch.  The checkpoint keeps the consumed offsets.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.operators.queue import fold_signals, pending_as_signals
from fieldsync.plans import capture, export, feeds, inbound
from fieldsync.jobs.capture import export_batches, stock_batches
from fieldsync.sources.messages import RECEIPT_SCHEMA

QUEUE_SCHEMA = "feed string, key long, op string, first_seq long"


# ---------------------------------------------------------------- plumbing

def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, table_path: str, files_per_trigger: int | None = None,
                      archive_dir: str | None = None) -> DataFrame:
    """A table (a folder of Parquet files, or one file) read as a stream.

    New files landing in the folder become new micro-batches.  With
    ``archive_dir`` consumed files are moved there by the source itself.
    """
    schema = spark.read.parquet(table_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if _is_dir(spark, table_path):
        return reader.parquet(table_path)
    folder, name = os.path.split(table_path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def batch_path(state_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(state_dir, table, f"batch_id={batch_id}")


def write_batch(df: DataFrame, state_dir: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``table``; a replay overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(state_dir, table, batch_id))


def read_batch(spark: SparkSession, state_dir: str, table: str, batch_id: int, schema: str) -> DataFrame:
    """Rows ``table`` got from micro-batch ``batch_id`` (empty before batch 0)."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(batch_path(state_dir, table, batch_id))


def read_all(spark: SparkSession, state_dir: str, table: str, schema: str,
             before: int | None = None) -> DataFrame:
    """All rows of an append-style table, optionally only from batches
    before ``before``; the ``batch_id`` folder level is a partition column,
    so the filter prunes folders."""
    path = os.path.join(state_dir, table)
    if not _is_dir(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.drop("batch_id")


def run_stream(stream: DataFrame, handle, checkpoint: str, trigger_once: bool = True, output_mode: str = "append"):
    """Run ``handle(batch_df, batch_id)`` over everything available now."""
    writer = stream.writeStream.foreachBatch(handle).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- inbox

OUTCOME_SCHEMA = ("msg_id long, received_at timestamp_ntz, file_name string, msg_type string, "
                  "status string, error string")
INBOX_SCHEMA = ("msg_id long, received_at timestamp_ntz, folder string, file_name string, "
                "status string, error string, body string, on_time string")


def ingest_inbox_stream(spark: SparkSession, inbox_path: str, state_dir: str,
                        files_per_trigger: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """Land inbound files as raw log rows, READY or ERROR, each file once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(inbound.inbox_log(batch), state_dir, "inbox", batch_id)

    run_stream(read_table_stream(spark, inbox_path, files_per_trigger, archive_dir), handle,
               os.path.join(state_dir, "checkpoint"))
    return read_all(spark, state_dir, "inbox", INBOX_SCHEMA)


# ---------------------------------------------------------------- cash receipts

LEDGER_SCHEMA = "external_number string, kp_number string"
RECEIPT_OUTCOME_SCHEMA = ("msg_id long, received_at timestamp_ntz, register string, external_number string, "
                          "kp_number string, status string, error string, existing_kp string, cashier_id long")


def cash_receipts_stream(spark: SparkSession, inbox_path: str, sales_reps: DataFrame,
                         contractors: DataFrame, state_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Book receipts from the message stream against the full ledger of
    numbers booked by earlier micro-batches; no time bound applies."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger = read_all(spark, state_dir, "ledger", LEDGER_SCHEMA, before=batch_id)
        parsed = inbound._typed(batch, "OUT/new_kp", "NewKPConfirmation", RECEIPT_SCHEMA)
        receipts = inbound.receipt_rows(parsed)
        outcome = inbound.validate_receipts(receipts, sales_reps, contractors, ledger)
        write_batch(outcome, state_dir, "receipts", batch_id)
        booked = read_batch(spark, state_dir, "receipts", batch_id, RECEIPT_OUTCOME_SCHEMA) \
            .where((F.col("status") == "BOOKED") & F.col("external_number").isNotNull()) \
            .select("external_number", "kp_number")
        write_batch(booked, state_dir, "ledger", batch_id)

    run_stream(read_table_stream(spark, inbox_path, files_per_trigger), handle,
               os.path.join(state_dir, "checkpoint"))
    return read_all(spark, state_dir, "receipts", RECEIPT_OUTCOME_SCHEMA)


# ---------------------------------------------------------------- export

EXPORTED_SCHEMA = "feed string, key long, seq long"
ENABLED_FEEDS = ("INVOICES", "CONTRACTORS", "COMMODITIES", "WAREHOUSES", "INVOICES_PAYMENTS")


def feed_documents(tables, batches: DataFrame, lots: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """Per enabled feed: its rows with ``batch_no``, and their row tag.

    ``batches`` holds the keys of all feeds with their batch, ``lots`` the
    pending stock lots with their item, warehouse and batch."""
    def of(feed: str) -> DataFrame:
        return batches.where(F.col("feed") == feed).select("key", "batch_no")

    def numbered(rows: DataFrame, keys: DataFrame) -> DataFrame:
        return rows.join(keys.withColumnRenamed("key", "id"), "id")

    inv, com, pay, con = map(of, ("INVOICES", "COMMODITIES", "INVOICES_PAYMENTS", "CONTRACTORS"))
    # a customer document is also sent when its payer is dirty, in the batch of the dirty key
    rows = feeds.feed_contractors(tables.contractors, tables.contractor_groups, tables.sales_reps, keys=con)
    customers = (rows.join(con.select(F.col("key").alias("payer_id"), F.col("batch_no").alias("_payer")), "payer_id", "left")
                 .join(con.select(F.col("key").alias("id"), F.col("batch_no").alias("_own")), "id", "left")
                 .withColumn("batch_no", F.coalesce("_own", "_payer")).drop("_own", "_payer").dropDuplicates(["id"]))
    pair_batch = lots.select("item_id", "warehouse_code", "batch_no").distinct()
    stock = feeds.export_warehouse_stock(tables.stock_lots, lots.select("key")) \
        .join(pair_batch, ["item_id", "warehouse_code"]) \
        .withColumn("_order", F.concat_ws("/", "item_id", "warehouse_code"))
    return {
        "INVOICES": (numbered(feeds.feed_invoices(
            tables.sales_invoices, tables.invoice_lines, tables.settlements, keys=inv), inv), "INVOICE"),
        "COMMODITIES": (numbered(feeds.feed_commodities(tables.commodities, tables.prices, keys=com), com), "COMMODITY"),
        "INVOICES_PAYMENTS": (numbered(feeds.feed_invoice_payments(tables.settlements, keys=pay), pay), "INVOICE_PAYMENTS"),
        "CONTRACTORS": (customers, "CONTRACTOR"),
        "WAREHOUSES": (stock, "WAREHOUSE"),
    }


def export_feeds_stream(spark: SparkSession, changes_path: str, tables, state_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Outbound streaming job.  At each trigger the new signals are folded
    into the queue, every pending key of every enabled feed is exported
    from the current tables (one XML document per batch), outcomes are
    logged and published keys are cleared; failed batches stay pending.
    Each step is stored before the next one uses it, so it is done once.

    Returns ``(feed, key, last_seq)`` for every key ever exported.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        def step(table: str, rows: DataFrame) -> DataFrame:
            write_batch(rows, state_dir, table, batch_id)
            return spark.read.schema(rows.schema).parquet(batch_path(state_dir, table, batch_id))

        previous = read_batch(spark, state_dir, "queue", batch_id - 1, QUEUE_SCHEMA)
        signals = capture.capture_signals(batch).select("feed", "key", "seq", "op")
        queue = step("queue_in", fold_signals(pending_as_signals(previous).unionByName(signals)))
        lots = step("lots", stock_batches(queue, tables.stock_lots))
        # stock keys naming no lot form an empty batch, logged NO_DATA and cleared
        stock_keys = queue.where(F.col("feed") == "WAREHOUSES").select("feed", "key").join(
            lots.select("key", "batch_no"), "key", "left").withColumn("batch_no", F.coalesce("batch_no", F.lit(-1)))
        batches = step("batches", export_batches(queue).unionByName(stock_keys))
        logs = []
        for feed, (rows, row_tag) in feed_documents(tables, batches, lots).items():
            rows = step(f"documents/{feed}", rows)
            docs = export.documents(rows, "batch_no", "_order" if "_order" in rows.columns else "id", feed, row_tag)
            try:
                export.write_documents(docs, os.path.join(state_dir, "files", feed, f"batch_id={batch_id}"),
                                       replay=True)
                written = True
            except Exception:  # logged as ERROR; the keys stay pending
                written = False
            outcomes = export.batch_outcomes(batches.where(F.col("feed") == feed),
                                             rows.select(F.lit(feed).alias("feed"), "batch_no"), list(ENABLED_FEEDS), written)
            logs.append(step(f"log/{feed}", outcomes.withColumn("run", F.lit(batch_id))))
        # feeds that are not published still get a logged outcome and are cleared
        others = batches.where(~F.col("feed").isin(*ENABLED_FEEDS))
        outcomes = export.batch_outcomes(others, others.limit(0), list(ENABLED_FEEDS))
        logs.append(step("log/OTHER", outcomes.withColumn("run", F.lit(batch_id))))
        remaining = step("queue", export.clear_published(queue, batches, reduce(DataFrame.unionByName, logs)))
        done = queue.join(remaining.select("feed", "key"), ["feed", "key"], "left_anti")
        write_batch(done.select("feed", "key", F.col("first_seq").alias("seq")), state_dir, "exported", batch_id)

    run_stream(read_table_stream(spark, changes_path, files_per_trigger), handle,
               os.path.join(state_dir, "checkpoint"))
    exported = read_all(spark, state_dir, "exported", EXPORTED_SCHEMA)
    return exported.groupBy("feed", "key").agg(F.max("seq").alias("last_seq"))
