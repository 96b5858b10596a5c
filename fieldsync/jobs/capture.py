"""Change-capture and queue jobs over a table folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs and returns
a DataFrame.  Beside each job whose result is fully determined stands its
DuckDB reference statement over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsync.operators.queue import assign_batches, assign_group_batches
from fieldsync.plans import capture, feeds
from fieldsync.plans.queue_sql import CAPTURE_SIGNALS_SQL, PENDING_QUEUE_SQL
from fieldsync.session import scratch_path
from fieldsync.sources.tables import Tables

EXPORT_BATCH_SIZE = 499
STOCK_BATCH_SIZE = 99


def capture_dirty_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ERP row change that dirties a feed, as (seq, feed, key, op)."""
    return capture.capture_signals(Tables(spark, data_dir).row_changes)


CAPTURE_DIRTY_KEYS_SQL = CAPTURE_SIGNALS_SQL


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back,
    so later steps start from the stored table instead of the lineage."""
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pending_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.pending_queue(Tables(spark, data_dir).row_changes)


def fold_pending_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending queue after every change, written as a table."""
    return write_table(spark, pending_queue(spark, data_dir), "pending-queue")


FOLD_PENDING_QUEUE_SQL = PENDING_QUEUE_SQL


def export_batches(queue: DataFrame) -> DataFrame:
    """Batches of 499 keys per feed, for every feed but stock."""
    return assign_batches(queue.where(F.col("feed") != "WAREHOUSES"), EXPORT_BATCH_SIZE) \
        .select("feed", "key", "batch_no")


def assign_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pending key (but stock) in exactly one batch of at most 499."""
    return export_batches(pending_queue(spark, data_dir))


def stock_batches(queue: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """Pending stock lots batched so that an (item, warehouse) pair is never
    split and a batch holds at most 99 pairs."""
    lots = (queue.where(F.col("feed") == "WAREHOUSES").select("key")
            .join(stock_lots.select(F.col("id").alias("key"), "item_id", "warehouse_code"), "key"))
    return assign_group_batches(lots, ["item_id", "warehouse_code"], STOCK_BATCH_SIZE) \
        .select("key", "item_id", "warehouse_code", "batch_no")


def assign_stock_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock_batches(capture.pending_queue(t.row_changes), t.stock_lots)


def backfill_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue rows for an initial full load from current tables."""
    t = Tables(spark, data_dir)
    return capture.backfill_selections(t.commodities, t.contractors, t.stock_lots,
                                       t.sales_invoices, t.settlements, t.sales_reps)


def capture_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer signals from two snapshots: rows changed before 2025 as
    stored, against all rows with names trimmed."""
    c = Tables(spark, data_dir).contractors
    old = c.where(F.col("modified_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    new = c.withColumn("name", F.trim("name"))
    return capture.snapshot_diff(old, new, "id", ["name", "payer_id", "is_active", "credit_limit", "email"],
                                 "CONTRACTORS")


CAPTURE_SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT id, name, payer_id, is_active, credit_limit, email FROM contractors
           WHERE modified_at < TIMESTAMP '2025-01-01 00:00:00'),
n AS (SELECT id, trim(name) AS name, payer_id, is_active, credit_limit, email FROM contractors)
SELECT 'CONTRACTORS' AS feed, coalesce(n.id, o.id) AS key,
       CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.payer_id IS DISTINCT FROM n.payer_id
   OR o.is_active IS DISTINCT FROM n.is_active OR o.credit_limit IS DISTINCT FROM n.credit_limit
   OR o.email IS DISTINCT FROM n.email
"""


def requeue_failed(queue: DataFrame, batches: DataFrame, log: DataFrame) -> DataFrame:
    """Pending entries after releasing failed batches: keys of batches
    logged ERROR go back to the queue with their own op and first seq; keys
    of other logged batches are cleared.  Batch membership is kept, so the
    release finds the keys, and releasing twice changes nothing."""
    done = batches.join(log.where(F.col("status") != "ERROR").select("feed", "batch_no"),
                        ["feed", "batch_no"], "left_semi").select("feed", "key")
    return queue.join(done, ["feed", "key"], "left_anti")


def requeue_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue after a run in which every COMMODITIES batch failed."""
    queue = pending_queue(spark, data_dir).where(F.col("feed") != "WAREHOUSES")
    batches = export_batches(queue)
    log = batches.select("feed", "batch_no").distinct().withColumn(
        "status", F.when(F.col("feed") == "COMMODITIES", "ERROR").otherwise("PROCESSED"))
    return requeue_failed(queue, batches, log).select("feed", "key", "op", "first_seq")


REQUEUE_FAILED_BATCHES_SQL = f"""
SELECT * FROM ({PENDING_QUEUE_SQL}) q WHERE feed = 'COMMODITIES'
"""


def batch_log(batches: DataFrame, created_at: str, folder: str = "IN/") -> DataFrame:
    """One log row per (feed, batch_no): a log id in (feed, batch_no) order
    and the file name ``<folder><FEED>_<log id>_<yyyyMMdd_HHmmss>.xml``.

    Batch numbers of a feed run 0..n-1, so the log id is the batch number
    plus the batch counts of the feeds before it; only the per-feed counts
    (a handful of rows) are ranked, never the batches themselves.
    """
    counts = batches.groupBy("feed").agg((F.max("batch_no") + 1).alias("_n"))
    w = Window.orderBy("feed").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("feed", "_off")
    ids = batches.select("feed", "batch_no").distinct().join(F.broadcast(offsets), "feed")
    stamp = F.date_format(F.lit(created_at).cast("timestamp_ntz"), "yyyyMMdd_HHmmss")
    log_id = (F.col("_off") + F.col("batch_no") + 1).cast("long")
    name = F.concat(F.lit(folder), F.translate("feed", "/", "-"), F.lit("_"), log_id.cast("string"),
                    F.lit("_"), stamp, F.lit(".xml"))
    return ids.select("feed", "batch_no", log_id.alias("log_id"), name.alias("file_name"))


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_log(assign_export_batches(spark, data_dir), "2025-12-31 23:59:58")


DELIVERY_MANIFEST_SQL = f"""
WITH q AS ({PENDING_QUEUE_SQL}),
counts AS (SELECT feed, CAST(ceil(count(*) / 499.0) AS BIGINT) AS n FROM q WHERE feed <> 'WAREHOUSES' GROUP BY feed),
b AS (SELECT feed, CAST(unnest(range(n)) AS INTEGER) AS batch_no FROM counts),
r AS (SELECT feed, batch_no, CAST(row_number() OVER (ORDER BY feed, batch_no) AS BIGINT) AS log_id FROM b)
SELECT feed, batch_no, log_id,
       'IN/' || replace(feed, '/', '-') || '_' || CAST(log_id AS VARCHAR) || '_20251231_235958.xml' AS file_name
FROM r
"""


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog of the pending queue per feed, for watching the exports.

    Pending keys in all and by operation, the oldest pending change (its seq
    and change time) and the number of export batches the keys need; stock
    is batched by (item, warehouse) pair, so its batch count is left NULL.
    The queue is aggregated per feed before the change time is looked up,
    so the lookup joins one row per feed to the change feed.
    """
    t = Tables(spark, data_dir)
    per_feed = capture.pending_queue(t.row_changes).groupBy("feed").agg(
        F.count(F.lit(1)).cast("int").alias("pending"),
        F.count(F.when(F.col("op") == "INSERT", 1)).cast("int").alias("inserts"),
        F.count(F.when(F.col("op") == "UPDATE", 1)).cast("int").alias("updates"),
        F.count(F.when(F.col("op") == "DELETE", 1)).cast("int").alias("deletes"),
        F.min("first_seq").alias("oldest_seq"))
    times = t.row_changes.select(F.col("seq").alias("oldest_seq"), F.col("ts").alias("oldest_change_at"))
    batches = F.when(F.col("feed") != "WAREHOUSES",
                     F.ceil(F.col("pending") / F.lit(EXPORT_BATCH_SIZE)).cast("int"))
    return (per_feed.join(times, "oldest_seq", "left")
            .select("feed", "pending", "inserts", "updates", "deletes", "oldest_seq", "oldest_change_at",
                    batches.alias("batches")))


QUEUE_BACKLOG_SQL = f"""
WITH q AS ({PENDING_QUEUE_SQL}),
f AS (SELECT feed, CAST(count(*) AS INTEGER) AS pending,
             CAST(count(*) FILTER (WHERE op = 'INSERT') AS INTEGER) AS inserts,
             CAST(count(*) FILTER (WHERE op = 'UPDATE') AS INTEGER) AS updates,
             CAST(count(*) FILTER (WHERE op = 'DELETE') AS INTEGER) AS deletes,
             min(first_seq) AS oldest_seq
      FROM q GROUP BY feed)
SELECT f.feed, f.pending, f.inserts, f.updates, f.deletes, f.oldest_seq, c.ts AS oldest_change_at,
       CASE WHEN f.feed <> 'WAREHOUSES' THEN CAST(ceil(f.pending / {EXPORT_BATCH_SIZE}) AS INTEGER) END AS batches
FROM f LEFT JOIN row_changes c ON c.seq = f.oldest_seq
"""


def capture_fanout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of the further feeds that one change dirties."""
    t = Tables(spark, data_dir)
    return capture.fanout_signals(t.row_changes, t.contractors, t.group_link_changes, t.customer_group_links,
                                  feeds.groups_below(t.contractor_groups), t.sales_reps)


CAPTURE_FANOUT_SIGNALS_SQL = """
WITH RECURSIVE sub(id) AS (
  SELECT id FROM contractor_groups WHERE id = 63
  UNION
  SELECT g.id FROM sub s JOIN contractor_groups g ON g.parent_id = s.id),
d AS (SELECT g.id, substr(g.name, 1, 3) AS district FROM contractor_groups g WHERE g.id IN (SELECT id FROM sub)),
moved AS (SELECT * FROM group_link_changes WHERE op <> 'U' OR old_customer_id IS DISTINCT FROM new_customer_id
                                              OR old_group_id IS DISTINCT FROM new_group_id)
SELECT source, seq, 'SUPPORT_FUNDS' AS feed, row_id AS key, CASE op WHEN 'D' THEN 'DELETE' ELSE 'UPDATE' END AS op
FROM row_changes WHERE source = 'sales_invoices'
UNION
SELECT r.source, r.seq, CASE WHEN contains(c.contract_label, 'UM IND') THEN 'TRADE_CONTRACTS_INDIVIDUAL'
                             ELSE 'TRADE_CONTRACTS' END, r.row_id, 'UPDATE'
FROM row_changes r JOIN contractors c ON c.id = r.row_id AND c.contract_label <> ''
WHERE r.source = 'contractors' AND (r.op = 'I' OR r.op = 'U' AND r.before IS DISTINCT FROM r.after)
UNION
SELECT 'group_links', m.seq, 'SALES_REPRESENTATIVES', r.id, 'INSERT'
FROM moved m JOIN d ON d.id IN (m.old_group_id, m.new_group_id) JOIN sales_reps r ON r.district = d.district
UNION
SELECT 'group_links', m.seq, 'SALES_REPRESENTATIVES', r.id, 'INSERT'
FROM moved m JOIN customer_group_links l ON l.customer_id IN (m.old_customer_id, m.new_customer_id)
JOIN d ON d.id = l.group_id JOIN sales_reps r ON r.district = d.district AND r.is_active = 'T'
"""
