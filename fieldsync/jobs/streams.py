"""Streaming jobs over a table folder, run until everything available is consumed.

Each call keeps its checkpoint and state in a new folder inside the shared
folder (``spark.checkpoint.dir``); :mod:`fieldsync.streaming.jobs` takes
explicit folders for long-running deployments and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.jobs.inbound import PROCESS_INBOUND_MESSAGES_SQL, VALIDATE_CASH_RECEIPTS_SQL
from fieldsync.plans.queue_sql import PENDING_QUEUE_SQL
from fieldsync.session import scratch_path
from fieldsync.sources.tables import Tables
from fieldsync.streaming import inbound as streaming_inbound
from fieldsync.streaming import jobs as streaming
from fieldsync.streaming.queue import pending_queue_stream


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_pending_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending queue after the change feed has been read as a stream."""
    return pending_queue_stream(spark, _table(data_dir, "row_changes"), scratch_path(spark, "queue-stream"))


STREAM_PENDING_QUEUE_SQL = PENDING_QUEUE_SQL


def ingest_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    log = streaming.ingest_inbox_stream(spark, _table(data_dir, "inbound_messages"),
                                        scratch_path(spark, "inbox-stream"))
    return log.select("msg_id", "received_at", "folder", "file_name", "status", "error")


INGEST_INBOX_SQL = """
SELECT msg_id, received_at, folder, file_name,
       CASE WHEN coalesce(length(body), 0) = 0 THEN 'ERROR' ELSE 'READY' END AS status,
       CASE WHEN coalesce(length(body), 0) = 0 THEN 'EMPTY_FILE' END AS error
FROM inbound_messages WHERE contains(file_name, '.xml')
"""


def stream_cash_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = streaming.cash_receipts_stream(spark, _table(data_dir, "inbound_messages"), t.sales_reps,
                                         t.contractors, scratch_path(spark, "receipt-stream"))
    return out.select("msg_id", "status", "error", "existing_kp")


def stream_export_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.export_feeds_stream(spark, _table(data_dir, "row_changes"), Tables(spark, data_dir),
                                         scratch_path(spark, "export-stream"))


STREAM_EXPORT_FEEDS_SQL = f"""
SELECT feed, key, first_seq AS last_seq FROM ({PENDING_QUEUE_SQL}) q
"""


STREAM_CASH_RECEIPTS_SQL = f"""
SELECT msg_id, status, error, existing_kp FROM ({VALIDATE_CASH_RECEIPTS_SQL}) v
"""


def stream_inbound_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    out = streaming_inbound.inbound_processing_stream(spark, _table(data_dir, "inbound_messages"),
                                                      Tables(spark, data_dir), scratch_path(spark, "inbound-stream"))
    return out.select("msg_id", "msg_type", "status", "error")


STREAM_INBOUND_PROCESSING_SQL = PROCESS_INBOUND_MESSAGES_SQL
