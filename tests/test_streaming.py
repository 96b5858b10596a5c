"""Streaming jobs agree with their batch forms over any micro-batch split and
survive a restart.  Inputs are the sf0.001 tables cut into several files by
arrival order, so each file lands as its own micro-batch."""

from __future__ import annotations

import itertools
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldsync.jobs import inbound as inbound_jobs
from fieldsync.plans import capture
from fieldsync.sources.tables import Tables
from fieldsync.streaming import jobs as streaming
from fieldsync.streaming import queue


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def split_table(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files of consecutive ``order_col`` ranges."""
    os.makedirs(folder, exist_ok=True)
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(order_col)) - 1)
    size = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        part = ranked.where((F.col("_r") >= i * size) & (F.col("_r") < (i + 1) * size)).drop("_r")
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(paths, inbox, upto):
    """Move the first ``upto`` prepared files into the watched folder."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, os.path.basename(p) + f)):
                os.link(os.path.join(p, f), os.path.join(inbox, os.path.basename(p) + f))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("before", [False, True])
def test_pending_signal_equals_a_fold_one_by_one(before):
    for n in range(1, 8):
        for deletes in itertools.product([False, True], repeat=n):
            entry = queue.UNCHANGED if before else queue.EMPTY
            for i, delete in enumerate(deletes):
                if entry == queue.EMPTY:
                    entry = i
                elif delete:
                    entry = queue.EMPTY
            assert queue.pending_signal(before, np.array(deletes)) == entry, deletes


class Entry:
    """A state entry held in memory for the test."""
    value = None
    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None


def test_neighbouring_keys_share_an_entry_and_keep_their_own_signals():
    rng, entry, queued, expected, seq = np.random.default_rng(5), Entry(), {}, {}, 0
    for _ in range(30):
        signals = [(int(key), seq + i, int(op)) for i, (key, op) in enumerate(zip(rng.integers(-4, 0, 9), rng.integers(0, 3, 9)))]
        seq += len(signals)
        for key, at, op in signals:
            if key not in expected:
                expected[key] = at * 4 + op
            elif queue.OPS[op] == queue.DELETE:
                del expected[key]
        rows = pd.DataFrame([(key, at * 4 + op) for key, at, op in signals[::-1]], columns=["key", "signal"])
        for found in queue._fold(("ITEMS", -1), iter([rows[:5], rows[5:]]), entry):
            for key, signal in zip(found["key"], found["signal"]):
                queued[key] = None if pd.isna(signal) else int(signal)
        assert {key: signal for key, signal in queued.items() if signal is not None} == expected
        assert entry.exists == bool(expected)


@pytest.mark.parametrize("merge_every", [2, 50])
def test_queue_stream_equals_batch_fold_across_restart(spark, small_dir, monkeypatch, merge_every):
    monkeypatch.setattr(queue, "MERGE_EVERY", merge_every)
    work = tempfile.mkdtemp(prefix="fieldsync-test-")
    changes = Tables(spark, small_dir).row_changes
    prepared = split_table(spark, changes, "seq", 4, os.path.join(work, "prepared"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    state = os.path.join(work, "state")
    land(prepared, inbox, 2)
    queue.pending_queue_stream(spark, inbox, state, files_per_trigger=1)
    land(prepared, inbox, 4)
    got = queue.pending_queue_stream(spark, inbox, state, files_per_trigger=1)
    expected = capture.pending_queue(changes)
    assert rows(got, "feed", "key", "op", "first_seq") == rows(expected, "feed", "key", "op", "first_seq")
    # running again with nothing new changes nothing
    again = queue.pending_queue_stream(spark, inbox, state, files_per_trigger=1)
    assert rows(again, "feed", "key", "op", "first_seq") == rows(expected, "feed", "key", "op", "first_seq")


def test_receipt_stream_catches_duplicates_across_batches(spark, small_dir, data_root):
    data = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="fieldsync-test-")
    t = Tables(spark, data)
    prepared = split_table(spark, t.inbound_messages, "received_at", 5, os.path.join(work, "prepared"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    land(prepared, inbox, 5)
    got = streaming.cash_receipts_stream(spark, inbox, t.sales_reps, t.contractors,
                                         os.path.join(work, "state"), files_per_trigger=1)
    expected = inbound_jobs.validate_cash_receipts(spark, data)
    assert rows(got, "msg_id", "status", "error", "existing_kp") == \
        rows(expected, "msg_id", "status", "error", "existing_kp")


def test_inbox_lands_each_file_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="fieldsync-test-")
    msgs = Tables(spark, small_dir).inbound_messages
    prepared = split_table(spark, msgs, "msg_id", 3, os.path.join(work, "prepared"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    state = os.path.join(work, "state")
    land(prepared, inbox, 2)
    streaming.ingest_inbox_stream(spark, inbox, state, files_per_trigger=1)
    land(prepared, inbox, 3)
    log = streaming.ingest_inbox_stream(spark, inbox, state, files_per_trigger=1)
    assert log.count() == log.select("msg_id").distinct().count() == \
        msgs.where(F.col("file_name").contains(".xml")).count()


def test_export_stream_resumes_after_a_stop_behind_the_written_documents(spark, small_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="fieldsync-test-")
    t = Tables(spark, small_dir)
    prepared = split_table(spark, t.row_changes, "seq", 2, os.path.join(work, "prepared"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    land(prepared, inbox, 2)
    write = streaming.write_batch

    def stop(df, state_dir, table, batch_id):
        if table == "exported":
            raise RuntimeError("stopped for the test")
        write(df, state_dir, table, batch_id)

    def outcome(state):
        log = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(state, "log"))
        texts = spark.read.option("recursiveFileLookup", "true").text(os.path.join(state, "files"))
        return rows(log, "run", "feed", "batch_no", "rows", "status"), rows(texts, "value")

    stopped, whole = os.path.join(work, "stopped"), os.path.join(work, "whole")
    monkeypatch.setattr(streaming, "write_batch", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        streaming.export_feeds_stream(spark, inbox, t, stopped, files_per_trigger=1)
    monkeypatch.setattr(streaming, "write_batch", write)
    resumed = streaming.export_feeds_stream(spark, inbox, t, stopped, files_per_trigger=1)
    expected = streaming.export_feeds_stream(spark, inbox, t, whole, files_per_trigger=1)
    assert rows(resumed, "feed", "key", "last_seq") == rows(expected, "feed", "key", "last_seq")
    assert outcome(stopped) == outcome(whole)
    # the rows of every feed are built once and stored: documents and log come from there
    for feed in streaming.ENABLED_FEEDS:
        stored = spark.read.parquet(os.path.join(whole, "documents", feed))
        log = spark.read.parquet(os.path.join(whole, "log", feed))
        assert stored.count() == (log.agg(F.sum("rows")).first()[0] or 0)
