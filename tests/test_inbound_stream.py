"""The inbound stream leaves the tables of the batch jobs, however it is cut and wherever it stops."""

from __future__ import annotations

import os
import tempfile

import pytest

from fieldsync.jobs import applied
from fieldsync.jobs import inbound as jobs
from fieldsync.sources.tables import Tables
from fieldsync.streaming import inbound as streaming
from fieldsync.streaming.keyed import KeyedTables
from tests.test_streaming import land, rows, split_table


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def expected(spark, data):
    return {
        "outcomes": rows(jobs.process_inbound_messages(spark, data), "msg_id", "msg_type", "status", "error"),
        "replies": rows(jobs.acknowledge_messages(spark, data), "msg_id", "path", "original_id", "erp_symbol"),
        "orders": _sorted(applied.apply_order_messages(spark, data)),
        "customers": _sorted(applied.apply_customer_messages(spark, data)),
        "reports": _sorted(applied.apply_cash_receipts(spark, data)),
    }


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)


def _results(spark, state, outcomes):
    return {
        "outcomes": rows(outcomes, "msg_id", "msg_type", "status", "error"),
        "replies": rows(spark.read.parquet(os.path.join(state, "replies")), "msg_id", "path", "original_id", "erp_symbol"),
        "orders": _sorted(streaming.orders_now(spark, state)),
        "customers": _sorted(streaming.customers_now(spark, state)),
        "reports": _sorted(streaming.cash_reports_now(spark, state)),
    }


@pytest.mark.parametrize("parts, stop_at", [(1, None), (3, "reply files"), (2, "commit")])
def test_stream_leaves_the_tables_of_the_batch_jobs(spark, data, expected, monkeypatch, parts, stop_at):
    work = tempfile.mkdtemp(prefix="fieldsync-test-")
    t = Tables(spark, data)
    inbox, state = os.path.join(work, "inbox"), os.path.join(work, "state")
    os.makedirs(inbox)
    prepared = split_table(spark, t.inbound_messages, "received_at", parts, os.path.join(work, "prepared"))
    if stop_at:
        # The first attempt ends with its tables partly written, and the same batch runs again.
        def stop(*args):
            raise RuntimeError("stopped for the test")

        land(prepared, inbox, 1)
        with monkeypatch.context() as broken:
            broken.setattr(*((streaming, "write_files") if stop_at == "reply files" else (KeyedTables, "commit")), stop)
            with pytest.raises(Exception, match="stopped for the test"):
                streaming.inbound_processing_stream(spark, inbox, t, state)
        streaming.inbound_processing_stream(spark, inbox, t, state)
    land(prepared, inbox, parts)
    outcomes = streaming.inbound_processing_stream(spark, inbox, t, state, files_per_trigger=1)
    found = _results(spark, state, outcomes)
    for name, want in expected.items():
        assert found[name] == want, name
    files = {os.path.relpath(os.path.join(top, f), os.path.join(state, "reply-files"))
             for top, _, names in os.walk(os.path.join(state, "reply-files")) for f in names if not f.startswith(".")}
    assert files == {path for _, path, _, _ in want_paths(expected)}


def want_paths(expected):
    return [r for r in expected["replies"] if r[1] is not None]
