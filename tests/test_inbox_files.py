"""Messages read from files that are dropped into an inbox folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from fieldsync.jobs import inbound as jobs
from fieldsync.sources.files import inbox_files_stream
from fieldsync.sources.tables import Tables
from fieldsync.streaming.inbound import process_stream


def test_dropped_files_are_processed_once_and_archived(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    top = Path(tempfile.mkdtemp(prefix="fieldsync-test-"))
    inbox, archive, state = top / "inbox", top / "archive", str(top / "state")
    # the outcome of orders and customers does not depend on the order in which files arrive
    rows = Tables(spark, data).inbound_messages.where(
        "folder in ('OUT/new_customer', 'OUT/orders')").orderBy("folder", "msg_id").collect()
    assert len(rows) > 12
    want = {r.msg_id: (r.status, r.error) for r in jobs.process_inbound_messages(spark, data).collect()}

    def drop(some):
        for r in some:
            (inbox / r.folder).mkdir(parents=True, exist_ok=True)
            (inbox / r.folder / f"{r.msg_id}-{r.file_name}").write_text(r.body, encoding="utf-8", newline="")

    def run():
        stream = inbox_files_stream(spark, str(inbox), str(archive), files_per_trigger=8)
        return process_stream(stream, Tables(spark, data), state).collect()

    drop(rows[:12])
    # made up for the test: a file of white space only, one that is not UTF-8, and one of no length, which is passed over
    (inbox / "OUT/new_customer/blank.xml").write_bytes(b" ")
    (inbox / "OUT/new_customer/empty.xml").write_bytes(b"")
    (inbox / "OUT/new_customer/latin.xml").write_bytes("<NewCustomer>\u00f3</NewCustomer>".encode("latin-1"))
    assert len(run()) == 1 + sum(bool(r.body) for r in rows[:12])
    drop(rows[12:])
    found = run()
    assert {(r.status, r.error) for r in found if r.file_name == "blank.xml"} == {("ERROR", "MALFORMED")}
    found = [r for r in found if r.file_name != "blank.xml"]
    assert {int(r.file_name.split("-")[0]): (r.status, r.error) for r in found} == {
        r.msg_id: want[r.msg_id] for r in rows if r.body}
    assert len(found) == len({r.file_name for r in found})
    landed = spark.read.parquet(f"{state}/inbox").where("status = 'ERROR'")
    assert {r.file_name: r.error for r in landed.collect()} == {"latin.xml": "NOT_UTF8"}
    assert any(archive.rglob("*.xml"))
