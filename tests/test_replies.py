"""XML reply documents. The replies below are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET

from fieldsync.plans.applying import reply_documents
from fieldsync.sources.files import write_files

T = dt.datetime(2025, 3, 4, 5, 6, 7, 890000)
REPLIES = [
    (1, "ORDER_RESPONSE", "IN/responses/orders/order_a.xml", "ORDER_NUMBER", "Ż & <1>", "PROCESSED", None, "ZS/2025/1", T),
    (2, "NEW_CONTRACTORS_RESPONSE", "IN/responses/contractors/contractor_b.xml", "MOBIZID", "M1", "PROCESSED", None, "NKKX1", T),
    (3, "CASH_RECEIPTS_RESPONSE", "IN/responses/new_kp/new_kp_c.xml", "ORDER_NUMBER", None, "ERROR", "MALFORMED", None, T),
    (4, None, None, "ORDER_NUMBER", None, "ERROR", "UNKNOWN_TYPE", None, T),
]


def test_reply_documents_read_back_and_are_written_once(spark, tmp_path):
    replies = spark.createDataFrame(REPLIES, "msg_id long, reply_type string, path string, id_tag string, original_id string, "
                                             "status string, error string, erp_symbol string, received_at timestamp_ntz")
    outcomes = spark.createDataFrame([(i, f"f{i}.xml") for i in range(1, 5)], "msg_id long, file_name string")
    documents = reply_documents(replies, outcomes)
    for _ in range(2):
        write_files(documents, str(tmp_path))
    got = {}
    for r in documents.collect():
        root = ET.fromstring(r.document)
        assert ET.parse(os.path.join(tmp_path, r.path)).getroot().tag == root.tag
        got[r.msg_id] = (root.tag, [(e.tag, e.text) for e in root if e.tag != "PROCESSED_DATE"])
    log = ("LOG_DATE", "2025-03-04 05:06:07")
    assert got == {
        1: ("ORDER_RESPONSE", [("ORDER_NUMBER", "Ż & <1>"), ("STATUS", "PROCESSED"), log, ("FILE_NAME", "f1.xml"),
                               ("ERP_ORDER_SYMBOL", "ZS/2025/1")]),
        2: ("NEW_CONTRACTORS_RESPONSE", [("MOBIZID", "M1"), ("STATUS", "PROCESSED"), log, ("FILE_NAME", "f2.xml"),
                                         ("ERP_CONTRACTOR_SYMBOL", "NKKX1")]),
        3: ("CASH_RECEIPTS_RESPONSE", [("STATUS", "ERROR"), log, ("FILE_NAME", "f3.xml"), ("ERROR_MESSAGE", "MALFORMED")]),
    }
