"""XML documents and the incremental export run.

The invoices below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from fieldsync.sources.tables import Tables

ROW_SCHEMA = ("id long, symbol string, doc_date date, note string, "
              "lines array<struct<ordinal:int, item_name:string, quantity:string>>, batch long")


def invoices(spark):
    rows = [
        (1, "FS/1", dt.date(2025, 1, 2), "a & b <c>", [(1, "Śruba", "2"), (2, None, "1.5")], 0),
        (2, "FS/2", None, "", [], 0),
        (3, "FS/3", dt.date(2025, 3, 4), None, [(1, "", "7")], 1),
    ]
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_few_dirty_invoices_do_not_shuffle_all_settlements(spark, data_root):
    from fieldsync.plans import feeds

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    keys = t.sales_invoices.where("approved = 'T' and doc_type = 'FS'").select(F.col("id").alias("key")).limit(3)
    some = feeds.feed_invoices(t.sales_invoices, t.invoice_lines, t.settlements, keys=keys)
    some.collect()
    ran = some._jdf.queryExecution().executedPlan().toString()
    final = ran[ran.index("Final Plan"):ran.index("Initial Plan")]
    # every join that reads settlements is a broadcast join: the payments stay where they are scanned
    assert "SortMergeJoin" not in final and "LeftSemi" in final
    whole = feeds.feed_invoices(t.sales_invoices, t.invoice_lines, t.settlements)
    assert sorted(map(str, some.collect())) == sorted(map(str, whole.join(
        some.select("id"), "id", "left_semi").select(*some.columns).collect()))
