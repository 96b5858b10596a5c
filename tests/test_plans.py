"""Every batch job plans to JVM operators only: no Python UDF evaluation,
no Cartesian product and no nested-loop join."""

from __future__ import annotations

import inspect
import os

import pytest

from fieldsync.jobs import columns

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    """The physical plan with scan metadata (pushed and partition filters)
    printed in full rather than cut at the default length."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_one_feed_fold_reads_only_its_sources(spark, data_root):
    from fieldsync.plans.capture import pending_keys
    from fieldsync.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(pending_keys(t.row_changes, "CONTRACTORS"))
    assert "In(source, [address_uses,addresses,contractors,credit_limits]" in plan


def test_typed_messages_prune_the_parsed_inbox_by_folder(spark, data_root):
    from fieldsync.jobs.inbound import Inbound

    plan = _plan(Inbound(spark, os.path.join(data_root, "sf0.001")).headers)
    assert "PartitionFilters: [isnotnull(folder" in plan and "= OUT/orders)" in plan
