"""Exact in-order numbering and running maxima without one task per group.

``row_number().over(partitionBy(g).orderBy(t))`` sends a whole group to one
task, and some groups (one register, one order template, all new customers)
can hold most of the rows.  Both operators here split each group further by a
*bucket* that is monotone in the order (an hour of the arrival time, say):
rows are ranked or maximised within (group, bucket), and each bucket adds the
count or maximum of all earlier buckets of its group, taken from a table of
one row per (group, bucket) that Spark aggregates first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts) -> Column:
    """Hours since the epoch: a monotone coarsening of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(3_600_000_000)).cast("long")


def rank_in_order(df: DataFrame, group: list[str], order: list[Column], bucket: Column,
                  name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``group`` by
    ``order``; ``bucket`` must never decrease along ``order``."""
    b = df.withColumn("_bucket", bucket)
    g = group or []
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*g, "_bucket").orderBy(*order)))
    # Counted from the numbered rows: both branches read one shuffle.
    counts = numbered.groupBy(*g, "_bucket").agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (numbered.join(offsets, [*g, "_bucket"])
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_off"))


def running_max_in_order(df: DataFrame, group: list[str], order: list[Column], bucket: Column,
                         value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among this row and all rows before
    it in its ``group`` by ``order`` (NULLs skipped)."""
    b = df.withColumn("_bucket", bucket)
    running = Window.partitionBy(*group, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.max(value).over(running))
    per_bucket = local.groupBy(*group, "_bucket").agg(F.max("_local").alias("_bmax"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_prev", F.max("_bmax").over(before)).drop("_bmax")
    return (local.join(carried, [*group, "_bucket"])
            .withColumn(name, F.greatest(F.col("_local"), F.col("_prev")))
            .drop("_bucket", "_local", "_prev"))
