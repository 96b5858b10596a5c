"""First come, first served: hand out supply to demand in order.

Demand and supply of a group are laid end to end along one axis.  Where a
demand's stretch covers a supply's, that much passes from one to the other.
The ends of all stretches cut the axis into segments, each with one demand and
one supply, so there are never more results than rows.  A group with many rows
is split along the axis into ranges; each takes from its neighbours only where
the last segment ended and what the next one covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2000


def running_ends(df: DataFrame, group: list[str], order: list[Column], bucket: Column, amount: str) -> DataFrame:
    """Add ``end``: the sum of ``amount`` up to and including each row of its
    group, by ``order``; ``bucket`` must never decrease along ``order``."""
    local = df.withColumn("_bucket", bucket).withColumn("_local", F.sum(amount).over(
        Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    before = F.sum("_sum").over(Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    sums = (local.groupBy(*group, "_bucket").agg(F.max("_local").alias("_sum"))
            .withColumn("_before", F.coalesce(before, F.lit(0))).drop("_sum"))
    return (local.join(sums, [*group, "_bucket"])
            .withColumn("end", (F.col("_before") + F.col("_local")).cast("decimal(38,4)"))
            .drop("_bucket", "_local", "_before"))


def allocate_in_order(demand: DataFrame, supply: DataFrame, group: str) -> DataFrame:
    """``demand``, ``supply`` and ``quantity`` for every pair that shares a stretch.

    Both inputs have the ``group`` column, ``end`` from :func:`running_ends`
    over amounts above 0, and a struct that names the row, called ``demand`` or
    ``supply``.
    """
    ends = demand.select(group, "end", "demand").unionByName(supply.select(group, "end", "supply"), allowMissingColumns=True)
    extent = ends.groupBy(group).agg(F.max("end").alias("_all"), F.ceil(F.count("*") / ROWS_PER_RANGE).alias("_ranges"))
    ends = ends.join(extent, group).withColumn("_range", F.floor(
        F.col("end").cast("double") / F.col("_all").cast("double") * F.col("_ranges")).cast("long")).drop("_all", "_ranges")

    part = Window.partitionBy(group).orderBy("_range")
    sides = ("demand", "supply")
    first = {s: F.min_by(s, F.when(F.col(s).isNotNull(), F.col("end"))).alias(f"_first_{s}") for s in sides}
    later = {s: F.first(f"_first_{s}", ignorenulls=True).over(part.rowsBetween(1, Window.unboundedFollowing)) for s in sides}
    borders = (ends.groupBy(group, "_range").agg(F.max("end").alias("_last"), *first.values())
               .select(group, "_range", F.coalesce(F.lag("_last").over(part), F.lit(0)).alias("_start"),
                       *[later[s].alias(f"_later_{s}") for s in sides]))
    inside = Window.partitionBy(group, "_range").orderBy("end")
    following = inside.rowsBetween(0, Window.unboundedFollowing)
    segments = ends.join(borders, [group, "_range"]).select(
        (F.col("end") - F.coalesce(F.lag("end").over(inside), F.col("_start"))).cast("decimal(38,4)").alias("quantity"),
        *[F.coalesce(F.first(s, ignorenulls=True).over(following), F.col(f"_later_{s}")).alias(s) for s in sides])
    return segments.where("quantity > 0 and demand is not null and supply is not null")
