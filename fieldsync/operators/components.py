"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.session import scratch_path


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with a > b, after every node has linked its larger and then its smaller neighbours to the smallest."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return moved.union(smallest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every node that has a link to another; a component is named by its smallest id.

    ``links`` has two columns of ids, in any order and repeated at will.  A step
    joins links with one row per node, and long chains shrink fast: the number of
    steps grows with the logarithm of the nodes.  Each step is stored in the
    shared folder.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        path = scratch_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before, links = now, _to_smallest(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
