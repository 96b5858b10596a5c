"""Keyed tables that one micro-batch changes together.

Every table is cut into buckets by its key.  A micro-batch reads the buckets
that its keys fall into and writes them anew under its own id; all others stay
where an earlier batch has put them.  The list of current buckets of all tables
is written last.  Until then readers see the tables of the batch before, and a
batch that is run again starts from those and replaces what it had written.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest id among the ``batch_id=<n>`` folders of a path, -1 if there is none."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(top):
        return -1
    names = [s.getPath().getName() for s in store.listStatus(top)]
    return max((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), default=-1)


class KeyedTables:
    """The tables below ``folder`` as batch ``batch_id`` finds and changes them.

    Without a batch id they are those of the last committed batch.  ``buckets``
    must stay the same for the life of the folder; take more for larger tables.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_id: int | None = None, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.batch_id = last_batch(spark, self._path("commits")) + 1 if batch_id is None else batch_id
        self.current: dict[str, dict[int, int]] = defaultdict(dict)
        if self.batch_id > 0:
            for row in spark.read.parquet(self._path("commits", self.batch_id - 1)).collect():
                self.current[row["table"]][row["bucket"]] = row["version"]

    def _path(self, name: str, batch_id: int | None = None) -> str:
        return os.path.join(self.folder, name, *([] if batch_id is None else [f"batch_id={batch_id}"]))

    def _bucket(self, key: list[str]) -> Column:
        return F.pmod(F.xxhash64(F.lit(0), *key), F.lit(self.buckets)).cast("int")

    def read(self, table: str, schema: str, keys: DataFrame | None = None) -> DataFrame:
        """The rows of a table, or of those buckets that hold the rows of ``keys`` (key columns only, in their order)."""
        held = self.current[table]
        if keys is not None and held:
            wanted = {row[0] for row in keys.select(self._bucket(keys.columns)).distinct().collect()}
            held = {bucket: version for bucket, version in held.items() if bucket in wanted}
        paths = [f"{self._path(table, version)}/bucket={bucket}" for bucket, version in held.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Replace the buckets that ``rows`` fall into, and read them back.

        ``rows`` must hold every row that those buckets keep.
        """
        path = self._path(table, self.batch_id)
        placed = rows.withColumn("bucket", self._bucket(key))
        placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = self.spark.read.schema(placed.schema).parquet(path)
        for row in written.select("bucket").distinct().collect():
            self.current[table][row["bucket"]] = self.batch_id
        return written.drop("bucket")

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table that only grows, and read them back."""
        rows.write.mode("overwrite").parquet(self._path(table, self.batch_id))
        return self.spark.read.schema(rows.schema).parquet(self._path(table, self.batch_id))

    def previous(self, table: str, schema: str) -> DataFrame:
        """What the batch before this one has added to a table."""
        if self.batch_id < 1:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table, self.batch_id - 1))

    def commit(self) -> None:
        """Make this batch's buckets the current ones, for all tables at once."""
        rows = [(table, bucket, version) for table, held in self.current.items() for bucket, version in held.items()]
        self.spark.createDataFrame(rows, "table string, bucket int, version int").coalesce(1).write.mode(
            "overwrite").parquet(self._path("commits", self.batch_id))
