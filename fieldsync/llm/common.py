"""Helpers shared by the corpus operators: words, local bindings and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.session import scratch_path

# What separates words of letters, digits and characters beyond ASCII; A-Z are lowered before.
ALNUM_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# ASCII white space, which separates words that keep their punctuation.
SPACE_GAP = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Tables up to this size may be sent whole to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024
# Beyond so many files, tasks read several each.
MAX_FILE_TASKS = 50_000


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a higher-order function is otherwise evaluated
    again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words_of(text: Column, gap: str) -> Column:
    """The words of a text as an array; a null text has none.

    Splitting takes time in proportion to the text; extracting all matches
    copies the text once per match.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def array_total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v)


def gram_hashes(hashes: Column, size: int) -> Column:
    """Hash of every run of ``size`` consecutive entries, in order; none if there are fewer."""
    def gram(value: Column, i: Column) -> Column:
        return F.xxhash64(value, *[F.get(hashes, i + F.lit(k)) for k in range(1, size)])

    return F.slice(F.transform(hashes, gram), F.lit(1),
                   F.greatest(F.size(hashes) - F.lit(size - 1), F.lit(0)))


def stored(df: DataFrame, name: str, row_group: int | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a read, not a recomputation. Tasks
    read whole row groups; a size in bytes makes them smaller than usual.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    (df.write.option("parquet.block.size", row_group) if row_group else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Mark a join side for broadcast when its counted size is within the bound."""
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def first_connected(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric matrix of links, the first row that it is connected with."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        reach = np.array([i]) if first[i] < 0 else np.empty(0, int)
        while len(reach):
            first[reach] = i
            reach = np.flatnonzero(linked[reach].any(axis=0) & (first < 0))
    return first


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_files(files: DataFrame) -> DataFrame:
    """Deal a stored list of files over the cluster, one file to a task.

    The number is given because Spark otherwise joins rows as small as file
    names into a single task, whatever the files hold.
    """
    return files.repartition(min(max(files.count(), 1), MAX_FILE_TASKS))


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address, for tasks that write or read files themselves."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
