"""Lookups of related rows: single matches, rows in force, unknown references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.functions.columns import valid_at


def lookup_one(df: DataFrame, dim: DataFrame, on: list[str], value: str, name: str,
               default=None) -> DataFrame:
    """Attach ``dim.value`` matched on ``on`` as ``name``.

    No match gives ``default``; several matches would make a scalar lookup
    fail, so instead ``<name>_matches`` counts them and the value is NULL,
    which lets the caller quarantine those rows alone.
    """
    agg = dim.groupBy(*on).agg(F.count(F.lit(1)).alias(f"{name}_matches"), F.first(value).alias("_v"))
    j = df.join(agg, on, "left").withColumn(f"{name}_matches",
                                             F.coalesce(F.col(f"{name}_matches"), F.lit(0)).cast("int"))
    found = F.when(F.col(f"{name}_matches") == 1, F.col("_v"))
    if default is not None:
        found = F.when(F.col(f"{name}_matches") == 0, F.lit(default)).otherwise(found)
    return j.withColumn(name, found).drop("_v")


def flag_exists(df: DataFrame, other: DataFrame, on: list[str], name: str, as_of,
                start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """``name`` is T when a row of ``other`` with the same ``on`` values is in
    force on ``as_of`` (inclusive ends, open NULL end), else N."""
    live = other.where(valid_at(start, end, as_of)).select(*on).distinct().withColumn("_hit", F.lit(True))
    return df.join(live, on, "left").withColumn(
        name, F.when(F.col("_hit"), "T").otherwise("N")).drop("_hit")


def missing_references(df: DataFrame, dim: DataFrame, on: dict[str, str], error: str) -> DataFrame:
    """Rows of ``df`` naming an entity that ``dim`` does not hold (NULL
    references are not checked), with ``error`` as their error code."""
    cond = None
    for left, right in on.items():
        c = df[left] == dim[right]
        cond = c if cond is None else cond & c
    known = df.join(dim.select(*on.values()), cond, "left_anti")
    not_null = None
    for left in on:
        c = F.col(left).isNotNull()
        not_null = c if not_null is None else not_null & c
    return known.where(not_null).withColumn("error", F.lit(error))
