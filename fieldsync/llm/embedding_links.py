"""Near-duplicate embeddings, found through binary codes of rotated vectors.

A vector's code is the signs of its coordinates after a random rotation. The
share of the vector's length that the signs keep is stored with it and corrects
the inner product of a code with another vector into an unbiased estimate, whose
error has a known spread. Only pairs whose estimates may reach the limit are
recomputed in double precision.

Vectors meet in cells: the place and sign of the largest coordinates after more
rotations. A pair at the limit shares a cell of a table with a chance that is
measured beforehand, and as many tables are made as such a pair needs to be
found 199 times out of 200. A small table of vectors is one cell. Cells that
outgrow a task are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.llm.common import first_connected, small_side, stored
from fieldsync.llm.near_duplicates import components

SIMILAR = 0.9
MISSED = 0.005       # share of pairs at the limit that no table brings together
CELL = 512           # vectors a cell on average
BLOCK = 2048         # vectors that are compared at once
SURE = 1.9           # width of the estimates' bounds; at the limit an error exceeds it once in 70,000 times
_SEED = 20240607


def _rotation(size: int, number: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng((_SEED, size, number)).normal(size=(size, size)))[0]


def _cell_ids(unit: np.ndarray, table: int, rounds: int, places: int) -> np.ndarray:
    """The cell of every row: in each round, which of some rotated coordinates is largest, and its sign."""
    cell = np.zeros(len(unit), np.int64)
    for k in range(rounds):
        turned = unit @ _rotation(unit.shape[1], 1 + table * rounds + k)[:, :places]
        top = np.abs(turned).argmax(axis=1)
        cell = cell * (2 * places) + 2 * top + (turned[np.arange(len(unit)), top] > 0)
    return cell


def plan_cells(vectors: int, size: int) -> tuple[int, int, int]:
    """Tables, rounds and coordinates a round for so many vectors of ``size`` entries."""
    cells = vectors / CELL
    if cells <= 2 or size == 1:
        return 1, 0, 1
    rounds = math.ceil(math.log(cells) / math.log(2 * size))
    places = min(size, math.ceil(cells**(1 / rounds) / 2))
    # How often do two vectors at the limit share a cell? Rotations make all such pairs alike.
    a, b = np.random.default_rng(_SEED).normal(size=(2, 4000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = SIMILAR * a + math.sqrt(1 - SIMILAR**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    together = np.mean([np.mean(_cell_ids(a, t, rounds, places) == _cell_ids(b, t, rounds, places)) for t in range(5)])
    return math.ceil(math.log(MISSED) / math.log(1 - together)), rounds, places


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large or small entries in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _coded(vectors: DataFrame, layouts: dict[int, tuple[int, int, int]]) -> DataFrame:
    """Per vector and table its cell, with the code, its correction and the rotated vector in 8-bit steps."""
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["embedding"].str.len()):
                unit = _unit(some["embedding"])
                turned = unit @ _rotation(size, 0)
                step = np.abs(turned).max(axis=1) / 127
                tables, rounds, places = layouts[size]
                yield pd.DataFrame({
                    "node": some["node"], "size": size,
                    "cells": list(np.stack([_cell_ids(unit, t, rounds, places) for t in range(tables)], axis=1)),
                    "code": [x.tobytes() for x in np.packbits(turned > 0, axis=1)],
                    "kept": np.abs(turned).sum(axis=1) / math.sqrt(size), "step": step,
                    "levels": [x.tobytes() for x in np.rint(turned / step[:, None]).astype(np.int8)]})

    return vectors.mapInPandas(coded, "node long, size int, cells array<long>, code binary, kept double, "
                                      "step double, levels binary")


def _possible(group: pd.DataFrame) -> pd.DataFrame:
    """The members of a cell that may have a link there, by the bounds of the estimates."""
    size = int(group["size"].iloc[0])
    signs = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in group["code"]]), axis=1, count=size)
    signs = signs.astype(np.float32) * 2 - 1
    levels = np.stack([np.frombuffer(x, np.int8) for x in group["levels"]]).astype(np.float32)
    kept, step = group["kept"].to_numpy(), group["step"].to_numpy()
    spread = SURE * np.sqrt(np.maximum(1 - kept**2, 0) / max(size - 1, 1)) + step.max() / 2 * math.sqrt(size)
    least = ((SIMILAR * kept - spread) * math.sqrt(size)).astype(np.float32)  # of the code's raw product
    levels *= step[:, None].astype(np.float32)
    part, one = group["part"].to_numpy(), group["lo"].iloc[0] == group["hi"].iloc[0]
    found = np.zeros(len(group), bool)
    for start in range(0, len(group), 512):
        rows = slice(start, start + 512)
        may = signs[rows] @ levels.T >= least[rows, None]
        may &= levels[rows] @ signs.T >= least[None, :]
        may &= np.arange(len(group))[rows, None] != np.arange(len(group)) if one else part[rows, None] != part
        found[rows] = may.any(axis=1)
    return group.loc[found, ["table", "cell", "lo", "hi", "part", "node"]]


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    """Links of a cell's members, compared exactly; pairs that share an earlier table's cell count there."""
    table, one = int(group["table"].iloc[0]), group["lo"].iloc[0] == group["hi"].iloc[0]
    unit, part = _unit(group["embedding"]), group["part"].to_numpy()
    cells, copies = np.stack(group["cells"].to_list()), group["copies"].to_numpy()
    linked = np.zeros((len(group), len(group)), bool)
    for start in range(0, len(group), 512):
        rows = slice(start, start + 512)
        near = unit[rows] @ unit.T >= SIMILAR
        near &= np.arange(len(group))[rows, None] != np.arange(len(group)) if one else part[rows, None] != part
        for t in range(table):
            near &= cells[rows, t, None] != cells[:, t]
        linked[rows] = near
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "n_links": linked @ copies, "other": nodes[first_connected(linked)]})[linked.any(axis=1)]


def link_embeddings(embeddings: DataFrame) -> DataFrame:
    """Per vector the number of others at a cosine of 0.9 or more, and the smallest id that links reach.

    One row per input row: ``vec_id``, ``n_links``, ``component_id`` and
    ``kept``, which marks the row that stands for its component. Vectors that are
    null, empty or zero, or hold null or non-finite entries, link with nothing,
    nor do vectors of different lengths. Rows without an id have no component
    and are not compared. Rows that repeat an id are vectors of their own, and
    rows that repeat a vector are links of each other.
    """
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
              & F.exists("embedding", lambda c: c != 0))
    keys = [F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(f"key{k}") for k in range(2)]
    rows = stored(embeddings.select("vec_id", *keys, F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    vectors = stored(rows.where("key0 is not null").groupBy("key0", "key1").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().collect()
    codes = stored(_coded(vectors.select("node", "embedding"), {
        row["size"]: plan_cells(row["count"], row["size"]) for row in sizes}), "codes")

    members = codes.select("node", "size", "code", "kept", "step", "levels",
                           F.posexplode("cells").alias("table", "cell"))
    large = members.groupBy("size", "table", "cell").count().where(F.col("count") > BLOCK).select(
        "size", "table", "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    placed = (members.join(small_side(large, large.count(), 64), ["size", "table", "cell"], "left")
              .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumns({"lo": F.least("part", "with"), "hi": F.greatest("part", "with")}))
    block = ["table", "cell", "lo", "hi"]
    possible = stored(placed.groupBy("size", *block).applyInPandas(
        _possible, "table int, cell long, lo int, hi int, part int, node long"), "possible-links")
    exact = possible.join(vectors.select("node", "embedding", "copies"), "node").join(
        codes.select("node", "size", "cells"), "node")
    found = stored(exact.groupBy("size", *block).applyInPandas(_linked, "node long, n_links long, other long"), "links")

    labels = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    grouped = (vectors.select("node", "key0", "key1", "copies", "first").join(counts, "node", "left")
               .join(labels.withColumnRenamed("id", "node"), "node", "left"))
    lowest = grouped.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    grouped = grouped.join(lowest, "component", "left").select(
        "key0", "key1", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("lowest", "first").alias("component_id"))
    return rows.select("vec_id", "key0", "key1").join(grouped, ["key0", "key1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
