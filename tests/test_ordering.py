"""In-order ranks and running maxima split by bucket, checked against a
plain per-group computation in pandas.  The rows are made up for the test:
one hot group holds most of them, orders tie, and some values are NULL."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from fieldsync.operators.ordering import rank_in_order, running_max_in_order
from fieldsync.operators.queue import number_within_buckets


def _rows(n=2000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.7 else f"g{rnd.randrange(20)}"
        t = rnd.randrange(300)                       # ties are common
        v = None if rnd.random() < 0.1 else rnd.randrange(-50, 1000)
        rows.append((i, g, t, v))
    return rows


def test_rank_in_order_matches_plain_rank(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, t int, v int")
    got = {r.id: r.rank for r in rank_in_order(df, ["g"], [F.col("t"), F.col("id")],
                                               F.floor(F.col("t") / 7)).collect()}
    p = pd.DataFrame(rows, columns=["id", "g", "t", "v"]).sort_values(["g", "t", "id"])
    p["rank"] = p.groupby("g").cumcount() + 1
    assert got == dict(zip(p.id, p["rank"]))


def test_running_max_skips_nulls_across_buckets(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "id long, g string, t int, v int")
    got = {r.id: r.m for r in running_max_in_order(df, ["g"], [F.col("t"), F.col("id")],
                                                   F.floor(F.col("t") / 13), "v", "m").collect()}
    p = pd.DataFrame(rows, columns=["id", "g", "t", "v"]).sort_values(["g", "t", "id"])
    # the largest non-NULL value so far; a NULL row keeps the earlier maximum
    p["m"] = p.groupby("g")["v"].cummax()
    p["m"] = p.groupby("g")["m"].ffill()
    expected = {i: (None if pd.isna(m) else int(m)) for i, m in zip(p.id, p.m)}
    assert got == expected


def test_number_within_buckets_is_dense_per_group(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame([(g, i) for i, g, _, _ in rows], "g string, k long")
    out = number_within_buckets(df, ["g"], ["k"], buckets=16).toPandas()
    for _, part in out.groupby("g"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
