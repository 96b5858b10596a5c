"""The pending-queue fold and batch cutting."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fieldsync.operators.queue import (
    assign_batches, assign_group_batches, fold_signals, pending_as_signals,
)

OPS = ["INSERT", "UPDATE", "DELETE"]


def sequential_fold(signals):
    """Apply signals one by one: the rule the queue must follow."""
    state = {}
    for feed, key, seq, op in sorted(signals, key=lambda s: s[2]):
        k = (feed, key)
        if k not in state:
            state[k] = (op, seq)
        elif op == "DELETE":
            del state[k]
    return {(f, k, op, seq) for (f, k), (op, seq) in state.items()}


def run_fold(spark, signals, chunk):
    df = spark.createDataFrame(signals, "feed string, key long, seq long, op string")
    return {tuple(r) for r in fold_signals(df, chunk=chunk).select("feed", "key", "op", "first_seq").collect()}


@pytest.mark.parametrize("case,expected", [
    ("I,U", "INSERT"), ("U,D", None), ("D", "DELETE"), ("D,U", "DELETE"),
    ("U,D,I", "INSERT"), ("U,D,D", "DELETE"), ("D,D", None), ("U,D,D,D", None),
])
def test_worked_sequences(spark, case, expected):
    letter = {"I": "INSERT", "U": "UPDATE", "D": "DELETE"}
    signals = [("F", 1, i, letter[c]) for i, c in enumerate(case.split(","))]
    got = run_fold(spark, signals, chunk=1 << 20)
    assert {r[2] for r in got} == ({expected} if expected else set())


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 1 << 20])
def test_fold_matches_sequential_rule(spark, chunk):
    rng = random.Random(chunk)
    signals = []
    seq = 0
    for key in range(200):
        for _ in range(rng.randint(1, 12)):
            seq += rng.randint(1, 3)
            signals.append(("A" if key % 3 else "B", key % 40, seq, rng.choice(OPS + ["DELETE"])))
    assert run_fold(spark, signals, chunk) == sequential_fold(signals)


def test_all_short_sequences(spark):
    """Every sequence of length 1-5 over the three operations, each as its
    own key, folded in chunks of two so that chunk reduction is exercised."""
    import itertools
    signals, key = [], 0
    for n in range(1, 6):
        for combo in itertools.product(OPS, repeat=n):
            for i, op in enumerate(combo):
                signals.append(("F", key, key * 10 + i, op))
            key += 1
    assert run_fold(spark, signals, 2) == sequential_fold(signals)


def test_stored_queue_folds_with_newer_signals(spark):
    rng = random.Random(7)
    signals = [("F", rng.randint(0, 30), s, rng.choice(OPS)) for s in range(600)]
    first, second = signals[:300], signals[300:]
    df1 = spark.createDataFrame(first, "feed string, key long, seq long, op string")
    q1 = fold_signals(df1)
    df2 = spark.createDataFrame(second, "feed string, key long, seq long, op string")
    q2 = fold_signals(pending_as_signals(q1).unionByName(df2))
    got = {tuple(r) for r in q2.select("feed", "key", "op", "first_seq").collect()}
    assert got == sequential_fold(signals)


def test_null_keys_are_ignored(spark):
    df = spark.createDataFrame([("F", None, 1, "INSERT"), ("F", 2, 2, "UPDATE")],
                               "feed string, key long, seq long, op string")
    assert [r.key for r in fold_signals(df).collect()] == [2]


def test_batches_of_499(spark):
    keys = [("F", k) for k in range(1000)] + [("G", k) for k in range(5)]
    df = spark.createDataFrame(keys, "feed string, key long")
    out = assign_batches(df, 499)
    sizes = {(r.feed, r.batch_no): r["count"] for r in out.groupBy("feed", "batch_no").count().collect()}
    assert sizes == {("F", 0): 499, ("F", 1): 499, ("F", 2): 2, ("G", 0): 5}
    assert out.count() == 1005 and out.select("feed", "key").distinct().count() == 1005


def test_group_batches_keep_pairs_together(spark):
    rows = [(i, i % 250, str(100 + i % 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key long, item_id long, warehouse_code string")
    out = assign_group_batches(df, ["item_id", "warehouse_code"], 99)
    per_pair = out.groupBy("item_id", "warehouse_code").agg(F.countDistinct("batch_no").alias("n"))
    assert per_pair.where("n > 1").count() == 0
    pairs = out.select("item_id", "warehouse_code", "batch_no").distinct().groupBy("batch_no").count()
    counts = sorted((r.batch_no, r["count"]) for r in pairs.collect())
    assert all(c == 99 for _, c in counts[:-1]) and 1 <= counts[-1][1] <= 99
    assert sum(c for _, c in counts) == len({(i, w) for _, i, w in rows})
