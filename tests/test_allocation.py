"""Allocation in order against a loop over every group.  The rows are made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldsync.operators import allocation


def _loop(demand, supply):
    out = []
    for group in {r[1] for r in demand}:
        lots = [[i, q] for i, g, q in supply if g == group]
        for i, g, q in demand:
            while g == group and q > 0 and lots:
                taken = min(q, lots[0][1])
                out.append((i, lots[0][0], taken))
                q, lots[0][1] = q - taken, lots[0][1] - taken
                if not lots[0][1]:
                    lots.pop(0)
    return sorted(out)


@pytest.mark.parametrize("rows_per_range", [3, 2000])
def test_allocation_equals_a_loop(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(allocation, "ROWS_PER_RANGE", rows_per_range)
    rng = random.Random(3)

    def rows(n, groups, most):
        return [(i, "hot" if rng.random() < .5 else rng.choice(groups), Decimal(rng.choice([1, 2, most])) / 4) for i in range(n)]

    demand, supply = rows(400, "abcd", 60), rows(150, "abce", 300)

    def ends(data, name):
        df = spark.createDataFrame(data, "id long, item string, quantity decimal(18,4)").repartition(3)
        return allocation.running_ends(df, ["item"], [F.col("id")], F.floor(F.col("id") / 20), "quantity").withColumn(
            name, F.struct("id"))

    found = allocation.allocate_in_order(ends(demand, "demand"), ends(supply, "supply"), "item")
    assert sorted((r.demand.id, r.supply.id, r.quantity) for r in found.collect()) == _loop(demand, supply)
