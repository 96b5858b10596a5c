"""Components of links, and customers that are one firm."""

from __future__ import annotations

import random

from fieldsync.operators.components import connected_components
from fieldsync.plans.firms import same_firm


def test_components_equal_a_search_node_by_node(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(40)] + links[:20]
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in expected:
                expected[node] = start
                todo += near[node]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(got) == len(expected) and {r["id"]: r["component"] for r in got} == expected


def test_layouts_chains_and_fillers(spark):
    # made-up customers
    rows = [(7, "123-456-78-90", None, None, None), (3, "PL1234567890", "22 555 10 20", None, None),
            (9, None, None, "+48 225551020", "a@x.pl; Shop@Y.pl"), (12, "", "1", None, " shop@y.PL ;none"),
            (20, None, "600600600", "600600600", None), (21, None, None, None, "none"), (22, None, None, None, None)]
    rows += [(100 + i, "0000000000", None, None, None) for i in range(6)]
    customers = spark.createDataFrame(rows, "id long, tin string, phone string, fax string, email string")
    assert sorted(map(tuple, same_firm(customers).collect())) == [(i, 3, 4) for i in (3, 7, 9, 12)]
    assert same_firm(customers.limit(0)).count() == 0
