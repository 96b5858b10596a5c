"""Large groups of near copies and repeated rows. The texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from fieldsync.llm import near_duplicates


def _groups(rows):
    """The smallest id that links reach, from a comparison of all pairs."""
    sets = {}
    for i, text in rows:
        w = text.lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[a] < low[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low[b], changed = low[a], True
    return low


@pytest.mark.parametrize("block", [7, 1024])
def test_near_copies_about_the_limit_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(11)
    base = [str(rng.randrange(10**6)) for _ in range(120)]
    rows = []
    for i in range(120):  # one to four changed words leave copies on either side of the limit
        words = list(base)
        for k in rng.sample(range(120), rng.randint(1, 4)):
            words[k] = str(rng.randrange(10**6))
        rows.append((i, " ".join(words)))
    twice = spark.createDataFrame(rows + rows, "doc_id long, text string").repartition(4)
    found = near_duplicates.link_documents(twice).collect()
    want = _groups(rows)
    assert len(found) == 240 and {r["doc_id"]: r["component_id"] for r in found} == want


def test_every_rest_link_is_found_without_leaders(spark):
    rng = random.Random(12)
    base = [str(rng.randrange(10**6)) for _ in range(100)]
    rows = [(i, " ".join(base[:k] + [f"new{i}"] + base[k + 1:])) for i, k in enumerate(rng.sample(range(100), 40))]
    texts = spark.createDataFrame(rows + rows, "doc_id long, text string")
    members = spark.createDataFrame([(i, i) for i, _ in rows], "doc_id long, component long")
    links = near_duplicates._rest_links(members, texts)
    groups = {r["component"] for r in near_duplicates.components(links).collect()}
    assert groups == {0} and set(_groups(rows).values()) == {0}


def test_further_links_are_followed_between_components_only(spark, monkeypatch):
    followed = []
    components = near_duplicates.components
    monkeypatch.setattr(near_duplicates, "components", lambda links: followed.append(links.count()) or components(links))
    labels = spark.createDataFrame([(i, 10 * (i // 10)) for i in range(30)], "id long, component long")
    links = spark.createDataFrame([(a, b) for a in range(10, 20) for b in range(20, 30)] + [(41, 12), (50, 51), (3, 4)], "a long, b long")
    found = {r["id"]: r["component"] for r in near_duplicates._merged(labels, links).collect()}
    assert found == {i: 0 if i < 10 else 10 for i in range(30)} | {41: 10, 50: 50, 51: 50}
    assert followed == [3]
