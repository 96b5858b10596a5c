"""Embedding links and whitening against whole matrices. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from fieldsync.llm import embedding_links
from fieldsync.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n long, x string"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, a chain, a group of near copies, exact copies, and unusable vectors."""
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(600, 16))
    group = rng.normal(size=16) + rng.normal(size=(150, 16)) * .1
    chain = np.cumsum(np.vstack([rng.normal(size=16) * 5, rng.normal(size=(20, 16))]), axis=0)
    vectors = [v.tolist() for v in np.vstack([plain, group, chain, plain[:5], plain[:5] * 1e-20])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.1]]
    rows = list(enumerate(vectors + odd))
    return [(900 - i, v) for i, v in rows] + [rows[3], (None, plain[7].tolist())]


@pytest.fixture(scope="module")
def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, 0, 5, "clash") for i, v in rows], SCHEMA).repartition(3)


def _links(rows):
    """Per row its links and the smallest id that it reaches."""
    vectors = [np.float32(v).astype(float) if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
               else None for i, v in rows]
    near = np.array([[a is not None and b is not None and len(a) == len(b)
                      and a @ b >= .9 * np.linalg.norm(a) * np.linalg.norm(b) for b in vectors] for a in vectors])
    np.fill_diagonal(near, False)
    out = []
    for k, (i, _) in enumerate(rows):
        reached, new = {k}, {k}
        while new:
            new = {int(j) for r in new for j in np.flatnonzero(near[r])} - reached
            reached |= new
        low = None if i is None else min(rows[r][0] for r in reached)
        out.append((i, int(near[k].sum()), low, i is None or low == i))
    return sorted(out, key=str)


@pytest.mark.parametrize("cell, block", [(512, 2048), (60, 40)])
def test_links_match_all_pairs(embeddings, rows, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_links, "CELL", cell)
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    found = [tuple(r) for r in embedding_links.link_embeddings(embeddings).collect()]
    assert sorted(found, key=str) == _links(rows)


def test_links_of_an_empty_table(spark):
    assert embedding_links.link_embeddings(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_estimates_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = .9 * a + np.sqrt(.19) * (b - (a * b).sum(1, keepdims=True) * a) / np.linalg.norm(
        b - (a * b).sum(1, keepdims=True) * a, axis=1, keepdims=True)
    turn = embedding_links._rotation(64, 0)
    kept = np.abs(a @ turn).sum(1) / 8
    error = (np.sign(a @ turn) * (b @ turn)).sum(1) / 8 / kept - .9
    assert abs(error.mean()) < .002
    assert np.mean(np.abs(error) > embedding_links.SURE * np.sqrt((1 - kept**2) / 63) / kept) < .001


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1, 5], [1, 2, 3], [2, 2], [7], [1, 1 + 1e-7, 1e-9, 0, 0], [0, 0]])
def test_components_are_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = principal_components((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)


def test_whitened_vectors_match_a_full_decomposition(embeddings, rows):
    usable = [(i, np.float32(v).astype(float)) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in usable])).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    away = x - total / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    want = away @ vectors[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((n * x - total)**2).sum(axis=1)

    found = whiten(embeddings).toPandas()
    assert len(found) == n * 16 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    # An id that comes twice can't be matched by id.
    ids = [i for i, _ in usable]
    alone = [k for k, i in enumerate(ids) if i is not None and ids.count(i) == 1]
    table = found.pivot_table(index="vec_id", columns="component", values="whitened").loc[[ids[k] for k in alone]].to_numpy()
    signs = np.sign((table * want[alone]).sum(axis=0))
    assert np.allclose(table * signs, want[alone], atol=1e-9)
    assert (found.groupby("vec_id")["deviation"].first().loc[[ids[k] for k in alone]].to_numpy() == deviation[alone]).all()
    explained = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values[::-1] / values.sum(), rtol=1e-9)


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 0, "") for i in range(4)], SCHEMA)
    assert whiten(same).isEmpty() and whiten(same.limit(0)).isEmpty()


def test_entries_far_out_leave_other_vectors_whole(spark):
    rows = [(i, [float(i), 1e30 if i == 3 else 0.5], 0, 0, "") for i in range(5)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert found["vec_id"].nunique() == 5 and found["whitened"].notna().all()
