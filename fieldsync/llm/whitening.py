"""Whitening of embeddings along their principal components.

The covariance is summed over all rows on the cluster. Its components come from
spectral divide and conquer on the driver, which holds one matrix with a row and
a column for each dimension. The orthogonal polar factor of the covariance less
a shift is +1 along directions of larger variance and -1 along the others. That
splits the space in two, and each half is split again until single directions
are left. The few components are then broadcast to whiten every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.llm.common import stored

COMPONENTS = 32
STEPS = 64           # an entry counts in steps of 1/64
OFFSET = 1_000_000
_FARTHEST = 2**40    # steps from 0; entries farther out count as this far
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues' signs.

    Halley's iteration with dynamic weights, in QR factors. The weights follow
    from ``low``, which stays below the smallest singular value. Directions
    closer to 0 than rounding get no sign.
    """
    x, low, eye = a / np.linalg.norm(a), _EPS, np.eye(len(a))
    for _ in range(9):
        square = low**2
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        p = root + np.sqrt(8 - 4 * (root**2 - 1) + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        factor, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        x = q / r * x + (p - q / r) / np.sqrt(r) * factor[:len(a)] @ factor[len(a):].T
        x = (x + x.T) / 2
        low = min(1 - _EPS, low * (p + q * square) / (1 + r * square))
    return x


def _halves(a: np.ndarray) -> list[np.ndarray]:
    """Orthonormal bases of the directions above and below a shift inside the spectrum."""
    eye, mean = np.eye(len(a)), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * eye) / np.sqrt(len(a))
    # A shift that meets an eigenvalue gives that direction no sign; another one is taken then.
    for shift in (np.median(np.diag(a)), *(mean + spread * t for t in (0, .01, -.01, .03, -.03, .1, -.1, .3, -.3))):
        upper = (polar_factor(a - shift * eye) + eye) / 2
        rank = round(np.trace(upper))
        if 0 < rank < len(a) and np.linalg.norm(upper @ upper - upper) < 1e-9:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    bases = []
    for projector, size in ((upper, rank), (eye - upper, len(a) - rank)):
        basis = np.random.default_rng(size).normal(size=(len(a), size))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis)
        bases.append(basis)
    return bases


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    scale = np.linalg.norm(v)

    def directions(a: np.ndarray) -> np.ndarray:
        if np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a))) <= 4 * len(v) * _EPS * scale:
            return np.eye(len(a))  # equal eigenvalues: every direction is an eigenvector
        return np.hstack([half @ directions(half.T @ a @ half) for half in _halves(a)])

    x = directions(v)
    for _ in range(2):  # remove what rounding has left between the directions
        lack, turned = np.eye(len(v)) - x.T @ x, x.T @ v @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(lack))
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= 2 * (np.linalg.norm(turned - np.diag(values)) + scale * np.linalg.norm(lack))
        x = x + x @ np.where(near, lack / 2, (turned + values * lack) / np.where(near, 1, gap))
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _totals(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> tuple[list, np.ndarray]:
    """Per column of ``values``: its total over all rows, and the total products of every two."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                y = values(np.stack(batch["x"].to_list()))
                i, j = np.triu_indices(y.shape[1])
                yield pd.DataFrame({"i": i, "j": j, "total": (y.T @ y)[i, j]})
                yield pd.DataFrame({"i": np.arange(y.shape[1]), "j": -1, "total": y.sum(axis=0)})

    found = rows.select("x").mapInPandas(summed, "i int, j int, total double").groupBy("i", "j").agg(
        F.sum("total").alias("total")).toPandas()
    size = found["i"].max() + 1
    single, pairs = found[found["j"] < 0], found[found["j"] >= 0]
    products = np.zeros((size, size))
    products[pairs["i"], pairs["j"]] = products[pairs["j"], pairs["i"]] = pairs["total"]
    return single.sort_values("i")["total"].to_list(), products


def _stepped(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the whole numbers ``x`` of every usable vector."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(
        c.cast("double") * STEPS, F.lit(float(_FARTHEST))), F.lit(-float(_FARTHEST)))) + OFFSET)
    rows = stored(embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", steps.alias("x")), "stepped")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == lengths["length"]) if lengths else rows


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector along the ``components`` directions of largest variance, scaled to variance 1.

    One row per vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (vectors), ``deviation`` (squared distance from the mean, times
    ``n`` squared; null beyond 64 bits), ``whitened``, ``explained`` (share of
    the whole variance) and ``identity_error`` (how far the covariance of the
    result is from the identity, at most).

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out, as are vectors of another length than most. Repeated rows and ids count
    and return each time. Directions without variance have no rows, so equal
    vectors or an empty table give none.
    """
    rows = _stepped(embeddings)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    spark = rows.sparkSession
    n = rows.count()
    if not n:
        return spark.createDataFrame([], schema)
    # Whole numbers near 0 are summed exactly in double precision: first about the offset, then about the mean.
    rough, _ = _totals(rows, lambda x: (x - OFFSET).astype(float))
    middle = [OFFSET + round(total / n) for total in rough]
    centre = np.array(middle)
    left, products = _totals(rows, lambda x: (x - centre).astype(float))
    left = [int(total) for total in left]
    total = [n * m + rest for m, rest in zip(middle, left)]
    covariance = np.array([[(n * int(both) - a * b) / n**2 for both, b in zip(line, left)]
                           for line, a in zip(products, left)])
    values, vectors = principal_components(covariance)
    kept = np.flatnonzero(values[:components] > 4 * len(values) * _EPS * np.linalg.norm(covariance))
    if not len(kept):
        return spark.createDataFrame([], schema)
    scaled = spark.sparkContext.broadcast(vectors[:, kept] / np.sqrt(values[kept]))
    rest = np.array(left)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest / n) @ scaled.value

    sums, products = _totals(rows, whitened)
    mean = np.array(sums) / n
    error = float(np.abs(products / n - np.outer(mean, mean) - np.eye(len(kept))).max())
    explained = values[kept] / np.trace(covariance)

    def results(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_list())
            away = n * (x - centre) - rest
            fits = (away.astype(float)**2).sum(axis=1) < 2.0**62
            times = len(kept)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].astype("Int64").repeat(times).array,
                "component": np.tile(kept + 1, len(x)), "n": n,
                "deviation": pd.Series((away * away).sum(axis=1)).astype("Int64").where(fits).repeat(times).array,
                "whitened": whitened(x).ravel(), "explained": np.tile(explained, len(x)), "identity_error": error})

    return rows.mapInPandas(results, schema)
