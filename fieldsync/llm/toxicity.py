"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary holds the passages that set toxic text apart, the other ordinary
words. Toxic wording compresses better with the first. Every word of a document
is a window; the largest saving over the whole text becomes a probability by
thresholds calibrated on the labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT = 0.7
# The dictionaries are trained on at most so many labelled texts, each of at most LONGEST characters.
MAX_TOXIC = 1_500
MAX_ORDINARY = 3_000
LONGEST = 50_000

GRAM = 5
MIN_TEXTS = 4
MIN_ODDS = 30.0
TOXIC_BYTES, ORDINARY_BYTES = 16_384, 32_768
# Zstandard stores very short inputs as they are, so every window follows a phrase both dictionaries hold.
CARRIER = b" 0123456789abcdefghijklmnopqrstuvwxyz0123 "
TOP_SAVING = 8
# Windows whose savings one task remembers before it starts anew.
REMEMBERED = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    # Probability by the largest saving, from 0 to TOP_SAVING bytes.
    chances: tuple[float, ...]


def _window(word: str) -> bytes:
    return b" " + word.encode() + b" "


def _grams(window: bytes) -> list[bytes]:
    return [window[i:i + GRAM] for i in range(len(window) - GRAM + 1)]


def _telling_parts(window: bytes, telling: set[bytes]) -> list[bytes]:
    """The stretches of a window that telling grams cover."""
    out: list[list[int]] = []
    for i, gram in enumerate(_grams(window)):
        if gram in telling:
            if out and i <= out[-1][1]:
                out[-1][1] = i + GRAM
            else:
                out.append([i, i + GRAM])
    return [window[a:b] for a, b in out]


def _dictionary(passages: Counter, size: int) -> bytes:
    """The most frequent passages, the best last, where references to them are shortest."""
    kept, room = [], size
    for passage, _ in sorted(passages.items(), key=lambda x: (-x[1], x[0])):
        room -= len(passage)
        if room < 0:
            break
        kept.append(passage)
    return b"".join(reversed(kept))


def _savings(model: ToxicityModel) -> Callable[[set[str]], int]:
    """The largest number of bytes that the toxic dictionary saves on any of the words."""
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, search_log=6, min_match=GRAM, target_length=64,
            strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False, write_checksum=False)
        held = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=params)

    toxic, ordinary = compressor(model.toxic), compressor(model.ordinary)
    known: dict[str, int] = {}

    def lengths(by: zstandard.ZstdCompressor, windows: list[bytes]) -> Iterator[int]:
        return map(len, by.multi_compress_to_buffer(windows))

    def largest(words: set[str]) -> int:
        new = [w for w in words if w not in known]
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(words)
            windows = [CARRIER + _window(w) for w in new]
            known.update(zip(new, (a - b for a, b in zip(lengths(ordinary, windows), lengths(toxic, windows)))))
        return min(TOP_SAVING, max(0, max(map(known.__getitem__, words), default=0)))

    return largest


def _rising(values: list[float], weights: list[float]) -> list[float]:
    """The closest sequence that never falls."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return [v for v, _, n in blocks for _ in range(int(n))]


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Build both dictionaries and calibrate the savings. Without toxic texts every chance is 0."""
    words = [set(t.lower().split()) for t in texts]
    seen = {0: Counter(), 1: Counter()}
    for found, label in zip(words, toxic):
        seen[label].update({g for w in found for g in _grams(_window(w))})
    n = {label: sum(1 for t in toxic if t == label) for label in (0, 1)}
    telling = {g for g, k in seen[1].items() if k >= MIN_TEXTS
               and (k + 0.5) / (n[1] + 1) > MIN_ODDS * (seen[0][g] + 0.5) / (n[0] + 1)}
    parts, usual = Counter(), Counter()
    for found, label in zip(words, toxic):
        for w in found:
            if label:
                parts.update(_telling_parts(_window(w), telling))
            else:
                usual[_window(w)] += 1
    model = ToxicityModel(_dictionary(parts, TOXIC_BYTES), _dictionary(usual, ORDINARY_BYTES), ())
    if not parts:
        return ToxicityModel(model.toxic, model.ordinary, (0.0,) * (TOP_SAVING + 1))
    largest = _savings(model)
    hits, rows = [0.0] * (TOP_SAVING + 1), [0.0] * (TOP_SAVING + 1)
    for found, label in zip(words, toxic):
        step = largest(found)
        hits[step] += label
        rows[step] += 1
    base = n[1] / len(toxic)
    chances = _rising([(h + base) / (r + 1) for h, r in zip(hits, rows)], [r + 1e-3 for r in rows])
    return ToxicityModel(model.toxic, model.ordinary, tuple(chances))


def held_out() -> Column:
    """Rows that are never learned from: a third, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded, hash-ordered sample of the labelled rows that are not held out."""
    marked = labels.where("doc_id is not null and toxic is not null").where(~held_out()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = marked.where("toxic = 1").orderBy(*order).limit(MAX_TOXIC).union(
        marked.where("toxic = 0").orderBy(*order).limit(MAX_ORDINARY))
    rows = (documents.select("doc_id", "text").where(F.length("text") <= LONGEST)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").distinct())
    sample = sorted(rows.toLocalIterator(), key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in sample], [int(r["toxic"]) for r in sample])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; a null or empty text scores as one without any toxic wording."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        largest = _savings(model) if model.toxic else lambda words: 0
        for batch in batches:
            yield pd.Series([model.chances[largest(set(t.lower().split())) if t else 0] for t in batch],
                            dtype=np.float64)

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every whole text, with its decision. One row per input row."""
    model = fit(documents, labels)
    scored = documents.select("doc_id", held_out().alias("held_out"),
                              toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents below the limit, with their own columns unchanged."""
    return documents.where(toxicity_score(fit(documents, labels), F.col("text")) < REJECT)
