"""Text quality by the perplexity of an interpolated modified Kneser-Ney model.

The model counts sequences of characters of trusted text, as they are written in
any script, so it grows with that text. Documents lie in files of bounded size.
Each file's different sequences are listed once with their counts; the lists meet
in joins sharded by sequence, and every file gets back what its own are worth.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.llm.common import file_store, small_side, spread_files, stored
from fieldsync.session import scratch_path

ORDER = 4
# Documents whose sequences are listed together, and characters that a task looks at together.
FILE_ROWS = 5_000
BLOCK_CHARS = 1_000_000
# Text passes up to the perplexity that this share of the trusted text of its language stays below, and a margin.
QUANTILE = 0.99
MARGIN = 1.1


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence that ends at each character of texts that are not empty.

    Returns a 64-bit key for each, its place among all windows, and the windows
    of code points. Padding stands before every text.
    """
    pad = "\0" * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(texts)).encode("utf-32-le"), dtype="<u4")
    windows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
    keys = np.zeros(len(windows), dtype=np.uint64)
    for k in range(ORDER):
        keys += points[k:k + len(windows)]
        keys += np.uint64(1)
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    inside = np.ones(len(windows), dtype=bool)
    gaps = np.cumsum([len(t) for t in texts])[:-1] + len(pad) * np.arange(len(texts) - 1)
    inside[gaps[:, None] + np.arange(len(pad))] = False
    places = np.flatnonzero(inside)
    return keys[places].view(np.int64), places, windows


def _added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, the sum of ``n`` for each, and where each one stands."""
    codes, different = pd.factorize(keys)
    at = np.empty(len(different), dtype=np.int64)
    at[codes] = np.arange(len(codes))
    return different, np.bincount(codes, weights=n, minlength=len(different)).astype(np.int64), at


def _read_texts(path: str) -> Iterator[pd.DataFrame]:
    """Rows of a stored file in order, about BLOCK_CHARS characters at a time."""
    store, name = file_store(path)
    with store.open_input_file(name) as file:
        for batch in ParquetFile(file).iter_batches(batch_size=1_000):
            rows = batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
            rows["text"] = [t or "" for t in rows["text"]]
            for _, block in rows.groupby(rows["text"].str.len().cumsum() // BLOCK_CHARS):
                yield block


def list_sequences(files: DataFrame) -> DataFrame:
    """Per file its different sequences, with how often each stands in the file's trusted text."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, path in zip(batch["file"], batch["path"]):
                keys, n, letters = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, ORDER), "<u4")
                for rows in _read_texts(path):
                    rows = rows[rows["text"] != ""]
                    if len(rows):
                        new, places, windows = sequences(rows["text"].tolist())
                        new, more, at = _added_up(new, np.repeat(rows["trusted"].to_numpy(bool), rows["text"].str.len()))
                        letters = np.concatenate([letters, windows[places[at]]])
                        keys, n, at = _added_up(np.concatenate([keys, new]), np.concatenate([n, more]))
                        letters = letters[at]
                for i in range(0, len(keys), 100_000):
                    text = letters[i:i + 100_000].tobytes().decode("utf-32-le")
                    yield pd.DataFrame({"file": file, "key": keys[i:i + 100_000], "n": n[i:i + 100_000],
                                        "letters": [text[k:k + ORDER] for k in range(0, len(text), ORDER)]})

    return spread_files(files).mapInPandas(found, "file long, key long, n long, letters string")


def surprises(counts: DataFrame) -> DataFrame:
    """Negative log probability of the last character of every sequence (``letters``), seen ``n`` times or never."""
    levels = [stored(counts.groupBy("letters").agg(F.sum("n").alias("n")), "sequence-counts")]
    while len(levels) < ORDER:  # a shorter sequence counts once for every different character before it
        levels.append(stored(levels[-1].groupBy(F.expr("substring(letters, 2)").alias("letters"))
                             .agg(F.count_if(F.col("n") > 0).alias("n")), "sequence-counts"))
    # Below single characters, all are equally likely.
    chances = levels[-1].select(F.lit("").alias("rest"), F.lit(1 / max(1, levels[-1].count())).alias("lower")).limit(1)
    for level in reversed(levels):
        having = level.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]).first()
        n1, n2, n3, n4 = (max(1, having[f"n{k}"]) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        cut = [min(k, max(0.05, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        off = (F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1])
               .otherwise(cut[2]))
        rows = level.select("letters", "n", off.alias("off"), F.expr("substring(letters, 2)").alias("rest"),
                            F.expr("left(letters, length(letters) - 1)").alias("context"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("all"), F.sum("off").alias("free"))
        chance = F.coalesce(F.try_divide(F.col("n") - F.col("off") + F.col("free") * F.col("lower"), F.col("all")),
                            F.col("lower"))  # a context never seen leaves all to the shorter one
        chances = stored(rows.join(contexts, "context").join(chances, "rest").select(
            F.col("letters").alias("rest"), chance.alias("lower")), "sequence-chances")
    return chances.select(F.col("rest").alias("letters"), (-F.log("lower")).alias("surprise"))


def _score_file(files: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Perplexity of every document of a file, from the surprise of all its sequences."""
    index, surprise = pd.Index(known["key"]), known["surprise"].to_numpy()
    parts = []
    for path in files["path"]:
        for rows in _read_texts(path):
            values = np.full(len(rows), np.nan)
            sizes = rows["text"].str.len().to_numpy()
            full = sizes > 0
            if full.any():
                keys = sequences(rows["text"][full].tolist())[0]
                starts = np.cumsum(sizes[full]) - sizes[full]
                values[full] = np.exp(np.add.reduceat(surprise[index.get_indexer(keys)], starts) / sizes[full])
            parts.append(rows[["doc_id", "lang", "trusted"]].assign(
                perplexity=pd.Series(values, index=rows.index).astype("Float64")))
    columns = ["doc_id", "lang", "trusted", "perplexity"]
    return pd.concat(parts)[columns] if parts else pd.DataFrame(columns=columns)


def score_perplexity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity of every whole text and whether its language's limit lets it pass.

    Trusted text is what ``labels`` marks with quality 1. A null or empty text has
    no perplexity and does not pass. A language without trusted text takes the
    limit of all trusted text. One row per input row.
    """
    spark = documents.sparkSession
    trusted = labels.where("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(True))
    folder = scratch_path(spark, "texts")
    marked = documents.select("doc_id", "lang", "text").join(small_side(trusted, trusted.count(), 16), "doc_id", "left")
    marked = marked.withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    marked.write.option("maxRecordsPerFile", FILE_ROWS).option("compression", "zstd").parquet(folder)
    names = sorted(os.path.basename(f) for f in spark.read.schema(marked.schema).parquet(folder).inputFiles())
    files = spark.createDataFrame([(i, f"{folder}/{name}") for i, name in enumerate(names)], "file long, path string")

    listed = stored(list_sequences(files), "file-sequences")
    known = listed.join(surprises(listed), "letters").select("file", "key", "surprise")
    scored = stored(files.groupBy("file").cogroup(known.groupBy("file")).applyInPandas(
        _score_file, "doc_id long, lang string, trusted boolean, perplexity double"), "perplexities")
    good = scored.where("trusted")
    limit = (F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN)
    overall = good.agg(limit).first()[0] or float("inf")
    limits = stored(good.groupBy("lang").agg(limit.alias("limit")), "perplexity-limits")
    # Documents stay where they are: half of them may be in one language.
    return scored.join(small_side(limits, limits.count(), 64), "lang", "left").select(
        "doc_id", "lang", "perplexity", F.coalesce("limit", F.lit(overall)).alias("limit"),
        F.coalesce(F.col("perplexity") <= F.coalesce("limit", F.lit(overall)), F.lit(False)).alias("kept"))
