"""Find benchmark text inside training documents by winnowed fingerprints.

A document keeps the smallest word-gram hash of every window of neighbouring
grams. Two texts that share 13 consecutive words then share a kept hash, so
joining the kept hashes misses no such passage. Only documents with a match are
read again: the windows around each match are compared with the benchmark's.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsync.llm.common import (ALNUM_GAP, bind, gram_hashes, lower_ascii, small_side, stored,
                                  words_of)

WINDOW = 13
GRAM = 7
# Grams of one winnowing window: a shared span of WINDOW words holds this many grams.
SPAN = WINDOW - GRAM + 1
# A document counts as contaminated when at least one in this many of its words is hit.
HIT_SHARE = 20


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(lower_ascii(text), ALNUM_GAP), lambda w: F.xxhash64(w))


def _row_key() -> Column:
    """Tells input rows apart by content; repeated rows share a key and a result."""
    return F.xxhash64("doc_id", "text")


def winnow(grams: Column) -> Column:
    """Smallest hash of every window of SPAN neighbouring grams, each once."""
    minima = F.transform(grams, lambda g, i: F.least(
        g, *[F.get(grams, i + F.lit(k)) for k in range(1, SPAN)]))
    return F.array_distinct(F.slice(minima, F.lit(1), F.greatest(F.size(grams) - (SPAN - 1), F.lit(0))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of every item: ``item_id``, ``length`` in words, ``window`` hash, ``marks``.

    ``marks`` are the hashes by which documents are searched for the window. An
    item of fewer than 13 words is a single window; an item without words has none.
    """
    hashed = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              _word_hashes(F.col("text")).alias("h")).where(F.size("h") > 0)
    long = hashed.where(F.size("h") >= WINDOW)
    short = hashed.where(F.size("h") < WINDOW)
    no_word = F.lit(0).cast("long")
    whole = bind(F.col("h"), lambda h: F.xxhash64(
        F.size(h), *[F.coalesce(F.get(h, F.lit(k)), no_word) for k in range(WINDOW - 1)]))
    marked = bind(gram_hashes(F.col("h"), GRAM), winnow)
    return stored(
        long.select("item_id", F.lit(WINDOW).alias("length"),
                    F.explode(gram_hashes(F.col("h"), WINDOW)).alias("window"), F.lit(None).cast("long").alias("mark"))
        .unionByName(long.select("item_id", F.lit(WINDOW).alias("length"),
                                 F.lit(None).cast("long").alias("window"), F.explode(marked).alias("mark")))
        .unionByName(short.select("item_id", F.size("h").alias("length"), whole.alias("window"), whole.alias("mark")))
        .distinct(), "benchmark-windows")


def _short_windows(hashes: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, as short items are hashed."""
    no_word = F.lit(0).cast("long")

    def run(value: Column, i: Column) -> Column:
        return F.xxhash64(F.lit(length), value, *[F.get(hashes, i + F.lit(k)) for k in range(1, length)],
                          *[no_word] * (WINDOW - 1 - length))

    return F.slice(F.transform(hashes, run), F.lit(1), F.greatest(F.size(hashes) - (length - 1), F.lit(0)))


def _window_starts(hashes: Column, marks: Column, lengths: list[int]) -> Column:
    """The windows that a matching mark points to, as (start, length, window hash)."""
    def long(grams: Column) -> Column:
        found = F.filter(F.transform(grams, lambda g, i: F.when(F.array_contains(marks, g), i)),
                         lambda i: i.isNotNull())
        last = F.size(hashes) - F.lit(WINDOW)
        starts = F.array_distinct(F.flatten(F.transform(found, lambda i: F.sequence(
            F.greatest(i - F.lit(SPAN - 1), F.lit(0)), F.least(i, last)))))
        return F.transform(starts, lambda s: F.struct(
            s.alias("start"), F.lit(WINDOW).alias("length"),
            F.xxhash64(*[F.get(hashes, s + F.lit(k)) for k in range(WINDOW)]).alias("window")))

    empty = F.array().cast("array<struct<start:int,length:int,window:bigint>>")
    parts = [F.when(F.size(hashes) >= WINDOW, bind(gram_hashes(hashes, GRAM), long)).otherwise(empty)]
    for n in lengths:
        runs = F.transform(_short_windows(hashes, n), lambda r, i: F.struct(
            i.alias("start"), F.lit(n).alias("length"), r.alias("window")))
        parts.append(F.filter(runs, lambda r: F.array_contains(marks, r["window"])))
    return F.concat(*parts)


def _covered(places: Column) -> Column:
    """Words inside any of the (start, length) places."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(acc: Column, p: Column) -> Column:
        end = p["start"] + p["length"]
        return F.struct(F.greatest(acc["upto"], end).alias("upto"),
                        (acc["n"] + F.greatest(end - F.greatest(acc["upto"], p["start"]), F.lit(0))).alias("n"))

    return F.aggregate(F.sort_array(places), start, add, lambda acc: acc["n"])


def _hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key``, ``n_hit`` and ``items`` of the documents that hold a benchmark window."""
    windows = benchmark_windows(benchmark)
    lengths, n_rows = windows.agg(F.collect_set(F.when(F.col("length") < WINDOW, F.col("length"))),
                                  F.count("*")).first()
    lengths = sorted(lengths)
    marks = windows.where("mark is not null").select(F.col("mark").alias("m")).distinct()

    hashes = _word_hashes(F.col("text"))
    kept = bind(hashes, lambda h: F.concat(bind(gram_hashes(h, GRAM), winnow),
                                           *[F.array_distinct(_short_windows(h, n)) for n in lengths]))
    matched = stored(documents.select(_row_key().alias("key"), F.explode(kept).alias("m"))
                     .join(small_side(marks, n_rows, 8), "m")
                     .groupBy("key").agg(F.collect_set("m").alias("marks")), "matched-documents")

    places = bind(hashes, lambda h: _window_starts(h, F.col("marks"), lengths))
    texts = documents.select(_row_key().alias("key"), "text").join(
        small_side(matched, matched.agg(F.sum(F.size("marks") + 4)).first()[0] or 0, 8), "key")
    found = (texts.select("key", F.explode(places).alias("p")).select("key", "p.*")
             .join(small_side(windows.where("window is not null").select("item_id", "length", "window"), n_rows, 40),
                   ["length", "window"]))
    return (found.groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("places"),
                                     F.collect_set("item_id").alias("items"))
            .select("key", _covered(F.col("places")).alias("n_hit"), F.sort_array("items").alias("items")))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from.

    One row per input row, in any order; repeated rows get equal results. A null
    or empty text has no words and is clean. Repeated benchmark items count as
    one id; an item without an id marks words but is not listed.
    """
    counted = documents.select(
        "doc_id", _row_key().alias("key"),
        F.size(words_of(lower_ascii(F.col("text")), ALNUM_GAP)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(_hits(documents, benchmark), "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"), items.alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose benchmark share is below the limit, with their own columns unchanged."""
    hits = _hits(documents, benchmark).select(F.col("key").alias("_hit_key"), "n_hit")
    n_words = F.size(words_of(lower_ascii(F.col("text")), ALNUM_GAP))
    bad = stored(documents.select(_row_key().alias("_hit_key"), n_words.alias("_n"))
                 .join(hits, "_hit_key").where(HIT_SHARE * F.col("n_hit") >= F.col("_n"))
                 .select("_hit_key").distinct(), "contaminated-keys")
    bad = small_side(bad, bad.count(), 16)
    return documents.join(bad, F.xxhash64(documents["doc_id"], documents["text"]) == bad["_hit_key"], "left_anti")
