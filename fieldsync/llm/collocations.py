"""Phrases whose words belong together, mined best first.

A phrase of two to four words scores by how often its two parts stand together,
``2,000,000 * f(phrase) / (f(first part) + f(rest))``, at its weakest cut. A
phrase is dropped when most of its occurrences lie inside one longer phrase.

Only a language's best phrases are wanted, so most longer phrases never need
counting. No extension of a phrase is more frequent than the phrase, which
bounds the scores of all that start or end with it. Growth therefore opens only
phrases whose bound reaches a cutoff score. The cutoff starts at the score of a
generous number of pairs and falls until it lies at or below the score of the
last wanted phrase. By then every phrase from the cutoff on is counted, and so
is every longer phrase that could make it drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsync.llm.common import small_side, stored

LONGEST = 4
LEAST = 30          # occurrences of a candidate
INSIDE = 80         # percent of a phrase's occurrences inside one longer phrase that drop it
SCALE = 2_000_000
WANTED = 2000       # phrases a language

_PIECES = bytes.maketrans(b".,;:!?\v\f\r\t", b"\n\n\n\n\n\n\n\n\n ")
_MIX = np.uint64(0x9E3779B97F4A7C15)
# A set of phrases is sent to the workers as a bit table, which never outgrows this many 64-bit slots (16 MB).
# Phrases that share a bit by chance are counted too, which costs time and changes no result.
_MOST_SLOTS = 2**21
_TEXTS, _TOKENS, _WORDS = 250, 2**18, 10_000  # handled at once, which bounds a worker's memory
# Spark hands rows to workers by number, whatever they hold, so long texts are stored as several rows of so many tokens.
_ROW = 256
_ROW_GROUP = 8 * 1024 * 1024  # bytes of tokens that one task reads at least
_KNOWN = 250_000  # different words that a worker counts before it hands them on


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_counts(ids: _Numbers, hashes: np.ndarray, counts: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
    names = list(ids)
    for lang, seen in counts.items():
        at = 2 + np.flatnonzero(seen[2:])
        for start in range(0, len(at), _WORDS):
            some = at[start:start + _WORDS]
            yield pd.DataFrame({"lang": lang, "tokens": [hashes[i:i + 1] for i in some],
                                "word": [names[i].decode() for i in some], "n": seen[some]})


def _rows(tokens: np.ndarray) -> list[np.ndarray]:
    """A text's tokens in rows; each repeats the start of the next one, so that every phrase starts in one row and ends there."""
    return [tokens[at:at + _ROW + LONGEST - 1] for at in range(0, len(tokens), _ROW)]


def _tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word hashes of every text, with 0 between pieces, and the words with their counts.

    A word comes again with further counts where the texts hold many different ones.
    """
    ids = _Numbers({b"": 0, b"\n": 1})
    hashes = np.zeros(2, np.int64)
    counts: dict[str, np.ndarray] = {}
    for batch in (some.iloc[at:at + _TEXTS] for some in batches for at in range(0, len(some), _TEXTS)):
        found = []
        for text in batch["text"]:
            words = text.encode().lower().translate(_PIECES).replace(b"\n", b" \n ").split(b" ")
            ids_here = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
            found.append(ids_here[ids_here > 0])
        if len(ids) > len(hashes):
            new = np.array([w.decode() for w in list(ids)[len(hashes):]], dtype=object)
            new = pd.util.hash_array(new, categorize=False).view(np.int64)
            hashes = np.concatenate([hashes, np.where(new == 0, 1, new)])
        for lang, texts in pd.Series(found, dtype=object).groupby(batch["lang"].to_numpy(), sort=False):
            seen = np.bincount(np.concatenate(texts.to_list()), minlength=len(ids))
            if lang in counts:
                seen[:len(counts[lang])] += counts[lang]
            counts[lang] = seen
        rows = [_rows(hashes[x]) for x in found]
        yield pd.DataFrame({"lang": np.repeat(batch["lang"].to_numpy(), [len(some) for some in rows]),
                            "tokens": [row for some in rows for row in some], "word": None, "n": None})
        if len(ids) > _KNOWN:
            yield from _word_counts(ids, hashes, counts)
            ids, hashes, counts = _Numbers({b"": 0, b"\n": 1}), np.zeros(2, np.int64), {}
    yield from _word_counts(ids, hashes, counts)


def _keys(tokens: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each run of ``size`` tokens."""
    last = len(tokens) - size + 1
    key = np.zeros(max(last, 0), np.uint64)
    for k in range(size):
        key = (key ^ tokens[k:last + k].view(np.uint64)) * _MIX
        key ^= key >> np.uint64(29)
    return key


def _bit_table(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit set for the key of every phrase (``words``, all of one size)."""
    slots = 1024
    members = phrases.count()
    while slots < _MOST_SLOTS and slots * 4 < members:
        slots *= 2

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                key = _keys(np.concatenate(batch["words"].to_list()), size)[::size]
                yield pd.DataFrame({"slot": (key >> np.uint64(6)) % np.uint64(slots),
                                    "bits": (np.uint64(1) << (key & np.uint64(63))).view(np.int64)}).astype("int64")

    found = phrases.select("words").mapInPandas(bits, "slot long, bits long").groupBy("slot").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(slots, np.int64)
    table[found["slot"]] = found["bits"]
    return table.view(np.uint64)


def _has(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    slot = table[((key >> np.uint64(6)) % np.uint64(len(table))).astype(np.int64)]
    return (slot >> (key & np.uint64(63))) & np.uint64(1) != 0


def _count(tokens: DataFrame, size: int, least: int, frequent: DataFrame, opened: DataFrame | None) -> DataFrame:
    """``lang``, ``words`` and ``f`` of the phrases of ``size`` words that occur ``least`` times.

    Both parts of one word less must be ``frequent``, and one of them ``opened``.
    """
    context = tokens.sparkSession.sparkContext
    known = context.broadcast(_bit_table(frequent, size - 1))
    wanted = context.broadcast(_bit_table(opened, size - 1)) if opened is not None else None

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gap = np.zeros(1, np.int64)
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False)["tokens"]:
                # Phrases that start in what a row repeats of the next one do not fit into this length.
                whole = np.concatenate([part for row in rows for part in (row[:_ROW + size - 1], gap)])
                for start in range(0, len(whole) - size + 1, _TOKENS):
                    run = whole[start:start + _TOKENS + size - 1]
                    part = _keys(run, size - 1)
                    good = _has(known.value, part)
                    here = good[:-1] & good[1:]
                    if wanted is not None:
                        good = _has(wanted.value, part)
                        here &= good[:-1] | good[1:]
                    for k in range(size):
                        here &= run[k:len(here) + k] != 0
                    at = np.flatnonzero(here)
                    _, first, n = np.unique(_keys(run, size)[at], return_index=True, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "n": n} | {f"w{k}": run[at[first] + k] for k in range(size)})

    names = [f"w{k}" for k in range(size)]
    rows = tokens.mapInPandas(counted, "lang string, n long, " + ", ".join(f"{w} long" for w in names))
    return (rows.groupBy("lang", *names).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
            .select("lang", F.array(*names).alias("words"), "f"))


def _rate(both: str, total: str) -> Column:
    """The score of ``both`` occurrences against the parts' total; exact, since the product may pass 64 bits."""
    return F.expr(f"cast({both} as decimal(20,0)) * {SCALE}bd div cast({total} as decimal(20,0))")


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Add the weakest cut's ``l``, ``r`` and ``score``, and the ``bound`` of all phrases that extend this one.

    A phrase with an uncounted part has no score: had it reached the cutoff, its parts would be counted.
    """
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("head"),
        F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    parts = {side: known.select("lang", F.col("words").alias(side), F.col("f").alias(count))
             for side, count in (("head", "l"), ("tail", "r"))}
    rated = (cuts.join(parts["head"], ["lang", "head"], "left").join(parts["tail"], ["lang", "tail"], "left")
             .withColumn("score", _rate("f", "l + r")))
    # An extension keeps the first or the last word, and is at most as frequent as this phrase.
    end = F.when(F.col("k") == 1, F.col("l"))
    start = F.when(F.col("k") == F.size("words") - 1, F.col("r"))
    return (rated.groupBy("lang", "words", "f")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.min(F.least(end, start)).alias("edge"))
            .select("lang", "words", "f", "cut.l", "cut.r", "cut.score", _rate("f", "f + edge").alias("bound")))


def _surviving(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur inside a longer one.

    Any longer phrase holds one that is longer by a single word and at least as frequent.
    """
    longer = phrases.where(F.size("words") > 2).select(
        "lang", F.col("f").alias("outer"), F.explode(F.array(
            F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))).alias("words"))
    most = longer.groupBy("lang", "words").agg(F.max("outer").alias("outer"))
    inside = F.col("outer").cast("decimal(20,0)") * 100 >= F.col("f").cast("decimal(20,0)") * INSIDE
    return phrases.join(most, ["lang", "words"], "left").where(~F.coalesce(inside, F.lit(False))).drop("outer")


def _score_at(phrases: DataFrame, place: int) -> DataFrame:
    """``lang`` and the score at a place of its ranking; 0 if there are fewer phrases."""
    tally = phrases.groupBy("lang", "score").count()
    upto = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return tally.withColumn("upto", upto).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("upto") >= place, F.col("score"))), F.lit(0)).alias("at"))


def mine_phrases(documents: DataFrame, wanted: int = WANTED, least: int = LEAST) -> DataFrame:
    """The ``wanted`` best phrases of every language that occur ``least`` times or more.

    Texts are split into pieces at punctuation and line ends, pieces into words
    at spaces and tabs; A-Z are lowered. Returns ``lang``, ``rank``, ``phrase``,
    ``a`` (its occurrences), ``l`` and ``r`` (those of its parts), ``n`` (all
    words of the language) and ``score``. A null language is ``und``. Null and
    empty texts hold no words, repeated rows count again, and a table without
    frequent phrases gives no rows. Other columns are ignored.
    """
    texts = documents.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    read = stored(texts.mapInPandas(_tokenised, "lang string, tokens array<long>, word string, n long"), "tokens",
                  _ROW_GROUP)
    tokens = read.where("word is null").select("lang", "tokens")
    named = read.where("word is not null").select("lang", F.get("tokens", F.lit(0)).alias("token"), "word", "n")
    words = stored(named.groupBy("lang", "token").agg(F.sum("n").alias("f")), "words")
    single = words.where(F.col("f") >= least).select("lang", F.array("token").alias("words"), "f")
    pairs = _count(tokens, 2, least, single, None)
    pairs = stored(_scored(pairs, single), "word-pairs")

    place = 2 * wanted
    while True:
        cutoff = stored(_score_at(pairs, place), "cutoffs")
        found, last = pairs, pairs
        for size in range(3, LONGEST + 1):
            opened = last.join(cutoff, "lang").where("bound >= at")
            known = single.unionByName(found.select("lang", "words", "f"))
            last = stored(_scored(_count(tokens, size, least, last, opened), known), "grown-phrases")
            found = found.unionByName(last)
        best = stored(_surviving(found).join(cutoff, "lang").where("score >= at and score > 0"), "best-phrases")
        reached = best.groupBy("lang").count()
        if cutoff.where("at > 0").join(reached, "lang", "left").where(
                F.coalesce("count", F.lit(0)) < wanted).isEmpty():
            break
        place *= 4

    places = best.select("lang", "words", F.posexplode("words").alias("place", "token"))
    used = stored(places.select("lang", "token").distinct(), "used-words")
    spelling = (named.join(small_side(used, used.count(), 64), ["lang", "token"], "left_semi")
                .groupBy("lang", "token").agg(F.min("word").alias("word")))
    spelled = (places.join(spelling, ["lang", "token"])
               .groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase"))
    return (best.join(spelled, ["lang", "words"]).withColumn("phrase", F.array_join("spelled.word", " "))
            .withColumn("rank", rank).where(F.col("rank") <= wanted).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score"))
