"""Near-duplicate documents by fast similarity sketching.

A document is its set of distinct five-word shingles. The sketch throws the
shingles into bins for as many rounds as it takes to fill every bin, and a last
set of rounds fills what is still open, so every coordinate has a value and two
sketches agree in a coordinate with probability equal to the sets' similarity.
Bands of coordinates bring similar sets together, and every link is confirmed on
the full sets.

Groups of any size stay spread over the cluster: equal sets are merged first, a
bucket's members are compared with the bucket's leader rather than with each
other, and members that this leaves apart are compared exactly, in blocks of
texts that share rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsync.llm.common import SPACE_GAP, first_connected, lower_ascii, small_side, stored, words_of

SHINGLE = 5
# Two sets are linked from this percentage of their union on.
SIMILAR = 75
BLOCK = 1024         # texts that are compared at once
BINS = 128
BAND_ROWS = 4  # a pair at the limit misses all 32 bands once in 200,000 times

_ODD = np.random.default_rng(20240229).integers(1, 2**63, 2 * BINS + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROUNDS = _ODD[:2 * BINS]
_PLACE, _SEEDS = _ODD[2 * BINS:2 * BINS + SHINGLE], _ODD[2 * BINS + SHINGLE:]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of a sequence of word hashes.

    Fewer than five words make one shingle of them all; no words make none.
    """
    w = np.asarray(words, dtype=np.int64).view(np.uint64)
    size = min(SHINGLE, len(w))
    if not size:
        return w
    total = np.full(len(w) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total + _mix(w[k:len(w) - size + 1 + k] ^ _PLACE[k]) * _PLACE[k]
    return np.unique(_mix(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One value for each bin; sets agree in a bin as often as they are similar."""
    out = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    done, step = 0, max(1, min(BINS, 8 * BINS // len(shingles)))
    while done < BINS:
        rounds = np.arange(done, min(BINS, done + step), dtype=np.uint64)
        h = _mix(shingles[None, :] ^ _ROUNDS[done:done + len(rounds), None])
        # Earlier rounds win: the round stands in the highest bits of the value.
        np.minimum.at(out, (h % np.uint64(BINS)).ravel().astype(np.intp),
                      ((rounds[:, None] << np.uint64(55)) | (h >> np.uint64(9))).ravel())
        done += len(rounds)
        if out.max() != np.iinfo(np.uint64).max:
            return out
    for b in np.flatnonzero(out == np.iinfo(np.uint64).max):
        out[b] = (np.uint64(BINS) << np.uint64(55)) | (_mix(shingles ^ _ROUNDS[BINS + b]).min() >> np.uint64(9))
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    rows = values.reshape(-1, BAND_ROWS)
    total = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND_ROWS):
        total = _mix(total + rows[:, k] * _SEEDS[k])
    return total.view(np.int64)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, words in zip(batch["doc_id"], batch["words"]):
            s = shingle_set(words)
            bands = _bands(sketch(s)) if len(s) else np.empty(0, np.int64)
            same = [int(_mix(s ^ seed).sum(dtype=np.uint64).view(np.int64)) for seed in _SEEDS[-2:]]
            rows.append((doc_id, len(s), *same, bands))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "bands"]).astype(
            {"doc_id": "Int64"})


def _word_hashes(documents: DataFrame, *columns: str) -> DataFrame:
    words = words_of(lower_ascii(F.col("text")), SPACE_GAP)
    return documents.select(*columns, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        held: dict[int, np.ndarray] = {}  # a leader stands in many pairs of a batch

        def shingles(words: np.ndarray) -> np.ndarray:
            key = hash(words.tobytes())
            if key not in held:
                held[key] = shingle_set(words)
            return held[key]

        for left, right in zip(batch["left_words"], batch["right_words"]):
            a, b = shingles(left), shingles(right)
            both = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(both > 0 and 100 * both >= SIMILAR * (len(a) + len(b) - both))
        yield batch.loc[keep, ["a", "b"]]


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are linked, compared on their whole texts."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right_text"))
    hashed = [F.transform(words_of(lower_ascii(F.col(f"{side}_text")), SPACE_GAP), lambda w: F.xxhash64(w))
              .alias(f"{side}_words") for side in ("left", "right")]
    return stored(pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", *hashed)
                  .mapInPandas(_similar, "a long, b long").distinct(), "confirmed-links")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (a, b).

    Every pass takes the smallest label among neighbours and then the label's own
    label, so long chains shorten by half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    labels = stored(labels, "components")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("now"))
        onward = labels.select(F.col("id").alias("now"), F.col("component").alias("next"))
        moved = stored(lower.join(onward, "now").select(
            "id", "before", F.least("now", "next").alias("component")), "components")
        labels = moved.select("id", "component")
        if moved.where("before <> component").isEmpty():
            return labels


def _labelled(rows: DataFrame, labels: DataFrame, column: str, name: str) -> DataFrame:
    """Add the component of an id, which is the id itself while it has no link."""
    found = labels.select(F.col("id").alias(column), F.col("component").alias("_found"))
    return rows.join(found, column, "left").withColumn(name, F.coalesce("_found", column)).drop("_found")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links, which are followed between components and not between their members."""
    ends = stored(_labelled(_labelled(links, labels, "a", "c"), labels, "b", "d").where("c <> d")
                  .select(F.col("c").alias("a"), F.col("d").alias("b")).distinct(), "component-links")
    if ends.isEmpty():
        return labels
    joined = components(ends)
    known = labels.unionByName(joined.select("id", F.col("id").alias("component")).join(labels, "id", "left_anti"))
    return stored(_labelled(known.withColumnRenamed("component", "before"), joined, "before", "component")
                  .select("id", "component"), "components")


def _open_members(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` of the members of buckets that hold several components."""
    members = _labelled(shared.select("bucket", "doc_id"), labels, "doc_id", "component")
    several = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    return stored(members.join(several.where("lo <> hi").select("bucket"), "bucket", "left_semi")
                  .select("doc_id", "component").distinct(), "open-members")


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links among up to two blocks of texts, from the counts of shingles that each two have in common."""
    sets, part = block["shingles"].to_list(), block["part"].to_numpy()
    size = np.array([len(s) for s in sets])
    _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)[seen[place] > 1]
    _, column = np.unique(place[seen[place] > 1], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, column[-1] + 1 if len(column) else 0, 4096):
        some = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[some], column[some] - start] = 1
        common += holds @ holds.T
    linked = 100 * common >= SIMILAR * (size[:, None] + size - common)
    linked &= (part[:, None] != part) if block["lo"].iloc[0] != block["hi"].iloc[0] else ~np.eye(len(sets), dtype=bool)
    ids = block["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[first_connected(linked)]})[linked.any(axis=1)]


def _rest_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that leaders have missed, found exactly.

    Sort the shingles of every set from rare to usual. Two similar sets share one
    among the first quarter of the larger set, since few of its shingles can be
    missing from the other. Texts that such shingles connect form a group. All
    texts of a group are compared in blocks, by one product of matrices each, so
    a group of any size is spread over tasks and no pairs are written.
    ``members`` has ``doc_id`` and ``component``.
    """
    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "component"]].assign(
                shingles=pd.Series([shingle_set(w).view(np.int64) for w in batch["words"]], batch.index, dtype=object))

    sets = stored(_word_hashes(texts.join(members, "doc_id"), "doc_id", "component").mapInPandas(
        shingled, "doc_id long, component long, shingles array<long>").withColumn(
        "text", F.monotonically_increasing_id()), "open-sets")
    each = sets.select("text", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    usual = each.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("text").alias("first"))
    rank = F.row_number().over(Window.partitionBy("text").orderBy("texts", "shingle"))
    searched = F.col("n") - F.expr(f"(n * {SIMILAR} + 99) div 100") + 1
    rare = (each.join(usual, "shingle").withColumn("rank", rank).where(F.col("rank") <= searched)
            .where("lo <> hi").select("text", "shingle").distinct())
    rare = stored(rare, "rare-shingles")
    leaders = rare.groupBy("shingle").agg(F.min("text").alias("b"))
    groups = components(rare.withColumnRenamed("text", "a").join(leaders, "shingle").where("a <> b").select("a", "b").distinct())

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    placed = (sets.drop("component").join(groups.withColumnRenamed("id", "text"), "text").join(sizes, "component")
              .withColumn("part", F.pmod(F.xxhash64("text"), F.col("parts")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"lo": F.least("part", "with"), "hi": F.greatest("part", "with")}))
    return stored(placed.groupBy("component", "lo", "hi").applyInPandas(_block_links, "a long, b long")
                  .where("a <> b").distinct(), "rest-links")


def link_documents(documents: DataFrame) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id it is linked to.

    One row per input row. Links join documents whose sets have at least 75% of
    their union in common, and a component holds all that links reach. A null or
    empty text has no shingles and is its own component. A row without an id has
    no component. Rows that repeat an id are one document; if their texts
    differ, each text's links count.
    """
    rows = stored(_word_hashes(documents, "doc_id").mapInPandas(
        _sketched, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    sets = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "bands")
                  .agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    buckets = sets.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", F.xxhash64("band", "value").alias("bucket"))
    # Another leader in every bucket: members that one leader misses meet others.
    leaders = (buckets.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("doc_id", "bucket").alias("order"), "doc_id"))["doc_id"].alias("leader"),
        F.count("*").alias("size")).where("size > 1").select("bucket", "leader"))
    shared = stored(buckets.join(leaders, "bucket").where("doc_id <> leader"), "shared-buckets")
    pairs = stored(shared.groupBy("doc_id", "leader").agg(F.count("*").alias("bands")), "candidates")

    ids = stored(pairs.select("doc_id").union(pairs.select("leader")).distinct(), "candidate-ids")
    n_ids = ids.count()
    texts = documents.select("doc_id", "text").join(small_side(ids, n_ids, 16), "doc_id", "left_semi")
    texts = stored(texts.withColumn("same", F.xxhash64("text")).dropDuplicates(["doc_id", "same"]).drop("same"),
                   "candidate-texts")
    # The partner in most buckets first: it links nearly every member of a group.
    best = pairs.groupBy(F.col("doc_id").alias("a")).agg(
        F.max(F.struct("bands", "leader"))["leader"].alias("b"))
    labels = components(_confirmed(best, texts))
    apart = _labelled(_labelled(pairs, labels, "doc_id", "c"), labels, "leader", "d").where("c <> d")
    apart = apart.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).join(best, ["a", "b"], "left_anti")
    labels = _merged(labels, _confirmed(apart, texts))

    # Members of one bucket that are still apart have only been compared with its leader.
    rest = _open_members(shared, labels)
    if not rest.isEmpty():
        labels = _merged(labels, _rest_links(rest, texts))

    first = _labelled(sets.select("set_a", "set_b", "doc_id"), labels, "doc_id", "component")
    linked = rows.join(first.select("set_a", "set_b", "component"), ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNull(), None).when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("component"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of every group, with its own columns unchanged.

    Rows without an id stay. Rows that repeat an id are reduced to one.
    """
    found = stored(link_documents(documents), "duplicate-groups")
    copies = stored(found.where("not kept").select("doc_id").distinct(), "copies")
    kept = documents.join(small_side(copies, copies.count(), 16), "doc_id", "left_anti").select(*documents.columns)
    ids = found.where("kept and doc_id is not null")
    if ids.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
