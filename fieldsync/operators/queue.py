"""The pending dirty-key queue: folding signals and cutting export batches.

The queue holds at most one entry per (feed, key).  Signals are applied in
arrival order (``seq``): with nothing pending a signal becomes pending, even a
DELETE; with something pending a DELETE removes it and any other signal is
ignored.  So the *first* operation wins and a DELETE cancels.

Folding is done without any per-key Python loop.  Within a run of
consecutive DELETEs the state simply toggles, and after any other signal the
key is always pending, so whether the key is empty after a DELETE follows from
its position ``r`` in its run of DELETEs and from whether the run opens the
sequence.  The pending entry is the first signal after the last such empty
point.  All of that is running window aggregates over ``seq``.

One key may carry a large share of all changes.  To keep such a key from
landing in one task, signals are first cut into ``seq`` ranges (chunks) and
every (feed, key, chunk) is reduced to at most five signals that act on the
queue exactly like the whole chunk (see :func:`_reduce_chunks`); only the
reduced rows are shuffled by (feed, key) for the final fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"

# Width of the seq ranges that bound how many signals of one key one task folds.
DEFAULT_CHUNK = 1 << 20


def _with_fold_marks(signals: DataFrame, part: list[str]) -> DataFrame:
    """Add ``empty_after``: the key's queue entry is empty after this signal,
    folding from an empty queue in seq order within ``part``."""
    w = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    is_del = F.col("op") == DELETE
    marked = (signals
              .withColumn("_is_del", is_del)
              .withColumn("_nd", F.sum(F.when(is_del, 0).otherwise(1)).over(w))
              .withColumn("_dc", F.sum(F.when(is_del, 1).otherwise(0)).over(w))
              .withColumn("_dc_at_nd", F.last(F.when(~is_del, F.col("_dc")), ignorenulls=True).over(w)))
    r = F.col("_dc") - F.coalesce(F.col("_dc_at_nd"), F.lit(0))
    empty_after = F.col("_is_del") & (
        ((r % 2 == 1) & (F.col("_nd") > 0)) | ((r % 2 == 0) & (F.col("_nd") == 0)))
    return marked.withColumn("_empty_after", empty_after).withColumn("_r", r)


def _fold_closed_form(signals: DataFrame, part: list[str]) -> DataFrame:
    """One row per ``part`` left pending: ``op`` and ``first_seq``."""
    marked = _with_fold_marks(signals, part)
    whole = Window.partitionBy(*part)
    tail = (marked
            .withColumn("_last_empty", F.max(F.when(F.col("_empty_after"), F.col("seq"))).over(whole))
            .where(F.col("_last_empty").isNull() | (F.col("seq") > F.col("_last_empty"))))
    return (tail.groupBy(*part)
            .agg(F.min_by(F.struct("op", "seq"), F.col("seq")).alias("_p"))
            .select(*part, F.col("_p.op").alias("op"), F.col("_p.seq").alias("first_seq")))


def _reduce_chunks(signals: DataFrame, part: list[str], chunk: int) -> DataFrame:
    """Replace each (part, seq chunk) by at most five of its signals with the
    same effect on the queue.

    * the leading run of DELETEs acts only by its parity: keep its last one,
      and the one before it when the run is even;
    * of the non-DELETE signals only the first can act (after it the key is
      always pending), keep it;
    * the first DELETE after that first non-DELETE empties the key whatever
      came before, so from there on the chunk's effect is fixed: keep that
      DELETE and the chunk's own final pending signal, if any.
    """
    cpart = part + ["_chunk"]
    c = signals.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    marked = _with_fold_marks(c, cpart)
    whole = Window.partitionBy(*cpart)
    is_del = F.col("_is_del")
    marked = (marked
              .withColumn("_first_nd", F.min(F.when(~is_del, F.col("seq"))).over(whole))
              .withColumn("_lead_cnt", F.sum(F.when(is_del & (F.col("_nd") == 0), 1).otherwise(0)).over(whole))
              .withColumn("_sync", F.min(F.when(is_del & (F.col("_nd") > 0), F.col("seq"))).over(whole))
              .withColumn("_last_empty", F.max(F.when(F.col("_empty_after"), F.col("seq"))).over(whole)))
    leading = is_del & (F.col("_nd") == 0)
    from_end = F.col("_lead_cnt") - F.col("_dc") + 1
    keep_leading = leading & ((from_end == 1) | ((from_end == 2) & (F.col("_lead_cnt") % 2 == 0)))
    keep_first_nd = ~is_del & (F.col("seq") == F.col("_first_nd"))
    keep_sync = F.col("seq") == F.col("_sync")
    after_empty = F.col("_last_empty").isNull() | (F.col("seq") > F.col("_last_empty"))
    # the chunk's final pending signal: the first one after its last empty point
    marked = marked.withColumn("_first_after", F.min(F.when(after_empty, F.col("seq"))).over(whole))
    keep_final = (F.col("_sync").isNotNull() & (F.col("seq") == F.col("_first_after"))
                  & (F.col("seq") > F.col("_sync")))
    return (marked
            .where(keep_leading | keep_first_nd | keep_sync | keep_final)
            .select(*part, "seq", "op"))


def fold_signals(signals: DataFrame, part: tuple[str, ...] = ("feed", "key"),
                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Fold ``(part..., seq, op)`` signals into the pending queue.

    Returns one row per pending ``part`` with ``op`` and ``first_seq``, the
    seq of the signal that made it pending.  NULL keys are ignored.
    """
    part = list(part)
    clean = signals.select(*part, "seq", "op").where(F.col("seq").isNotNull() & F.col("op").isNotNull())
    for p in part:
        clean = clean.where(F.col(p).isNotNull())
    reduced = _reduce_chunks(clean, part, chunk)
    return _fold_closed_form(reduced, part)


def pending_as_signals(queue: DataFrame) -> DataFrame:
    """A pending entry acts on an empty queue like its own first signal, so a
    stored queue can be folded together with newer signals."""
    return queue.select("feed", "key", F.col("first_seq").alias("seq"), "op")


def number_within_buckets(df: DataFrame, group: list[str], order: list[str],
                          buckets: int = 512) -> DataFrame:
    """Dense 1-based rank of rows ordered by ``order`` within each ``group``.

    A plain ``row_number`` over ``partitionBy(group)`` would put a whole feed in
    one task.  Instead rows are hashed into ``buckets``, numbered within
    (group, bucket), and shifted by the counts of the lower buckets; the count
    table has at most groups x buckets rows, so it is safe to broadcast.
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(w))
    # The counts come from the numbered rows, so both branches read the same
    # shuffle and the input is computed once.
    counts = numbered.groupBy(*group, "_bucket").agg(F.max("_rn").alias("_n"))
    wo = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(wo), F.lit(0))).drop("_n")
    return (numbered.join(F.broadcast(offsets), [*group, "_bucket"])
            .withColumn("rank", (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))


def assign_batches(pending: DataFrame, size: int = 499, feed_col: str = "feed",
                   key_col: str = "key") -> DataFrame:
    """Cut each feed's pending keys into batches of ``size``: batch 0..n-2 are
    full and the last holds the rest.  Adds ``batch_no`` (int from 0)."""
    ranked = number_within_buckets(pending, [feed_col], [key_col])
    return ranked.withColumn("batch_no", F.floor((F.col("rank") - 1) / size).cast("int")).drop("rank")


def assign_group_batches(items: DataFrame, group_cols: list[str], size: int = 99,
                         feed_col: str | None = None) -> DataFrame:
    """Batch rows so that all rows sharing ``group_cols`` go together and each
    batch holds at most ``size`` groups (all but the last exactly ``size``)."""
    part = [feed_col] if feed_col else []
    groups = items.select(*part, *group_cols).distinct()
    if not part:
        groups = groups.withColumn("_all", F.lit(0))
        part_used = ["_all"]
    else:
        part_used = part
    ranked = number_within_buckets(groups, part_used, group_cols)
    ranked = ranked.withColumn("batch_no", F.floor((F.col("rank") - 1) / size).cast("int")).drop("rank")
    if not part:
        ranked = ranked.drop("_all")
    return items.join(ranked, [*part, *group_cols])
