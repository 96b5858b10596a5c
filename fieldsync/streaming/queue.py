"""The pending queue kept from the change feed, with a state that tells which keys are pending.

Neighbouring keys share one state entry, which has a bit for each.  A trigger
reads and writes only the entries of keys that have new signals, so its cost
follows the changes and not the length of the queue.  It stores
what it has changed in the queue; every :data:`MERGE_EVERY` triggers the changes
are merged into a whole snapshot, so that readers never have more than that many
small tables to put together.  A trigger that runs again after a stop replaces
its own changes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fieldsync.operators.queue import DELETE, INSERT, UPDATE
from fieldsync.plans import capture
from fieldsync.streaming.jobs import (
    QUEUE_SCHEMA, read_all, read_batch, read_table_stream, run_stream, write_batch,
)
from fieldsync.streaming.keyed import last_batch

CHANGE_SCHEMA = QUEUE_SCHEMA + ", version long"
MERGE_EVERY = 50
# Two to this power neighbouring keys share a state entry; it must stay the same for the life of a state folder.
SPAN_BITS = 9
# A signal travels as one number, four times its ``seq`` and the place of its operation here.
OPS = (INSERT, UPDATE, DELETE)

# What has become of a key's entry, where it isn't the position of the signal that made it pending.
UNCHANGED, EMPTY = -1, -2


def pending_signal(pending: bool, deletes: np.ndarray) -> int:
    """Position of the signal that is pending after all of them, in order.

    ``pending`` tells whether the key was pending before and ``deletes`` which
    signals are DELETEs.  After any other signal a key is always pending, and a
    run of DELETEs toggles it, so the last two runs decide."""
    others = np.flatnonzero(~deletes)
    after_last = len(deletes) - 1 - (others[-1] if len(others) else -1)
    if after_last and len(others):
        return len(deletes) - 1 if after_last % 2 == 0 else EMPTY
    last_delete = np.flatnonzero(deletes)[-1] if deletes.any() else -1
    earlier = others[others < last_delete]
    run = last_delete - (earlier[-1] if len(earlier) else -1)
    if (pending or len(earlier) > 0) != (run % 2 == 1):
        return int(last_delete) if run else UNCHANGED
    return int(last_delete) + 1 if len(others) else EMPTY


def _fold(span: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply the new signals of neighbouring keys; gives the entries that have changed, with NULL for those that are gone."""
    signals = pd.concat([batch[["key", "signal"]] for batch in batches]).sort_values(["key", "signal"])
    keys, signal = signals["key"].to_numpy(), signals["signal"].to_numpy()
    deletes = signal % 4 == OPS.index(DELETE)
    pending = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(1 << SPAN_BITS, np.uint8)
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    found = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        place = keys[start] & ((1 << SPAN_BITS) - 1)
        at = pending_signal(bool(pending[place]), deletes[start:end])
        if at >= 0 or (at == EMPTY and pending[place]):
            found.append((keys[start], signal[start + at] if at >= 0 else None))
            pending[place] = at >= 0
    if pending.any():
        state.update((np.packbits(pending).tobytes(),))
    elif state.exists:
        state.remove()
    yield pd.DataFrame({"feed": span[0], "key": [key for key, _ in found],
                        "signal": pd.array([entry for _, entry in found], "Int64")})


def _changes_since(start: int) -> str:
    return f"queue_changes/batch_id={start}"


def _queue(spark: SparkSession, state_dir: str, start: int) -> DataFrame:
    """The snapshot before trigger ``start`` with the changes that followed it until the next snapshot."""
    known = read_batch(spark, state_dir, "queue", start or -1, QUEUE_SCHEMA).withColumn("version", F.lit(-1).cast("long"))
    changes = read_all(spark, state_dir, _changes_since(start), CHANGE_SCHEMA)
    latest = known.unionByName(changes).groupBy("feed", "key").agg(
        F.max_by(F.struct("op", "first_seq"), F.col("version")).alias("entry"))
    return latest.where("entry.op is not null").select("feed", "key", "entry.op", "entry.first_seq")


def pending_queue_stream(spark: SparkSession, changes_path: str, state_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep the pending queue up to date from the change feed; returns it once all available changes are consumed.

    Triggers must bring the changes in ``seq`` order; within a trigger any
    order will do.  All signals that a trigger has for neighbouring keys are folded
    by one task, which holds some 50 bytes for each; ``files_per_trigger`` bounds them.
    """
    signals = capture.capture_signals(read_table_stream(spark, changes_path, files_per_trigger))
    ops = F.array(*map(F.lit, OPS))
    packed = signals.select("feed", F.shiftright("key", SPAN_BITS).alias("span"), "key", (F.col("seq") * 4 + F.array_position(ops, F.col("op")) - 1).alias("signal"))
    changed = packed.groupBy("feed", "span").applyInPandasWithState(
        _fold, "feed string, key long, signal long", "pending binary", "update", GroupStateTimeout.NoTimeout).select(
        "feed", "key", F.get(ops, (F.col("signal") % 4).cast("int")).alias("op"),
        F.shiftright("signal", 2).alias("first_seq"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = batch_id - batch_id % MERGE_EVERY
        if batch_id and batch_id == start:
            write_batch(_queue(spark, state_dir, start - MERGE_EVERY), state_dir, "queue", start)
        write_batch(batch.withColumn("version", F.lit(batch_id).cast("long")), state_dir, _changes_since(start), batch_id)

    run_stream(changed, handle, os.path.join(state_dir, "checkpoint"), output_mode="update")
    start = last_batch(spark, os.path.join(state_dir, "queue_changes"))
    return spark.createDataFrame([], QUEUE_SCHEMA) if start < 0 else _queue(spark, state_dir, start)
