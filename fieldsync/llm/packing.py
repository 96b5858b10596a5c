"""Best-fit packing of documents into training sequences of several permitted lengths.

Lengths are counted in ids of a byte-level model: one per UTF-8 byte and one that
ends the document. Every task packs its own rows in blocks of bounded size, so
nothing is shuffled and a lost task is packed again on its own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Permitted sequence lengths and what a sequence of each costs: its ids and a fixed share per sequence.
COSTS = {1024: 1024 + 64, 2048: 2048 + 64, 4096: 4096 + 64, 8192: 8192 + 64}
BLOCK_PIECES = 100_000


def best_fit(lengths: list[int], costs: dict[int, int]) -> tuple[list[tuple[int, int]], list[int]]:
    """Place every length: ``(bin, offset)`` for each, and the capacity of each bin.

    The longest pieces go first, each into the open bin that it leaves fullest.
    If none has room, the size opens that costs least for each id it can still be
    filled with. In the end every bin shrinks to the smallest size that holds it.
    """
    left = sum(lengths)
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    capacity: list[int] = []
    used: list[int] = []
    room: list[tuple[int, int]] = []  # free ids and number of every open bin, in order
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            size = min((c for c in costs if c >= n), key=lambda c: (costs[c] / min(c, left), c))
            free, b = size, len(capacity)
            capacity.append(size)
            used.append(0)
        places[i] = (b, used[b])
        used[b] += n
        left -= n
        if free > n:
            insort(room, (free - n, b))
    return places, [min(c for c in costs if c >= u) for u in used]


def pack_documents(documents: DataFrame, costs: dict[int, int] = COSTS) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    A document longer than the largest permitted length continues in further
    pieces (``start`` is the first id's position in the document). A null or empty
    text is its end id alone. Repeated rows and rows without an id are packed like
    any other. ``bin_id`` is unique; ``capacity`` is the length of its sequence.
    """
    longest = max(costs)
    ids = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    pieces = documents.select("doc_id", ids.alias("n")).select(
        "doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(longest).cast("long"))).alias("start"))
    pieces = pieces.select("doc_id", "start", F.least(F.lit(longest), F.col("n") - F.col("start")).alias("length"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 36
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal first
            block = pd.concat(held, ignore_index=True)
            held.clear()
            places, capacity = best_fit(block["length"].tolist(), costs)
            out = block.assign(bin_id=[first + b for b, _ in places], offset=[o for _, o in places],
                               capacity=[capacity[b] for b, _ in places])
            first += len(capacity)
            return out

        for batch in batches:
            held.append(batch.astype({"doc_id": "Int64"}))
            if sum(map(len, held)) >= BLOCK_PIECES:
                yield packed()
        if held:
            yield packed()

    return pieces.mapInPandas(pack, "doc_id long, start long, length long, bin_id long, offset long, capacity long")
