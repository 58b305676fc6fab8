"""Packing documents into training sequences of several permitted lengths.

Best fit, longest first: a piece goes to the open sequence that it fills
best.  If none has room, a new one is opened at the length that costs least
per word it will hold.  In the end each sequence shrinks to the smallest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import shared_table, words

LENGTHS = (512, 1024, 2048, 4096)
# Pieces that one task packs together; a task leaves a few sequences part empty.
PIECES_TOGETHER = 20_000


def sequence_cost(length: int) -> float:
    """Work to train on a sequence: a fixed part, one by length, and attention's square."""
    return 64 + length + length * length / 16_384


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Place pieces in sequences: (sequence and offset of each piece, length of each sequence).

    ``sizes`` come longest first and none is above the largest length.
    """
    lengths = sorted(lengths)
    room: list[tuple[int, int]] = []  # open sequences by what is left in them
    used: list[int] = []
    sequence, offset = [], []
    waiting = sum(sizes)
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            # What waits may fill a sequence up, but no more than it.
            left = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / max(1, min(n, waiting)), n))
            chosen = len(used)
            used.append(0)
        sequence.append(chosen)
        offset.append(used[chosen])
        used[chosen] += size
        waiting -= size
        if left > size:
            insort(room, (left - size, chosen))
    return sequence, offset, [lengths[bisect_left(lengths, n)] for n in used]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: Sequence[int] = LENGTHS,
                   pieces_together: int = PIECES_TOGETHER) -> DataFrame:
    """One row per piece of a document: where it starts, its size, and its place in a sequence.

    Sizes count words.  Documents above the largest length are cut into
    pieces of that length and a rest; all others are one piece.  Returns id,
    ``start``, ``size``, ``sequence``, ``offset`` and ``length`` (of the
    sequence).  Documents without words, NULL texts included, take no room
    and are left out.  Repeated rows are packed as often as they occur, and
    so are rows without an id.
    """
    longest = max(lengths)
    sizes = docs.select(F.col(id_col).alias("id"), F.size(words(F.col(text_col))).alias("n")).where("n > 0")
    start = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(longest))).alias("start")
    pieces = shared_table(sizes.select("id", start, "n")
                          .select("id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("size")), "pieces")
    groups = max(1, -(-pieces.count() // pieces_together))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("id", "ascending"), ("start", "ascending")])
        sequence, offset, final = pack(group["size"].to_pylist(), lengths)
        names = [f"{k}-{s}" for k, s in zip(group["group"].to_pylist(), sequence)]
        return pa.table({"id": group["id"], "start": group["start"], "size": group["size"], "sequence": pa.array(names, pa.string()),
                         "offset": pa.array(offset, pa.int32()), "length": pa.array([final[s] for s in sequence], pa.int32())})

    id_type = pieces.schema["id"].dataType.simpleString()
    return (dealt.groupBy("group")
            .applyInArrow(place, f"id {id_type}, start int, size int, sequence string, offset int, length int")
            .withColumnRenamed("id", id_col))
