"""Best-fit packing of token pieces into sequences of bounded length.

Pieces over a third of the capacity can share a sequence with at most one
other such piece, so these are paired first, the longest with the longest that
still fits. Shorter pieces then go, longest first, into the smallest gap that
takes them. Pieces of equal length are interchangeable, so the plan is made
from the number of pieces per length: its size depends on the capacity, not on
the data, and Spark carries it out on all rows at once.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.ordering import with_position
from fundspark.llm.recovery import checkpointed


def packing_plan(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Where the pieces of each length go, and the number of sequences.

    ``counts`` maps a length to its number of pieces. Each step (length, first,
    number, per_sequence, sequence, offset) places ``number`` pieces, from the
    ``first`` of that length on: ``per_sequence`` side by side from ``offset``
    in each of the sequences that follow ``sequence``.
    """
    left, steps, used = dict(counts), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((sequence, number))

    def place(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        steps.append((length, counts[length] - left[length], number, each, sequence, offset))
        left[length] -= number

    large = sorted(n for n in counts if 3 * n > capacity and n)
    for length in reversed(large):
        while left[length]:
            partner = next((n for n in reversed(large) if n <= min(length, capacity - length) and left[n]), None)
            if partner == length and left[length] == 1:
                partner = next((n for n in reversed(large) if n < length and left[n]), None)
            if partner == length:
                number = left[length] // 2
                place(length, 2 * number, 2, used, 0)
            else:
                number = min(left[length], left[partner]) if partner else left[length]
                place(length, number, 1, used, 0)
                if partner:
                    place(partner, number, 1, used, length)
            leave(capacity - length - (partner or 0), used, number)
            used += number
    for length in sorted((n for n in counts if 3 * n <= capacity and n), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            gap = sizes[at] if at < len(sizes) else capacity
            each = gap // length
            if at < len(sizes):
                sequence, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                sequence, number = used, -(-left[length] // each)
                used += number
            full = min(number, left[length] // each)
            if full:
                place(length, full * each, each, sequence, capacity - gap)
                leave(gap - each * length, sequence, full)
            if full < number and left[length]:
                rest = left[length]
                place(length, rest, rest, sequence + full, capacity - gap)
                leave(gap - rest * length, sequence + full, 1)
                full += 1
            leave(gap, sequence + full, number - full)
    return steps, used


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with the sequence each is put into and its place there.

    Adds ``sequence_id`` and ``offset``, replacing columns of these names.
    Within a sequence, pieces follow each other from 0 without gaps, and their
    lengths sum to at most ``capacity``. Pieces of length 0 or null take no
    room and get null for both. A piece longer than ``capacity`` is an error.
    Repeated rows are packed one by one; no rows give no sequences.

    All columns pass through a sort by length, so ``pieces`` should carry keys
    and small values rather than the texts themselves.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = checkpointed(pieces.withColumn("_tie", F.xxhash64(*pieces.columns)))
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().where(F.col(length) <= capacity).toLocalIterator()}
    if pieces.where(F.col(length) > capacity).limit(1).count():
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    counts.pop(0, None)
    steps, _ = packing_plan(counts, capacity)
    lengths = np.array(sorted(counts), np.int64)
    numbers = np.array([counts[n] for n in lengths.tolist()], np.int64)
    before = dict(zip(lengths.tolist(), (np.cumsum(numbers) - numbers).tolist()))
    plan = np.array([(before[s[0]] + s[1], s[0], *s[3:]) for s in steps], np.int64).reshape(-1, 5)
    first, size, each, sequence, offset = plan[np.argsort(plan[:, 0])].T

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(positions: pa.Array) -> pa.Array:
        position = positions.to_numpy(zero_copy_only=False)
        step = np.searchsorted(first, position, side="right") - 1
        there = position - first[step]
        return pa.StructArray.from_arrays(
            [
                pa.array(sequence[step] + there // each[step], pa.int64()),
                pa.array(offset[step] + there % each[step] * size[step], pa.int64()),
            ],
            ["sequence_id", "offset"],
        )

    filled = with_position(pieces.where(F.col(length) > 0), length, "_tie", name="_position")
    filled = filled.withColumn("_place", place("_position")).select("*", "_place.*").drop("_place", "_position", "_tie")
    nowhere = F.lit(None).cast("bigint")
    empty = pieces.where(F.coalesce(F.col(length), F.lit(0)) <= 0).drop("_tie")
    return filled.unionByName(empty.withColumns({"sequence_id": nowhere, "offset": nowhere}))
