"""Document fingerprints by winnowing.

Every run of ``GRAM`` bytes of a text is hashed, and of each ``WINDOW``
neighbouring hashes the smallest is kept, the rightmost of equal ones. Two
texts that share a passage of at least ``GRAM + WINDOW - 1`` bytes therefore
share a kept hash, whatever surrounds the passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.llm.ordering import with_position
from fundspark.llm.words import lowered, span_hashes, text_bytes, text_slices

GRAM = 16
WINDOW = 16
FIRST_ID = -(1 << 63)


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text, in order, each with the byte offset of its run.

    A-Z count as a-z. A text shorter than ``gram`` bytes has one hash, that of
    all of it; an empty or null one has none. Hashes have 32 bits.
    """
    low = np.uint64(0xFFFFFFFF)

    def kept(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        grams = np.where(sizes > 0, np.maximum(sizes - gram + 1, 1), 0)
        before = np.cumsum(grams) - grams
        row = np.repeat(np.arange(grams.size), grams)
        starts = np.arange(row.size) - before[row] + offsets[row]
        hashes = span_hashes(lowered(data), starts, np.minimum(starts + gram, offsets[row + 1]))
        # A gap of a window's width between texts, filled with the largest value, keeps windows inside their text.
        place = (np.arange(row.size) + window * row).astype(np.uint64)
        smallest = np.full(row.size + window * (grams.size + 1), np.uint64(0xFFFFFFFFFFFFFFFF))
        smallest[place] = (hashes & ~low) | (low - place)
        width = 1
        while width < window:
            step = min(width, window - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        counts = np.where(grams > 0, np.maximum(grams - window + 1, 1), 0)
        owner = np.repeat(np.arange(grams.size), counts)
        begins = np.arange(owner.size) - (np.cumsum(counts) - counts)[owner] + before[owner] + window * owner
        chosen = smallest[begins]
        new = np.ones(chosen.size, bool)
        new[1:] = chosen[1:] != chosen[:-1]
        chosen, owner = chosen[new], owner[new]
        position = (low - (chosen & low)).astype(np.int64) - window * owner - before[owner]
        entries = pa.StructArray.from_arrays(
            [pa.array((chosen >> np.uint64(32)).astype(np.int64)), pa.array(position)], ["hash", "position"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(grams.size + 1)).astype(np.int32), entries)

    @F.arrow_udf("array<struct<hash:bigint,position:bigint>>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kept(texts[rows]) for rows in text_slices(texts)])

    return fingerprint(text)


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    both = F.size(F.array_union(one, other))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / both)


def with_next(documents: DataFrame, doc_id: str, *columns: str, ranges: int | None = None) -> DataFrame:
    """``documents`` with ``next_<column>`` of the next document by descending id.

    After the last document comes the first; a null id is below all others, and
    rows of one id follow each other in an order that depends on their content.
    Documents are dealt out by ``ranges`` of ids, by default four for each
    shuffle partition, and the neighbour that a range's end needs is sent along.
    """
    spark = documents.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.withColumn("_key", F.coalesce(F.col(doc_id).cast("bigint"), F.lit(FIRST_ID)))
    placed = with_position(keyed.select("_key").distinct(), "_key")
    count = placed.count()
    step = max(1, -(-count // ranges))
    edges = placed.where((F.col("position") % step).isin(0, step - 1) | (F.col("position") == count - 1))
    edges = {r["position"]: r["_key"] for r in edges.toLocalIterator()}
    cuts = np.array([edges[p] for p in range(0, count, step)], np.int64)
    guests = {edges[p]: p // step + 1 for p in range(step - 1, count - 1, step)}
    last = edges.get(count - 1)

    @F.arrow_udf("array<struct<range:int,lap:int>>")
    def visits(keys: pa.Array) -> pa.Array:
        ranges = (np.searchsorted(cuts, keys.to_numpy(), side="right") - 1).tolist()
        found = []
        for key, number in zip(keys.to_pylist(), ranges):
            own = [{"range": number, "lap": 0}]
            if key in guests:
                own.append({"range": guests[key], "lap": 1})
            if key == last:
                own.append({"range": 0, "lap": 2})
            found.append(own)
        return pa.array(found, pa.list_(pa.struct([("range", pa.int32()), ("lap", pa.int32())])))

    dealt = keyed.withColumn("_visit", F.explode(visits("_key")))
    order = Window.partitionBy("_visit.range").orderBy("_visit.lap", F.desc("_key"), F.xxhash64(*columns))
    following = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where("_visit.lap = 0").drop("_visit", "_key")
