"""Benchmark decontamination: find test items that occur in training documents.

The normalised word windows of the test items form a hash set that every task
holds. Documents are scanned window by window against it, hits are compared
word for word, and the spans or documents they touch can then be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed
from fundspark.llm.words import (
    lowered,
    runs,
    span_hashes,
    text_bytes,
    text_slices,
    window_hashes,
    word_spans,
)

WIDTH = 10
BLOCK_BYTES = 16 << 20

SPAN = "struct<start:bigint,end:bigint,first_word:bigint,words:bigint>"
FOUND = f"struct<n_words:bigint,items:array<string>,spans:array<{SPAN}>>"


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WIDTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with the test items whose word windows occur in each text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    taken as a-z. A window is ``width`` consecutive words of an item; an item
    with fewer words is one window, one without words has none. Added columns,
    which replace input columns of the same names:

    * ``n_words``: words of the text, 0 for null.
    * ``items``: sorted ids, as strings, of the items with an occurring window;
      an item without an id is named by the empty string.
    * ``spans``: the stretches that windows cover, each with its code point
      offsets (``end`` exclusive), its first word's number and its words.

    Every row is judged by itself, so repeated rows get equal results. Without
    items nothing is found; without documents there are no rows.

    The items' texts reach the tasks in blocks of about ``block_bytes`` bytes,
    and the documents are scanned once per block, so the memory of a task does
    not grow with the item table.
    """
    texts = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")
    ).distinct()
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    columns = [c for c in documents.columns if c not in ("n_words", "items", "spans")]
    found = documents.select(
        *columns, F.array().cast("array<string>").alias("items"), F.array().cast(f"array<{SPAN}>").alias("spans")
    )
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas()
        scan = _scanner(_windows(rows["id"], rows["text"], width), rows["id"].tolist())
        found = found.withColumn("_found", scan(text, "items", "spans")).select(*columns, "_found.*")
        if blocks > 1:
            found = checkpointed(found)
    return found


def without_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the found spans cut out of their texts."""
    kept = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"])).alias("text"),
            span["end"].alias("at"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return found.withColumn(text, F.when(F.size("spans") > 0, kept).otherwise(F.col(text)))


def _windows(ids, texts, width: int) -> dict[int, dict[bytes, list[int]]]:
    """By number of words: each distinct window, its words joined, and the items that have it."""
    windows: dict[int, dict[bytes, list[int]]] = {}
    for number, text in enumerate(texts):
        data, offsets = text_bytes(pa.array([text], pa.string()))
        data = lowered(data)
        starts, ends, _ = word_spans(data, offsets)
        words = [data[s:e].tobytes() for s, e in zip(starts, ends)]
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners = windows.setdefault(size, {}).setdefault(b" ".join(words[i : i + size]), [])
            if not owners or owners[-1] != number:
                owners.append(number)
    return windows


def _scanner(windows: dict[int, dict[bytes, list[int]]], names: list[str]):
    """A column function that adds what the windows cover to what earlier blocks found."""
    low_bits = np.uint64((1 << 22) - 1)

    def hash_sets() -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per window size the sorted hashes, and a table that rules most others out."""
        sets = {}
        for size, known in windows.items():
            data, offsets = text_bytes(pa.array([w.decode("utf-8", "replace") for w in known], pa.string()))
            starts, ends, _ = word_spans(data, offsets)
            hashes = np.unique(window_hashes(span_hashes(data, starts, ends), size)[::size])
            table = np.zeros(int(low_bits) + 1, bool)
            table[hashes & low_bits] = True
            sets[size] = hashes, table
        return sets

    def scan_slice(texts: pa.Array, old_items: pa.Array, old_spans: pa.Array, sets) -> pa.StructArray:
        data, offsets = text_bytes(texts)
        low = lowered(data)
        starts, ends, row = word_spans(low, offsets)
        hashes = span_hashes(low, starts, ends)
        first = np.searchsorted(row, np.arange(len(texts) + 1))
        edge = np.zeros(starts.size + 1, np.int64)
        owners: dict[int, set[str]] = {}
        for size, (known, table) in sets.items():
            found = window_hashes(hashes, size)
            at = np.flatnonzero(table[found & low_bits])
            at = at[np.isin(found[at], known) & (row[at] == row[at + size - 1])]
            for i in at.tolist():
                words = b" ".join(low[s:e].tobytes() for s, e in zip(starts[i : i + size], ends[i : i + size]))
                if match := windows[size].get(words):
                    edge[i] += 1
                    edge[i + size] -= 1
                    owners.setdefault(int(row[i]), set()).update(names[m] for m in match)
        for i in np.flatnonzero(np.diff(old_spans.offsets.to_numpy())).tolist():
            owners.setdefault(i, set()).update(old_items[i].as_py())
            for span in old_spans[i].as_py():
                edge[first[i] + span["first_word"]] += 1
                edge[first[i] + span["first_word"] + span["words"]] -= 1
        covered = np.cumsum(edge[:-1]) > 0
        begin, stop, _ = runs(covered, first)
        owner = row[begin]
        chars = np.cumsum(np.concatenate([[0], (data & 0xC0) != 0x80])) if begin.size else np.zeros(1, np.int64)
        base = chars[offsets[owner]] if begin.size else 0
        spans = pa.StructArray.from_arrays(
            [
                pa.array(chars[starts[begin]] - base if begin.size else begin, pa.int64()),
                pa.array(chars[ends[stop - 1]] - base if begin.size else begin, pa.int64()),
                pa.array(begin - first[owner], pa.int64()),
                pa.array(stop - begin, pa.int64()),
            ],
            ["start", "end", "first_word", "words"],
        )
        spans = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), spans)
        items = pa.array([sorted(owners.get(i, ())) for i in range(len(texts))], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(np.diff(first)), items, spans], ["n_words", "items", "spans"])

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sets = hash_sets()
        for texts, items, spans in batches:
            parts = [scan_slice(texts[s], items[s], spans[s], sets) for s in text_slices(texts)]
            yield pa.concat_arrays(parts)

    return scan
