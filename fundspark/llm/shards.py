"""Training-order materialisation: token sequences in random order, in binary shards.

Texts are tokenized, joined and cut into sequences of one length. A keyed
Feistel permutation gives every sequence its place in the training order:
sequences are dealt out by ranges of the permuted number, and each range is
written as one file of equally long records, which training reads from start
to end, or from any record on.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer's pattern looks back over a whole run of blanks, so it gets long runs in parts.
LONG_BLANKS = re.compile(r"\s{4096}")
RECORD_TOKENS = 2048
SHARD_BYTES = 32 << 20
TASK_SEQUENCES = 1 << 32
TASKS = 1_000_000


def permuted(numbers: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """Each number below ``size`` mapped to another, one to one, in an order that ``key`` picks.

    A Feistel network permutes the next larger power of four; results outside
    the range are put through it again until they fall inside.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(out.size)
    while walking.size:
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for i in range(rounds):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + i) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def text_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, which decode to it; runs of 4096 blanks and more are encoded in parts."""
    cuts = [0, *(found.end() for found in LONG_BLANKS.finditer(text)), len(text)]
    return [i for start, end in zip(cuts, cuts[1:]) for i in encoding.encode_ordinary(text[start:end])]


def write_shards(
    documents: DataFrame,
    folder: str,
    ranks_file: str,
    text: str = "text",
    doc_id: str = "doc_id",
    tokens: int = RECORD_TOKENS,
    shard_bytes: int = SHARD_BYTES,
    key: int = 1,
) -> DataFrame:
    """Writes all texts as shards under ``folder`` and returns one row per sequence.

    ``ranks_file`` holds a byte-level vocabulary of fewer than 65,536 ranks;
    the number after the last rank ends each text and fills up the last
    sequence of a task. Null counts as the empty text, which is one end.
    Records are ``tokens`` 16-bit little-endian integers. Columns: ``slot``, the
    sequence's place in the training order from 0; ``path`` and ``record``,
    where it is stored; ``n_tokens`` without the filling; ``doc_ids`` of the
    texts in it. Repeated rows are written as often as they occur. No documents
    give no shards.

    A shard appears under its name only when complete, so a lost task leaves
    at most an unfinished file with a name of its own. The order depends on the
    input's partitions and ``key``. ``folder`` must be one that all executors
    share.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    shards = max(1, size // shard_bytes)
    domain = TASKS * TASK_SEQUENCES
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
    end = max(ranks.values()) + 1
    kind = documents.schema[doc_id].dataType.simpleString()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        first = TaskContext.get().partitionId() * TASK_SEQUENCES
        open_ids, owners, filled, number = [], [], 0, 0
        rows: list[tuple[bytes, int, list]] = []

        def batch_of() -> pa.RecordBatch:
            nonlocal number, rows
            order = permuted(np.arange(first + number, first + number + len(rows)), domain, key)
            number += len(rows)
            data = list(zip(*rows))
            rows = []
            columns = [pa.array(order), pa.array(data[0], pa.binary()), pa.array(data[1], pa.int32())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(data[2], pa.list_(id_type))], ["order", "record", "n_tokens", "doc_ids"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*text_ids(encoding, text or ""), end], "<u2")
                while ids.size:
                    part, ids = ids[: tokens - filled], ids[tokens - filled :]
                    open_ids.append(part)
                    owners.append(doc)
                    filled += part.size
                    if filled == tokens:
                        rows.append((np.concatenate(open_ids).tobytes(), filled, owners))
                        open_ids, owners, filled = [], [], 0
                        if len(rows) == 1000:
                            yield batch_of()
        if filled:
            open_ids.append(np.full(tokens - filled, end, "<u2"))
            rows.append((np.concatenate(open_ids).tobytes(), filled, owners))
        if rows:
            yield batch_of()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith(("/", "file:")) else f"/{folder}")
        store.create_dir(root)
        shard, file, record, unfinished = None, None, 0, ""

        def finish() -> None:
            if file:
                file.close()
                store.move(unfinished, f"{root}/shard-{shard:06d}.bin")

        for batch in batches:
            places = []
            for number, data in zip(batch.column(0).to_pylist(), batch.column(2)):
                if number != shard:
                    finish()
                    shard, record, unfinished = number, 0, f"{root}/unfinished-{number:06d}-{uuid.uuid4().hex}"
                    file = store.open_output_stream(unfinished)
                file.write(data.as_buffer())
                places.append(record)
                record += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(places, pa.int64()), batch.column(3), batch.column(4)],
                ["shard", "record", "n_tokens", "doc_ids"],
            )
        finish()

    cut = documents.select(doc_id, text).mapInArrow(sequences, f"order bigint, record binary, n_tokens int, doc_ids array<{kind}>")
    shard = F.floor(F.col("order") / (domain / shards)).cast("int")
    dealt = cut.select(shard.alias("shard"), "*").repartitionById(int(shards), "shard").sortWithinPartitions("shard", "order")
    written = checkpointed(dealt.mapInArrow(write, f"shard int, record bigint, n_tokens int, doc_ids array<{kind}>"))
    before, starts = 0, []
    for row in written.groupBy("shard").count().orderBy("shard").toLocalIterator():
        starts.append((row["shard"], before, f"{folder.rstrip('/')}/shard-{row['shard']:06d}.bin"))
        before += row["count"]
    starts = documents.sparkSession.createDataFrame(starts, "shard int, start bigint, path string")
    placed = written.join(F.broadcast(starts), "shard")
    return placed.select((F.col("start") + F.col("record")).alias("slot"), "path", "record", "n_tokens", "doc_ids")


def read_records(path: str, first: int = 0, tokens: int = RECORD_TOKENS) -> Iterator[np.ndarray]:
    """The sequences of one shard in training order, from record ``first`` on."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        file.seek(first * tokens * 2)
        while data := file.read(tokens * 2):
            yield np.frombuffer(data, "<u2")
