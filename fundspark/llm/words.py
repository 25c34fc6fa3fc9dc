"""Words of whole Arrow batches, found and hashed with array operations.

Texts are handled as UTF-8 bytes. ``A-Z`` count as ``a-z``; other letters keep
their case. The functions run inside tasks, on slices of a batch that hold a
few megabytes of text, so the memory of a task does not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows holding about ``size`` bytes of text each; a longer text is not cut."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield slice(start, end)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets at which each begins; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """``data`` with the bytes of A-Z replaced by those of a-z."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of ASCII letters, digits and non-ASCII characters."""
    kind = np.zeros(256, bool)
    kind[48:58] = kind[65:91] = kind[97:123] = kind[128:] = True
    return runs(kind[data], offsets)


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of one kind other than 0; a run ends where its row does."""
    if not kind.size:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    before, after = np.zeros_like(kind), np.zeros_like(kind)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    edges = offsets[(offsets > 0) & (offsets < kind.size)]
    before[edges] = 0
    after[edges - 1] = 0
    some = kind != 0
    starts = np.flatnonzero(some & (kind != before))
    ends = np.flatnonzero(some & (kind != after)) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all bits stirred, so that any of them can be used alone."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from running sums over all bytes.

    A span's hash is the sum of its bytes' codes times growing powers of an odd
    number, taken from two running sums and shifted back to the span's start.
    """
    step = np.uint64(0x9E3779B97F4A7C15)
    back = np.uint64(pow(int(step), -1, 1 << 64))
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    powers = np.full(data.size + 1, step)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(codes[data] * powers[:-1], out=sums[1:])
    inverse = np.full(data.size + 1, back)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values."""
    count = max(0, hashes.size - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9FB21C651E98DF25) + hashes[i : i + count]
    return mixed(total)
