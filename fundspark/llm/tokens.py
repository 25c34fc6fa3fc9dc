"""Token ids of whole texts, as columns of little-endian integers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fundspark.llm.words import text_slices


def word_token_ids(text: Column, tokenizer_file: str, end_id: int = 0) -> Column:
    """The ids of a text followed by ``end_id``, as binary 32-bit little-endian integers.

    ``tokenizer_file`` is the JSON file of a BPE tokenizer that drops white
    space, so that a word's ids do not depend on its neighbours. Null counts as
    the empty text, whose only id is ``end_id``.

    Each distinct word of a batch is encoded once. A word of letters and
    trailing marks, the common case, goes to the model as these two parts;
    all others take the tokenizer's full path. The file is read on the driver
    and travels with the query.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    letters = "A-Za-zÀ-ÖØ-öø-ÿ"
    pattern = rf"^(?P<letters>[{letters}]*)(?P<marks>[!-&(-/:-@\[-`{{-~]*)$"
    alphabet = [chr(c) for c in chain(range(65, 91), range(97, 123), range(0xC0, 0x100)) if chr(c).isalpha()]

    def spelling(tokenizer: Tokenizer) -> dict[int, str]:
        """How the model sees each letter, after the tokenizer's own normalising."""
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        return {ord(c): to_bytes.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0] for c in alphabet}

    def encode(texts: pa.Array, tokenizer: Tokenizer, table: dict[int, str]) -> Iterator[pa.Array]:
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        parts = pc.extract_regex(coded.dictionary, pattern)
        plain = parts.is_valid()
        model = tokenizer.model
        ids: list[list[int]] = []
        places = []
        for field in ("letters", "marks"):
            part = pc.fill_null(parts.field(field), "").dictionary_encode()
            places.append(part.indices.to_numpy() + len(ids))
            ids += [[t.id for t in model.tokenize(p.translate(table))] for p in part.dictionary.to_pylist()]
        other = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        if other.size:
            places[0][other] = np.arange(other.size) + len(ids)
            places[1][other] = len(ids) + other.size
            rest = coded.dictionary.take(pa.array(other)).to_pylist()
            ids += [e.ids for e in tokenizer.encode_batch_fast(rest, add_special_tokens=False)] + [[]]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())
        begins = np.cumsum(sizes) - sizes
        pairs = np.stack(places, axis=1)
        codes, bounds = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
        for rows in text_slices(texts):
            edges = bounds[rows.start : rows.stop + 1]
            pieces = pairs[codes[edges[0] : edges[-1]]].ravel()
            lengths = sizes[pieces]
            total = np.concatenate([[0], np.cumsum(lengths)])
            found = flat[np.repeat(begins[pieces] - total[:-1], lengths) + np.arange(total[-1])]
            stops = total[2 * (edges - edges[0])]
            stops = stops + np.arange(stops.size)
            out = np.full(stops[-1], end_id, "<u4")
            inner = np.ones(stops[-1], bool)
            inner[stops[1:] - 1] = False
            out[inner] = found
            offsets = pa.py_buffer((stops * 4).astype(np.int64))
            yield pa.Array.from_buffers(pa.large_binary(), stops.size - 1, [None, offsets, pa.py_buffer(out)])

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(definition)
        table = spelling(tokenizer)
        for texts in batches:
            yield pa.concat_arrays(list(encode(texts, tokenizer, table))).cast(pa.binary())

    return token_ids(text)


def token_pieces(ids: Column, size: int) -> Column:
    """Binary 32-bit ids cut into pieces of ``size`` ids; the last may be shorter."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(ids) - 1, F.lit(0)), F.lit(4 * size))
    return F.transform(starts, lambda s: F.substring(ids, s + 1, F.lit(4 * size)))
