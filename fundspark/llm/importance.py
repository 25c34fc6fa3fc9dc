"""Quality classifier by importance resampling.

Two generative models over hashed word n-grams, one of texts marked as good and
one of the raw collection, give each document an importance weight: how much
more likely the good model makes it. Adding Gumbel noise to the weights and
keeping the largest draws a sample without replacement in proportion to them.

A few insults in good prose hardly change the sum over a text's n-grams. Toxic
texts are therefore told by the single words that the model of labelled toxic
texts makes far likelier than that of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.ordering import with_position
from fundspark.llm.recovery import checkpointed
from fundspark.llm.words import lowered, mixed, runs, span_hashes, text_bytes, text_slices, window_hashes, word_spans

BUCKETS = 1 << 16
LABEL_LIMIT = 50_000
SMOOTHING = 10.0
TOXIC_SHARE = 0.8
CLEAN_PRIOR = 2
MAX_TOXIC_WORDS = 1 << 20


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and pair of neighbouring words.

    Words are runs of letters, digits and non-ASCII characters, or of other
    marks; they keep their case, which tells shouting from prose. All pairs of
    one word with itself share a bucket, as texts that repeat words do so with
    ever new ones.
    """
    kind = np.full(256, 2, np.uint8)
    kind[[9, 10, 11, 12, 13, 32]] = 0
    kind[48:58] = kind[65:91] = kind[97:123] = kind[128:] = 1
    data, offsets = text_bytes(texts)
    starts, ends, row = runs(kind[data], offsets)
    single = span_hashes(data, starts, ends)
    double = np.where(single[1:] == single[:-1], np.uint64(0), window_hashes(single, 2))
    near = row[:-1] == row[1:] if row.size else np.zeros(0, bool)
    grams = np.concatenate([mixed(single), double[near]]) & np.uint64(buckets - 1)
    return np.concatenate([row, row[:-1][near]]), grams.astype(np.int64)


def ngram_ratios(documents: DataFrame, good: str, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket the log ratio of its share in good texts to its share in all texts.

    ``good`` names a boolean column; null counts as not good. The good model is
    smoothed towards the raw one: a bucket's ratio compares its good count with
    the one expected from its raw share, both raised by ``SMOOTHING``, so that
    rarely seen buckets say little. Each task sends at most one row per bucket,
    so what is gathered has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, buckets))
        for batch in batches:
            texts, marked = batch.column(0), batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for rows in text_slices(texts):
                row, gram = hashed_ngrams(texts[rows], buckets)
                totals[0] += np.bincount(gram, minlength=buckets)
                totals[1] += np.bincount(gram[marked[rows][row]], minlength=buckets)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["bucket", "raw", "target"]
        )

    counted = documents.select(text, good).mapInArrow(count, "bucket bigint, raw double, target double")
    counts = np.zeros((2, buckets))
    for row in counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toLocalIterator():
        counts[:, row[0]] = row[1:]
    raw, target = counts
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def importance_weight(text: Column, ratios: np.ndarray) -> Column:
    """The log ratio of a text's probability under the good and the raw model; 0 for no words."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for rows in text_slices(texts):
            row, gram = hashed_ngrams(texts[rows], ratios.size)
            parts.append(np.bincount(row, weights=ratios[gram], minlength=rows.stop - rows.start))
        return pa.array(np.concatenate(parts), pa.float64())

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone, so reruns draw alike."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on texts are taken for good with the fewest errors, both kinds alike."""
    if not weights.size:
        return -np.inf
    order = np.argsort(weights, kind="stable")
    good = good[order]
    missed = np.concatenate([[0], np.cumsum(good)]) / max(1, good.sum())
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / max(1, (~good).sum())
    at = int(np.argmin(missed + passed))
    edges = np.concatenate([[-np.inf], weights[order], [np.inf]])
    return float(edges[at : at + 2].mean())


def sample_by_importance(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    quality: str = "quality",
    label_limit: int = LABEL_LIMIT,
    seed: int = 7,
) -> DataFrame:
    """The documents that an importance sample keeps, with ``log_weight`` and ``sample_key``.

    ``labels`` says of some documents whether they are good (``quality`` 1) or
    not (0). At most ``label_limit`` of them, picked by a hash of their id, are
    used; the raw model always counts all documents. As many documents are
    drawn as have a weight on the good side of the cut that best separates the
    labelled ones, and those with the largest ``sample_key``, the weight plus
    Gumbel noise, are kept. Documents keep their columns; ones named as the two
    added are replaced.

    Null and empty texts have weight 0. Repeated rows share their key and stay
    or go together. Without good or without bad labels there is nothing to
    tell apart, and all documents are kept.
    """
    documents = documents.drop("log_weight", "sample_key")
    known = labels.where(F.col(doc_id).isNotNull() & F.col(quality).isin(0, 1))
    known = known.groupBy(doc_id).agg((F.min(quality) == 1).alias("_good"))
    known = checkpointed(known.orderBy(F.xxhash64(doc_id), doc_id).limit(label_limit))
    if known.select("_good").distinct().count() < 2:
        return documents.withColumns({"log_weight": F.lit(0.0), "sample_key": F.lit(0.0)})
    marked = documents.select(doc_id, text).join(F.broadcast(known), doc_id, "left")
    weight = importance_weight(F.col(text), ngram_ratios(marked, "_good", text))
    key = F.col("log_weight") + gumbel_noise(F.col(doc_id), seed)
    weighed = checkpointed(marked.select("_good", doc_id, weight.alias("log_weight")).withColumn("sample_key", key))
    sample = weighed.where("_good is not null").select("log_weight", "_good").toPandas()
    size = weighed.where(F.col("log_weight") >= best_cut(sample["log_weight"].to_numpy(), sample["_good"].to_numpy(bool))).count()
    ranked = with_position(weighed.select((-F.col("sample_key")).alias("_order")), "_order")
    last = ranked.where(F.col("position") == size - 1).first()
    kept = documents.withColumn("log_weight", weight).withColumn("sample_key", key)
    return kept.where(F.col("sample_key") >= (-last["_order"] if last else float("inf")))


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, with A-Z taken as a-z."""
    data, offsets = text_bytes(texts)
    data = lowered(data)
    starts, ends, row = word_spans(data, offsets)
    return row, span_hashes(data, starts, ends)


def toxic_words(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    toxic: str = "toxic",
    label_limit: int = LABEL_LIMIT,
) -> np.ndarray:
    """Sorted hashes of the words that mark a text as toxic.

    ``labels`` says of some documents whether they are toxic (1) or not (0); at
    most ``label_limit`` of them, picked by a hash of their id, are used. A word
    is a mark if at least ``TOXIC_SHARE`` of the labelled texts that hold it are
    toxic, with ``CLEAN_PRIOR`` more clean ones taken for granted, so that a word
    of few texts says nothing. The model holds at most ``MAX_TOXIC_WORDS`` words,
    those of the most toxic texts. Without toxic labels there are none.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isin(0, 1))
    known = known.groupBy(doc_id).agg((F.max(toxic) == 1).alias("_toxic"))
    known = checkpointed(known.orderBy(F.xxhash64(doc_id), doc_id).limit(label_limit))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marked = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            for rows in text_slices(texts):
                row, word = _hashed_words(texts[rows])
                order = np.lexsort((row, word))
                row, word = row[order], word[order]
                first = np.ones(word.size, bool)
                first[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
                found, place = np.unique(word[first], return_inverse=True)
                bad = np.bincount(place, weights=marked[rows][row[first]], minlength=found.size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(place, minlength=found.size)), pa.array(bad.astype(np.int64))],
                    ["word", "texts", "toxic"],
                )

    marked = documents.select(doc_id, text).join(F.broadcast(known), doc_id).select(text, "_toxic")
    counts = marked.mapInArrow(count, "word bigint, texts bigint, toxic bigint")
    counts = counts.groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    marks = counts.where(F.col("toxic") >= TOXIC_SHARE * (F.col("texts") + CLEAN_PRIOR))
    marks = marks.orderBy(F.desc("toxic"), "word").limit(MAX_TOXIC_WORDS).select("word").toPandas()
    return np.sort(marks["word"].to_numpy(np.int64).view(np.uint64))


def holds_word(text: Column, words: np.ndarray) -> Column:
    """Whether a text holds any of the hashed ``words``; false for null."""

    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        parts = []
        for rows in text_slices(texts):
            row, word = _hashed_words(texts[rows])
            parts.append(np.bincount(row[np.isin(word, words)], minlength=rows.stop - rows.start) > 0)
        return pa.array(np.concatenate(parts), pa.bool_())

    return holds(text)
