"""Language-model scores by prediction with partial matching over byte contexts.

A trie of byte contexts, each at most ``ORDER`` bytes long and none reaching
beyond the start of its word, counts what followed it in the training texts. A
byte is predicted from the longest context that was seen; if that context never
had the byte as its successor, the model escapes to the next shorter one, where
the successors already ruled out are excluded. The code length of a text is
that of its words, so each distinct word is coded once.

The trie keeps every context of the training texts, so it grows with them. It
is never whole in one place: it is dealt out by the last bytes of the contexts,
which keeps a context together with the shorter ones that it escapes to.

Texts of one group, such as a language, share a trie of their own. A document
first names the trie that it is coded with, the one whose common words suit it
best; its own group is not looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed
from fundspark.llm.words import text_bytes

ORDER = 6
COMMON_SHARE = 2.0**-20
GUIDE_SHARE = 2.0**-16
MAX_GROUPS = 256
PART_WORDS = 20_000
SPACE = 32
GROUP = np.uint64(0xFF << 56)
NEAREST = (0xFF << 56 | 0xFFFF00) - (1 << 64)


def _events(words: pa.Array, groups: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, a closing space included, after the bytes before it, and its word's row.

    An event is a number whose lowest byte is the symbol and whose higher ones
    are the context, the nearest first; a space stands before the word. The
    highest byte is the number of the word's group.
    """
    data, offsets = text_bytes(words)
    rows = np.repeat(np.arange(len(words)), np.diff(offsets) + 1)
    symbols = np.full(data.size + len(words), SPACE, np.uint64)
    inner = np.ones(symbols.size, bool)
    ends = offsets[1:] + np.arange(len(words))
    inner[ends] = False
    symbols[inner] = np.maximum(data, 1)
    begins = offsets[:-1] + np.arange(len(words))
    depth = np.arange(symbols.size) - begins[rows]
    events = symbols.copy()
    for back in range(1, order + 1):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        before[depth < back] = 0
        before[depth == back - 1] = SPACE
        events |= before << np.uint64(8 * back)
    return events | (groups.astype(np.uint64) << np.uint64(56))[rows], rows


def _cut(numbers: np.ndarray, size: int) -> np.ndarray:
    """Events or contexts cut to their nearest ``size`` bytes, in their group."""
    return numbers & (GROUP | np.uint64((1 << 8 * size) - 1))


def _of_order(events: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The events with contexts of ``order`` bytes, and which words offer that many."""
    cut = _cut(events, order + 1)
    return cut, (cut & ~GROUP) >> np.uint64(8 * order) > 0


def _context(events: np.ndarray) -> np.ndarray:
    """The contexts of events, in the same form: as the event that ended them."""
    return ((events & ~GROUP) >> np.uint64(8)) | (events & GROUP)


def context_counts(vocabulary: DataFrame, order: int = ORDER) -> DataFrame:
    """``order``, ``event`` and ``n`` of all context events in ``word``, ``group`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events, rows = _events(batch.column(0), batch.column(2).to_numpy(), order)
            weights = batch.column(1).to_numpy()[rows]
            for k in range(order + 1):
                cut, some = _of_order(events, k)
                found, place = np.unique(cut[some], return_inverse=True)
                totals = np.bincount(place, weights=weights[some], minlength=found.size).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(found.size, k, np.int32)), pa.array(found.view(np.int64)), pa.array(totals)],
                    ["order", "event", "n"],
                )

    counted = vocabulary.select("word", "n", "group").mapInArrow(count, "order int, event bigint, n bigint")
    return counted.groupBy("order", "event").agg(F.sum("n").alias("n"))


class ContextTrie:
    """Escape and symbol probabilities of every context, as sorted arrays per order.

    A context must come with all its successors and with all shorter contexts
    that it ends in.
    """

    def __init__(self, order: np.ndarray, event: np.ndarray, n: np.ndarray):
        self.top = int(order.max()) if order.size else -1
        self.events, self.logs, self.contexts, self.plain, self.after = [], [], [], [], []
        counts, previous = [], None
        for k in range(self.top + 1):
            at = order == k
            sort = np.argsort(event[at].view(np.uint64))
            events, seen = event[at].view(np.uint64)[sort], n[at][sort].astype(float)
            context, node = np.unique(_context(events), return_inverse=True)
            total, kinds = np.bincount(node, weights=seen), np.bincount(node)
            self.plain.append(self._escape(total, kinds))
            if k:
                # What remains in the next shorter context once this one's successors are excluded.
                lower = np.searchsorted(self.events[k - 1], _cut(events, k))
                ruled_out = np.bincount(node, weights=counts[k - 1][lower])
                up = np.searchsorted(self.contexts[k - 1], _cut(context, k - 1))
                self.after.append(self._escape(previous[0][up] - ruled_out, previous[1][up] - kinds))
            else:
                self.after.append(None)
            self.events.append(events)
            self.logs.append(np.log10(seen))
            self.contexts.append(context)
            counts.append(seen)
            previous = total, kinds
        kinds = np.zeros(MAX_GROUPS, np.int64)
        if self.top >= 0:
            kinds += np.bincount((self.events[0] >> np.uint64(56)).astype(np.int64), minlength=MAX_GROUPS)
        self.unseen = -np.log10(np.maximum(1, 256 - kinds))

    @staticmethod
    def _escape(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Log of all weight in a context and of the share that escapes; nothing left means a free escape."""
        some = kinds > 0
        log_total = np.log10(np.where(some, total + kinds, 1))
        return np.stack([log_total, np.where(some, np.log10(np.where(some, kinds, 1)) - log_total, 0)])

    def scores(self, events: np.ndarray) -> np.ndarray:
        """The log10 probability of each event's symbol after its context."""
        score = np.zeros(events.size)
        open_, child = np.arange(events.size), np.full(events.size, -1)
        for k in range(self.top, -1, -1):
            wanted, offered = _of_order(events[open_], k)
            context = _context(wanted)
            node = np.minimum(np.searchsorted(self.contexts[k], context), self.contexts[k].size - 1)
            known = (self.contexts[k][node] == context) & (offered | (k == 0))
            came = child[open_]
            weights = self.plain[k][:, node]
            if k < self.top:
                weights = np.where(came >= 0, self.after[k + 1][:, came], weights)
            at = np.minimum(np.searchsorted(self.events[k], wanted), self.events[k].size - 1)
            hit = known & (self.events[k][at] == wanted)
            score[open_] += np.where(hit, self.logs[k][at] - weights[0], np.where(known, weights[1], 0))
            child[open_] = np.where(known, node, -1)
            open_ = open_[~hit]
        score[open_] += self.unseen[(events[open_] >> np.uint64(56)).astype(np.int64)]
        return score


def event_scores(vocabulary: DataFrame, used: DataFrame, parts: int) -> DataFrame:
    """``event``, ``uses`` and ``score`` of all events in the words of ``used`` (``word`` and ``group``).

    The trie of ``vocabulary`` is dealt out to ``parts`` parts. Only contexts of
    fewer than two bytes, of which a group has at most 257, go to all.
    """
    short = context_counts(vocabulary, 1).toPandas()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events, _ = _events(batch.column(0), batch.column(1).to_numpy(), ORDER)
            found, uses = np.unique(events, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(uses)], ["event", "n"])

    def score(part: pa.Table) -> pa.Table:
        order, event, n = (part.column(c).to_numpy() for c in ("order", "event", "n"))
        asked = order < 0
        known = {"order": order[~asked], "event": event[~asked], "n": n[~asked]}
        trie = ContextTrie(*(np.concatenate([short[c].to_numpy(), v]) for c, v in known.items()))
        scores = trie.scores(event[asked].view(np.uint64))
        return pa.table({"event": event[asked], "uses": n[asked], "score": scores})

    wanted = used.select("word", "group").mapInArrow(ask, "event bigint, n bigint").groupBy("event").agg(F.sum("n").alias("n"))
    both = context_counts(vocabulary).where("order > 1").unionByName(wanted.withColumn("order", F.lit(-1)))
    part = F.pmod(F.xxhash64(F.col("event").bitwiseAND(F.lit(NEAREST))), F.lit(parts))
    return both.groupBy(part.alias("part")).applyInArrow(score, "event bigint, uses bigint, score double")


def word_scores(vocabulary: DataFrame, used: DataFrame, parts: int) -> DataFrame:
    """``key``, ``uses``, ``n`` and ``score`` of each word and group in ``used``.

    Events in at least ``COMMON_SHARE`` of all places, which cannot be more than
    its inverse, are looked up by every task; the others are joined.
    """
    scored = checkpointed(event_scores(vocabulary, used, parts))
    total = scored.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    common = scored.where(F.col("uses") >= total * COMMON_SHARE).orderBy("event").toPandas()
    common_events, common_scores = common["event"].to_numpy(np.int64), np.append(common["score"].to_numpy(float), 0.0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(1).to_numpy()
            events, rows = _events(batch.column(0), groups, ORDER)
            events = events.view(np.int64)
            place = _places(common_events, events)
            rare = place < 0
            bounds = np.searchsorted(rows[rare], np.arange(batch.num_rows + 1)).astype(np.int32)
            keys = np.fromiter(map(xxhash.xxh64_intdigest, batch.column(0).to_pylist(), groups.tolist()), np.uint64, len(groups))
            sums = np.bincount(rows, weights=common_scores[place], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column(2), batch.column(3), pa.array(sums),
                 pa.ListArray.from_arrays(bounds, pa.array(events[rare]))],
                ["key", "uses", "n", "score", "rare"],
            )

    words = used.select("word", "group", "uses", "n")
    words = checkpointed(words.mapInArrow(add, "key bigint, uses bigint, n bigint, score double, rare array<bigint>"))
    rare = words.select("key", F.explode("rare").alias("event")).join(scored.select("event", "score"), "event")
    rare = rare.groupBy("key").agg(F.sum("score").alias("more"))
    score = F.col("score") + F.coalesce("more", F.lit(0.0))
    return words.join(rare, "key", "left").select("key", "uses", "n", score.alias("score"))


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted number among the sorted known ones, or -1."""
    if not known.size:
        return np.full(wanted.size, -1)
    at = np.minimum(np.searchsorted(known, wanted), known.size - 1)
    return np.where(known[at] == wanted, at, -1)


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts and the row of each."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    rows, flat = pc.list_parent_indices(words), words.flatten()
    some = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(some).dictionary_encode(), rows.filter(some).to_numpy()


def _distinct(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes below ``size``, and the place of each code among them."""
    there = np.zeros(size, bool)
    there[codes] = True
    return np.flatnonzero(there), (np.cumsum(there) - 1)[codes]


def score_documents(
    documents: DataFrame,
    held_out: Column,
    group: Column | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """Code lengths of all texts under a model learnt from those not ``held_out``.

    Words are separated by ASCII white space, with A-Z taken as a-z; null is
    the empty text. Each text ends with one end token. One row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed token frequency) and ``score`` (by the byte contexts; before each
    token the text goes on or ends, by the share of ends among all tokens, and
    naming one of several tries has its cost). Without training texts nothing is
    known: every byte is equally likely, and so are end and going on.

    ``group`` is the training texts' group; the 255 with the most texts have
    tries of their own, and the rest, null among them, share one.

    The scores of words that make up at least ``common_share`` of all tokens
    travel to every task; there can be no more than its inverse. Those of rarer
    words, of which there may be any number, are joined.
    """
    documents = documents.select(
        doc_id, text, F.coalesce(held_out, F.lit(False)).alias("held_out"),
        (F.lit("") if group is None else F.coalesce(group.cast("string"), F.lit(""))).alias("group"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = _split(batch.column(0))
            groups, codes = batch.column(1).to_numpy()[rows], words.indices.to_numpy()
            for g in np.unique(groups):
                counts = np.bincount(codes[groups == g], minlength=len(words.dictionary))
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [words.dictionary.take(pa.array(some)), pa.array(np.full(some.size, g, np.int32)), pa.array(counts[some])],
                    ["word", "group", "n"],
                )

    training = documents.where("not held_out")
    texts = training.groupBy("group").count()
    ends = texts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    named = [r["group"] for r in texts.orderBy(F.desc("count"), "group").limit(MAX_GROUPS - 1).toLocalIterator()]
    number = F.coalesce(F.array_position(F.array(*map(F.lit, named)).cast("array<string>"), F.col("group")), F.lit(0))
    counted = training.select(text, number.cast("int").alias("group")).mapInArrow(count, "word string, group int, n bigint")
    grouped = checkpointed(counted.groupBy("word", "group").agg(F.sum("n").alias("n")))
    vocabulary = grouped.groupBy("word").agg(F.sum("n").alias("n"))
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    guides = grouped.where(F.col("n") >= tokens * GUIDE_SHARE).toPandas()
    parts = 1 + distinct // PART_WORDS
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    floor = math.log10(tokens + 0.1 * (distinct + 1))
    end_score, word_score = math.log10((ends + 1) / (tokens + 2)), math.log10((tokens - ends + 1) / (tokens + 2))
    sizes = guides.groupby("group")["n"].sum()
    tries = np.array(sizes.index.tolist() or [0])
    guide_words = pa.array(guides["word"].drop_duplicates(), pa.string())
    suits = np.full((len(tries), len(guide_words)), 0.5)
    suits[np.searchsorted(tries, guides["group"]), pc.index_in(pa.array(guides["word"], pa.string()), guide_words)] = guides["n"]
    suits = np.log10(suits / suits.sum(axis=1, keepdims=True)) if len(guide_words) else suits

    def coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct word and the trie that codes it, and of all tokens their place there and row."""
        words, rows = _split(texts)
        code = words.indices.to_numpy()
        guide = pc.fill_null(pc.index_in(words.dictionary, value_set=guide_words), len(guide_words)).to_numpy()[code]
        fit = [np.bincount(rows, weights=np.append(suit, 0.0)[guide], minlength=len(texts)) for suit in suits]
        pairs, place = _distinct(code * len(tries) + np.argmax(fit, axis=0)[rows], len(words.dictionary) * len(tries))
        return words.dictionary.take(pa.array(pairs // len(tries))), tries[pairs % len(tries)], place, rows

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, groups, place, _ = coded(batch.column(0))
            uses = np.bincount(place, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(groups, pa.int32()), pa.array(uses)], ["word", "group", "uses"])

    used = documents.select(text).mapInArrow(use, "word string, group int, uses bigint")
    used = used.groupBy("word", "group").agg(F.sum("uses").alias("uses")).join(vocabulary, "word", "left")
    used = checkpointed(used.withColumn("n", F.coalesce("n", F.lit(0))))
    scored = checkpointed(word_scores(grouped, used, int(parts)))
    least = scored.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0] * common_share
    common = scored.where(F.col("uses") >= least).orderBy("key").select("key", "n", "score").toPandas()
    common_keys, common_counts = common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    common_scores = common["score"].to_numpy(float)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_of = np.append(common_counts > 0, False)
        base_of = np.append(np.log10(common_counts + 0.1) - floor, 0.0)
        score_of = np.append(common_scores, 0.0)
        for batch in batches:
            words, groups, code, rows = coded(batch.column(1))
            n_words = np.bincount(rows, minlength=batch.num_rows)
            keys = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist(), groups.tolist()), np.uint64, len(words))
            keys = keys.view(np.int64)
            place = _places(common_keys, keys)[code]
            rare = place < 0
            add = lambda values: np.bincount(rows, weights=values[place], minlength=batch.num_rows)
            bounds = np.searchsorted(rows[rare], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(n_words + 1),
                    pa.array(add(known_of).astype(np.int64) + (ends > 0)),
                    pa.array(add(base_of) + math.log10(ends + 0.1) - floor),
                    pa.array(add(score_of) + n_words * word_score + end_score - math.log10(len(tries))),
                    pa.ListArray.from_arrays(bounds, pa.array(keys[code[rare]])),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    kind = documents.schema[doc_id].dataType.simpleString()
    columns = "held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    scanned = documents.select(doc_id, text, "held_out").mapInArrow(scan, f"doc_id {kind}, {columns}")
    scanned = checkpointed(scanned.withColumn("_row", F.monotonically_increasing_id()))
    rare = scanned.select("_row", F.explode("rare").alias("key")).join(scored.where(F.col("uses") < least), "key")
    rare = rare.groupBy("_row").agg(
        F.count_if(F.col("n") > 0).alias("known"),
        F.sum(F.log10(F.col("n") + 0.1) - floor).alias("base"),
        F.sum("score").alias("more"),
    )
    return scanned.drop("rare").join(rare, "_row", "left").select(
        F.col("doc_id").alias(doc_id),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )
