"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes the majority, bit by bit, of the hashes
of its word shingles; documents whose fingerprints differ in a few bits are
near copies. To find those pairs, each fingerprint is mapped to the bit counts
of its short segments. The Manhattan distance between two such count vectors
never exceeds the number of differing bits, so pairs further apart than the
limit need no look: a grid over the counts brings the rest together, and the
exact distance decides.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.graph import connected_components
from fundspark.llm.recovery import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SPARE_BANDS = 3
CELL_BLOCK = 4096
SEED = 42


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased; words are separated by ASCII white space. Shingles are
    ``words`` consecutive words joined by spaces, repeats included; a shorter
    text is one shingle. Each is hashed with XXH64 (UTF-8, seed 42), and a bit
    of the result is set if it is set in more than half of the hashes. A text
    without words, or null, has the fingerprint 0.
    """
    upper = bytes(range(65, 91))
    table = bytes.maketrans(upper, upper.lower())

    def fingerprint(data: bytes) -> int:
        tokens = data.translate(table).split()
        if not tokens:
            return 0
        size = min(words, len(tokens))
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
        count = len(tokens) - size + 1
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
        ones = np.zeros(64, np.int64)
        for start in range(0, count, 1 << 15):
            bits = np.unpackbits(hashes[start : start + (1 << 15)].astype("<u8").view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
        return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        data = texts.cast(pa.large_binary())
        return pa.array([fingerprint(x.as_py() or b"") for x in data], pa.int64())

    return fingerprints(text)


def segment_counts(fingerprint: Column) -> Column:
    """The fingerprint's bit count per two-bit segment, in unary, packed in a long.

    A count of 0, 1 or 2 is written 00, 01 or 11, so the number of bits in which
    two packed vectors differ is the Manhattan distance of the counts.
    """
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fingerprint, 1)
    both = fingerprint.bitwiseAND(high).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(fingerprint.bitwiseOR(high).bitwiseAND(low))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, block: int = CELL_BLOCK) -> DataFrame:
    """Links that join all fingerprints at most ``max_bits`` apart, directly or through others.

    ``fingerprints`` has one column of distinct longs. The result ties members
    of a connected set to each other (``a``, ``b``) without listing all pairs:
    its connected components are those of the full set of links.

    The 32 segment counts are split into ``max_bits`` + 3 bands. Vectors within
    the limit agree on at least three whole bands, so each fingerprint is put
    into one grid cell for every choice of three bands. A cell with more than
    ``block`` members is dealt out as pairs of blocks, each a task's work of
    bounded size.
    """
    name = fingerprints.columns[0]
    bands = max_bits + SPARE_BANDS
    edges = [64 * i // bands // 2 * 2 for i in range(bands + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    cells = [sum(choice) for choice in combinations(masks, SPARE_BANDS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in cells]
    counted = fingerprints.select(F.col(name).alias("f"), segment_counts(F.col(name)).alias("counts"))
    keyed = counted.select(
        "f", F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in signed))).alias("grid", "cell")
    )
    sizes = keyed.groupBy("grid", "cell").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(sizes, ["grid", "cell"])
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("f"), blocks)
    shared = shared.withColumn("blocks", blocks).withColumn("own", own).select(
        "grid", "cell", "f", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"), "own"
    )
    shared = shared.select("grid", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "f")
    keys = ["grid", "cell", "i", "j"]
    dealt = shared.repartition(*keys).sortWithinPartitions(*keys, "f")
    return dealt.mapInArrow(_cell_linker(max_bits), "a bigint, b bigint").distinct()


def _cell_linker(max_bits: int):
    """Reads cells one after another and ties the members of each connected set to one of them."""

    def unary(f: np.ndarray) -> np.ndarray:
        low = np.uint64(0x5555555555555555)
        high = f >> np.uint64(1)
        return ((f & high & low) << np.uint64(1)) | ((f | high) & low)

    def cell_links(members: np.ndarray) -> tuple[list[int], list[int]]:
        f = members.view(np.uint64)
        counts, waiting, a, b = unary(f), np.arange(f.size), [], []
        while waiting.size > 1:
            root, queue, waiting = waiting[0], [waiting[0]], waiting[1:]
            while queue and waiting.size:
                at = queue.pop()
                near = np.bitwise_count(counts[waiting] ^ counts[at]) <= max_bits
                near &= np.bitwise_count(f[waiting] ^ f[at]) <= max_bits
                if near.any():
                    found = waiting[near]
                    waiting = waiting[~near]
                    queue += found.tolist()
                    a += [int(members[root])] * found.size
                    b += members[found].tolist()
        return a, b

    def link(batches):
        held, rest = None, None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)])
            f = batch.column(4).to_numpy()
            if rest is not None:
                keys, f = np.concatenate([held, keys], axis=1), np.concatenate([rest, f])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            last = cuts[-1] if cuts.size else 0
            yield from links(f[:last], cuts[:-1])
            held, rest = keys[:, last:], f[last:]
        if rest is not None:
            yield from links(rest, np.zeros(0, np.int64))

    def links(f: np.ndarray, cuts: np.ndarray):
        a, b = [], []
        for members in np.split(f, cuts) if f.size else []:
            more = cell_links(np.unique(members))
            a += more[0]
            b += more[1]
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return link


def near_duplicates(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included. Texts without words share the fingerprint 0 and
    are linked like any others. Repeated rows stay and get equal results; a
    null id is never the smallest, and is null itself only where no document of
    the component has an id.

    Equal fingerprints are merged before any comparison, so a large group of
    exact copies costs one row.
    """
    marked = checkpointed(documents.select(F.col(doc_id), simhash(F.col(text), words).alias("fingerprint")))
    classes = checkpointed(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("_first")))
    components = connected_components(link_fingerprints(classes.select("fingerprint"), max_bits))
    linked = classes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = linked.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")


def without_near_duplicates(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents with one kept, that of the smallest id, per group of near copies.

    Different texts that share an id are told apart, and documents without an
    id come last in their group. Of rows that repeat both id and text, one stays.
    """
    name = F.coalesce(F.concat(F.lit("+"), F.col(doc_id).cast("string")), F.lit("-"))
    key = F.md5(F.concat_ws("\n", name, F.coalesce(text, F.lit(""))))
    place = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), key.alias("key"))
    groups = near_duplicates(documents.select(text, place.alias("_place")), text, "_place", words, max_bits)
    first = groups.where("_place.key = component_id.key").select("_place.key").distinct()
    kept = documents.select(key.alias("key"), F.struct("*").alias("document")).join(first, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("document.*")
