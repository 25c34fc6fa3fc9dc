"""Corpus operators against plain Python versions of what they compute."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundspark.llm import decontaminate, importance, packing, queries, simhash
from fundspark.llm.graph import connected_components

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TOKEN = re.compile("[^\x20\x09-\x0d]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up for the tests: odd texts that operators must survive.
ODD_TEXTS = [
    None, "", " ", "\n\t", "a", "A b", "a b c", "É é Ünï", "...", "a  b\x0bc\x1cd", "x" * 5000, "one two " * 3000,
    "Don't stop 'Tis l'été 12 3.4 … ½ <|endoftext|> éa THE!! end", "a\u0000b     c",
]


def rows(spark, texts, **more):
    fields = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(fields, "doc_id bigint, text string, sequence_id string")


def words_of(text, pattern=WORD):
    return pattern.findall((text or "").translate(UPPER))


def contaminated(texts, items, width=10):
    windows = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item_id)
    sizes = {len(w) for w in windows}
    result = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners
        result.append((len(words), len(hit), sorted(found)))
    return result


@pytest.mark.parametrize("block_bytes", [1 << 24, 700])
def test_contamination_matches_a_plain_scan(spark, odd_dir, block_bytes):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").limit(300).collect()
    items = [(str(r[0]), r[1]) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").limit(20).collect()]
    items += [("short", "A, b"), ("none", " . "), ("null", None), ("same", "one two one two one two one two one two one")]
    texts = [r.text for r in documents] + ODD_TEXTS + [f"x. {items[0][1]} y {items[1][1]} a-b", (items[2][1] or "").upper()]
    found = decontaminate.find_contamination(
        rows(spark, texts), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes
    ).orderBy("doc_id").collect()
    expected = contaminated(texts, items)
    assert [(r.n_words, sum(s.words for s in r.spans), r.items) for r in found] == expected
    for row in found:
        for span in row.spans:
            assert len(words_of(row.text[span.start : span.end])) == span.words
    assert any(n for _, n, _ in expected)


def test_found_spans_are_cut_out(spark):
    documents = rows(spark, ["Ünï a b c, d!", None, "nothing"])
    items = spark.createDataFrame([(1, "B c")], "item_id int, text string")
    found = decontaminate.without_spans(decontaminate.find_contamination(documents, items))
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["Ünï a , d!", None, "nothing"]


def test_nothing_is_found_without_items_or_documents(spark):
    documents = rows(spark, ["a b", None])
    items = spark.createDataFrame([], "item_id int, text string")
    assert [r.spans for r in decontaminate.find_contamination(documents, items).collect()] == [[], []]
    assert decontaminate.find_contamination(documents.limit(0), items).count() == 0


def plain_simhash(text):
    words = words_of(text, TOKEN)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_near_duplicates_match_all_pairs(spark, odd_dir):
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()] + ODD_TEXTS
    found = simhash.near_duplicates(rows(spark, texts)).collect()
    prints = [plain_simhash(t) for t in texts]
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == dict(enumerate(prints))
    f = np.array(prints, np.uint64)
    linked = [(i, int(j)) for i in range(f.size) for j in np.flatnonzero(np.bitwise_count(f ^ f[i]) <= 3)]
    assert {r.doc_id: r.component_id for r in found} == components(range(f.size), linked)


@pytest.mark.parametrize("block", [4096, 16])
def test_links_join_a_crowded_neighbourhood(spark, block):
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(0, 1 << 62, 40)}
    for centre in list(prints)[:5]:
        for _ in range(60):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            prints.add(centre ^ sum(1 << int(b) for b in flips))
    f = np.array(sorted(prints), np.uint64)
    frame = spark.createDataFrame([(int(x),) for x in f.view(np.int64)], "fingerprint long")
    found = connected_components(simhash.link_fingerprints(frame, 3, block)).collect()
    signed = f.view(np.int64).tolist()
    linked = [(signed[i], signed[j]) for i in range(f.size) for j in np.flatnonzero(np.bitwise_count(f ^ f[i]) <= 3)]
    expected = components(signed, linked)
    groups = defaultdict(set)
    for node, top in expected.items():
        groups[top].add(node)
    assert {r.node: r.component for r in found} == {n: t for n, t in expected.items() if len(groups[t]) > 1}


def test_one_of_each_group_of_copies_stays(spark):
    text = "a long enough text that was copied word for word by others"
    documents = spark.createDataFrame(
        [(3, text), (1, text), (2, "something else entirely is written here"), (1, text), (None, text),
         (2, "another text that only has the same number as the one before"), (None, "a text without any number stays as well")],
        "doc_id bigint, text string",
    )
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text[:9]) for r in kept.collect()) == [
        (0, "a text wi"), (1, "a long en"), (2, "another t"), (2, "something")
    ]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (300, 300), (None, 1)], "a int, b int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 201: 200, 300: 300}


def test_packing_keeps_every_token_in_few_sequences(spark, odd_dir):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()] + ODD_TEXTS
    pieces = queries.document_pieces(rows(spark, texts), tokenizer_file).drop("ids")
    found = packing.pack(pieces, 2048).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, ids.size, 2048)):
            part = ids[start : start + 2048]
            expected.append((doc_id, piece, start, part.size, zlib.crc32(part.tobytes())))
    assert [tuple(r)[:5] for r in found] == expected
    check_layout(found, 2048)
    assert len({r.sequence_id for r in found}) <= -(-sum(r.length for r in found) // 2048) + 2


def check_layout(found, capacity):
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity


def test_packing_of_repeated_lengths_and_empty_pieces(spark):
    lengths = [10, 10, 10, 6, 6, 5, 5, 5, 4, 4, 3, 3, 3, 3, 1, 1, 1, 0, None]
    pieces = spark.createDataFrame([(n, "x") for n in lengths], "length bigint, offset string")
    found = packing.pack(pieces, 10).collect()
    assert sorted(r.length or 0 for r in found) == sorted(n or 0 for n in lengths)
    assert all((r.offset is None) == (not r.length) for r in found)
    check_layout([r for r in found if r.length], 10)
    assert len({r.sequence_id for r in found if r.length}) == 8
    assert packing.pack(pieces.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces, 9)


def test_importance_sample_keeps_prose_and_rejects_junk(spark, mid_dir):
    documents, labels = (spark.read.parquet(f"{mid_dir}/{n}.parquet") for n in ("documents", "labels"))
    learned = labels.where("doc_id % 2 = 0")
    kept = importance.sample_by_importance(documents, learned).select("doc_id").withColumn("kept", F.lit(1))
    judged = labels.where("doc_id % 2 = 1").join(kept, "doc_id", "left")
    shares = {r[0]: r[1] for r in judged.groupBy("quality").agg(F.count("kept") / F.count("*")).collect()}
    assert shares[1] > 0.9 and shares[0] < 0.1


def test_importance_sample_of_odd_rows(spark):
    documents = rows(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(5, 1), (6, 0), (None, 1), (7, None)], "doc_id bigint, quality int")
    assert importance.sample_by_importance(documents, labels).count() <= len(ODD_TEXTS)
    assert importance.sample_by_importance(documents, labels.where("quality = 1")).count() == len(ODD_TEXTS)
    assert importance.sample_by_importance(documents.limit(0), labels).count() == 0


def test_packed_pieces_keep_their_ids(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a few words to learn from", None, "more words " * 40, "x", "x"]
    found = queries.packed_with_ids(rows(spark, texts), tokenizer_file, 16).collect()
    check_layout(found, 16)
    tokenizer, read = Tokenizer.from_file(tokenizer_file), defaultdict(list)
    for row in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert len(row.ids) == 4 * row.length
        read[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert dict(read) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
