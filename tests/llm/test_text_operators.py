"""Scores, fingerprints, licences, addresses, shards and tool calls on small built rows."""

from __future__ import annotations

import base64
import json
import math
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from fundspark.llm import licenses, ppm, queries, shards, tool_calls, url_filter, winnowing

# Made up for the tests.
TEXTS = [None, "", "short", "a passage that both of these texts share, word for word. " * 4, "é" * 300, "x y z " * 900]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_word_probabilities_sum_to_one():
    words = pa.array(["ab", "a", "b", "ba", "abab"])
    events, rows = ppm._events(words, np.zeros(5, int), 3)
    n = np.array([5, 3, 1, 2, 1])[rows]
    order, event, count = [], [], []
    for k in range(4):
        cut, some = ppm._of_order(events, k)
        found, at = np.unique(cut[some], return_inverse=True)
        order += [k] * found.size
        event += found.view(np.int64).tolist()
        count += np.bincount(at, weights=n[some]).astype(int).tolist()
    trie = ppm.ContextTrie(np.array(order), np.array(event), np.array(count))
    level, total = [""], 0.0
    for _ in range(9):  # words of up to eight of the bytes that training holds
        events, rows = ppm._events(pa.array(level), np.zeros(len(level), int), 3)
        total += (10 ** np.bincount(rows, weights=trie.scores(events))).sum()
        level = [w + c for w in level for c in "ab"]
    assert 0.9 < total < 1.0


def plain_word_score(successors, word):
    """The log10 probability of a word and its end, context by context."""
    text, score = f" {word} ", 0.0
    for i in range(1, len(text)):
        excluded = set()
        for k in range(min(ppm.ORDER, i), -1, -1):
            seen = successors.get(text[i - k : i], {})
            rest = {c: n for c, n in seen.items() if c not in excluded}
            weight = sum(rest.values()) + len(rest)
            if text[i] in rest:
                score += math.log10(rest[text[i]] / weight)
                break
            score += math.log10(len(rest) / weight) if rest else 0
            excluded |= set(seen)
        else:
            score -= math.log10(256 - len(successors.get("", {})))
    return score


def test_dealt_out_trie_scores_like_a_plain_one(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join("".join(rng.choice(list("abcde"), rng.integers(1, 12))) for _ in range(60)) for _ in range(8)]
    texts += ["new words qqq abc", "", "abcabcabcabc"]
    held_out = F.col("doc_id") >= 6
    successors = {}
    for text in texts[:6]:
        for word in text.split():
            word = f" {word} "
            for i in range(1, len(word)):
                for k in range(min(ppm.ORDER, i) + 1):
                    seen = successors.setdefault(word[i - k : i], {})
                    seen[word[i]] = seen.get(word[i], 0) + 1
    end, word = math.log10(7 / 368), math.log10(361 / 368)
    expected = [end + sum(word + plain_word_score(successors, w) for w in t.split()) for t in texts]
    for share in (2.0**-20, 2.0):  # all words looked up, and all joined
        found = ppm.score_documents(documents(spark, texts), held_out, common_share=share).orderBy("doc_id").collect()
        np.testing.assert_allclose([r.score for r in found], expected)
    vocabulary = spark.createDataFrame([(w, 0, 1) for t in texts for w in set(t.split())], "word string, group int, n bigint")
    vocabulary = vocabulary.groupBy("word", "group").sum("n").toDF("word", "group", "n")
    one, many = ({r.event: r.score for r in ppm.event_scores(vocabulary, vocabulary, n).collect()} for n in (1, 9))
    assert one == many and len(one) > 500


def test_scores_of_odd_texts(spark):
    held_out = F.col("doc_id") == 3
    found = ppm.score_documents(documents(spark, TEXTS), held_out).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [1, 1, 2, 45, 2, 2701]
    assert all(r.train_tokens == 2707 and r.score < 0 for r in found)
    assert found[3].n_known == 1
    assert ppm.score_documents(documents(spark, TEXTS), F.lit(True)).count() == len(TEXTS)
    assert ppm.score_documents(documents(spark, TEXTS).limit(0), held_out).count() == 0


def test_probabilities_of_texts_sum_to_at_most_one(spark):
    texts = ["a"] * 50 + ["", "a a", "a a a", "a a a a", "b"]
    found = ppm.score_documents(documents(spark, texts), F.col("doc_id") >= 50).where("doc_id >= 49").collect()
    assert 0.8 < sum(10**r.score for r in found) < 1
    base = {r.doc_id: r.base_score for r in found}
    c, total = 50.1, 100 + 0.1 * 3  # 50 words, 50 ends, two distinct
    assert math.isclose(base[51], math.log10(c / total) * 3) and math.isclose(base[54], math.log10(0.1 * c / total**2))


def test_shared_passages_share_a_hash(spark):
    rng = np.random.default_rng(1)
    noise = ["".join(rng.choice(list("abcdefgh "), 700)) for _ in range(4)]
    passage = "".join(rng.choice(list("qrstuvwxyz"), winnowing.GRAM + winnowing.WINDOW - 1))
    frame = documents(spark, [noise[0] + passage + noise[1], noise[2] + passage.upper() + noise[3], *TEXTS])
    found = [r.marks for r in frame.withColumn("marks", winnowing.winnow(F.col("text"))).orderBy("doc_id").collect()]
    shared = {m.hash for m in found[0]} & {m.hash for m in found[1]}
    assert shared and all(700 <= m.position < 700 + len(passage) for m in found[0] if m.hash in shared)
    assert [len(m) for m in found[2:5]] == [0, 0, 1]


def test_short_texts_share_a_hash_with_their_edited_copy(spark, mid_dir):
    found = queries.winnowed_fingerprints(spark, mid_dir).where("n_chars between 61 and 180")
    assert found.count() >= 10 and found.where("near_edited = 0").count() == 0


def test_next_document_over_many_ranges(spark):
    frame = documents(spark, [f"text {i}" for i in range(50)])
    for ranges in (1, 7, 50):
        found = winnowing.with_next(frame, "doc_id", "text", ranges=ranges).collect()
        assert {r.doc_id: r.next_text for r in found} == {i: f"text {(i - 1) % 50}" for i in range(50)}


def test_licences_of_small_texts(spark):
    texts = [
        "Under the GNU General Public License, version 3. MIT license!", "the apache, license", "mit der apache", None,
        "CC BY cc-by", "public license gnu general",
    ]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word) for r in found] == [
        (2, 2, 8), (1, 1, 1), (0, None, None), (0, None, None), (2, 0, 2), (0, None, None)
    ]
    assert found[0].labels == ["gpl", "gpl-3.0", "mit"] and found[0].base_labels == ["gpl", "mit"]
    assert found[3].score == 0 and found[0].score == 1


def test_licence_texts_with_changes(spark):
    key, mit = licenses.TEXTS["mit"]
    texts = [
        mit, mit.replace("merge", "fuse"), "Note: " + mit.replace("obtaining", "who is now obtaining"), key, mit.replace("deal in", "trade in"),
        mit.replace("to deal", "x " * 50 + "to deal"), *(body for _, body in licenses.TEXTS.values()), "word " * 30 + mit.upper() + mit,
    ]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [("mit" in r.labels) for r in found[:5]] == [True, True, True, False, False]
    assert [label in r.labels for label, r in zip(licenses.TEXTS, found[6:])] == [True] * 5
    assert found[-1].labels == ["mit"] and found[-1].n_base == 0 and found[0].score == 1 and found[3].score < 0.5
    assert licenses.scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_licence_phrases_match_a_plain_search(spark, odd_dir):
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()] + TEXTS
    texts += [f"{t or ''} The MIT-License; cc BY.cc by" for t in texts[:20]] + ["mit licence mit license", "\u212a cc by", "mit mit license"]
    phrases = licenses.PHRASES | {"mit licence": "mit", "k cc": "letter"}
    found = licenses.scan_licenses(documents(spark, texts), phrases=phrases).orderBy("doc_id").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, row in zip(texts, found, strict=True):
        words = re.findall(licenses.WORD, (text or "").translate(lower))
        at = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in at]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(at), min(starts, default=None), max(starts, default=None), sorted({label for _, label in at})
        )


def test_address_rules(spark):
    urls = ["http://A.Example.com/en/1?x=/q", "https://www.example.com/en/", "ftp://x.net/es/", "http://example.com", None,
            "no address", "http://notexample.com/en/#a"]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    found = {r.url: r for r in url_filter.filter_urls(pages).collect()}
    assert [found[u].rule for u in urls] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, "com/"]
    assert [found[u].verdict for u in urls[:3]] == ["block", "allow", "block"]
    assert (found[urls[0]].host, found[urls[0]].path, found[None].host) == ("a.example.com", "/en/1", "")


def test_address_rates_count_all_that_rules_decide(spark):
    rules = {"abcd.com/": "allow", "dcba.com/": "block"}
    parts = [f"{i:03}" for i in range(200)]
    urls = [f"http://{('abcd', 'dcba')[i % 2]}.com/{p}" for i, p in enumerate(parts)] + [f"http://else.com/{p}" for p in parts]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: r.verdict for r in url_filter.filter_urls(pages, rules=rules, training_rows=80).collect()}
    assert [found[f"http://else.com/{p}"] for p in parts] == ["allow", "block"] * 100


def test_addresses_keep_their_other_columns(spark):
    urls = ["http://a.com/x", "http://b.net/es/y", "http://c.org/z"]
    pages = spark.createDataFrame([(u, "kept", i, None) for i, u in enumerate(urls)],
                                  "url string, entropy string, suffix_blocked int, address string")
    found = url_filter.filter_urls(pages).orderBy("suffix_blocked").collect()
    assert [(r.url, r.entropy, r.suffix_blocked, r.address) for r in found] == [(u, "kept", i, None) for i, u in enumerate(urls)]
    assert [r.blocked is None for r in found] == [True, True, False]
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_shards_give_every_text_back(spark, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*TEXTS, " " * 1_000_000 + "x", "a" + "\n \t" * 5000 + "b"]
    found = shards.write_shards(documents(spark, texts).coalesce(1), f"file://{scratch}/texts", ranks, shard_bytes=100_000)
    found = found.orderBy("slot").collect()
    read = {p: list(shards.read_records(p)) for p in {r.path for r in found}}
    order = shards.permuted(np.arange(len(found)), shards.TASKS * shards.TASK_SEQUENCES, 1)
    in_order = [found[slot] for slot in np.argsort(np.argsort(order))]
    with open(ranks, "rb") as file:
        words = {int(rank): base64.b64decode(word) for word, rank in map(bytes.split, file)}
    words[max(words) + 1] = b"\0"  # ends a text
    ids = np.concatenate([read[r.path][r.record][: r.n_tokens] for r in in_order])
    assert b"".join(words[i] for i in ids.tolist()).decode().split("\0") == [*(t or "" for t in texts), ""]
    assert shards.write_shards(documents(spark, texts).limit(0), f"file://{scratch}/none", ranks).count() == 0


def test_long_runs_of_blanks_decode_to_themselves():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=shards.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in (" " * 1_000_000 + "x", "a" + "\n \t" * 5000 + "b", "", " " * 4096):
        assert encoding.decode(shards.text_ids(encoding, text)) == text
    assert shards.text_ids(encoding, "a  b \n c") == encoding.encode_ordinary("a  b \n c")


def test_shards_hold_every_token_once(spark, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    frame = documents(spark, TEXTS * 3).repartition(3)
    found = shards.write_shards(frame, f"file://{scratch}/shards", ranks, tokens=64, shard_bytes=4000).orderBy("slot").collect()
    assert [r.slot for r in found] == list(range(len(found))) and len({r.path for r in found}) > 1
    read = {p: list(shards.read_records(p, tokens=64)) for p in {r.path for r in found}}
    assert all(read[r.path][r.record].size == 64 for r in found)
    assert sum(map(len, read.values())) == len(found)
    ends = sum(int((read[r.path][r.record][: r.n_tokens] == 50256).sum()) for r in found)
    assert ends == len(TEXTS) * 3
    assert {d for r in found for d in r.doc_ids} == set(range(len(TEXTS) * 3))


def test_permutation_is_one_to_one():
    for size in (1, 2, 1000, 4097):
        assert sorted(shards.permuted(np.arange(size), size, 5)) == list(range(size))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    def calls(*items):
        return json.dumps({"tool_calls": [dict(zip(("id", "name", "after", "arguments"), i)) for i in items]})

    rows = [
        (1, 1, "assistant", calls(("b", "add", "a", {"y": 2, "x": 1}), ("a", "add", None, {"x": "1", "z": 0}))),
        (1, 2, "tool", '{"tool_call_id": "a", "content": {"k": 1, "c": [true]}}'),
        (1, 0, "tool", '{"tool_call_id": "b", "content": 3}'),
        (2, 1, "assistant", calls(("c", "nothing", "d", {}), ("d", "add", "c", {"x": 1}))),
        (2, 2, "assistant", "{broken"), (3, 1, "user", None), (None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    tools = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", False)],
                                  "tool string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert {k: (r.status, r.depth) for k, r in found.items()} == {
        "a": ("linked", 0), "b": ("early", 1), "c": ("unanswered", None), "d": ("unanswered", None)
    }
    assert found["a"].errors == ["mistyped x", "unknown z"] and found["c"].errors == ["unknown tool"]
    assert found["a"].position < found["b"].position
    assert found["a"].json == '{"arguments":{"x":"1","z":0},"id":"a","name":"add","result":{"c":[true],"k":1}}'


def test_near_edits_are_closer_than_neighbours(spark, small_dir):
    found = queries.winnowed_fingerprints(spark, small_dir).where("n_chars > 500")
    assert found.where("near_edited <= near_next").count() <= 0.1 * found.count()


def test_no_tool_call_is_lost(spark):
    call = lambda arguments, after="null": '{"tool_calls": [{"id": "a", "name": "add", "after": %s, "arguments": %s}]}' % (after, arguments)
    answer = lambda content: '{"tool_call_id": "a", "content": %s}' % content
    rows = [
        (1, 1, "assistant", call('{"x": 1, "x": 2}')), (1, 2, "tool", answer("1")), (1, 9000, "assistant", call('"{\\"x\\": 5}"')),
        (1, 9000, "tool", answer('{"k": 1, "k": 2}')), (1, 20000, "tool", answer('"7"')), (2, None, "assistant", call("{}")),
        (None, 1, "assistant", call("null")), (1, 30000, "assistant", call('{"x": 1}')), (1, 30000, "assistant", call('{"x": 1}')),
    ]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    tools = spark.createDataFrame([("add", "x", "number", True)], "tool string, parameter string, type string, required boolean")
    found = tool_calls.link_tool_calls(messages, tools).orderBy("conv_id", "turn").collect()
    assert [(r.conv_id, r.turn, r.status, r.n_results, r.errors) for r in found] == [
        (None, 1, "unanswered", 0, ["missing x"]), (1, 1, "linked", 2, ["malformed arguments"]), (1, 9000, "linked", 1, []),
        (1, 30000, "unanswered", 0, []), (1, 30000, "unanswered", 0, []), (2, None, "unanswered", 0, ["missing x"]),
    ]
    assert json.loads(found[1].json)["arguments"].replace(" ", "") == '{"x":1,"x":2}'
    assert json.loads(found[2].json) == {"arguments": {"x": 5}, "id": "a", "name": "add", "result": "7"}
    assert tool_calls.link_tool_calls(messages.limit(0), tools).count() == 0
