"""Words that mark toxic texts, on rows made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fundspark.llm.importance import holds_word, toxic_words

PROSE = ["the river was calm", "we sat by the old mill", "rain fell on the town", "she read until late"]


def _tables(spark):
    """Half of 40 texts hold an invented insult, some in capitals, and are labelled toxic."""
    texts = [(i, PROSE[i % 4] + (" you GRUMBLOT" if i % 4 == 0 else " you grumblot") * (i % 2 == 0)) for i in range(40)]
    labels = [(i, int(i % 2 == 0)) for i in range(40)]
    odd_texts = [(None, "grumblot"), (100, None), (101, ""), (2, PROSE[2] + " you grumblot")]
    odd_labels = [(None, 1), (100, 1), (101, None), (999, 1), (2, 1)]
    return (
        spark.createDataFrame(texts + odd_texts, "doc_id long, text string"),
        spark.createDataFrame(labels + odd_labels, "doc_id long, toxic int"),
    )


def test_only_words_of_toxic_texts_are_marks(spark):
    documents, labels = _tables(spark)
    clean = spark.createDataFrame([(200 + i, PROSE[i % 4] + " and you") for i in range(40)], documents.schema)
    clean_labels = clean.select("doc_id", F.lit(0).alias("toxic"))
    words = toxic_words(documents.union(clean), labels.union(clean_labels))
    asked = spark.createDataFrame(
        [(1, "What a Grumblot!"), (2, "grumblots"), (3, "the river was calm, you"), (4, None), (5, "")], "id int, text string"
    )
    found = {r.id: r.hit for r in asked.select("id", holds_word(F.col("text"), words).alias("hit")).collect()}
    assert len(words) == 1
    assert found == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_no_toxic_labels_mark_nothing(spark):
    documents, labels = _tables(spark)
    for some in (labels.where("toxic = 0"), labels.limit(0)):
        assert toxic_words(documents, some).size == 0
    assert toxic_words(documents.limit(0), labels).size == 0
    hit = documents.select(holds_word(F.col("text"), np.zeros(0, np.uint64)).alias("hit"))
    assert hit.where("hit").count() == 0
