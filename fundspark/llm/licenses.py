"""Licence scan over a positional index of rare licence words.

The words of all licence phrases and texts are counted over the documents, and
those in the fewest documents are indexed with their positions. A short phrase
is looked up by its rarest word and verified word by word around it. A licence
text is found where its key phrase stands and most of its rarest words stand
near their places relative to it, so changed, missing or added words elsewhere
do not hide it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed

# Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Longer notices that begin with one of the phrases, and the label of each.
NOTICES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "apache license version 2 0": "apache-2.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
}
# Licence texts by label: the phrase that each must contain, and the text.
TEXTS = {
    "mit": (
        "to deal in the software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "bsd": (
        "redistributions of source code must retain the above copyright notice",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    "isc": (
        "distribute this software for any purpose with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "apache-2.0": (
        "licensed under the apache license version 2 0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "gpl": (
        "gnu general public license as published by the free software foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
}
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RARE_PLACES = 12
NEAR_WORDS = 8
AGREEING = 0.5


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    texts: Mapping[str, tuple[str, str]] = TEXTS,
) -> DataFrame:
    """The licence phrases, notices and texts of each document, one row per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    taken as a-z. Columns: ``doc_id``; ``n_words`` (0 for null); ``n_base``, the
    number of places where a phrase stands; ``first_word`` and ``last_word``,
    the smallest and largest start of those, null without any; ``base_labels``
    and ``labels``, sorted arrays of the phrases' labels alone and with those of
    notices and texts; ``score``, 1 where a phrase or notice stands, else the
    largest share of a text's rarest words found in place around its key phrase.

    Phrases and notices count only where all their words stand. A text is
    labelled where its key phrase stands and at least half of its
    ``RARE_PLACES`` rarest other words are within ``NEAR_WORDS`` words of their
    places. Repeated rows get equal results; no documents give no rows.
    """
    exact = [(_words(p), label, True, None) for p, label in phrases.items()]
    exact += [(_words(n), label, False, None) for n, label in notices.items()]
    exact += [(_words(key), label, False, label) for label, (key, _) in texts.items()]
    bodies = {label: _words(body) for label, (_, body) in texts.items()}
    vocabulary = sorted({w for p, *_ in exact for w in p} | {w for body in bodies.values() for w in body})

    # The Kelvin sign is no letter of A-Z, but would become a k.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    words = documents.select(doc_id, F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)).alias("words"))
    present = words.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))).alias("word"))
    frequency = {r["word"]: r["count"] for r in present.groupBy("word").count().toLocalIterator()}
    rarity = lambda word: (frequency.get(word, 0), word)

    places = []
    for label, body in bodies.items():
        key = _words(texts[label][0])
        begin = next(i for i in range(len(body)) if body[i : i + len(key)] == key)
        others = [i for i in range(len(body)) if not begin <= i < begin + len(key)]
        places += [(label, body[i], i - begin) for i in sorted(others, key=lambda i: rarity(body[i]))[:RARE_PLACES]]
    indexed = sorted({min(p, key=rarity) for p, *_ in exact} | {word for _, word, _ in places})

    posting = F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))
    found = words.select(doc_id, "words", F.array_compact(posting).alias("postings"))
    found = found.withColumn("hits", F.flatten(F.transform("postings", lambda p: _phrases_around(p, exact, rarity))))
    keyed = F.exists("hits", lambda h: h["body"].isNotNull())
    found = found.select(doc_id, F.size("words").cast("bigint").alias("n_words"), "hits", F.when(keyed, F.col("postings")).alias("postings"))
    found = checkpointed(found.withColumn("_row", F.monotonically_increasing_id()))

    bodies_found = _texts_around(found, places)
    base = F.filter("hits", lambda h: h["base"])
    short = F.filter("hits", lambda h: h["body"].isNull())
    starts = F.transform(base, lambda h: h["start"].cast("bigint"))
    none = F.array().cast("array<string>")
    labels = F.array_union(F.transform(short, lambda h: h["label"]), F.coalesce("body_labels", none))
    return found.join(bodies_found, "_row", "left").select(
        doc_id,
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_sort(F.array_distinct(F.transform(base, lambda h: h["label"]))).alias("base_labels"),
        F.array_sort(labels).alias("labels"),
        F.when(F.size(short) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _phrases_around(posting: Column, exact: list[tuple], rarity) -> Column:
    """The phrases whose rarest word is the posting's and whose other words stand around it."""
    found = []
    for phrase, label, base, body in exact:
        rarest = min(phrase, key=rarity)
        place = phrase.index(rarest)
        start = posting["at"] - place
        stands = (posting["word"] == rarest) & (start >= 0)
        stands = stands & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.lit(len(phrase))) == F.array(*map(F.lit, phrase)))
        hit = F.struct(
            F.lit(label).alias("label"), F.lit(base).alias("base"), F.lit(body).cast("string").alias("body"), start.alias("start")
        )
        found.append(F.when(stands, hit))
    return F.array_compact(F.array(*found))


def _texts_around(found: DataFrame, places: list[tuple[str, str, int]]) -> DataFrame:
    """``body_labels`` and the largest ``share`` of rare words in place, per ``_row`` with a key phrase."""
    table = found.sparkSession.createDataFrame(places, "body string, word string, place int")
    near = found.select("_row", F.explode("postings").alias("p")).join(F.broadcast(table), F.col("p.word") == F.col("word"))
    near = near.select("_row", "body", "place", (F.col("p.at") - F.col("place")).alias("start"))
    keys = found.select("_row", F.explode("hits").alias("h")).where("h.body is not null").select("_row", "h.body", F.col("h.start").alias("key"))
    shifts = F.sequence(F.lit(-NEAR_WORDS), F.lit(NEAR_WORDS))
    keys = keys.select("*", F.explode(shifts).alias("shift")).withColumn("start", F.col("key") + F.col("shift"))
    sizes = table.groupBy("body").agg(F.count("*").alias("size"))
    agreeing = keys.join(near, ["_row", "body", "start"]).groupBy("_row", "body", "key").agg(F.count_distinct("place").alias("votes"))
    agreeing = agreeing.join(F.broadcast(sizes), "body").withColumn("share", F.col("votes") / F.col("size"))
    whole = F.when(F.col("share") >= AGREEING, F.col("body"))
    return agreeing.groupBy("_row").agg(F.collect_set(whole).alias("body_labels"), F.max("share").alias("share"))
