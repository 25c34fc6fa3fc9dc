"""All stages of the corpus pipeline in a row, down to the token ids."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    read = {}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        read.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert 0 < len(read) < len(texts)
    for doc_id, ids in read.items():
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        assert sum(length for _, length in pieces) == max(offset + length for offset, length in pieces) <= 2048
