from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from loadwarden.llm.packing import pack_documents
from loadwarden.llm.tokens import context_totals, length_histogram

TEXTS = [None, "", "a", "Hello  world's\n\n café 日本 <|endoftext|> x", " " * 50, "ab " * 3000, "x" * 5000, "same", "same"]


def made_up_texts():
    rng = random.Random(4)
    return TEXTS + [" ".join(f"w{rng.randrange(99)}" for _ in range(int(rng.expovariate(0.004)))) for _ in range(300)]


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packed_pieces_give_back_every_document(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(3)
    rows = pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, ids in enumerate(expected_ids(texts)):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == [*ids, 0]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 2048 for r in pieces[1:]) and (len(pieces) == 1) == (len(ids) < 2048)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 2048
    least = sum(r.length for r in rows) / 2048
    assert len(by_sequence) <= least * 1.05 + 3
    assert pack_documents(docs.limit(0)).collect() == []


def test_context_totals_equal_sums_over_documents(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, length int")
    lengths = [len(ids) for ids in expected_ids(texts)]
    got = context_totals(length_histogram(docs), block=64).collect()
    assert sorted(r.length for r in got) == sorted(set(lengths))
    for r in got:
        longer = [n for n in lengths if n > r.length]
        assert (r.documents, r.documents_over, r.tokens_over) == (lengths.count(r.length), len(longer), sum(longer))
        assert (r.truncated_tokens, r.total_tokens) == (sum(min(n, r.length) for n in lengths), sum(lengths))
        assert abs(r.share_within - (1 - len(longer) / len(lengths))) < 1e-12
    assert context_totals(length_histogram(docs.limit(0))).collect() == []
