from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from loadwarden.llm import tokenizer_alignment
from loadwarden.llm.tokenizer_alignment import common_cuts, document_alignments


def _byte_letters():
    """The letters that byte-level vocabularies write bytes with."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, all_groups, pairs = _byte_letters(), [], Counter()
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        code = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(code.ids, code.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
            at_a = at_b = 0
            while a or b:
                if not groups or at_a == at_b:
                    groups.append(([], []))
                if at_a <= at_b:
                    i, t = a.pop(0)
                    groups[-1][0].append(i)
                    at_a += len(t)
                if at_b < at_a:
                    i, t = b.pop(0)
                    groups[-1][1].append(i)
                    at_b += len(t)
        all_groups.append(groups)
        pairs.update({(x, y) for own, other in groups for x in own for y in other})
    highest = defaultdict(int)
    for (x, _), n in pairs.items():
        highest[x] = max(highest[x], n)
    out = []
    for groups in all_groups:
        links = [(x, y) for own, other in groups for x in own for y in other]
        written = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in groups)
        best = sum(pairs[link] == highest[link[0]] for link in links)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), best, sum(pairs[link] for link in links), digest))
    return out


@pytest.mark.parametrize("at_once", [1 << 22, 2])
def test_equals_merging_one_text_after_the_other(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(tokenizer_alignment, "_BROADCAST_PAIRS", at_once)
    rng = random.Random(5)
    parts = ["the quick ", "Überraschung", " 12345", "\n\n", "   ", "日本語", "🙂", "tokenization", "<s>", "<|endoftext|>", "▁", "\t", "é", "ſ", "\x00", "<0x41>", "aaaa"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(60)] + ["plain words only"] * 3 + [None, "", " ", "▁", "so many words " * 2000, "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r[0]: tuple(r)[1:] for r in document_alignments(spark, str(tmp_path)).collect()}
    assert [out[i] for i in range(len(texts))] == plain_alignment(texts)


def test_stretches_do_not_change_the_cuts():
    rng = np.random.default_rng(1)
    a, b = (np.append(np.sort(rng.choice(999, 400, False)) + 1, 1000) for _ in range(2))
    both = np.intersect1d(a, b)
    for starts in ([0, 1000], [0, 10, 11, 500, 1000], list(range(0, 1001, 7)) + [1000]):
        x, y = common_cuts(a, b, np.unique(starts))
        assert (a[x] == both).all() and (b[y] == both).all()
