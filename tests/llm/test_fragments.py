from __future__ import annotations

import numpy as np
import pyarrow as pa


from loadwarden.llm import fragments
from loadwarden.llm.fragments import Packer, fragment_bits, unpack
from loadwarden.llm.ngram_join import near_duplicate_groups
from loadwarden.llm.substring_dedup import drop_repeated_passages


def test_whole_keys_keep_all_bits():
    # The second key differs from the first only between the range's bits and the low 48.
    keys = np.array([0x123456789ABCDEF0, 0x133456789ABCDEF0, 0xF23456789ABCDEF0], np.uint64)
    packer = Packer(3, whole=True)
    assert list(packer.add(np.array([7, 7, 8]), keys)) == []
    rows = pa.Table.from_batches([packer.flush()])
    got = [unpack(rows.filter(pa.compute.equal(rows["fragment"], f))) for f in (0, 7)]
    assert [k for _, part, _ in got for k in part.tolist()] == keys.tolist()
    assert [i for ids, _, _ in got for i in ids.tolist()] == [7, 7, 8]


def test_ranges_follow_the_texts(spark, monkeypatch):
    small, large = fragment_bits(spark, 4, 1 << 20), [fragment_bits(spark, 4, 3 << n) for n in range(30, 42)]
    assert small == fragment_bits(spark, 4) == 3
    assert all((3 << n) >> bits <= fragments.RANGE_BYTES for n, bits in zip(range(30, 42), large))
    words = [" ".join(f"w{(i * i + j) % 97}" for j in range(40 + i % 60)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(words + words[:9])), "doc_id long, text string")
    results = lambda: [sorted(map(tuple, find(docs).collect())) for find in (drop_repeated_passages, near_duplicate_groups)]
    before = results()
    monkeypatch.setattr(fragments, "RANGE_BYTES", 200)
    assert fragment_bits(spark, 4, fragments.text_bytes(docs)) > 6 and results() == before
