from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    item, shared = prose(30), prose(20)
    # Lines this short are never repeated ones, so only the near-duplicate stage can tell.
    near = "\n".join(prose(2) for _ in range(100))
    texts = {i: prose(120) for i in range(20)}
    texts |= {20: "short", 21: f"{prose(70)}\n{shared}", 22: f"{prose(70)}\n{shared}", 23: near, 24: near + " and more", 25: f"{prose(60)} {item}", 26: None}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, docs = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        docs = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        assert docs.columns == before
        kept.append({r.doc_id for r in docs.collect()})
        if name == "line dedup":
            assert docs.where(F.contains("text", F.lit(shared))).count() == 1
    clean = set(range(20)) | {21, 22}
    assert kept[0] == kept[1] == clean | {23, 24, 25}
    assert kept[2] == clean | {23, 25} and kept[3] == clean | {23}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept[3]
