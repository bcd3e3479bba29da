"""The whole pipeline over a small made-up corpus: each stage's decision shows in the result."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import edited, frame, words


def test_stages_take_effect_in_order(spark, scratch):
    rng = random.Random(8)
    item = words(rng, 20, 10**6)
    base = words(rng, 100, 10**6)
    texts = [" ".join(words(rng, 60, 10**6)) + (" grumblefink" if k % 2 else "") for k in range(60)]  # a made-up insult
    texts += [" ".join(base), " ".join(edited(rng, base, 1)), " ".join(words(rng, 60) + item)]
    texts += [f'{" ".join(words(rng, 50, 10**6))} token = "0641917ea4e9feb9cda83477b57ac265{k:08d}"' for k in range(3)]  # made up
    frame(spark, [*texts, None, ""]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k + 1, k % 2) for k in range(60)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("i", " ".join(item))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert kept[0].keys() == set(range(1, 61, 2)) | set(range(61, 69))
    assert kept[1].keys() == kept[0].keys() - {62}
    assert kept[2].keys() == kept[1].keys() and not set(item) & set(kept[2][63].split())
    assert kept[3].keys() == kept[2].keys()
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[3].keys()
