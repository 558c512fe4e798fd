"""The whole pipeline from raw documents to a mix, on a small corpus."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_on_a_small_corpus(spark, scratch):
    # Invented texts; the abuse, the credential and the benchmark item are made up for the test.
    rng = np.random.default_rng(8)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    word = lambda: "".join(rng.choice(syllables, 3))
    texts = [" ".join(word() for _ in range(60)) for _ in range(400)]
    toxic = set(range(0, 400, 5))
    texts = [f"you nitwit {t}" if i in toxic else t for i, t in enumerate(texts)]
    item = " ".join(f"question{i}" for i in range(12))
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(1001, texts[1]), (1002, f"{texts[2]} {item} end"), (1003, f"{texts[3][::-1]} password=hunter2hunter2"), (1004, None), (3, texts[3]), (None, texts[4][::-1]), (None, texts[4][::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"), F.lit(7).alias("size"), F.lit("x").alias("row")
    )
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    found = {}
    for r in kept.collect():
        found.setdefault(r.doc_id, []).append(r.text)
    assert sorted(i for i in found if i is not None) == sorted([i for i in range(400) if i not in toxic] + [1002, 1003, 1004])
    assert len(found[3]) == len(found[None]) == 1
    assert "question" not in found[1002][0] and found[1002][0].endswith(" end")
    assert found[1003][0].endswith(" [secret]")

    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "size", "source_size", "target", "taken"]
    rows = mix.collect()
    assert len(rows) == len(kept.where("text is not null").collect()) and all(r.taken == r.size for r in rows)
