"""The corpus pipeline, on made-up documents."""

import random

import corpus_pipeline


def test_stages_keep_the_columns_until_packing(spark, scratch):
    r = random.Random(3)
    texts = [" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(60)]
    texts = [t if i % 3 else t.upper() + "!!" for i, t in enumerate(texts)] + [texts[1], texts[2] + " more", None]
    documents = spark.createDataFrame(
        [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns
    packed = corpus_pipeline.run(spark, scratch)
    kept = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert kept <= {i for i in range(60) if i % 3} | {62}
    assert len(kept) > 20
