"""All stages of the corpus pipeline on documents with planted copies."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").drop("n_chars")
    longest = docs.where("text is not null").orderBy(F.length("text").desc(), "doc_id").limit(3)
    exact = longest.withColumn("doc_id", F.col("doc_id") + 10**9)
    near = longest.withColumn("doc_id", F.col("doc_id") + 2 * 10**9).withColumn("text", F.concat("text", F.lit(" again")))
    docs.unionByName(exact).unionByName(near).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")

    current, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, current, str(tmp_path))
        if name != "sentencepiece":
            assert result.columns == docs.columns, name
        result.write.parquet(f"{tmp_path}/stages/{name}")
        current = spark.read.parquet(f"{tmp_path}/stages/{name}")
        ids[name] = [r.doc_id for r in current.select("doc_id").collect()]
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(ids["quality_classifier"]) and len(before & set(ids["quality_classifier"])) > len(before) / 2
    # Of every text only the first document stays, then only one of its near copies.
    assert not [i for i in ids["exact_dedup"] if 10**9 <= i < 2 * 10**9 and i - 10**9 in ids["quality_classifier"]]
    assert not [i for i in ids["simhash_near_dedup"] if i >= 2 * 10**9 and i - 2 * 10**9 in ids["simhash_near_dedup"]]
    assert len(ids["simhash_near_dedup"]) == len(set(ids["simhash_near_dedup"])) < len(ids["quality_classifier"])
    # The mix repeats or leaves out whole documents, and every one of them is encoded.
    assert set(ids["source_mixing"]) <= set(ids["simhash_near_dedup"]) and sorted(ids["sentencepiece"]) == sorted(ids["source_mixing"])
    texts = {r.doc_id: r.text for r in docs.unionByName(exact).unionByName(near).collect()}
    mixed = spark.read.parquet(f"{tmp_path}/stages/source_mixing").collect()
    cut = [r.doc_id for r in mixed if r.text != texts[r.doc_id]]
    assert len(cut) <= len({r.source for r in mixed})
