"""The whole pipeline over small tables."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
    assert 0.5 * before < docs.count() < before
    assert docs.where("text rlike '[0-9]@mail[0-9]'").count() == 0


def test_run_and_empty_documents(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.where("length > bucket").count() == 0 and packed.count() > 0
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, sf001).count() == 0
