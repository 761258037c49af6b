"""All stages of the corpus pipeline, over the smallest tables and over odd rows."""

import corpus_pipeline


def written(docs, path):
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def test_stages_keep_the_columns_and_only_shrink(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, small), f"{tmp_path}/{name}")
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
    packed = corpus_pipeline.pack_sequences(spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
