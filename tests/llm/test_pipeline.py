"""The stages from raw documents to packed sequences."""

from corpus_rows import SCHEMA, no_documents, odd_documents

import corpus_pipeline


def test_stages_pass_odd_documents_on(spark, tmp_path):
    docs = odd_documents(spark)
    spark.createDataFrame([(k, 1, int(k % 9 == 0)) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.count() > 0, name
        assert name == "packing" or docs.columns == columns
    docs = no_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0, name


def test_one_of_each_group_stays(spark):
    rows = [(k, t, None, None, 0, "") for k, t in enumerate(["a b c d e f", "a b c d e  f", "something else", None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {1, 2, 3}
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2, 3}
