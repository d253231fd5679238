import corpus_pipeline


def test_every_stage_keeps_its_promise(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for number, (_, function) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        function(spark, docs, small_dir).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert docs.columns == columns
            assert docs.join(before, "doc_id", "left_anti").count() == 0
            counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    packed = docs.selectExpr("doc_id", "length").groupBy("doc_id").sum("length").count()
    assert packed == counts[4]
    assert corpus_pipeline.run(spark, small_dir).count() == docs.count()
