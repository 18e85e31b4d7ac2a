"""The stages of the corpus pipeline on odd rows, and the whole run."""

import os

import corpus_pipeline


def test_only_contaminated_rows_go(spark, texts, tmp_path):
    # Made-up exam question; ids repeat and are missing.
    question = "which metal is liquid at room temperature and was once used in thermometers"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = "a recipe for bread with flour water salt and a long rest over night"
    docs = texts([(1, clean), (1, f"{question} mercury"), (None, clean), (None, f"so {question}"), (None, None), (2, ""), (3, clean), (3, clean)])
    left = corpus_pipeline.clean_of_benchmarks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(map(str, docs.where("text is null or text not like '%metal%'").select("doc_id", "text").collect()))


def test_every_stage_keeps_the_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    ids = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns, name
        assert 0 < left.count() and {r.doc_id for r in left.collect()} <= ids, name
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0 < packed.count()
