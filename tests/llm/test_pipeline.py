"""The corpus pipeline, stage by stage: every decision takes effect and clean documents stay."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_pass_documents_on(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    steps = dict(corpus_pipeline.STAGES)
    good = steps["quality"](spark, docs, folder)
    assert good.columns == docs.columns
    judged = good.join(labels, "doc_id")
    assert judged.where("quality = 1").count() == labels.where("quality = 1").count()
    assert judged.where("quality = 0").count() < 0.1 * labels.where("quality = 0").count()
    single = steps["exact copies"](spark, docs, folder)
    assert single.columns == docs.columns
    assert single.count() == docs.select(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")).distinct().count()
    near = steps["near copies"](spark, single, folder)
    assert near.columns == docs.columns and 0.5 * single.count() < near.count() <= single.count()


def test_whole_run(spark, data_root):
    folder = str(data_root / "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "ids"]
    assert out.count() > 50 and out.where("size(ids) = 0").count() == 0


def test_stages_take_empty_and_odd_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "a b c", None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() <= 2 * len(rows), name
        assert stage(spark, docs.where("doc_id = 77"), folder).count() == 0, name
