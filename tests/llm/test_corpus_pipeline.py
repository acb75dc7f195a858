from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, drop_near_duplicates, drop_repeated_text, drop_toxic, run


def test_stages_keep_the_columns_and_most_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    kept = drop_toxic(spark, docs, data_dir)
    assert kept.columns == docs.columns
    rows = labels.join(kept.select("doc_id"), "doc_id").collect()
    clean = labels.where("toxic = 0").count()
    assert sum(r.toxic == 0 for r in rows) >= 0.98 * clean and sum(r.toxic == 1 for r in rows) <= 8


def test_one_document_of_each_group_stays(spark, documents):
    words = [f"w{i}" for i in range(80)]
    docs = documents([" ".join(words), " ".join([*words[:-1], "end"]), None, "", "other"])
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [0, 2, 3, 4]


def test_a_repeated_row_stays_once_with_its_text(spark, documents):
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents([(1, text), (1, text), (1, text), (2, "other"), (3, None), (3, None)]).withColumn("found", F.lit(1))
    kept = drop_repeated_text(spark, drop_near_duplicates(spark, docs, ""), "")
    assert sorted((r.doc_id, r.text, r.found) for r in kept.collect()) == [(1, text, 1), (2, "other", 1), (3, "", 1)]


def test_cut_characters_do_not_stay_behind(spark, documents):
    shared = "é" * 10 + "".join(chr(97 + i * i % 26) for i in range(220))
    docs = documents(["a è" + shared + "x", "b é" + shared + "y", None, "\ufffd kept"])
    got = drop_repeated_text(spark, docs, "")
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts[2] == "" and texts[3] == "\ufffd kept" and texts[0][0] == "a" and "\ufffd" not in texts[0] + texts[1]


def test_whole_pipeline(spark, small_dir):
    assert len(STAGES) == 5 and corpus_pipeline.NEAR_PERCENT == 80
    got = run(spark, small_dir)
    assert got.where("size(ids) <> n_tokens").count() == 0 and got.count() > 50
