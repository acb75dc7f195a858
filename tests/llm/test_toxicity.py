import os

import pytest
from pyspark.sql import functions as F

from tokenlake.llm.toxicity import fit, score, score_documents


@pytest.fixture(scope="module")
def model(documents):
    # Made-up insults for the test.
    calm = [f"A calm note about item {i}. {'abcdefgh'[i % 8]} thing you have there. It ends." for i in range(60)]
    rude = [f"A calm note about item {i}. {'abcdefgh'[i % 8]} zorgface you have there! It ends." for i in range(20)]
    docs = documents(calm + rude)
    return fit(docs, docs.withColumn("toxic", (F.col("doc_id") >= 60).cast("int")))


def test_finds_the_offending_sentence_in_a_long_text(documents, model):
    long = "A calm note about item 7. " * 2000
    docs = documents([long, long + "What a zorgface. " + long, None, "", "zorgface", "ZORGFACES everywhere"])
    got = {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text"), model).alias("s")).collect()}
    assert [got[i].score >= 0.3 for i in range(6)] == [False, True, False, False, True, True]
    assert [s.text for s in got[1].sentences] == ["What a zorgface."]
    assert got[0].sentences == []


def test_nothing_is_toxic_without_toxic_examples(documents):
    docs = documents(["a", "b"])
    weights = fit(docs, docs.withColumn("toxic", F.lit(0)))
    assert documents(["a b c"]).select(score(F.col("text"), weights).score.alias("s")).first().s < 0.01
    assert fit(documents([]), docs.withColumn("toxic", F.lit(1))).max() == 0


def test_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    rows = score_documents(spark, data_dir).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) >= 0.7 * len(toxic) and sum(clean) <= 0.02 * len(clean)
