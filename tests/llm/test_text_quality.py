import os

import numpy as np
from pyspark.sql import functions as F

from tokenlake.llm.text_quality import N_FEATURES, Classifier, encode_passages, fit, score, score_documents


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = Classifier(rng)
    model.p["a"] = rng.normal(size=model.p["a"].shape)
    x, starts, label = rng.normal(size=(9, N_FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        s = model.forward(x, starts)["score"]
        return -(label * np.log(s) + (1 - label) * np.log(1 - s)).sum()

    f = model.forward(x, starts)
    for name, grad in model.gradients(f, starts, f["score"] - label).items():
        flat = model.p[name].reshape(-1)
        for i in (0, flat.size - 1):
            old = flat[i]
            flat[i] = old + 1e-5
            up = loss()
            flat[i] = old - 1e-5
            down = loss()
            flat[i] = old
            assert abs((up - down) / 2e-5 - grad.reshape(-1)[i]) < 1e-5, name


def test_every_passage_is_encoded():
    assert encode_passages(np.empty(0, np.uint8)).shape == (1, N_FEATURES)
    assert len(encode_passages(np.frombuffer(b"word " * 6401, np.uint8))) == 101


def test_odd_rows(documents):
    assert fit(documents([]), documents([]).withColumn("quality", F.lit(1))) is None
    docs = documents([f"good text number {i}" for i in range(9)] + ["#$% " * 30] * 9 + [None, ""])
    model = fit(docs, docs.where("doc_id < 18").withColumn("quality", (F.col("doc_id") < 9).cast("int")))
    got = [r.s for r in docs.orderBy("doc_id").select(score(F.col("text"), model).alias("s")).collect()]
    assert min(got[:9]) > 0.5 > max(got[9:18]) and all(0 <= s <= 1 for s in got)


def test_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    rows = score_documents(spark, data_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)
