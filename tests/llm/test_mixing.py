import pytest

from tokenlake.llm.mixing import WEIGHTS, WELL_FORMED, document_rates, fit_mix, mix_documents, quality_domains

PLAIN = "the thing and the other thing went there with them and then the rest"
NOISE = "T#H$ &&& *** |X| !!! %%% <<>> ### ABC !!! $$$ *** ### &&&"


def corpus(documents, plain=80, noise=20):
    docs = documents([f"{PLAIN} {i}" for i in range(plain)] + [f"{NOISE} {i}" for i in range(noise)])
    labelled = docs.selectExpr("doc_id", f"if(doc_id < {plain}, 'plain', 'noise') as domain").where("doc_id % 2 = 0")
    return docs, labelled


def test_expected_tokens_match_the_targets(documents):
    docs, labelled = corpus(documents)
    mix, rated = fit_mix(docs, labelled, {"plain": 0.95, "noise": 0.05})
    rows = rated.collect()
    total = sum(r.mix_tokens for r in rows)
    for k, share in enumerate((0.95, 0.05)):
        assert sum(r.rate * r.member[k] * r.mix_tokens for r in rows) == pytest.approx(share * total, rel=1e-3)
    assert all(r.rate >= 0 and sum(r.member) == pytest.approx(1) for r in rows)


def test_whole_domains_lose_no_document(documents):
    docs, labelled = corpus(documents)
    got = mix_documents(docs, labelled, {"plain": 0.99, "noise": 0.01}, whole=("plain",))
    assert got.columns == docs.columns
    ids = [r.doc_id for r in got.collect()]
    assert set(range(80)) <= set(ids)
    assert sum(i >= 80 for i in ids) < 12


def test_odd_tables(spark, documents):
    docs, labelled = corpus(documents, 3, 1)
    texts = documents([None, "", "same text", "same text"]).withColumnRenamed("n_chars", "rate")
    assert sorted(r.doc_id for r in mix_documents(texts, labelled.limit(0), {"a": 1, "b": 1}).collect()) == [0, 1, 2, 3]
    assert mix_documents(docs.limit(0), labelled, {"plain": 1, "noise": 1}).count() == 0


def test_documents_keep_well_formed_text(spark, data_dir):
    rates = document_rates(spark, data_dir)
    assert rates.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert rates.where("domain <> 'noise'").agg({"rate": "min"}).first()[0] > rates.where("domain = 'noise'").agg({"rate": "max"}).first()[0]
