import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tokenlake.llm.bpe import _encoder, decode, encode_documents, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def made_up_texts():
    draw = random.Random(5)
    parts = ["word", " and", "  ", "\n", "\t \n", "'re", "'", " 12", "é", "字字", "。", "!?", " <|endoftext|>", " ", "🙂", "don't"]
    mixed = ["".join(draw.choices(parts, k=n)) for n in (5, 60, 500, 3000)]
    return [None, "", " ", "a", *mixed, "x" * 900, " " * 700, "ab " * 400 + "y" * 500 + " cd" * 300, "字" * 300 + "。字" * 200, mixed[3]]


def test_ids_equal_those_of_the_whole_text_and_decode_back(documents, vocabulary):
    texts = made_up_texts()
    docs = documents(texts).withColumn("ids", F.lit("replaced"))
    encoded = encode_texts(docs, vocabulary, chunk=128, overlap=48)
    got = encoded.select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("raw")).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == _encoder(vocabulary).encode_ordinary(text), r.doc_id
        assert bytes(r.raw) == text.encode()


def test_no_rows(documents, vocabulary):
    assert encode_texts(documents([]), vocabulary).count() == 0


def test_documents_round_trip(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = encode_documents(spark, small_dir).collect()
    assert {r.doc_id: r.decoded_sha256 for r in got} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
