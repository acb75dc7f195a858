"""From landed documents to token ids: filter, deduplicate, mix, encode.

Each stage reads what the one before it wrote and returns the columns of
``documents``; the last one returns token ids instead of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm import bpe, mixing, near_duplicates, repeated_text, toxicity
from tokenlake.llm.staging import materialize, read_table

# Documents whose 5-word shingles overlap by this much are near duplicates.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a toxic sentence."""
    weights = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), weights)["score"] < toxicity.FLAG)


def once_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every doc_id. Only rows whose id is repeated are shuffled."""
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-documents")
    single = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(single).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Of a repeated row, one stays."""
    docs = once_each(docs)
    groups = near_duplicates.group_near_duplicates(docs, NEAR_PERCENT)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that occur more than once; characters cut in half go too."""
    left = repeated_text.remove_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    )
    rows = left.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus in its target mix: scarce languages repeat, noise thins out, well-formed text stays whole."""
    domains = mixing.quality_domains(docs, read_table(spark, sf_dir, "labels"))
    return mixing.mix_documents(docs, domains, mixing.WEIGHTS, mixing.WELL_FORMED)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    encoded = bpe.encode_texts(docs, bpe.read_vocabulary())
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
