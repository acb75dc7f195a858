"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.sources.workspace import fresh_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage in a way that outlives lost executors, and gives
    Spark the table's true size, so a small one is broadcast by Spark's own
    threshold and a large one is not.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """doc_id, text and ``label`` (0 or 1) of at most ``size`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(size)
    return docs.select("doc_id", "text").join(materialize(chosen, "label-sample"), "doc_id")
