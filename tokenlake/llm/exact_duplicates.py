"""Exact duplicates of whole texts, with frequent texts settled before any shuffle.

Texts are equal when they are identical after lower-casing A to Z. A boiler-plate
text can make up a large part of a corpus, and grouping by text would send all
its rows to one task. So the Misra-Gries algorithm first finds every digest that
more than ``SUPPORT`` of the rows share. The rows that stay of those groups are
worked out exactly, by partial aggregates, and broadcast: there are at most
1 / ``SUPPORT`` of them. Only the rows of the other, small groups are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.llm.staging import materialize, read_table

# Share of all rows above which a text is certain to be found as frequent.
SUPPORT = 0.0001


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``docs``.

    Of equal texts the row with the largest doc_id is kept; ``keep_id`` names it.
    If that very row is repeated, one of the copies is kept, so each group keeps
    exactly one row. Missing texts count as empty, and empty texts are equal to
    each other. A missing doc_id ranks below all others. Only doc_id and text are read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(lower_ascii(text), 256)).alias("digest"))
    rows = materialize(rows, "text-digests")

    short = F.xxhash64("digest")
    frequent = rows.select(short.alias("short")).stat.freqItems(["short"], SUPPORT).select(F.explode("short_freqItems").alias("short"))
    last, size = F.max(F.struct("doc_id", "row")), F.count(F.lit(1))
    winners = (
        rows.withColumn("short", short)
        .join(F.broadcast(frequent), "short", "left_semi")
        .groupBy("digest")
        .agg(last.alias("last"), size.alias("group_size"))
    )
    winners = F.broadcast(materialize(winners, "frequent-texts"))
    same = Window.partitionBy("digest")
    others = rows.join(winners, "digest", "left_anti").select("*", last.over(same).alias("last"), size.over(same).alias("group_size"))
    return (
        rows.join(winners, "digest")
        .unionByName(others)
        .select(
            "doc_id",
            F.col("last.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("last.row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; needs unique doc_ids."""
    return docs.join(mark_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def mark_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus with the equal document that stays."""
    return mark_duplicates(read_table(spark, root, "documents"))


# The same groups by one aggregate per text.
MARK_DOCUMENTS_SQL = f"""
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
