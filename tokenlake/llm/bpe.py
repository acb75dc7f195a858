"""Byte-level BPE encoding and decoding of whole texts.

A short text is encoded in one go. A long one is cut into overlapping chunks
that different tasks split into pre-tokens. A chunk may start in the middle
of a pre-token, so its first boundaries can be wrong, but as soon as it
shares one boundary with the chunk before, both agree from there on. Cutting
at such shared boundaries gives pieces that are encoded in parallel and
whose ids, put together, are exactly those of the whole text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.llm.staging import read_table

# The split pattern that belongs to the vocabulary: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Characters in a chunk, and how far it looks into the next one.
CHUNK = 32_768
OVERLAP = 1_024
# The last characters of a window may belong to a contraction that continues outside it.
EDGE = 4


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's content, sent to the tasks; by default that in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids of a text that fits one task; a missing text has none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        found = [encoder.encode_to_numpy(t, disallowed_special=()) if t else np.empty(0, "u4") for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype("i4")
        flat = np.concatenate([*found, np.empty(0, "u4")]).astype("i4")
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return ids(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The raw bytes of a list of token ids. They may end inside a character, so they are not text yet."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([encoder.decode_bytes(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())

    return joined(ids)


STARTS = T.ArrayType(T.IntegerType())


@F.arrow_udf(T.StructType([T.StructField("head", STARTS), T.StructField("tail", STARTS)]))
def _boundaries(windows: pa.Array, chunk: pa.Array, overlap: pa.Array) -> pa.Array:
    """Pre-token starts in the parts of a window that it shares with the chunk before and the chunk after."""
    split = regex.compile(PATTERN)
    out = []
    for text, size, extra in zip(windows.to_pylist(), chunk.to_pylist(), overlap.to_pylist()):
        starts = [m.start() for m in split.finditer(text)]
        starts = [s for s in starts if 0 < s <= len(text) - EDGE and not text[s - 1].isspace()]
        out.append({"head": [s for s in starts if s <= extra], "tail": [s - size for s in starts if s >= size]})
    return pa.array(out, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))


def _encode_long(texts: DataFrame, vocabulary: bytes, chunk: int, overlap: int) -> DataFrame:
    """key, ids for distinct long ``texts`` of key, text."""
    number = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int")))
    windows = texts.select("key", "text", number.alias("i")).select(
        "key", "i", F.substr("text", F.col("i") * chunk + 1, F.lit(chunk + overlap)).alias("window")
    )
    found = windows.repartition("key", "i").select("key", "i", _boundaries("window", F.lit(chunk), F.lit(overlap)).alias("b"))
    chunks = found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("i", F.col("b.head").alias("head"), F.col("b.tail").alias("tail")))).alias("c"))
    shared = F.zip_with(
        F.expr("slice(c, 1, size(c) - 1)"),
        F.expr("slice(c, 2, size(c) - 1)"),
        lambda a, b: b["i"] * chunk + F.array_min(F.array_intersect(a["tail"], b["head"])),
    )
    # Behind a border without a shared boundary nothing is proven: the rest of the text stays in one piece.
    proven = F.when(F.array_position("all", F.lit(-1)) > 0, F.slice("all", F.lit(1), F.array_position("all", F.lit(-1)).cast("int") - 1)).otherwise(F.col("all"))
    cuts = chunks.select("key", F.transform(shared, lambda x: F.coalesce(x, F.lit(-1))).alias("all")).select("key", proven.alias("cuts"))
    pieces = (
        texts.join(cuts, "key")
        .select("key", "text", F.posexplode(F.arrays_zip(F.concat(F.array(F.lit(0)), "cuts").alias("a"), F.concat("cuts", F.array(F.length("text"))).alias("b"))).alias("i", "span"))
        .select("key", "i", F.expr("substr(text, span.a + 1, span.b - span.a)").alias("piece"))
    )
    encoded = pieces.repartition("key", "i").select("key", "i", encode(F.col("piece"), vocabulary).alias("ids"))
    return encoded.groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("i", "ids"))), lambda x: x["ids"])).alias("ids"))


def encode_texts(docs: DataFrame, vocabulary: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``: the token ids of each whole text.

    Missing and empty texts have no ids. Strings that look like special tokens
    are ordinary text. Copies of a long text are encoded once. Other columns
    pass through; one already called ids is replaced.
    """
    rest = [f"`{c}`" for c in docs.columns if c not in ("text", "ids")]
    row = F.struct(*rest).alias("row") if rest else F.struct(F.lit(None).alias("none")).alias("row")
    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(length <= chunk).select(row, encode(F.col("text"), vocabulary).alias("ids"))
    long = docs.where(length > chunk).select(row, F.sha2("text", 256).alias("key"), "text")
    ids = _encode_long(long.select("key", "text").dropDuplicates(["key"]), vocabulary, chunk, overlap)
    both = short.unionByName(long.drop("text").join(ids, "key").select("row", "ids"))
    return both.select(*[F.col("row").getField(c.strip("`")).alias(c.strip("`")) for c in rest], "ids")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the bytes they decode to."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
