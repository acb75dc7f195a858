"""Toxicity scores learnt from document labels, with the sentences to blame.

A label says that a document is toxic, not where. Each sentence gets a
probability of its own, and a document is toxic if any sentence is: its
probability is a noisy-or over its sentences. Fitting the documents' labels
through that rule teaches the sentence scorer which words matter, so that one
insult in a long clean text counts and its place is known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.fingerprints import LOWER, prefix_sums, runs, span_hashes, texts
from tokenlake.llm.staging import labelled_sample, read_table

# Labelled documents used to fit, chosen by a hash of their ids.
SAMPLE = 5_000
BUCKETS = 1 << 20
# Words count as a whole and by their first bytes, which inflected and made-up forms share.
PREFIXES = (4, 5, 6)
# Only features seen in this many toxic documents, and this much more often there than elsewhere, can raise a score.
MIN_TOXIC = 3
MIN_LIFT = 3.0
STEPS = 300
FLAG = 0.3
# Log-odds of a sentence before its words are weighed. One without any weighed word is not toxic at all,
# so a clean text does not become suspicious by being long.
OFFSET = -8.0

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
STOP = np.zeros(256, bool)
STOP[[ord(c) for c in ".!?\n"]] = True


def _features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (one row per word), the sentence of each word, and the sentences' end positions."""
    lower = LOWER[data]
    # Capital letters with accents differ from small ones by a bit of their second byte.
    accented = np.flatnonzero((lower[1:] >= 0x80) & (lower[1:] <= 0x9E) & (lower[:-1] == 0xC3)) + 1
    lower[accented] += 32
    start, end = runs(LETTER[lower])
    sums = prefix_sums(lower)
    ids = [span_hashes(sums, start, end)]
    ids += [span_hashes(sums, start, np.minimum(start + k, end)) + np.uint64(k) for k in PREFIXES]
    _, stops = runs(STOP[data])
    ends = stops if len(stops) and stops[-1] == len(data) else np.append(stops, len(data))
    return (np.stack(ids, 1) % np.uint64(BUCKETS)).astype(np.int32), np.searchsorted(ends, start, "right"), ends


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Feature weights of a sentence, from ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic).

    At most ``SAMPLE`` documents take part. Without a toxic one, nothing is toxic.
    """
    packed = F.arrow_udf(_pack, "binary")
    rows = (
        labelled_sample(docs, labels, "toxic", SAMPLE)
        .select("doc_id", "toxic", packed(F.col("text").cast("binary")).alias("words"))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.words))
    weights = np.zeros(BUCKETS)
    toxic = np.array([r.toxic == 1 for r in rows], bool)
    if not toxic.any():
        return weights
    words = [np.frombuffer(r.words, np.int32).reshape(-1, 1 + 1 + len(PREFIXES)) for r in rows]
    seen, seen_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for w, bad in zip(words, toxic):
        ids = np.unique(w[:, 1:])
        seen[ids] += 1
        seen_toxic[ids] += bad
    clean = (seen - seen_toxic + 0.5) / max((~toxic).sum(), 1)
    useful = (seen_toxic >= MIN_TOXIC) & (seen_toxic / toxic.sum() > MIN_LIFT * clean)
    column = np.cumsum(useful) - 1

    # One entry for each useful feature of a sentence; sentences without any play no part.
    doc, sentence, feature = [], [], []
    n = 0
    for i, w in enumerate(words):
        hit_word, hit = np.nonzero(useful[w[:, 1:]])
        of, inverse = np.unique(w[hit_word, 0], return_inverse=True)
        feature.append(column[w[hit_word, 1 + hit]])
        sentence.append(inverse + n)
        doc.append(np.full(len(of), i))
        n += len(of)
    doc, sentence, feature = map(np.concatenate, (doc, sentence, feature))
    found = np.zeros(int(useful.sum()))
    mean, square = np.zeros_like(found), np.zeros_like(found)
    for step in range(1, STEPS + 1):
        z = OFFSET + np.bincount(sentence, found[feature], n)
        total = np.bincount(doc, np.logaddexp(0, z), len(rows)) + 1e-9
        pull = np.where(toxic, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        slope = pull[doc] / (1 + np.exp(-z))
        grad = np.bincount(feature, slope[sentence], len(found)) / len(rows) + 1e-5 * found
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        found -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights[useful] = found
    return weights


def _pack(column: pa.Array) -> pa.Array:
    out = []
    for data in texts(column):
        ids, sentence, _ = _features(data)
        out.append(np.column_stack([sentence, ids]).astype(np.int32).tobytes())
    return pa.array(out, pa.binary())


def score(text: Column, weights: np.ndarray) -> Column:
    """Struct of ``score`` (0 to 1) and ``sentences``: the offending ones with their own scores, in text order.

    Missing and empty texts score 0.
    """
    used = np.flatnonzero(weights)
    values = weights[used]

    @F.arrow_udf("struct<score: double, sentences: array<struct<text: string, score: double>>>")
    def judge(column: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS)
        table[used] = values
        out = []
        for data in texts(column):
            ids, sentence, ends = _features(data)
            weighed = table[ids]
            sentences = np.flatnonzero(np.bincount(sentence, weighed.any(1), len(ends)))
            z = np.bincount(sentence, weighed.sum(1), len(ends))[sentences] + OFFSET
            own = 1 / (1 + np.exp(-z))
            ends_used, starts_used = ends[sentences], np.append(0, ends[:-1])[sentences]
            bad = [
                {"text": bytes(data[a:b]).decode("utf-8", "replace").strip(), "score": p}
                for a, b, p in zip(starts_used[own >= FLAG], ends_used[own >= FLAG], own[own >= FLAG])
            ]
            out.append({"score": -np.expm1(-np.logaddexp(0, z).sum()), "sentences": bad})
        return pa.array(out, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())])))]))

    return judge(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity and the sentences that cause it."""
    docs = read_table(spark, root, "documents")
    weights = fit(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", score(F.col("text"), weights).alias("found")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "found.score",
        (F.col("found.score") >= FLAG).cast("int").alias("predicted"),
        "found.sentences",
    )
