"""A quality classifier that reads every passage and learns which ones count.

Labels belong to documents, but quality shows in passages: a page may be half
article, half debris. Each passage is encoded by its make-up (letters, signs,
capitals, repeated words). Gated attention then weighs the passages, and the
weighted sum of their encodings is scored. Encoder, attention and scorer are
fitted together from document labels alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.fingerprints import BLANK, prefix_sums, runs, span_hashes, texts
from tokenlake.llm.staging import labelled_sample, read_table

# Labelled documents used to fit, chosen by a hash of their ids.
SAMPLE = 4_000
PASSAGE_WORDS = 64
HIDDEN = 12
STEPS = 200

# Byte classes whose share of a passage is measured.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n", b"/@_=+~^{}[]()\\\"'-"]
CLASS_OF = np.full(256, len(CLASSES))
for _i, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _i
N_FEATURES = len(CLASSES) + 5


def encode_passages(data: np.ndarray) -> np.ndarray:
    """One row of features per passage of a text; an empty text has one blank passage."""
    start, end = runs(~BLANK[data])
    n = max(1, -(-len(start) // PASSAGE_WORDS))
    out = np.zeros((n, N_FEATURES))
    if not len(start):
        return out
    passage = np.arange(len(start)) // PASSAGE_WORDS
    first = np.append(start[::PASSAGE_WORDS], len(data))
    size = np.diff(first)
    of_byte = np.repeat(np.arange(n), size)
    width = len(CLASSES) + 1
    counts = np.bincount(of_byte * width + CLASS_OF[data[first[0] :]], minlength=n * width).reshape(n, width)
    out[:, :width] = np.sqrt(counts / size[:, None])
    words = np.bincount(passage, minlength=n)
    hashes = span_hashes(prefix_sums(data), start, end)
    order = np.lexsort((hashes, passage))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(passage[order]) != 0)
    repeats = np.append(False, hashes[1:] == hashes[:-1])
    out[:, width] = 1 - np.bincount(passage[order], fresh, n) / words
    out[:, width + 1] = np.bincount(passage, repeats, n) / words
    out[:, width + 2] = np.bincount(passage, end - start, n) / words / 10
    out[:, width + 3] = np.log1p(len(start)) / 10
    return out


class Classifier:
    """The fitted network; ``scores`` works on any number of documents at once."""

    def __init__(self, rng: np.random.Generator):
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.p = {"E": draw(N_FEATURES, HIDDEN), "e": np.zeros(HIDDEN), "V": draw(HIDDEN, HIDDEN), "U": draw(HIDDEN, HIDDEN),
                  "a": np.zeros(HIDDEN), "s": draw(HIDDEN, 1)[:, 0], "b": np.zeros(1)}
        self.mean, self.spread = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict:
        """``x`` holds the passages of all documents in turn, ``starts`` each document's first."""
        p = self.p
        counts = np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.spread, -6, 6)
        h = np.tanh(x @ p["E"] + p["e"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        g = (v * u) @ p["a"]
        w = np.exp(g - np.repeat(np.maximum.reduceat(g, starts), counts))
        w /= np.repeat(np.add.reduceat(w, starts), counts)
        z = np.add.reduceat(h * w[:, None], starts)
        return {"x": x, "h": h, "v": v, "u": u, "w": w, "z": z, "counts": counts, "score": 1 / (1 + np.exp(-np.clip(z @ p["s"] + p["b"], -50, 50)))}

    def gradients(self, f: dict, starts: np.ndarray, error: np.ndarray) -> dict:
        """Gradients of the summed log loss; ``error`` is score minus label, weighted."""
        p, h, v, u, w = self.p, f["h"], f["v"], f["u"], f["w"]
        dz = np.repeat(error[:, None] * p["s"], f["counts"], 0)
        dw = (dz * h).sum(1)
        dg = w * (dw - np.repeat(np.add.reduceat(dw * w, starts), f["counts"]))
        gate = dg[:, None] * p["a"]
        dv, du = gate * u * (1 - v**2), gate * v * u * (1 - u)
        dh = (dz * w[:, None] + dv @ p["V"].T + du @ p["U"].T) * (1 - h**2)
        return {"E": f["x"].T @ dh, "e": dh.sum(0), "V": h.T @ dv, "U": h.T @ du, "a": (v * u).T @ dg, "s": f["z"].T @ error, "b": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> None:
        self.mean, self.spread = x.mean(0), x.std(0) + 0.02
        weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
        state = {k: (np.zeros_like(a), np.zeros_like(a)) for k, a in self.p.items()}
        for step in range(1, STEPS + 1):
            f = self.forward(x, starts)
            for k, g in self.gradients(f, starts, (f["score"] - label) * weight).items():
                g = g + 1e-4 * self.p[k]
                m, s = state[k] = (0.9 * state[k][0] + 0.1 * g, 0.99 * state[k][1] + 0.01 * g**2)
                self.p[k] = self.p[k] - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.zeros(0)
        starts = np.append(0, np.cumsum([len(b) for b in bags])[:-1])
        return self.forward(np.concatenate(bags), starts)["score"]


def _packed(column: pa.Array) -> pa.Array:
    return pa.array([encode_passages(d).astype(np.float32).tobytes() for d in texts(column)], pa.binary())


def fit(docs: DataFrame, labels: DataFrame, seed: int = 3) -> Classifier | None:
    """Fit on at most ``SAMPLE`` of ``docs`` with ``labels`` (doc_id, quality); None if one of the labels is missing."""
    passages = F.arrow_udf(_packed, "binary")
    rows = (
        labelled_sample(docs, labels, "quality", SAMPLE)
        .select("doc_id", "quality", passages(F.col("text").cast("binary")).alias("x"))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.x))
    label = np.array([r.quality for r in rows], float)
    if len(set(label)) < 2:
        return None
    bags = [np.frombuffer(r.x, np.float32).reshape(-1, N_FEATURES) for r in rows]
    model = Classifier(np.random.default_rng(seed))
    model.fit(np.concatenate(bags).astype(float), np.append(0, np.cumsum([len(b) for b in bags])[:-1]), label)
    return model


def score(text: Column, model: Classifier | None) -> Column:
    """Probability that a text is good; 0.5 throughout without a model. Missing and empty texts are scored as blank."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def judge(column: pa.Array) -> pa.Array:
        return pa.array(model.scores([encode_passages(d) for d in texts(column)]), pa.float64())

    return judge(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    found = docs.select("doc_id", score(F.col("text"), fit(docs, labels)).alias("score"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
