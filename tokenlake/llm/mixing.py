"""Mixing a corpus to target domain weights with soft domain membership.

Few documents carry a domain label, so membership is estimated: a linear
discriminant, fitted on a labelled table, gives every document a probability
for each domain. A document's rate says how often it should appear in the
mix. Rates are nonnegative and solve a least-squares problem: the expected
tokens of each domain, summed over all documents, should match the targets.
The solver is projected gradient descent; each step is one aggregation over
the corpus that returns one number per domain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.staging import WORD_BREAK, bind, materialize, read_table, words_of

# Share of a text's characters in each class; together they separate European languages and noise.
CHARACTER_CLASSES = {
    "umlauts": "[äöüßÄÖÜ]",
    "graves": "[èêçàùôîÈÊÇ]",
    "acutes": "[éÉ]",
    "tildes": "[ñíóáúÑÍÓÁÚ]",
    "symbols": r"[#*$%&|<>!]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "th": "[tT]h",
    "ch": "[cC]h",
    "qu": "[qQ]u",
}
FEATURES = [*CHARACTER_CLASSES, "repeated"]
# Added to the features' variances, so that a feature without variance does no harm.
RIDGE = 1e-4
# The fit ends when expected totals are this close to the targets, as a share of all tokens, or stop improving.
TOLERANCE = 1e-4
MAX_STEPS = 500


@dataclass(frozen=True)
class Mix:
    """A fitted mix: the classifier's weights and the gradient steps that give each document's rate."""

    domains: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]
    offsets: tuple[float, ...]
    steps: tuple[tuple[float, ...], ...] = ()
    expected: tuple[float, ...] = ()
    targets: tuple[float, ...] = ()


def _array(numbers) -> Column:
    return F.array(*[F.lit(float(x)) for x in numbers])


def _features(text: Column) -> list[Column]:
    """Square roots of the shares, which spread small values out; all 0 for a missing or blank text."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    shares = [F.sqrt(F.regexp_count(text, F.lit(p)) / length) for p in CHARACTER_CLASSES.values()]
    words = F.split(text, WORD_BREAK)
    repeated = bind(words, lambda w: F.sqrt(1 - F.size(F.array_distinct(w)) / F.size(w)) * F.least(F.size(w) / 50, F.lit(1.0)))
    return [*shares, repeated]


def describe(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``mix_features`` and ``mix_tokens`` (the text's words)."""
    return docs.withColumns({"mix_features": F.array(*_features(F.col(text))), "mix_tokens": F.size(words_of(F.col(text))).cast("long")})


def fit_domains(described: DataFrame, domain: str, domains: tuple[str, ...]) -> Mix:
    """Fit the classifier on rows whose ``domain`` column names one of ``domains``; others are left out.

    One aggregation gathers counts, sums and products of the features for each
    domain. A domain without labelled rows gets probability 0; with no
    labelled rows at all, every document belongs equally to each domain.
    """
    d = len(FEATURES)
    x = [F.col("mix_features")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    found = (
        described.where(F.col(domain).isin(*domains))
        .groupBy(domain)
        .agg(F.count(F.lit(1)), F.array(*[F.sum(v) for v in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]))
        .collect()
    )
    if not found:
        return Mix(domains, tuple((0.0,) * d for _ in domains), (0.0,) * len(domains))
    seen = {r[0]: (r[1], np.array(r[2])) for r in found}
    n = sum(count for count, _ in seen.values())
    within = np.zeros((d, d))
    for r in found:
        for (i, j), value in zip(pairs, r[3]):
            within[i, j] += value
            within[j, i] = within[i, j]
    for count, total in seen.values():
        within -= np.outer(total, total) / count
    inverse = np.linalg.inv(within / n + RIDGE * np.eye(d))
    weights, offsets = [], []
    for name in domains:
        count, total = seen.get(name, (0, np.zeros(d)))
        mean = total / max(count, 1)
        weights.append(tuple(inverse @ mean))
        offsets.append(float(np.log(count / n) - mean @ inverse @ mean / 2) if count else -1e9)
    return Mix(domains, tuple(weights), tuple(offsets))


def posteriors(mix: Mix, features: Column) -> Column:
    """The probability of each of ``mix.domains``, given the array of features."""
    weights = F.array(*[F.struct(_array(w).alias("w"), F.lit(float(o)).alias("offset")) for w, o in zip(mix.weights, mix.offsets)])
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    score = lambda x: F.transform(weights, lambda d: d["offset"] + total(F.zip_with(d["w"], x, lambda a, b: a * b)))
    powers = lambda s: F.transform(s, lambda v: F.exp(v - F.array_max(s)))
    return bind(bind(bind(features, score), powers), lambda p: bind(total(p), lambda t: F.transform(p, lambda v: v / t)))


def rate(mix: Mix, member: Column) -> Column:
    """The document's rate: 1, moved by every step along its memberships and kept nonnegative."""
    if not mix.steps:
        return F.lit(1.0)
    along = lambda step: sum(member[k] * step[k] for k in range(len(mix.domains)))
    return F.aggregate(F.array(*[_array(s) for s in mix.steps]), F.lit(1.0), lambda r, s: F.greatest(r + along(s), F.lit(0.0)))


def fit_rates(members: DataFrame, mix: Mix, weights: dict[str, float], whole: tuple[str, ...] = ()) -> Mix:
    """Find the rates for which expected domain totals match ``weights``.

    ``members`` has ``member`` (probabilities) and ``mix_tokens``. The mix is
    as large as the corpus, or as large as it takes for no domain in ``whole``
    to lose tokens. Each domain's gradient is scaled by its own tokens, which
    makes a unit step safe.
    """
    k = len(mix.domains)
    share = np.array([weights[name] for name in mix.domains], dtype=float)
    share = share / share.sum()
    tokens = lambda r: F.array(*[F.coalesce(F.sum(F.col("member")[i] * F.col("mix_tokens") * r), F.lit(0.0)) for i in range(k)])
    held = np.array(members.agg(tokens(F.lit(1.0))).first()[0])
    if not held.sum():
        return mix
    keep = [held[i] / share[i] for i, name in enumerate(mix.domains) if name in whole and share[i]]
    targets = share * max(keep, default=held.sum())
    steps, expected, left = [], held, None
    for _ in range(MAX_STEPS):
        error = float(np.abs(targets - expected).sum() / targets.sum())
        if error < TOLERANCE or (left is not None and left - error < TOLERANCE / 10):
            break
        left = error
        steps.append(tuple((targets - expected) / np.maximum(held, 1e-9 * held.sum())))
        fitted = Mix(mix.domains, mix.weights, mix.offsets, tuple(steps))
        expected = np.array(members.agg(tokens(rate(fitted, F.col("member")))).first()[0])
    else:
        raise RuntimeError(f"rates did not settle in {MAX_STEPS} steps")
    return Mix(mix.domains, mix.weights, mix.offsets, tuple(steps), tuple(map(float, expected)), tuple(map(float, targets)))


def fit_mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], whole: tuple[str, ...] = ()) -> tuple[Mix, DataFrame]:
    """Fit classifier and rates for ``docs``; ``labelled`` has doc_id and domain.

    Returns the mix and a table of doc_id, mix_tokens, member and rate with a
    row for every document, labelled or not.
    """
    described = materialize(describe(docs).select("doc_id", "mix_features", "mix_tokens"), "mix-features")
    mix = fit_domains(described.join(labelled.select("doc_id", "domain"), "doc_id"), "domain", tuple(weights))
    members = materialize(described.select("doc_id", "mix_tokens", posteriors(mix, F.col("mix_features")).alias("member")), "mix-members")
    mix = fit_rates(members, mix, weights, whole)
    return mix, members.withColumn("rate", rate(mix, F.col("member")))


def copies(doc_id: Column, rate_: Column, seed: int = 11) -> Column:
    """How often a document appears: its rate, rounded up or down by a draw that depends on its id alone."""
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate_ + draw).cast("int")


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], whole: tuple[str, ...] = ()) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its rate says, with the columns of ``docs``."""
    mix, _ = fit_mix(docs, labelled, weights, whole)
    member = posteriors(mix, F.array(*_features(F.col("text"))))
    times = bind(member, lambda m: copies(F.col("doc_id"), rate(mix, m)))
    # An outer explode, because Spark would filter by the size of an inner one first and compute it twice.
    placed = docs.select(F.expr("struct(*)").alias("row"), F.explode_outer(F.array_repeat(F.lit(1), times)).alias("copy"))
    return placed.where("copy is not null").select("row.*")


# The mix of a general corpus: well-formed text by language, and little noise.
WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.12, "noise": 0.03}
WELL_FORMED = ("en", "de", "fr", "es")


def quality_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and domain of the labelled documents: the language of good ones, ``noise`` for poor ones."""
    domain = F.when(F.col("quality") == 0, F.lit("noise")).when(F.col("quality") == 1, F.col("lang"))
    return labels.select("doc_id", "quality").join(docs.select("doc_id", "lang"), "doc_id").select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's domain probabilities, rate and copies in the mix of the corpus.

    Rates match domain totals to ``WEIGHTS`` at the corpus' own size. Missing
    and empty texts have no tokens; they get a rate but weigh nothing.
    """
    docs = read_table(spark, root, "documents")
    mix, rated = fit_mix(docs, quality_domains(docs, read_table(spark, root, "labels")), WEIGHTS)
    best = F.element_at(F.array(*[F.lit(d) for d in mix.domains]), F.array_position("member", F.array_max("member")).cast("int"))
    return rated.select(
        "doc_id",
        F.col("mix_tokens").alias("n_words"),
        best.alias("domain"),
        F.map_from_arrays(F.array(*[F.lit(d) for d in mix.domains]), "member").alias("membership"),
        "rate",
        copies(F.col("doc_id"), F.col("rate")).alias("copies"),
    )
