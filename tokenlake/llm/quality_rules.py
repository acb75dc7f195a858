"""Rule-based quality filtering with thresholds learnt from the corpus.

Fixed cut-offs suit one language and one kind of source and misjudge the
rest. Here every (language, source) group gets its own: each measure of a
text is summarised by a quantile sketch, and a text fails when a measure lies
far outside the middle half of its group. Sketches merge, so those of a
language and of the whole corpus cost no further pass. A group's quartiles are
drawn towards its language's, and those towards the corpus's, the more so the
fewer texts there are.

Shares are compared as logarithms with one occurrence added. A text without
any symbol then still says something: at 20 words little, at 2,000 much. This
gives measures that are mostly zero a spread of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.staging import bind, materialize, read_table, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A text fails beyond the quartiles by this many interquartile ranges, the usual outer fence.
REACH = 3.0
# A group counts as much as the larger one that it belongs to when it has this many texts.
EVEN_WEIGHT = 50
# Interquartile range (of logarithms) to expect before any text is seen; it fades as the corpus grows.
FIRST_SPREAD = 0.2
TWO_SIDED = ("word_length",)


def _neighbours(values: Column, step: int, combine) -> Column:
    """``combine(values[i], values[i + step])`` for every i that has both."""
    return bind(
        values,
        lambda v: bind(
            F.greatest(F.size(v) - step, F.lit(0)),
            lambda n: F.zip_with(F.slice(v, 1, n), F.slice(v, step + 1, n), combine),
        ),
    )


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once; ``windows`` holds the hash of the window at each word."""
    places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = _neighbours(places, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    steps = _neighbours(starts, 1, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(WINDOW), lambda total, x: total + x)


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use, from whole texts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        "doc_id",
        "lang",
        "source",
        words_of(F.col("text")).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = _neighbours(hashes, step, lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn("windows", hashes)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return rows.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered_words(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
    )


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.log((part + 1) / (F.col(whole) + 1))
    symbols, chars = F.col("n_symbols"), F.col("word_chars")
    return {
        "symbol_rate": share(symbols, "n_words"),
        "repeat_rate": share(F.col("n_repeat_words"), "n_words"),
        "duplicate_line_rate": share(F.col("n_dup_lines"), "n_lines"),
        "word_length": share(chars - symbols, "n_words"),
        "capital_rate": share(F.col("n_capitals"), "word_chars"),
    }


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _drawn(own: Column, n: Column, to: Column) -> Column:
    """The value of ``n`` texts, drawn towards that of the larger group."""
    return (n * own + EVEN_WEIGHT * to) / (n + EVEN_WEIGHT)


def learn_limits(measured: DataFrame) -> DataFrame:
    """lang, source, and ``<measure>_low`` / ``<measure>_high`` (logarithms) for each measure: one row per group.

    Only texts that pass the base rules are learnt from.
    """
    names = list(_measures())
    values = measured.where(~_base_failed()).select("lang", "source", *[c.alias(n) for n, c in _measures().items()])
    groups = materialize(
        values.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]),
        "quality-sketches",
    )
    merged = lambda df, prefix: df.agg(F.sum("n").alias(f"{prefix}_n"), *[F.kll_merge_agg_double(n).alias(f"{prefix}_{n}") for n in names])
    langs = merged(groups.groupBy(F.col("lang").alias("of_lang")), "lang")
    corpus = merged(groups.groupBy((F.col("n") > 0).alias("whole")), "corpus")
    known = groups.join(langs, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("whole", F.col("n") > 0).join(corpus, "whole")
    quartiles = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))
    known = known.select(
        "lang", "source", "n", "lang_n", "corpus_n", *[quartiles(f"{p}{n}").alias(f"{p}{n}") for n in names for p in ("", "lang_", "corpus_")]
    )
    limits = []
    for name in names:
        whole = [F.col(f"corpus_{name}")[i] for i in (0, 1)]
        low, high = (_drawn(F.col(name)[i], F.col("n"), _drawn(F.col(f"lang_{name}")[i], F.col("lang_n"), whole[i])) for i in (0, 1))
        unseen = EVEN_WEIGHT * FIRST_SPREAD / (F.col("corpus_n") + EVEN_WEIGHT)
        room = REACH * (high - low + unseen)
        limits += [(low - room if name in TWO_SIDED else F.lit(float("-inf"))).alias(f"{name}_low"), (high + room).alias(f"{name}_high")]
    return known.select("lang", "source", *limits)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document, judged against its own language and source.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of
    their words in repeated 8-word windows. ``kept`` is false for those and for
    texts with a measure outside their group's limits; ``failed`` names the
    measures. Missing and empty texts count no words and fail. Missing
    languages and sources form groups of their own. Repeated rows are judged
    one by one.
    """
    measured = materialize(measure_texts(docs), "quality-measures")
    limits = materialize(learn_limits(measured), "quality-limits").withColumnsRenamed({"lang": "for_lang", "source": "for_source"})
    outside = [F.when(~c.between(F.col(f"{n}_low"), F.col(f"{n}_high")), F.lit(n)) for n, c in _measures().items()]
    same_group = F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source"))
    return (
        measured.join(limits, same_group, "left")
        .withColumns({"base_failed": _base_failed(), "failed": F.array_compact(F.array(*outside))})
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed",
        )
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document of the corpus."""
    return judge_texts(read_table(spark, root, "documents"))
