"""Collocations: phrases of two to four words that occur together far more than apart.

Phrases are counted per language, one length after the other. A phrase can only be
frequent if both phrases that are one word shorter are (the Apriori rule).

Phrases that are common in a bounded sample of documents, with all the phrases in
them, go into a trie stored as a double array, which every task gets. The texts of
a task become one array of words, and numpy moves the trie states of all positions
one word further at a time; the accepting states are counted in one go and the
tasks' counts are summed. Phrases that are not in the trie are counted by a shuffle
of their texts, after the Apriori rule has removed almost all. So the sample decides
where a phrase is counted, never whether.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.llm.staging import materialize, read_table

MIN_COUNT = 30
LONGEST = 4
# A phrase is dropped if a longer one accounts for this share of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2_000
# Documents sampled for the trie, and phrases in it at most.
SAMPLE_DOCUMENTS = 5_000
TRIE_PHRASES = 50_000
# Bytes of text that a task works on at a time; a longer text is taken alone.
CHUNK_BYTES = 2_000_000
# Frequent phrases are remembered in a bitmap of 2 ** FILTER_BITS; clashes cost work, not correctness.
FILTER_BITS = 26

BREAK = b"."
_ENDS = ".,;:!?\n\x0b\x0c\r"
_READ = bytes.maketrans((ascii_uppercase + _ENDS + "\t").encode(), (ascii_lowercase + BREAK.decode() * len(_ENDS) + " ").encode())
COUNTS = "lang string, phrase string, n long"


class Trie:
    """Phrases as a double array: a state's child by symbol s is slot ``base[state] + s`` if ``parent`` there is the state.

    The first symbol of a phrase is its language, the others are its words. State 0 is dead, state 1 the root.
    """

    def __init__(self, phrases: list[tuple[str, bytes]]):
        self.symbols: dict[str | bytes, int] = {}
        children: dict[tuple, set[int]] = defaultdict(set)
        for lang, phrase in phrases:
            path: tuple = ()
            for item in (lang, *phrase.split(b" ")):
                symbol = self.symbols.setdefault(item, len(self.symbols) + 1)
                children[path].add(symbol)
                path += (symbol,)
        self.names = np.array([b"", *self.symbols], object)
        room = len(self.names) + 1
        self.base, self.parent = np.zeros(2 * room, np.int64), np.full(2 * room, -1, np.int64)
        self.parent[:2] = -2
        states = {(): 1}
        # Where to look next, by the binary length of the number of children: slots before it were too full.
        start: dict[int, int] = defaultdict(lambda: 2)
        for path in sorted(children, key=lambda p: (len(p), -len(children[p]))):
            wanted = np.array(sorted(children[path]))
            size = len(wanted).bit_length()
            slot = start[size] = self._free(wanted - wanted[0], start[size])
            state = states[path]
            self.base[state] = slot - wanted[0]
            self.parent[slot + wanted - wanted[0]] = state
            states.update({(*path, int(s)): int(self.base[state] + s) for s in wanted if (*path, int(s)) in children})
        self._grow(len(self.parent) + room)

    def _grow(self, size: int) -> None:
        if size > len(self.parent):
            self.base = np.concatenate([self.base, np.zeros(size, np.int64)])
            self.parent = np.concatenate([self.parent, np.full(size, -1, np.int64)])

    def _free(self, offsets: np.ndarray, low: int, block: int = 1024) -> int:
        """First slot from ``low`` on where all ``offsets`` are free."""
        while True:
            self._grow(low + block + int(offsets[-1]))
            fits = np.arange(low, low + block)
            for o in offsets:
                fits = fits[self.parent[fits + o] == -1]
                if not len(fits):
                    break
            else:
                return int(fits[0])
            low += block

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states after one more symbol each."""
        slots = self.base[states] + symbols
        return np.where(self.parent[slots] == states, slots, 0)

    def phrases(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and text of each of ``states``, which must have equal depths."""
        texts = None
        while True:
            above = self.parent[states]
            names = self.names[states - self.base[above]]
            if not len(states) or above[0] == 1:
                return names, texts
            texts = names if texts is None else names + b" " + texts
            states = above


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """(language of each text, text number of each position, words, word number of each position); word 0 is a break."""
    for batch in batches:
        langs, texts, size = [], [], 0
        for row, (lang, text) in enumerate(zip(batch.column("lang").to_pylist(), batch.column("text")), 1):
            langs.append(lang)
            texts.append(text.as_py().encode().translate(_READ).replace(BREAK, b" . "))
            size += len(texts[-1])
            if size >= CHUNK_BYTES or row == batch.num_rows:
                # No word holds a full stop, so two of them can mark where a text starts.
                joined = pa.array([b". .. " + b" .. ".join(texts) + b" ."], pa.binary()).cast(pa.large_string())
                found = pc.ascii_split_whitespace(joined).flatten().dictionary_encode()
                ids = found.indices.to_numpy().astype(np.int64)
                text_numbers = np.maximum(np.cumsum(ids == 1) - 1, 0)
                ids[ids == 1] = 0
                yield langs, text_numbers, found.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False), ids
                langs, texts, size = [], [], 0


def _distinct(lang: np.ndarray, ids: np.ndarray, at: np.ndarray, length: int, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct phrase that starts at one of ``at``, and how often it does."""
    key, largest = lang[at], sizes[0]
    for i in range(length):
        if largest * sizes[1] >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
            largest = len(key)
        key = key * sizes[1] + ids[at + i]
        largest *= sizes[1]
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    return at[first], times


def _hashes(names: Iterable) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64)


def _slots(lang: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Bitmap slot of the phrase of ``length`` words at each position, from hashes of languages and words."""
    n = max(0, len(words) - length + 1)
    mixed = lang[:n]
    for i in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : n + i]
    return (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def _frequent_bits(phrases: DataFrame, length: int) -> np.ndarray:
    """The bitmap of ``phrases``, all of ``length`` words, as 64-bit integers."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w for p in batch.column("phrase").to_pylist() for w in p.encode().split(b" ")]
            langs = np.repeat(_hashes(batch.column("lang").to_pylist()), length)
            yield pa.RecordBatch.from_arrays([pa.array(_slots(langs, _hashes(words), length)[::length].astype(np.int64))], names=["slot"])

    found = phrases.select("lang", "phrase").mapInArrow(slots, "slot long")
    packed = found.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(2 ** (FILTER_BITS - 6), np.int64)
    bits[packed.column("at").to_numpy()] = packed.column("bits").to_numpy()
    return bits


def _rows(langs: list, texts: list, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(langs, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


def _count(docs: DataFrame, length: int, trie: Trie, shorter: np.ndarray | None = None, least: int = 1) -> DataFrame:
    """Counts of the phrases of ``length`` words; for single words also each language's total, as a null phrase.

    ``shorter`` is the bitmap of frequent phrases that are one word shorter; without it every
    phrase is counted. A task leaves out phrases outside the trie that it sees under ``least`` times in a chunk.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepted = np.zeros(len(trie.parent), np.int64)
        for of_text, text_numbers, words, ids in _chunks(batches):
            langs, lang = np.unique(of_text, return_inverse=True)
            langs, lang = langs.tolist(), lang[text_numbers]
            n = max(0, len(ids) - length + 1)
            symbols = np.array([trie.symbols.get(w, 0) for w in words])[ids]
            state = trie.step(np.ones(n, np.int64), np.array([trie.symbols.get(x, 0) for x in langs])[lang[:n]])
            whole = np.ones(n, bool)
            for i in range(length):
                state = trie.step(state, symbols[i : n + i])
                whole &= ids[i : n + i] != 0
            accepted += np.bincount(state, minlength=len(accepted))
            other = whole & (state == 0)
            if shorter is not None:
                slots = _slots(_hashes(langs)[lang], _hashes(words)[ids], length - 1).astype(np.int64)
                known = (shorter[slots >> 6] >> (slots & 63)) & 1 == 1
                other &= known[:n] & known[1 : n + 1]
            at, times = _distinct(lang, ids, np.flatnonzero(other), length, (len(langs), len(words)))
            at, times = at[times >= least], times[times >= least]
            texts = words[ids[at]]
            for i in range(1, length):
                texts = texts + b" " + words[ids[at + i]]
            yield _rows(np.array(langs, object)[lang[at]], texts, times)
            if length == 1:
                yield _rows(langs, [None] * len(langs), np.bincount(lang[whole], minlength=len(langs)))
        accepted[0] = 0
        states = np.flatnonzero(accepted)
        if len(states):
            yield _rows(*trie.phrases(states), accepted[states])

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _common_phrases(docs: DataFrame) -> Trie:
    """A trie of the most frequent phrases in a sample of ``docs``, with every phrase inside them."""
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < SAMPLE_DOCUMENTS
    sample, nothing = docs.where(chosen).select("lang", "text"), Trie([])
    counts = [_count(sample, length, nothing, least=2).where("phrase is not null").withColumn("length", F.lit(length)) for length in range(1, LONGEST + 1)]
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    top = every.orderBy(F.desc("n"), "length", "lang", "phrase").limit(TRIE_PHRASES).collect()
    return Trie([(r["lang"], r["phrase"].encode()) for r in top])


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of up to ``LONGEST`` words found ``MIN_COUNT`` times, and (lang, n) of all words.

    Words are separated by spaces and tabs, A to Z are lower-cased, and no phrase goes
    past a line break or one of ``.,;:!?``. Overlapping occurrences count. Missing
    texts have no words; a missing language is ``und``. Repeated rows count each.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    trie = _common_phrases(docs)
    texts = docs.select("lang", "text")
    counts = materialize(_count(texts, 1, trie).where(f"phrase is null or n >= {MIN_COUNT}"), "phrases")
    totals = counts.where("phrase is null and n > 0").select("lang", "n")
    found = level = counts.where("phrase is not null")
    for length in range(2, LONGEST + 1):
        level = materialize(_count(texts, length, trie, _frequent_bits(level, length - 1)).where(f"n >= {MIN_COUNT}"), "phrases")
        found = found.unionByName(level)
    return found, totals


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much of their two halves' occurrences they make up.

    A phrase with ``a`` occurrences is cut in two where ``a / (l + r)`` is smallest, l and r being the
    occurrences of the halves; ``score`` is that ratio in parts of ``SCORE_SCALE``, rounded down. Phrases
    that mostly occur inside one longer frequent phrase are left out. Ties go to more occurrences, then
    to the phrase that sorts first. ``n`` counts the language's words.
    """
    found, totals = frequent_phrases(docs)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = found.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: part(at, size)))
    )
    covers = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    free = phrases.join(covers, ["lang", "phrase"], "left").where(F.col("cover").isNull() | (100 * F.col("cover") < COVERED_PERCENT * F.col("a")))

    cuts = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest"))
    half = lambda name, n: found.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(half("first", "l"), ["lang", "first"]).join(half("rest", "r"), ["lang", "rest"])
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    # The best of each slice first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*order))
    sliced = scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    ranked = sliced.withColumn("rank", rank("slice")).where(F.col("rank") <= top).withColumn("rank", rank().cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language of the corpus."""
    return collocations(read_table(spark, root, "documents"))
