import re
from collections import Counter

import numpy as np
import pytest

from tokenlake.llm import phrases as P


def by_hand(docs):
    """The ranked collocations of (lang, text) rows, counted phrase by phrase."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= 30}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    out = []
    for (lang, words), a in frequent.items():
        if any(l == lang and len(w) > len(words) and inside(words, w) and 100 * f >= 80 * a for (l, w), f in frequent.items()):
            continue
        halves = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(halves))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, last = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        last[lang] += 1
        ranked.append((lang, last[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return [r for r in ranked if r[1] <= 2000]


def random_texts(seed, n):
    """Made-up texts with set phrases, punctuation, odd white space and letters outside ASCII."""
    draw = np.random.default_rng(seed)
    words = ["New", "york", "CITY", "état", "É", "ß", "a", "b", "c d", "\x1c", " "] + [f"w{i}" for i in range(20)]
    texts = []
    for _ in range(n):
        picked = [["new York city hall", "a a a a a", "of the"][draw.integers(3)] if draw.random() < 0.2 else words[int(draw.zipf(1.4)) % len(words)] for _ in range(40)]
        texts.append("".join(w + draw.choice([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "?"], p=[0.7, 0.1, 0.05, 0.03, 0.03, 0.03, 0.03, 0.03]) for w in picked))
    return texts


@pytest.mark.parametrize("trie", [(5000, 200_000), (5000, 40), (0, 10)], ids=["all in trie", "part in trie", "none in trie"])
def test_equals_counting_by_hand(spark, monkeypatch, trie):
    monkeypatch.setattr(P, "SAMPLE_DOCUMENTS", trie[0])
    monkeypatch.setattr(P, "TRIE_PHRASES", trie[1])
    monkeypatch.setattr(P, "CHUNK_BYTES", 2000)
    docs = [(["en", "fr", None][i % 3], t) for i, t in enumerate(random_texts(1, 240))] + [("en", None), ("en", ""), ("xx", None), ("en", " .. ")]
    rows = [(i, lang, t, 1, "x") for i, (lang, t) in enumerate(docs)]
    got = P.collocations(spark.createDataFrame(rows, "doc_id long, lang string, text string, n int, phrase string")).orderBy("lang", "rank").collect()
    want = by_hand(docs)
    assert len(want) > 50 and [tuple(r) for r in got] == want


def test_trie_accepts_its_phrases_only():
    draw = np.random.default_rng(2)
    inside = {("en", b" ".join(b"%d" % w for w in draw.integers(0, 30, draw.integers(1, 5)))) for _ in range(3000)}
    trie = P.Trie(sorted(inside))
    prefixes = {(l, b" ".join(p.split(b" ")[:k])) for l, p in inside for k in range(1, 5)}

    def state(lang, phrase):
        at = np.array([1])
        for item in (lang, *phrase.split(b" ")):
            at = trie.step(at, np.array([trie.symbols.get(item, 0)]))
        return at

    for lang, phrase in prefixes:
        (found_lang,), (text,) = trie.phrases(state(lang, phrase))
        assert (found_lang, text) == (lang, phrase)
    others = {("en", b" ".join(b"%d" % w for w in draw.integers(0, 32, 3))) for _ in range(2000)} - prefixes
    assert others and not any(state(*o)[0] for o in others | {("fr", b"1")})


def test_empty_table(spark, documents):
    assert P.collocations(documents([])).collect() == []
