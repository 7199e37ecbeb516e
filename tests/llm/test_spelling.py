"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

from corpora import documents

from wallclock.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(texts):
    folded = ("".join(c.lower() if c.isascii() else c for c in t or "") for t in texts)
    counts = Counter(w for t in folded for w in re.findall("[a-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, found in close.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, words[w], len(close[w]), form[w], words.get(form[w]), root))
    return sorted(out)


def edited(word, rng):
    at, letter = rng.randrange(len(word) + 1), rng.choice("abé")
    return word[:at] + rng.choice(["", letter]) + word[at + rng.choice([0, 1]) :]


def test_spelling_variants(spark):
    rng = random.Random(5)
    texts = [None, "", "123 ?!", "abcdef×÷abcdef ŁabcdefŁ"]
    for _ in range(60):
        word = "".join(rng.choices(["ab", "a", "b", "aa", "é", "ing"], k=rng.randint(3, 7)))
        for times in (200, 40, 40, 8, 8, 5, 5, 4):
            texts.append(" ".join([word.upper() if word.isascii() else word] * times))
            word = edited(word, rng)
    docs = documents(spark, texts).selectExpr("*", "1 as word", "2 as n", "3 as key")
    want = plain_variants(texts)
    assert sorted(tuple(r) for r in spelling.spelling_variants(docs).collect()) == want
    assert any(w[5] not in (w[0], w[3]) for w in want) and sum(w[2] for w in want) > 300
    assert spelling.spelling_variants(docs.filter("false")).count() == 0


def test_near_words_of_common_and_rare_grams(spark, monkeypatch):
    rng = random.Random(6)
    words = {"".join(rng.choices("abc", k=rng.randint(6, 8))) for _ in range(700)} | {"".join(rng.choices("abcdefghij", k=7)) for _ in range(300)}
    table = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    want = {(a, b) for a in words for b in words if near(a, b)}
    for common in (1, 30):
        monkeypatch.setattr(spelling, "COMMON", common)
        found = spelling.near_words(table).select("word", "other").collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
