"""Phrases that occur together more often than apart, against plain counting."""

import random
import re
import weakref
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from wallclock.llm import collocations


def plain_collocations(rows, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            own = re.findall("[^ \t]+", piece)
            totals[lang] += len(own)
            for k in (1, 2, 3):
                counts[lang].update(" ".join(own[i : i + k]) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if " " in p and a >= 10}
        rated = []
        for p, a in found.items():
            if any(100 * b >= 50 * a and f" {p} " in f" {q} " and len(q) > len(p) for q, b in found.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            rated.append((-score, -a, p.encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rated)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_collocations(spark, monkeypatch):
    rng = random.Random(4)
    often = ["new York", "in new York", "OF THE", "à la carte", "of the of", "x\x1fy é", "a a a a"]
    rows = [("en", None), (None, ""), ("en", "?!")]
    for _ in range(400):
        text = "".join(rng.choice([*often, *"abcdefg"]) + rng.choice(" \t  .\n,") for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows += rows[3:50]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    for name, value in (("BEST", 40), ("WORDS", 700), ("DENSE", 20)):
        monkeypatch.setattr(collocations, name, value)
    found = [tuple(r) for r in sorted(collocations.collocations(docs).collect())]
    assert found == plain_collocations(rows, 40)
    assert len({r[0] for r in found}) == 3 and any(r[2].count(" ") == 2 for r in found)
    assert collocations.collocations(docs.filter("false")).count() == 0


def test_pairs_in_dense_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 50_000) % 5000 for _ in "ab")
    want = Counter(zip(left.tolist(), right.tolist()))
    for dense in (100, 10**9):
        monkeypatch.setattr(collocations, "DENSE", dense)
        assert {(a, b): n for a, b, n in zip(*(x.tolist() for x in collocations.count_pairs(left, right)))} == want


def test_parts_of_a_text_are_not_held_together(monkeypatch):
    monkeypatch.setattr(collocations, "WORDS", 100)
    monkeypatch.setattr(collocations, "ROWS", 30)
    earlier = []

    def count(part):
        assert all(hashes() is None for hashes in earlier)
        earlier.append(weakref.ref(part.hashes))
        return collocations._count_words(part)

    texts = [pa.record_batch({"lang": ["en"] * 60, "text": [f"a{i} b{i} c" for i in range(60)]}) for _ in range(4)]
    found = list(collocations.by_part(count)(iter(texts)))
    assert len(earlier) == 4 and max(batch.num_rows for batch in found) == 30
    assert sum(sum(batch.column("n").to_pylist()) for batch in found) == 4 * 180
