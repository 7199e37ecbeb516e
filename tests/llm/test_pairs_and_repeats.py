"""Near-duplicate groups, repeated passages, repeated lines and leaks against brute force."""

import random

import numpy as np
from corpora import documents, words
from pyspark.sql import functions as F

from wallclock.llm import decontaminate, jaccard, line_dedup, substring_dedup


def edited_copies():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)]
    bases = [[rng.choice(vocabulary) for _ in range(n)] for n in (3, 8, 30, 120, 400)]
    texts = [None, "", " \n", "a", "A"]
    for i in range(120):
        text = list(rng.choice(bases))
        for _ in range(int(len(text) * rng.choice([0, 0.01, 0.02, 0.05]))):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        texts.append(" ".join(text).upper() if i % 3 else "\n".join(text))
    eight = " ".join(f"e{i}" for i in range(8))
    return [*texts, eight, f"{eight} more", f"more {eight}"]


def test_near_duplicate_groups(spark):
    texts = edited_copies()
    sets = []
    for text in texts:
        w = words((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(sets)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    for whole in (False, True):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(documents(spark, texts), whole).collect()}
        assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_whole_prefixes_of_similar_sets_always_share_two():
    rng = np.random.default_rng(1)
    for size in (5, 20, 500):
        for _ in range(200):
            both = rng.integers(0, 2**63, size * 2, dtype=np.uint64)
            change = size // 9  # so many on either side leave a similarity of 0.8
            a, b = np.sort(both[:size]), np.sort(both[change : size + change])
            common = np.sort(rng.choice(both, size // 3))
            assert len(np.intersect1d(*(jaccard.first_shingles(x, common, True) for x in (a, b)))) >= 2


def test_repeated_passages(spark):
    rng = random.Random(1)
    texts = [None, "", " ".join(["x"] * 70)]
    for _ in range(40):
        text = [rng.choice("abcd") for _ in range(rng.randint(0, 60))]
        passage, at = words(rng.choice(texts)), rng.randint(0, 30)
        texts.append(" ".join(text[:20] + passage[at : at + rng.randint(15, 40)] + text[20:]))
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w, gone = words(text), set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        want[i] = " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)
    assert sum(x[2] for x in want.values())
    docs = documents(spark, texts)
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect()} == want
    assert substring_dedup.remove_repeats(docs.filter("false")).count() == 0


def test_a_passage_of_very_many_documents_fills_no_shard(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWD", 20)
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 1000)
    passage = " ".join(f"p{i}" for i in range(24))
    texts = [f"a{i} b{i} {passage} c{i} d{i}" for i in range(400)]
    sizes, search = [], substring_dedup.dealt

    def seen(windows, shards):
        out = search(windows, shards)
        sizes.append(out.groupBy("shard", "deal").count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(substring_dedup, "dealt", seen)
    rows = substring_dedup.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [texts[0], *(f"a{i} b{i} c{i} d{i}" for i in range(1, 400))]
    assert sizes[0] < 40


def test_repeated_lines(spark):
    long, short = " ".join(["word"] * 25), "a few words"
    texts = [f"first\n{long}\n{short}", f"{short}\nother\n{long}", None, "", f"{long}\n{long}"]
    docs = documents(spark, texts).withColumn("row", F.lit(1)).withColumn("cuts", F.lit(2))
    found = line_dedup.remove_repeated_lines(docs, "removed")
    assert found.columns == [*docs.columns, "removed"]
    assert [(r.text, r.removed) for r in found.orderBy("doc_id").collect()] == [
        (texts[0], 0), (f"{short}\nother", 1), (None, 0), ("", 0), ("", 2)
    ]


def test_repeated_runs_go_with_their_outer_lines(spark):
    long, other = (" ".join(f"{c}{i}" for i in range(25)) for c in "ab")
    runs = [f"{long}\nthree more words", f"\nthree words before\n{other}\n", "\n".join(f"{i} and five words more" for i in range(7))]
    texts = [*runs, *(f"own start\n{run}\nown end" for run in runs)]
    found = line_dedup.remove_repeated_lines(documents(spark, texts), "removed").orderBy("doc_id").collect()
    assert [(r.text, r.removed) for r in found] == [(run, 0) for run in runs] + [("own start\nown end", n) for n in (2, 4, 7)]


def test_benchmark_leaks(spark):
    item = " ".join(f"q{i}" for i in range(30))
    changed = item.replace("q15", "other")  # five of 26 shingles differ: too many
    docs = documents(spark, [f"before {item} after", item.upper(), changed, "nothing", None, ""])
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.start) for r in decontaminate.find_leaks(docs, items).collect()) == [(0, 7, 1), (1, 7, 0)]
    assert decontaminate.without_leaks(docs, items).count() == 4
    assert decontaminate.find_leaks(docs, items.filter("false")).count() == 0


def test_benchmark_item_without_its_first_word_starts_a_text(spark):
    item = [f"q{i}" for i in range(40)]
    docs = documents(spark, [" ".join([*item[1:], "and", "then", "more"]), " ".join(item[1:])])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.start) for r in decontaminate.find_leaks(docs, items).collect()) == [(0, 7, 0), (1, 7, 0)]


def test_texts_that_hold_one_end_of_a_benchmark_item(spark):
    item = [f"q{i}" for i in range(40)]
    texts = [item[:35], item[5:], [*item[5:], *"and then more words follow it here".split()], ["before", *item[:35]], item[:30]]
    docs = documents(spark, [" ".join(t) for t in texts])
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item))], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.start) for r in decontaminate.find_leaks(docs, items).collect())
    assert found == [(d, i, start) for d, start in enumerate([0, 0, 0, 1]) for i in (7, 8)]


def test_recall_of_windows_that_are_just_similar_enough(spark):
    items = [[f"i{n}w{i}" for i in range(49)] for n in range(400)]  # 45 shingles, of which one changed word costs 5
    texts = [" ".join([*item[:20], "x", *item[21:]]) for item in items]  # 40 / 50: exactly 0.8
    table = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, texts), table).collect()
    assert all(r.doc_id == r.item_id and r.similarity == 0.8 for r in found) and len(found) >= 398
