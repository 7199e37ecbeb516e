"""Operators that look at one text at a time, sharding, and fingerprints."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from corpora import documents
from pyspark.sql import functions as F

from wallclock.llm import bpe, order_minhash, pii, secret_scan, sharding, toxicity


def test_token_ids_are_those_of_tiktoken(spark):
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices(" \n\t\x85\xa0abcé'st 12½٣—!漢字😀\0ll", k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "a" * 3000, " " * 2000, "<|endoftext|>", "ab" * 200 + "é" * 100]
    for row in bpe.encode_documents(documents(spark, texts), ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == other.encode_ordinary(text)
        assert row.decoded.decode() == text


def test_personal_data_matches_plain_patterns():
    # Made-up fragments of addresses and numbers.
    rng = random.Random(4)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = {
        "email": lambda s: True, "ip": lambda s: all(int(x) < 256 for x in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and pii.luhn(digits(s)), "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(["a@.b-1", "12.+ 5", "0123456789 -", "+12 ().-3a", "1.2.33.256 @x"]), k=rng.randint(0, 45)))
        want = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if valid[kind](m[0])]
        assert [s for s in pii.find_spans(text) if s[0] in patterns] == want
    assert ("address", 4, 23) in pii.find_spans("see http://a.example/me.")
    # Made-up accounts; the check digits of the first two are right.
    assert ("account", 6, 33) in pii.find_spans("IBAN: DE89 3704 0044 0532 0130 00 BIC")
    assert ("account", 5, 27) in pii.find_spans("iban DE89370400440532013000.")
    assert ("account", 8, 17) in pii.find_spans("Tax ID: 123456789") and ("account", 11, 17) in pii.find_spans("account no 123456")
    for text in ("IBAN: DE88 3704 0044 0532 0130 00", "VATICAN 12345", "ACCOUNTING 2023 2024"):
        assert not [s for s in pii.find_spans(text) if s[0] == "account"]


def test_secrets(spark):
    # Made-up credentials.
    key = "q7Zt0PvX2mLk9RsW4bYc8NdF1gHj6TuE3aVi5QoB"
    texts = [f"é token = 'abcdef12'", "AKIA" + "A1" * 8, "0123456789abcdef" * 2, "secret: abc", None, "", *[f"{key[i:]}{key[:i]} x" for i in range(30)]]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert found[0] == [("assign", 2, 19)]
    assert ("access", 0, 20) in found[1] and ("hex", 0, 32) in found[2]
    assert found[3] == found[4] == found[5] == []
    assert found[6] == [("random", 0, 40)]


def test_shards_hold_every_row_once_and_are_nearly_equal(spark):
    texts = ["same text"] * 300 + ["x" * (i % 50) for i in range(300)] + [None]
    rows = sharding.shard_by_size(documents(spark, texts), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 7) <= 66
    assert sharding.shard_by_size(documents(spark, ["a"]).filter("false"), 7).count() == 0


def test_crowded_ranges_are_subdivided(spark):
    # Texts without bytes weigh little, so splitters by size leave most rows in one range.
    docs = documents(spark, [None] * 2000 + [f"{i} " * 2000 for i in range(200)])
    records = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).alias("n"), sharding._position(F.xxhash64(F.coalesce("text", F.lit(""))), F.struct("doc_id")).alias("position"))
    positions = np.array([r.position for r in records.collect()])
    first = sharding.splitters(records.withColumn("size", F.col("n") + 16), 10)
    most = lambda bounds: np.bincount(np.searchsorted(bounds, positions, "right")).max()
    assert most(first) > 1000 and most(sharding.subdivided(records, first, 100)) <= 250
    rows = sharding.shard_by_size(docs, 7, 100).collect()
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 7) <= 8016
    assert sorted(r.doc_id for r in rows) == list(range(2200))


def test_order_fingerprints(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=900)) for _ in range(20)]
    texts[7] = texts[3]
    rows = {r.doc_id: r for r in order_minhash.fingerprint_documents(documents(spark, [*texts, None])).collect()}
    assert len(rows) == 21 and rows[7].fingerprint == rows[3].fingerprint
    assert all(rows[i].near_edited > 0.25 > rows[i].near_next for i in range(20))
    assert rows[20].n_chars == 0 and rows[20].near_edited == 1
    half = order_minhash.signature(texts[0])
    assert order_minhash.likeness(half, order_minhash.signature(texts[0][450:] + texts[0][:450])) < 1


def test_likeness_of_excerpts_is_their_share():
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefgh ", k=9000)) for _ in range(40)]
    for share in (2, 4):
        found = [order_minhash.likeness(order_minhash.signature(t), order_minhash.signature(t[: len(t) // share])) for t in texts]
        assert abs(np.mean(np.square(found)) ** 0.5 - 1 / share) < 0.04


def test_likeness_of_very_long_texts():
    text = random.Random(10).randbytes(8_400_000).hex()
    assert order_minhash.likeness(order_minhash.signature(text[:16_700_000]), order_minhash.signature(text)) > 0.9


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for insults.
    rng = random.Random(8)
    texts = [" ".join([f"w{rng.randrange(3000)}" for _ in range(60)] + (["Blarg!", "zonk"] if i % 4 == 0 else [])) for i in range(600)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    classifier = toxicity.train(docs, labels)
    rows = docs.select("doc_id", toxicity.score(docs["text"], classifier, docs).alias("score")).filter("doc_id >= 300").collect()
    right = [(r.score >= 0.7) == (r.doc_id % 4 == 0) for r in rows if r.doc_id < 600]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in rows)
    with pytest.raises(ValueError):
        toxicity.train(docs, labels.filter("toxic = 0"))


def test_toxicity_learns_from_every_labelled_row(spark, monkeypatch):
    # Made-up words stand for insults. One of them occurs only in the last texts by hash.
    monkeypatch.setattr(toxicity, "PART_WORDS", 40_000, raising=False)
    rng = random.Random(12)
    order = [r.id for r in spark.range(12_000).orderBy(F.xxhash64("id")).collect()]
    insults = {doc: "zonk" if i >= 10_000 else "blarg" for i, doc in enumerate(order) if i % 5 == 0}
    text = lambda insult: " ".join([*(f"w{rng.randrange(500)}" for _ in range(7)), insult or "fine"])
    docs = documents(spark, [*(text(insults.get(i)) for i in range(12_000)), *(text("zonk") for _ in range(50)), *(text(None) for _ in range(50))])
    labels = spark.createDataFrame([(i, int(i in insults)) for i in range(12_000)], "doc_id long, toxic int")
    classifier = toxicity.train(docs, labels)
    rows = docs.filter("doc_id >= 12000").select("doc_id", toxicity.score(F.col("text"), classifier, docs).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id < 12_050) for r in rows]) > 0.95


def test_labelled_texts_are_found_where_they_lie(spark):
    docs = documents(spark, [f"text {i}" for i in range(3000)]).select(F.col("doc_id").cast("string").alias("doc_id"), "text", "lang")
    known = docs.filter("doc_id % 3 = 0").select("doc_id", F.lit(1).alias("toxic"))
    found = toxicity.likely_in(docs, known)
    ids = {int(r.doc_id) for r in found.collect()}
    assert ids >= set(range(0, 3000, 3)) and len(ids) < 1010
    # What is exchanged is made of the labels; texts are not.
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_labels_meet_words_in_as_many_parts_as_asked(spark):
    words = spark.createDataFrame([("a", "en", b"1"), ("b", None, b""), ("c", "en", b"3"), (None, "en", b"4")], "doc_id string, lang string, words binary")
    known = spark.createDataFrame([("a", 1), ("b", 0), ("b", 1), ("d", 0)], "doc_id string, toxic int")
    rows = toxicity.with_labels(words, known, 2)
    assert sorted((r.toxic, bytes(r.words)) for r in rows.collect()) == [(0, b""), (1, b""), (1, b"1")]
    assert rows.rdd.getNumPartitions() == 2


def test_toxicity_training_moves_no_texts(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(toxicity, "written", lambda df, name: moved.append(df) or df)
    monkeypatch.setattr(toxicity, "PASSES", 1)
    docs = documents(spark, ["fine", "zonk"] * 20)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        toxicity.train(docs, docs.select("doc_id", (F.col("text") == "zonk").cast("int").alias("toxic")))
        plan = moved[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
