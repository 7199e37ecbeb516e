"""Ready-made corpus queries over a folder of Parquet tables: (spark, folder) to a DataFrame."""

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallclock.llm import bpe, collocations, decontaminate, jaccard, line_dedup, order_minhash, pii, secret_scan, sharding, simhash, substring_dedup, toxicity

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, cards, phones, web addresses and accounts in every document."""
    found = table(spark, folder, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined_spans(of(*base)).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
    )


def default_ranks(spark: SparkSession) -> Broadcast:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes decoded from them, as digests.

    vocabulary: a rank file; by default that of default_ranks.
    """
    ranks = bpe.read_ranks(spark, vocabulary) if vocabulary else default_ranks(spark)
    return bpe.encode_documents(table(spark, folder, "documents"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = sharding.shard_by_size(table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every document, compared with an edited form and the next one."""
    return order_minhash.fingerprint_documents(table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occurred earlier are cut."""
    left = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard.near_duplicate_groups(table(spark, folder, "documents"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of lines that occurred earlier, and how many lines were deleted."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), "n_removed")


def held_out() -> Column:
    """A third of all documents, whose labels no classifier is fitted to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a classifier that never saw a third of the labels."""
    docs = table(spark, folder, "documents")
    classifier = toxicity.train(docs, table(spark, folder, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), classifier, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in which a benchmark item stands, with the item and the place."""
    found = decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "start", "similarity")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys, hexadecimal keys and random-looking tokens in every document."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined_spans(of(*base)).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of similar ones that it belongs to."""
    found = simhash.similar_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))
