"""Finds benchmark items that stand in documents, with DataFrame functions alone.

Every item is compared with windows of its own number of words:

1. Shingles (five words) of documents that occur in an item say where a window could lie.
   Only windows that share enough shingles with an item in the same order are kept.
2. Each window and each item gets a SimHash of its shingles. The 64 bits are cut into
   RADIUS + 1 blocks: fingerprints within RADIUS agree in one block at least, so a join on
   the item and the blocks finds all of them.
3. Candidates are verified by their shingles, each weighted by how often it occurs:
   the sum of the smaller weights over that of the larger must reach SIMILARITY.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallclock.llm.storage import written
from wallclock.llm.substring_dedup import document_keys

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which similar fingerprints may differ. At a similarity of 0.8 it is 10 of 64 on average.
RADIUS = 23
#: Benchmark shingles that are sent to all executors, about 50 MB; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def shingles(text: Column) -> Column:
    """Hashes of all SHINGLE consecutive words, lower-cased; null for fewer words."""
    words = F.split(F.regexp_replace(F.lower(text), r"^[ \t-\r]+|[ \t-\r]+$", ""), r"[ \t-\r]+")

    def hashed(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(w) - SHINGLE + 1)
        return F.when(F.size(w) >= SHINGLE, F.transform(places, lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))

    # As a lambda's argument the words are split once; a column would be split again for each shingle.
    return F.transform(F.array(words), hashed)[0]


def with_shingles(texts: DataFrame) -> DataFrame:
    """texts with its column text replaced by the array shingles."""
    return texts.withColumn("shingles", shingles(F.col("text"))).drop("text")


def simhash(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The 64-bit SimHash of the column shingle within each group."""
    votes = [F.sum(F.shiftright("shingle", bit).bitwiseAND(1) * 2 - 1).alias(f"bit{bit}") for bit in range(64)]
    bits = (F.when(F.col(f"bit{bit}") > 0, F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(0) for bit in range(64))
    return rows.groupBy(*keys).agg(*votes).select(*keys, reduce(Column.bitwiseOR, bits).alias("simhash"))


def blocks(fingerprint: str) -> Column:
    """Numbered blocks of a fingerprint, one more than the bits in which two may differ."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    parts = [F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1) * 64 + i for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return F.explode(F.array(*parts))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) in documents (doc_id, text).

    Returns doc, version, doc_id, item_id, start (the first word, from 0) and similarity, for the
    best window of each document and item. doc and version identify a row of docs, as document_keys
    makes them; equal rows count as one. An item that begins before a document or ends after it is
    compared with the window that is there. Items and documents of fewer than five words, or null,
    match nothing.
    """
    named = with_shingles(benchmark.select("item_id", F.xxhash64("text").alias("item"), "text").distinct()).filter("shingles is not null")
    named = written(named, "benchmark")
    items = named.dropDuplicates(["item"]).select("item", F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "shingle"))
    items = written(items, "benchmark-shingles")
    places = items
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)

    keyed = docs.select("doc_id", *document_keys(docs), "text")
    found = with_shingles(keyed.drop("doc_id")).select("doc", "version", F.posexplode("shingles").alias("at", "shingle")).join(places, "shingle")
    windows = found.groupBy("doc", "version", "item", "size", (F.col("at") - F.col("offset")).alias("start")).count()
    # A similar window has lost a ninth of the shingles at most, and each word put in or left out,
    # which shifts what follows, costs four: this many must stand at the same distance.
    windows = written(windows.filter("count * (size + 36) >= 31 * size").drop("count"), "windows")

    hit = keyed.join(windows.select("doc", "version").distinct(), ["doc", "version"], "left_semi").distinct()
    window = ["doc", "version", "doc_id", "item", "size", "start"]
    first, end = F.greatest("start", F.lit(0)), F.col("start") + F.col("size")
    inside = with_shingles(hit).join(windows, ["doc", "version"]).select(*window, F.explode(F.slice("shingles", first + 1, end - first)).alias("shingle"))
    inside = written(inside, "window-shingles")
    near = (
        simhash(inside, window).select("*", blocks("simhash").alias("block"))
        .join(simhash(items, ["item"]).select("item", F.col("simhash").alias("other"), blocks("simhash").alias("block")), ["item", "block"])
        .filter(F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= RADIUS)
        .select(*window).distinct()
    )
    weights = inside.groupBy(*window, "shingle").agg(F.count("*").alias("weight"))
    others = items.groupBy("item", "shingle").agg(F.count("*").alias("other"))
    # What the window has besides the item counts as well, so all of its shingles are kept.
    shared = weights.join(near, window, "left_semi").join(others, ["item", "shingle"], "left").groupBy(*window).agg(
        F.sum(F.least("weight", F.coalesce("other", F.lit(0)))).alias("shared"), F.sum("weight").alias("length")
    )
    similarity = F.col("shared") / (F.col("size") + F.col("length") - F.col("shared"))
    best = shared.select("*", similarity.alias("similarity")).filter(F.col("similarity") >= SIMILARITY)
    best = best.groupBy("doc", "version", "doc_id", "item").agg(
        F.greatest(F.max_by("start", F.struct("similarity", -F.col("start"))), F.lit(0)).alias("start"), F.max("similarity").alias("similarity")
    )
    return best.join(named.select("item", "item_id"), "item").select("doc", "version", "doc_id", "item_id", "start", "similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, in which no benchmark item stands."""
    found = find_leaks(docs, benchmark).select("doc", "version").distinct()
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *document_keys(docs))
    return keyed.join(found, ["doc", "version"], "left_anti").select(*(F.col("row")[c].alias(c) for c in docs.columns))
