"""Groups documents whose sets of five-word shingles overlap, by signature trees.

1. Documents with equal sets become one node. A node's prefix is its first shingles in an
   order that all documents share: by hash, but those of common phrases last. Two sets with
   a Jaccard similarity of 0.8 share two shingles of their prefixes: always if a prefix has
   a fifth of the set and two more, and but for one pair in 10 ** 11 where it is cut shorter.
2. Nodes that share a prefix shingle form a block. Each is compared with the block's smallest
   and largest node, which joins most groups at a cost that grows with the number of nodes.
3. What is left are pairs across groups. Each block that still spans several groups gets a
   tree whose nodes hold OR-combined bitmaps of shingles, size ranges and the group. Two
   trees, or one with itself, are descended together; pairs of nodes within one group, or
   whose largest possible overlap is too small, are dropped. A first descent keeps only the
   nearest candidate of each set, so that the second finds few groups still apart.
4. Candidates are verified with their whole sets, and links make components.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.llm.components import connected_components
from wallclock.llm.sieve import passes, sieve
from wallclock.llm.storage import written
from wallclock.llm.substring_dedup import document_keys
from wallclock.llm.texts import mix, ngram_hashes, span_hashes, words_of

SHINGLE = 5
#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shingles in more than this share of the documents, and in LEAST_COMMON at least, come last in
#: prefixes. Documents average hundreds of shingles, so there are a few million of these at most.
COMMON, LEAST_COMMON = 1 / 5000, 50
BITMAP_WORDS = 64
#: Documents whose sets are held at a time.
PART = 1000
#: Nodes under one node of a signature tree.
FANOUT = 8
#: Nodes that a block may have before it is cut into pieces, of which each pair is compared.
CROWD = 2_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; with fewer than five words, one for all of them."""
    for words in words_of(texts, lower=True):
        grams = ngram_hashes(words.hashes, SHINGLE)
        for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(grams[a : b - SHINGLE + 1])
            else:
                yield span_hashes(words.hashes[a:b], np.zeros(min(1, b - a), np.int64), np.full(min(1, b - a), b - a))


def digest(shingles: np.ndarray) -> int:
    """A hash of the set as a signed integer."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITMAP_WORDS * 64, bool)
    bits[mix(shingles) % np.uint64(len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the shingles that are common, or half as common, among the documents of a batch."""
    for batch in batches:
        every = np.concatenate([*shingle_sets(batch.column("text")), np.zeros(0, np.uint64)])
        every.sort()
        # Nearly all stand in one document only; the others are few.
        shingles, n = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        often = n + 1 >= len(batch) * COMMON / 2
        yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often] + 1)], ["shingle", "n"])


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of PART at most, so that few sets are held at a time."""
    for batch in batches:
        for at in range(0, len(batch), PART):
            yield batch.slice(at, PART)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The sorted hashes of shingles that stand in many documents."""
    counts = docs.select("text").mapInArrow(_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.filter(F.col("n") > max(LEAST_COMMON, docs.count() * COMMON)).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def first_shingles(shingles: np.ndarray, common: np.ndarray, whole: bool = False) -> np.ndarray:
    """The first shingles of a sorted set, as many as similar sets need to share two.

    Unless whole, a prefix is cut where similar sets share two but for one pair in 10 ** 11.
    """
    most = len(shingles) // 5 + 2
    at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
    last = common[at] == shingles if len(common) else np.zeros(len(shingles), bool)
    # Of the rarer shingles, similar sets differ in this share at most; each one in a prefix is another chance.
    differ = len(shingles) / 4 / max(1, len(shingles) - last.sum())
    if differ < 0.9 and not whole:
        most = min(most, 3 + int(np.ceil(30 / -np.log(differ))))
    return np.concatenate([shingles[~last][:most], shingles[last]])[:most]


def _nodes(common: Broadcast, whole: bool):
    return lambda batches: _describe(batches, common.value, whole)


def _describe(batches: Iterator[pa.RecordBatch], common: np.ndarray, whole: bool) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = [(digest(s), len(s), first_shingles(s, common, whole).view(np.int64), bitmap(s)) for s in shingle_sets(batch.column("text"))]
        node, size, prefix, bits = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(prefix, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
            ["doc_id", "version", "node", "size", "prefix", "bits"],
        )


def _whole_sets(wanted: Broadcast):
    """node and shingles of the documents whose node passes, once for each part of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = {}
            for shingles in shingle_sets(batch.column("text")):
                node = digest(shingles)
                if node not in found and passes(wanted.value, np.array([node]).view(np.uint64))[0]:
                    found[node] = shingles.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], ["node", "shingles"])

    return run


def links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (a, b) of nodes whose whole sets are similar enough."""
    pairs = written(pairs, "candidate-pairs")
    wanted = sieve(pairs.select("a").union(pairs.select("b")).distinct())
    sets = docs.select("text").mapInArrow(_whole_sets(wanted), "node long, shingles array<long>")
    sets = written(sets.groupBy("node").agg(F.first("shingles").alias("shingles")), "whole-sets")
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * shared >= PERCENT * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


class SignatureTree:
    """Levels of nodes from the leaves to the root, each over FANOUT of the level below."""

    def __init__(self, sizes: np.ndarray, groups: np.ndarray, bits: np.ndarray):
        lost = sizes - np.bitwise_count(bits).sum(1)  # shingles that share a bit with another one
        self.levels = [(sizes, sizes, lost, groups, bits)]
        while len(self.levels[-1][0]) > 1:
            low, high, lost, groups, bits = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            one = np.minimum.reduceat(groups, at) == np.maximum.reduceat(groups, at)
            self.levels.append((
                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(lost, at),
                np.where(one, groups[at], -1 - at), np.bitwise_or.reduceat(bits, at, axis=0),
            ))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether node a may hold a set that links with one under node b and isn't in its group."""
        low, high, lost, groups, bits = self.levels[level]
        mixed = groups < 0
        keep = (groups[a] != groups[b]) | mixed[a]
        keep &= (100 * high[a] >= PERCENT * low[b]) & (100 * high[b] >= PERCENT * low[a])
        a, b, at = a[keep], b[keep], np.flatnonzero(keep)
        most = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(lost[a], lost[b])
        most = np.minimum(most, np.minimum(high[a], high[b]))
        keep[at] = (100 + PERCENT) * most >= PERCENT * (low[a] + low[b])
        return keep

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves that may link, found by descending the tree against itself, depth first."""
        root = np.zeros(1, np.int64)
        waiting = [(len(self.levels) - 1, root, root)]
        while waiting:
            level, a, b = waiting.pop()
            keep = self.possible(level, a, b)
            a, b = a[keep], b[keep]
            if not level:
                yield a[a < b], b[a < b]
                continue
            below = len(self.levels[level - 1][0])
            step = np.arange(FANOUT)
            for at in range(0, len(a), 500):
                x, y = np.broadcast_arrays(a[at : at + 500, None, None] * FANOUT + step[:, None], b[at : at + 500, None, None] * FANOUT + step)
                inside = (x < below) & (y < below) & (x <= y)
                if inside.any():
                    waiting.append((level - 1, x[inside], y[inside]))


def _small_pairs(blocks: pd.DataFrame) -> pd.DataFrame:
    """Candidate pairs in blocks that are no larger than one node of a tree, all at once."""
    node, run = blocks["node"].to_numpy(), blocks["run"].to_numpy()
    if not len(node):
        return pd.DataFrame({"a": node, "b": node})
    bits = np.frombuffer(b"".join(blocks["bits"]), np.uint64).reshape(len(node), BITMAP_WORDS)
    leaves = SignatureTree(blocks["size"].to_numpy(), pd.factorize(blocks["group"])[0].astype(np.int64), bits)
    found = [np.zeros((0, 2), np.int64)]
    for step in range(1, FANOUT):
        a = np.flatnonzero(run[:-step] == run[step:])
        a = a[leaves.possible(0, a, a + step)]
        found.append(np.sort(np.c_[node[a], node[a + step]], 1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _tree_pairs(blocks: pd.DataFrame, nearest: bool) -> pd.DataFrame:
    """Candidate pairs across groups in each of the blocks that were dealt to this task."""
    blocks = blocks.assign(run=blocks.groupby(["block", "part"]).ngroup())
    small = blocks.groupby("run")["run"].transform("size") <= FANOUT
    found = [_small_pairs(blocks[small].sort_values("run"))]
    for _, block in blocks[~small].groupby("run"):
        block = block.sort_values(["group", "size"])
        bits = np.frombuffer(b"".join(block["bits"]), np.uint64).reshape(len(block), BITMAP_WORDS)
        node, size = block["node"].to_numpy(), block["size"].to_numpy()
        groups = pd.factorize(block["group"])[0].astype(np.int64)
        best, partner = np.zeros(len(block)), np.full(len(block), -1)
        for a, b in SignatureTree(size, groups, bits).candidates():
            if not nearest:
                found.append(pd.DataFrame({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])}))
                continue
            alike = np.bitwise_count(bits[a] & bits[b]).sum(1) / (size[a] + size[b])
            for x, y in ((a, b), (b, a)):
                order = np.argsort(alike, kind="stable")  # the last one assigned is the most alike
                at, to, much = x[order], y[order], alike[order]
                better = much > best[at]
                best[at[better]], partner[at[better]] = much[better], to[better]
        if nearest:
            a = np.flatnonzero(partner >= 0)
            b = partner[a]
            found.append(pd.DataFrame({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])}))
    return pd.concat(found).drop_duplicates()


def across_groups(members: DataFrame, signatures: DataFrame, edges: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of nodes (a, b) of one block (block, node) which may link and aren't in one component of edges."""
    groups = connected_components(edges).withColumnRenamed("component", "group")
    members = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    spanning = members.groupBy("block").agg(F.count("*").alias("n"), F.min("group").alias("g"), F.max("group").alias("h")).filter("g <> h")
    members = members.join(spanning.select("block", F.ceil(F.col("n") / CROWD).cast("int").alias("pieces")), "block")
    own, other = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    members = members.select("block", "node", "group", "pieces", own.alias("own"), other.alias("other"))
    part = F.least("own", "other") * F.col("pieces") + F.greatest("own", "other")
    parts = members.select("block", "node", "group", part.alias("part")).join(signatures, "node")
    dealt = parts.withColumn("task", F.xxhash64("block", "part") % 1024).groupBy("task")
    return dealt.applyInPandas(lambda blocks: _tree_pairs(blocks, nearest), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, whole_prefixes: bool = False) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every row of docs.

    A last column, version, is a hash that tells texts with equal ids apart. whole_prefixes finds
    every link for certain, at several times the cost; without it, one in 10 ** 11 may be missed.

    Words are lower-cased (A-Z). Texts without words, or null, have no shingles and are linked with
    nothing: their component is their own id. Rows with equal texts are one group, also if they share
    an id; null ids are never the smallest unless a group has no other.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").mapInArrow(_nodes(common, whole_prefixes), "doc_id long, version long, node long, size long, prefix array<long>, bits binary")
    rows = written(rows, "shingle-sets")
    # A set of four may link with one of five; smaller sets only with equal ones, which are one node.
    linking = rows.filter("size > 3")
    prefixes = linking.select(F.explode("prefix").alias("block"), "node")
    # The smallest and the largest node of a block tell whether it has several.
    several = written(prefixes.groupBy("block").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most"), "blocks")
    member = linking.select("node", "size", F.explode("prefix").alias("block"))
    member = written(member.join(several, "block").select("block", "node", "size", "least", "most").distinct(), "members")
    sizes = member.select(F.col("node").alias("hub"), F.col("size").alias("hub_size")).distinct()
    near = 100 * F.least("size", "hub_size") >= PERCENT * F.greatest("size", "hub_size")
    stars = member.select("node", "size", F.explode(F.array("least", "most")).alias("hub")).distinct().filter("node <> hub")
    edges = written(links(docs, stars.join(sizes, "hub").filter(near).select(F.col("hub").alias("a"), F.col("node").alias("b"))), "links")
    signatures = written(rows.groupBy("node").agg(F.first("size").alias("size"), F.first("bits").alias("bits")), "signatures")
    for nearest in (True, False):
        pairs = across_groups(member.select("block", "node"), signatures, edges, nearest)
        edges = written(edges.unionByName(links(docs, pairs)), "links")

    component = connected_components(edges)
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("smallest"))
    nodes = nodes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = nodes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = nodes.join(ids, "component").select("node", "component_id")
    return rows.select("doc_id", "version", F.col("size").alias("n_shingles"), "node").join(named, "node").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "version"
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, but of near-duplicates only the one with the smallest id.

    Texts without words are kept; of rows with equal ids and texts, one is.
    """
    groups = written(near_duplicate_groups(docs), "near-duplicates")
    last = F.lit(2**63 - 1)
    groups = groups.select(F.coalesce("doc_id", last).alias("doc"), F.coalesce("component_id", last).alias("component"), "version", "n_shingles")
    kept = groups.filter("n_shingles > 0 and doc = component").groupBy("doc").agg(F.min("version").alias("version"))
    kept = kept.union(groups.filter("n_shingles = 0").select("doc", "version").distinct())
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *document_keys(docs))
    rows = rows.join(kept, ["doc", "version"], "left_semi").dropDuplicates(["doc", "version"])
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns))
