"""Removes passages that already occurred earlier in the corpus.

A window is WINDOW consecutive words of one document. Each window is anchored at the
n-gram with the smallest hash in it, so equal windows have equal anchors, and
consecutive windows with one anchor form a segment. Work narrows down in passes over
the texts, which are never shuffled until the last one:

1. Anchors that occur once can't belong to a repeated window. The others fill a sieve.
2. Segments with such anchors that occurred earlier as a whole are repeats.
3. First occurrences of different segments with the same anchor may still share windows.
   They are dealt to shards by anchor. Each shard builds a compressed FM-index over its
   segments and searches backward in it for every window. Windows of crowded anchors are
   dealt by their own hash and document, so that one which stands in very many documents
   fills no shard; what each shard leaves of them is searched once more by hash alone.
4. Words under repeated windows are cut from the texts.

Copies of whole documents end at step 2, where they are counted before the shuffle, so
the index holds each passage once for each context, however often it is copied.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallclock.llm.fm_index import FMIndex
from wallclock.llm.sieve import passes, sieve
from wallclock.llm.storage import written
from wallclock.llm.texts import Words, ngram_hashes, owners, span_hashes, words_of

WINDOW, GRAM = 20, 6
#: Words in the index of one shard, on average.
SHARD_WORDS = 400_000
#: Segments with one anchor beyond which each of their windows is dealt by its own hash.
CROWD = 2_000

SEGMENT = "doc long, version long, start int, windows int, anchor long, segment long, again boolean"
_WINDOWS = "doc long, version long, start int, windows int"


def document_keys(docs: DataFrame) -> list[Column]:
    """doc and version: the id, null last, and a hash that tells texts with equal ids apart."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("version")]


def segments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and anchor's hash of every segment of a chunk."""
    n = len(words.hashes) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    grams, owner = ngram_hashes(words.hashes, GRAM), owners(words.bounds)
    starts = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
    around = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)
    anchors = starts + around[starts].argmin(1)
    if not len(starts):
        return starts, starts, grams[:0]
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[starts[1:]] != owner[starts[:-1]])]
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.r_[first, len(starts)]), grams[anchors[first]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text")):
            hashes, n = np.unique(segments(words)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["anchor", "n"])


def _segments(anchors: Broadcast, wanted: Broadcast | None = None):
    """The segments whose anchors pass; given wanted, only those which pass it, with their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            for words in words_of(batch.column("text")):
                start, windows, anchor = segments(words)
                keep = passes(anchors.value, anchor)
                start, windows, anchor = start[keep], windows[keep], anchor[keep]
                end, local = start + windows + WINDOW - 1, owners(words.bounds)[start] if len(start) else start
                content = span_hashes(words.hashes, start, end)
                again = np.ones(len(start), bool)
                again[np.unique(np.c_[local.astype(np.uint64), content], axis=0, return_index=True)[1]] = False
                if wanted is not None:
                    keep = np.flatnonzero(passes(wanted.value, content) & ~again)
                    start, windows, anchor, end, local, content, again = (x[keep] for x in (start, windows, anchor, end, local, content, again))
                owner = words.first + local
                columns = [
                    pa.array(doc[owner]), pa.array(version[owner]), pa.array((start - words.bounds[local]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(again),
                ]
                names = ["doc", "version", "start", "windows", "anchor", "segment", "again"]
                if wanted is not None:
                    columns.append(pa.array([words.hashes[a:b].tobytes() for a, b in zip(start, end)], pa.binary()))
                    names.append("words")
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts crowded segments into windows of their own."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["crowded"]:
                words = np.frombuffer(row["words"], np.uint64)
                at = np.arange(row["windows"])
                own = span_hashes(words, at, at + WINDOW).view(np.int64)
                rows += [
                    row | {"start": row["start"] + i, "windows": 1, "deal": int(h), "words": words[i : i + WINDOW].tobytes()}
                    for i, h in zip(at.tolist(), own)
                ]
            else:
                rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def dealt(texts: DataFrame, shards: int) -> DataFrame:
    """texts with the column shard: equal windows of one document meet, and of all documents unless crowded."""
    # Equal windows fill a share of 1 / salts of their number in this search, and salts places in the next.
    salts = min(shards, 1 + isqrt(shards * SHARD_WORDS // WINDOW))
    salt = F.when(F.col("crowded"), F.pmod(F.xxhash64("doc"), F.lit(salts))).otherwise(0)
    return texts.withColumn("shard", F.pmod(F.xxhash64("deal", salt), F.lit(shards)))


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    """The repeated windows of a shard, without words, and its other crowded windows as they are."""
    found = repeated_windows(shard)
    crowded = shard.loc[shard["crowded"], ["doc", "version", "start", "windows", "words", "deal"]]
    key = ["doc", "version", "start"]
    left = crowded[~pd.MultiIndex.from_frame(crowded[key]).isin(pd.MultiIndex.from_frame(found[key]))]
    return pd.concat([found.assign(words=None, deal=0), left])


def repeated_windows(shard: pd.DataFrame) -> pd.DataFrame:
    """The windows of one shard's segments that also start earlier in another."""
    shard = shard.sort_values(["doc", "version", "start"], ignore_index=True)
    parts = [np.frombuffer(x, np.uint64) for x in shard["words"]]
    lengths = np.array([len(x) + 1 for x in parts])
    begins = np.cumsum(lengths) - lengths
    known, symbols = np.unique(np.concatenate(parts), return_inverse=True)
    sequence = np.zeros(lengths.sum(), np.int64)  # 0 stands after each segment
    inside = np.ones(len(sequence), bool)
    inside[begins + lengths - 1] = False
    sequence[inside] = symbols + 1
    row = np.repeat(np.arange(len(shard)), shard["windows"])
    offset = np.arange(len(row)) - np.repeat(np.cumsum(shard["windows"]) - shard["windows"], shard["windows"]).to_numpy()
    found, group = FMIndex(sequence, WINDOW).repeated(begins[row] + offset, WINDOW)
    row = np.searchsorted(begins, found, "right") - 1
    out = pd.DataFrame({"doc": shard["doc"].to_numpy()[row], "version": shard["version"].to_numpy()[row], "start": (shard["start"].to_numpy()[row] + found - begins[row]).astype(np.int32), "windows": np.int32(1), "group": group})
    first = out.groupby("group")["doc"].transform("first")
    again = out.duplicated("group") & ((out["doc"] != first) | (out.groupby("group")["version"].transform("first") == out["version"]))
    return out.loc[again, ["doc", "version", "start", "windows"]]


def repeats(docs: DataFrame) -> DataFrame:
    """doc, version, start and windows: runs of windows that also start earlier in the corpus."""
    keyed = docs.select(*document_keys(docs), "text")
    anchors = docs.select("text").mapInArrow(_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    anchors = sieve(anchors.filter("n > 1").select("anchor"))
    some = written(keyed.mapInArrow(_segments(anchors), SEGMENT), "segments")
    first = written(some.groupBy("anchor", "segment").agg(F.min("doc").alias("first")), "first-segments")
    whole = some.join(first, ["anchor", "segment"]).filter("again or doc > first")
    contexts = first.groupBy("anchor").count().filter("count > 1")
    shared = written(first.join(contexts, "anchor").select("anchor", "segment", "first", (F.col("count") > CROWD).alias("crowded")), "shared-anchors")
    texts = keyed.mapInArrow(_segments(anchors, sieve(shared.select("segment"))), f"{SEGMENT}, words binary")
    texts = texts.join(shared.withColumnRenamed("first", "doc"), ["anchor", "segment", "doc"])
    texts = texts.select("doc", "version", "start", "windows", "words", "crowded", F.col("anchor").alias("deal"))
    texts = written(texts.mapInArrow(_single_windows, texts.schema), "shared-segments")
    # A window that was cut out for itself is needed once for each document.
    size = texts.agg(F.sum(F.octet_length("words") / 8)).first()[0] or 0
    shards = int(size // SHARD_WORDS) + 1
    searched = dealt(texts, shards).groupBy("shard").applyInPandas(_search, f"{_WINDOWS}, words binary, deal long")
    searched = written(searched, "searched-windows")
    left = searched.filter("words is not null").withColumn("shard", F.pmod(F.xxhash64("deal"), F.lit(shards)))
    found = searched.filter("words is null").select("doc", "version", "start", "windows")
    again = left.groupBy("shard").applyInPandas(repeated_windows, _WINDOWS)
    return whole.select("doc", "version", "start", "windows").unionByName(found).unionByName(again)


_KEPT = "struct<kept:string,n_words:long,n_removed:long>"


def _cut(texts: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
    rows = []
    for text, start, n in zip(texts, starts, windows):
        words = (text.as_py() or "").encode().split()
        removed = 0
        if start.is_valid and len(start):
            edges = np.zeros(len(words) + 1, np.int64)
            start = start.values.to_numpy()
            np.add.at(edges, start, 1)
            np.add.at(edges, start + n.values.to_numpy() + WINDOW - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed = int(gone.sum())
            words = [words[i] for i in np.flatnonzero(~gone)]
        rows.append((b" ".join(words).decode(), len(words) + removed, removed))
    kept, n_words, n_removed = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text) without the words of any window that also starts earlier.

    Earlier is a smaller doc_id (null is last) or an earlier word of the same document. Rows
    with equal ids and texts count as one document; different texts with one id don't see each
    other. Returns doc_id, kept (the words left, joined by single spaces), n_words and
    n_removed. A null text has no words.
    """
    found = repeats(docs).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows")).alias("cuts"))
    keyed = docs.select("doc_id", "text", *document_keys(docs)).join(found, ["doc", "version"], "left")
    cut = F.arrow_udf(_cut, _KEPT)("text", "cuts.start", "cuts.windows")
    return keyed.select("doc_id", cut.alias("out")).select("doc_id", "out.*")
