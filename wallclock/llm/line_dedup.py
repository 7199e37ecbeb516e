"""Removes runs of lines that already occurred earlier in the corpus, by winnowing.

A window is the shortest run of lines that starts or ends at a given line and has at least
WORDS words: one long line, or several short ones. Winnowing selects the line with the
smallest hash in each window as its fingerprint. The windows inside a repeated run of that
many words cover all its lines, and its copies select the same fingerprints; nothing that
long is missed, nor its first or last lines.

Fingerprints that occur once are dropped. For the others the positions are joined: each
window that selected the fingerprint reaches to the lines before and after it, and is
compared with its first occurrence. Matching windows that overlap add up to the longest
run that both places share, in both directions, and its later occurrences are deleted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.llm.storage import written
from wallclock.llm.substring_dedup import document_keys
from wallclock.llm.texts import chunks, mix, span_hashes, utf8

#: Words that a repeated run of lines must have to be deleted.
WORDS = 20

_WINDOW = "doc long, version long, line int, lines int, fingerprint long, content long, again boolean"
_BYTES = mix(np.arange(1000, 1256, dtype=np.uint64))


def line_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number of words of each line of a text's bytes."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    words = np.r_[0, np.cumsum(inside & np.r_[True, ~inside[:-1]][: len(data)])]
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.r_[0, breaks + 1], np.r_[breaks, len(data)]
    return span_hashes(_BYTES[data], starts, ends), words[ends] - words[starts]


def windows(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and fingerprint of every window of one document."""
    total = np.r_[0, np.cumsum(words)]
    if total[-1] < WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), hashes[:0]
    from_line = np.arange(np.searchsorted(total, total[-1] - WORDS, "right"))
    to_line = np.arange(np.searchsorted(total, WORDS), len(total))
    start = np.r_[from_line, np.searchsorted(total, total[to_line] - WORDS, "right") - 1]
    end = np.r_[np.searchsorted(total, total[from_line] + WORDS), to_line]
    # One long line is both kinds of window at once.
    start, end = np.divmod(np.unique(start * len(total) + end), len(total))
    # Lines without words are never a fingerprint.
    order = np.r_[np.where(words > 0, hashes, np.uint64(2**64 - 1)), np.uint64(2**64 - 1)]
    least = np.minimum.reduceat(order, np.c_[start, end].ravel())[::2]
    return start, end - start, least


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        doc, version = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
        for a, b in chunks(offsets):
            rows = []
            for i in range(a, b):
                text = data[offsets[i] : offsets[i + 1]]
                hashes, words = line_hashes(text)
                start, lines, fingerprint = windows(hashes, words)
                # An empty line's hash is 0, which would not count at the end of a run.
                content = span_hashes(hashes + np.uint64(1), start, start + lines)
                again = np.ones(len(start), bool)
                again[np.unique(content, return_index=True)[1]] = False
                rows.append((np.full(len(start), doc[i]), np.full(len(start), version[i]), start, lines, fingerprint.view(np.int64), content.view(np.int64), again))
            columns = [np.concatenate(x) for x in zip(*rows)]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in _WINDOW.split(", ")])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc, version, line and lines: windows of lines that occurred earlier in the corpus."""
    found = written(docs.select(*document_keys(docs), "text").mapInArrow(_windows, _WINDOW), "line-windows")
    shared = found.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    found = written(found.join(shared, "fingerprint"), "shared-lines")
    first = found.groupBy("fingerprint", "content").agg(F.min("doc").alias("first"))
    return found.join(first, ["fingerprint", "content"]).filter("again or doc > first").select("doc", "version", "line", "lines")


def _cut(texts: pa.Array, line: pa.Array, lines: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, start, n in zip(texts, line, lines):
        text, gone = text.as_py(), 0
        if start.is_valid and len(start):
            own = text.split("\n")
            edges = np.zeros(len(own) + 1, np.int64)
            np.add.at(edges, start.values.to_numpy(), 1)
            np.add.at(edges, start.values.to_numpy() + n.values.to_numpy(), -1)
            keep = np.cumsum(edges[:-1]) == 0
            gone = int((~keep).sum())
            text = "\n".join([own[i] for i in np.flatnonzero(keep)])
        kept.append(text)
        removed.append(gone)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])


def remove_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """docs with the later occurrences of repeated runs of lines deleted from text.

    All columns and rows stay; removed names a further column for the number of deleted lines.
    Earlier is a smaller doc_id (null is last) or an earlier line of the same document. Rows with
    equal ids and texts count as one document; different texts with one id don't see each other.
    Lines are equal if all their characters are. A null text stays null.
    """
    cuts = repeated_lines(docs).groupBy("doc", "version").agg(F.collect_list(F.struct("line", "lines")).alias("cuts"))
    columns = [docs[c] for c in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("row"), *document_keys(docs)).join(cuts, ["doc", "version"], "left")
    cut = F.arrow_udf(_cut, "struct<text:string,removed:long>")("row.text", "cuts.line", "cuts.lines")
    out = keyed.select("row", cut.alias("out"))
    kept = [F.col("out.text").alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return out.select(*kept, *([F.col("out.removed").alias(removed)] if removed else []))
