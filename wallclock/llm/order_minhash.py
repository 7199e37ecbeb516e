"""Order MinHash fingerprints: signatures of texts that follow their edit distance.

A text is a set of k-mers of UTF-8 bytes, each numbered by how often it occurred before.
Every component of a signature selects the numbered k-mers that are minimal under its
own hash function, keeps them in text order and hashes that tuple. Moved passages change
the order and so the signature, which plain MinHash would not notice.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.llm.storage import written
from wallclock.llm.texts import mix, span_hashes

#: Bytes in a k-mer; a shorter text is one k-mer.
K = 12
#: Components of a signature, and k-mers in the tuple of each.
COMPONENTS, TUPLE = 64, 2
#: Bits of a k-mer's hash that give way to its place.
PLACE_BITS = 24
#: Numbered k-mers that are ranked at once for all components.
CHUNK = 4096

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SEEDS = mix(np.arange(1, COMPONENTS + 1, dtype=np.uint64))
#: Odd, so that each component ranks hashed k-mers by a permutation of their upper halves.
_FACTORS = (_SEEDS >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def least(pairs: np.ndarray) -> np.ndarray:
    """For each component, the places of the TUPLE hashes that it ranks first."""
    short = (pairs >> np.uint64(32)).astype(np.uint32)
    rows, places, lowest = np.arange(COMPONENTS), [], []
    for a in range(0, len(short), CHUNK):
        ranks = short[a : a + CHUNK] * _FACTORS
        for _ in range(min(TUPLE, ranks.shape[1])):
            at = ranks.argmin(1)
            places.append(a + at)
            lowest.append(ranks[rows, at])
            ranks[rows, at] = 2**32 - 1
    order = np.argsort(np.array(lowest), axis=0, kind="stable")[:TUPLE]
    return np.take_along_axis(np.array(places), order, 0)


def signature(text: str) -> np.ndarray:
    """COMPONENTS 16-bit values; none for an empty text."""
    codes = _BYTES[np.frombuffer(text.encode(), np.uint8)]
    if not len(codes):
        return np.zeros(0, np.uint16)
    starts = np.arange(max(1, len(codes) - K + 1))
    kmers = span_hashes(codes, starts, np.minimum(starts + K, len(codes)))
    # The low bits hold places where these fit, which sorts faster; k-mers keep the same bits in any text.
    place = np.uint64((1 << PLACE_BITS) - 1)
    kmers &= ~place
    if len(kmers) <= 1 << PLACE_BITS:
        packed = np.sort(kmers | starts.astype(np.uint64))
        kmers, at = packed & ~place, packed & place
    else:
        at = np.argsort(kmers, kind="stable")
        kmers = kmers[at]
    order = np.arange(len(kmers))
    first = np.r_[True, kmers[1:] != kmers[:-1]]
    occurrence = order - np.maximum.accumulate(np.where(first, order, 0))
    pairs = mix(kmers + mix(occurrence.astype(np.uint64)))
    chosen = least(pairs)
    value = _SEEDS.copy()
    for row in np.take_along_axis(chosen, np.argsort(at[chosen], axis=0), 0):
        value = mix(value + pairs[row])
    return (value >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the share of k-mers that two texts have in common in the same order, as estimated.

    Tuples of TUPLE k-mers agree about as often as that share to the power TUPLE. Two empty
    texts are alike; an empty one is unlike any other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return float(np.mean(a == b) ** (1 / TUPLE))


def with_ending_of(text: str, other: str) -> str:
    """text with its last quarter replaced by as many characters from the start of other."""
    cut = len(text) // 4
    return text[: len(text) - cut] + other[:cut]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(doc_id: int | None, text: str, own: np.ndarray, other: str, others: np.ndarray) -> dict:
    edited = with_ending_of(text, other)
    changed = signature(edited)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": own.astype(">u2").tobytes().hex(), "edited_fingerprint": changed.astype(">u2").tobytes().hex(),
        "near_edited": likeness(own, changed), "near_next": likeness(own, others),
    }


def _neighbours(schema: pa.Schema):
    """Compares each row of a sorted partition with its next; the outer two rows go out with their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in zip(*(column.slice(at, 500).to_pylist() for column in batch.columns)):
                    text = text or ""
                    own = signature(text)
                    if last is None:
                        rows.append({"part": part, "edge": "first", "doc_id": doc_id, "text": text})
                    else:
                        rows.append(_compare(*last, text, own) | {"part": part})
                    last = doc_id, text, own
                yield pa.RecordBatch.from_pylist(rows, schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "edge": "last", "doc_id": last[0], "text": last[1]}], schema)

    return run


def _across(schema: pa.Schema):
    """Compares the last row of a partition with the first one of the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare(r["doc_id"], r["text"], signature(r["text"]), r["other"], signature(r["other"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edited form ends in the beginning of the next document by doc_id; the first follows
    the last. Rows with equal ids follow each other by text, null ids come first, a null text
    is empty, and a single row is its own next. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    fields = _parse_datatype_string(_RESULT)
    wide = _parse_datatype_string(f"{_RESULT}, part int, edge string, text string")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = written(ordered.mapInArrow(_neighbours(to_arrow_schema(wide)), wide), "fingerprints")
    edges = found.filter("edge is not null").select("part", "edge", "doc_id", "text")
    # One number per partition of the job.
    parts = sorted(r[0] for r in edges.filter("edge = 'first'").select("part").collect())
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    pairs = (
        edges.filter("edge = 'last'").join(F.broadcast(follows), "part")
        .join(edges.filter("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("other")), "next")
        .select("doc_id", "text", "other")
    )
    inner = found.filter("edge is null").select(fields.names)
    return inner.unionByName(pairs.mapInArrow(_across(to_arrow_schema(fields)), fields))
