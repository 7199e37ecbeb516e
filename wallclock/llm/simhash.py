"""Groups documents whose SimHash fingerprints differ in a few bits.

A fingerprint is the majority, bit by bit, of the hashes of a text's four-word shingles.
Two fingerprints with at most four differing bits, cut into three segments, differ in one
bit at most in one of the segments. So every fingerprint is indexed under each of its
segments with each bit left out in turn: two that link share an entry, and entries are found
by equality. The fingerprints under one entry are then compared in full.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wallclock.llm.components import connected_components
from wallclock.llm.storage import written

SHINGLE = 4
SEED = 42
#: Differing bits up to which two fingerprints link.
RADIUS = 4
#: The ends of the segments. There are so many that one of them has a single differing bit at most.
CUTS = (0, 21, 42, 64)
#: Bytes of a text whose words are held at a time.
CHUNK = 1 << 20
#: In an entry of up to this many fingerprints all pairs are compared, side by side with other entries.
FEW = 32

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPACES = b" \t\n\v\f\r"


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of every four words joined by spaces, A-Z folded; of all words, if there are fewer."""
    at, words, any_yet = 0, [], False
    while at < len(text):
        end = at + CHUNK
        while end < len(text) and text[end] not in _SPACES:
            end += 1
        words += text[at:end].translate(_LOWER).split()
        at = end
        if len(words) < SHINGLE:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-SHINGLE] + 1).tolist()]
        spans = zip(starts, ends[SHINGLE - 1 :].tolist())
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        words, any_yet = words[1 - SHINGLE :], True
    if words and not any_yet:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: str | None) -> int:
    """The bits set in over half of the text's shingle hashes, as a signed integer; 0 without words."""
    votes, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes((text or "").encode()):
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())


def entries(fingerprint: Column) -> Column:
    """For each of the 64 bits, its segment without that bit, marked with the bit's number: 28 bits."""
    out = []
    for start, end in zip(CUTS, CUTS[1:]):
        for bit in range(start, end):
            rest = (1 << (end - start)) - 1 - (1 << (bit - start))
            segment = F.shiftrightunsigned(fingerprint, start).bitwiseAND(rest)
            out.append((segment + (bit << 22)).cast("int"))
    return F.array(*out)


def _forest(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all that links join, but no more of them than there are fingerprints.

    What is linked already isn't compared again, so thousands of near copies cost little.
    """
    found, left = [], prints
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = np.bitwise_count(left ^ one) <= RADIUS
            found += [(one, other) for other in left[near]]
            waiting += list(left[near])
            left = left[~near]
    return found


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between fingerprints under one entry; the rows come in the order of entries."""
    entry, prints = np.zeros(0, np.int32), np.zeros(0, np.uint64)

    def linked(entry: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(entry, prepend=-1))
        sizes = np.diff(starts, append=len(entry))
        few = np.repeat(sizes <= FEW, sizes)
        own, own_entry, a, b = prints[few], entry[few], [], []
        for step in range(1, min(FEW, len(own))):
            at = np.flatnonzero(own_entry[:-step] == own_entry[step:])
            if not len(at):
                break
            at = at[np.bitwise_count(own[at] ^ own[at + step]) <= RADIUS]
            a.append(own[at])
            b.append(own[at + step])
        for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
            pairs = np.array(_forest(prints[start : start + size]), np.uint64).reshape(-1, 2)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        none = [np.zeros(0, np.uint64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side or none).view(np.int64)) for side in (a, b)], ["a", "b"])

    for batch in batches:
        entry = np.concatenate([entry, batch.column("entry").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(entry, entry[-1])) if len(entry) else 0  # the last entry may go on
        yield linked(entry[:whole], prints[:whole])
        entry, prints = entry[whole:], prints[whole:]
    yield linked(entry, prints)


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints (fingerprint: long) within RADIUS bits.

    An entry holds about one of two million unrelated fingerprints, or the distinct ones among
    near copies, 8 bytes each.
    """
    index = prints.select(F.explode(entries(F.col("fingerprint"))).alias("entry"), "fingerprint")
    return index.repartition("entry").sortWithinPartitions("entry").mapInArrow(_links, "a long, b long").distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id that links lead to, for every row of docs.

    Texts without words, or null, have fingerprint 0 and link like any other. Texts are read in
    parts, whatever their length. Rows that repeat a doc_id each count; null ids are never the
    smallest unless a group has no other. No documents give no rows; columns of docs other than
    doc_id and text are ignored.
    """
    rows = written(docs.select("doc_id", fingerprints(F.col("text")).alias("fingerprint")), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    component = connected_components(similar_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    named = prints.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
