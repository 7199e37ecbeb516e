"""Byte-level byte-pair encoding and decoding of whole texts.

Texts are cut by a split pattern; each piece is encoded on its own. The pieces of a
batch that a task hasn't met yet are put, by length, into padded matrices of token
ids. In every round each row merges its leftmost pair of lowest rank, and rows that
have no pair left are done. Pairs are looked up in an open-addressing hash table held
in two arrays.
"""

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from wallclock.llm.texts import give_back

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
#: Pieces of more bytes than this are merged one by one, with a heap.
WIDEST = 128
#: Memory for stretches that a task remembers with their ids, in bytes; it starts afresh beyond that.
REMEMBERED = 32 << 20
#: What Python needs for a remembered stretch besides its characters and ids.
OVERHEAD = 180
#: Pieces in one matrix.
ROWS = 20_000
#: Texts encoded at a time.
TEXTS = 500
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """The ids of mergeable pairs, in a hash table with linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(2 * len(merged)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = self._key(left, right)
        slots, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[slots[rest]] == -1]
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots[rest]] == keys[rest]
            self.values[slots[rest[placed]]] = merged[rest[placed]]
            rest = rest[~placed]
            slots[rest] = (slots[rest] + 1) & (len(self.keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MULTIPLIER) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair; NO_RANK where it can't be merged or one side is padding."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), self._key(left, right))
        slots = self._slot(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.values[slots], NO_RANK)
        rest = np.flatnonzero((held != keys) & (held != -1) & (keys != -2))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[rest]]
            hit = held == keys[rest]
            found[rest[hit]] = self.values[slots[rest[hit]]]
            rest = rest[~hit & (held != -1)]
        return found


class Vocabulary:
    """Token ids that are also merge ranks, with the table of pairs that they allow."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {i: token for token, i in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:k]], ranks[token[k:]], i)
            for token, i in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs or np.zeros((0, 3)), np.int32).T)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as encode_pieces has them, merged together in one padded matrix."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), lengths.max()), -1, np.int32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        row, ended = np.arange(len(ids)), np.full(ids.shape, -1, np.int32)
        while len(ids):
            at = rank.argmin(1) if rank.shape[1] else np.zeros(len(ids), np.int64)
            best = rank[np.arange(len(ids)), at] if rank.shape[1] else np.full(len(ids), NO_RANK)
            going = best != NO_RANK
            ended[row[~going], : ids.shape[1]] = ids[~going]
            row, ids, rank, at, best = row[going], ids[going], rank[going], at[going], best[going]
            if not len(ids):
                break
            each, width = np.arange(len(ids)), ids.shape[1] - 1
            ids[each, at] = best
            ids = ids[np.arange(width + 1) != at[:, None] + 1].reshape(len(ids), width)
            rank = rank[np.arange(width) != at[:, None]].reshape(len(ids), width - 1)
            has_left, has_right = np.flatnonzero(at > 0), np.flatnonzero(at < width - 1)
            for rows, left in ((has_left, at[has_left] - 1), (has_right, at[has_right])):
                rank[rows, left] = self.pairs.find(ids[rows, left], ids[rows, left + 1])
        joined = ended[ended >= 0].astype("<u4").tobytes()
        ends = (4 * (ended >= 0).sum(1).cumsum()).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, in a time that grows little faster than its length."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        first = self.pairs.find(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    merged = self.ranks.get(self.bytes[ids[a]] + self.bytes[ids[b]])
                    if merged is not None:
                        heapq.heappush(heap, (merged, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers."""
        out, buckets = [b""] * len(pieces), {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > WIDEST:
                out[i] = self.merge_long(piece).astype("<u4").tobytes()
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for bucket in buckets.values():
            for at in range(0, len(bucket), ROWS):
                part = bucket[at : at + ROWS]
                for i, ids in zip(part, self.merge_rows([pieces[i] for i in part])):
                    out[i] = ids
        return out


class Encoder:
    """Encodes batches of texts and remembers the stretches between spaces that it has met."""

    #: A space after white space belongs to a longer run, so such texts aren't cut at spaces.
    _run = re.compile(r"\s ")

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split, self.known = vocabulary, regex.compile(SPLIT_PATTERN), {}
        self.size = 0

    def stretches(self, text: str) -> list[str]:
        """Cuts that the pattern makes in any case, so that each part can be encoded alone."""
        if self._run.search(text):
            return self.split.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]

    def pieces(self, stretch: str) -> list[str]:
        """What the split pattern finds, without it for a plain word with or without a full stop or comma."""
        if stretch[1:].isalpha() and (stretch[0] == " " or stretch[0].isalpha()):
            return [stretch]
        if stretch[-1:] in (".", ",") and stretch[1:-1].isalpha() and stretch[0] == " ":
            return [stretch[:-1], stretch[-1]]
        return self.split.findall(stretch)

    def learn(self, stretches: set[str]) -> None:
        cut = [self.pieces(s) for s in stretches]
        pieces = list({p for own in cut for p in own})
        ids = dict(zip(pieces, self.vocabulary.encode_pieces([p.encode() for p in pieces])))
        for stretch, own in zip(stretches, cut):
            self.known[stretch] = found = ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own])
            self.size += len(stretch) + len(found) + OVERHEAD

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        parts = [self.stretches(text) for text in texts]
        self.learn(set().union(*parts).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]


def read_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file, a line of base64 and rank for each token, sent to every executor.

    A vocabulary has a fixed size, about a megabyte, whatever the corpus.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return spark.sparkContext.broadcast(ranks)


def encode_documents(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """doc_id, ids and decoded, the bytes read back from the ids, for every document.

    ids: the token ids as little-endian unsigned 32-bit integers. A null or empty text has
    none. Strings that name special tokens are ordinary text. Other columns of docs are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(ranks.value))  # goes with its task, and all that it remembers
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                ids = encoder.encode_all([text or "" for text in part.column("text").to_pylist()])
                decoded = [encoder.vocabulary.decode(own) for own in ids]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])
        del encoder
        give_back()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
