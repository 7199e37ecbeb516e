"""Mines phrases of two and three words that occur together more often than apart.

1. Words are counted. Those that aren't frequent can't be part of a frequent phrase.
2. Pairs are counted a few megabytes of text at a time. The words there are numbered by how
   frequent they are, so that the table of all pairs falls into square tiles: in those of
   frequent words most cells are used, and the pairs are counted in place; the pairs of all
   other tiles are sorted and counted as coordinates.
3. Frequent pairs are numbered in turn, and pairs of such a pair and a word are counted in the
   same way: these are the phrases of three words.

Spark adds up the counts of all parts. Pairs are first added by a hash of 8 bytes; only what
may be frequent is then counted by its text, so hashes that collide change no result.
"""

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.llm.sieve import passes, sieve
from wallclock.llm.storage import written
from wallclock.llm.texts import give_back, mix, owners, words_of

#: Occurrences that make a phrase a candidate.
FREQUENT = 10
#: Phrases that every language gets.
BEST = 2000
#: A phrase goes when this share of its occurrences, in percent, lies in one longer phrase.
ABSORBED = 50
#: The language of texts that name none.
UNKNOWN = "und"
#: A tile has 1 << TILE_BITS words a side. With this many pairs it is counted in place.
TILE_BITS, DENSE = 10, 1 << 16
#: Words whose pairs are counted at a time.
WORDS = 1_500_000
#: Rows sent to Spark at a time, which holds each such batch in memory as a whole.
ROWS = 1 << 16

_ENDS = np.zeros(256, bool)  # characters that end a piece of text; no phrase crosses them
_ENDS[[*b".,;:!?\n\v\f\r"]] = True
_APART = _ENDS.copy()
_APART[[*b" \t"]] = True
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class Part(NamedTuple):
    """Some documents' words, in order."""

    hashes: np.ndarray  # of the word and its language
    follows: np.ndarray  # whether the next word stands in the same piece
    lang: np.ndarray  # places in langs
    langs: list[str]
    data: bytes
    edges: np.ndarray  # where each word starts and ends in data

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at these places."""
        # Words and the gaps between them, in turn, make one array without copying any.
        pieces = pa.Array.from_buffers(pa.large_string(), max(0, len(self.edges) - 1), [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)])
        return pieces.take(pa.array(at * 2)).cast(pa.string())


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """The words of all texts (lang, text), about WORDS at a time."""
    langs, codes, waiting, size, n = {}, [], [], 0, 0

    def joined() -> Part:
        hashes, follows, lang, data, edges = zip(*waiting)
        waiting.clear()
        part = Part(*map(np.concatenate, (hashes, follows, lang)), list(langs), b"".join(data), np.concatenate(edges))
        del hashes, follows, lang, data, edges
        give_back()
        return part

    for batch in batches:
        names = pc.fill_null(batch.column("lang"), UNKNOWN).to_pylist()
        for name in set(names) - langs.keys():
            langs[name] = len(langs)
            codes.append(zlib.crc32(name.encode()))
        own = np.array([langs[name] for name in names], np.int32)
        for words in words_of(batch.column("text"), lower=True, apart=_APART):
            lang = own[words.first + owners(words.bounds)]
            edges = np.stack([words.starts, words.ends], 1).ravel() + size
            piece = np.cumsum(_ENDS[words.data])[words.starts]
            follows = np.zeros(len(lang), bool)
            follows[:-1] = piece[1:] == piece[:-1]
            last = words.bounds[1:] - 1
            follows[last[last >= 0]] = False
            hashes = mix(words.hashes + np.array(codes, np.uint64)[lang] * np.uint64(0x9E3779B97F4A7C15))
            waiting.append((hashes, follows, lang, words.data.tobytes().translate(_LOWER), edges))
            size, n = size + len(words.data), n + len(lang)
            if n >= WORDS:
                yield joined()
                size, n = 0, 0
    if waiting:
        yield joined()


def by_part(count: Callable[[Part], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow that counts all texts part by part, with no more than one part in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in map(count, parts(batches)):
            for at in range(0, counts.num_rows, ROWS):
                yield counts.slice(at, ROWS)
            del counts
        give_back()

    return run


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each hash a number, from 0 for the most frequent one; for each number a place and a count."""
    _, first, number, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[number], first[order], count[order]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, as left, right and count."""
    none = np.zeros(0, np.int64)
    if not len(left):
        return none, none, none
    side, across = 1 << TILE_BITS, (int(right.max()) >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * across + (right >> TILE_BITS)
    found, sparse = [], np.ones(len(left), bool)
    for dense in np.flatnonzero(np.bincount(tile) >= DENSE):
        inside = tile == dense
        sparse &= ~inside
        cells = np.bincount(left[inside] % side * side + right[inside] % side)
        used = np.flatnonzero(cells)
        found.append((dense // across * side + used // side, dense % across * side + used % side, cells[used]))
    width = across * side
    pairs, counts = np.unique(left[sparse] * width + right[sparse], return_counts=True)
    found.append((pairs // width, pairs % width, counts))
    return tuple(map(np.concatenate, zip(*found)))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + mix(right))


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _count_words(part: Part) -> pa.RecordBatch:
    _, at, counts = numbered(part.hashes)
    langs = pa.array(part.langs, pa.string()).take(pa.array(part.lang[at]))
    return pa.RecordBatch.from_arrays([langs, part.texts(at), _signed(part.hashes[at]), pa.array(counts)], ["lang", "phrase", "hash", "n"])


def _count_pairs(words: Broadcast) -> Callable[[Part], pa.RecordBatch]:
    """Counts of pairs of words that may be frequent, by hash."""

    def count(part: Part) -> pa.RecordBatch:
        known = passes(words.value, part.hashes)
        at = np.flatnonzero(part.follows[:-1] & known[:-1] & known[1:])
        number, first, _ = numbered(part.hashes)
        left, right, counts = count_pairs(number[at], number[at + 1])
        of = part.hashes[first]
        return pa.RecordBatch.from_arrays([_signed(pair_hashes(of[left], of[right])), pa.array(counts)], ["hash", "n"])

    return count


def _count_phrases(pairs: Broadcast) -> Callable[[Part], pa.RecordBatch]:
    """Counts of pairs that may be frequent, and of phrases of three words made of such pairs."""

    def count(part: Part) -> pa.RecordBatch:
        hashes = pair_hashes(part.hashes[:-1], part.hashes[1:])
        known = part.follows[:-1] & passes(pairs.value, hashes)
        places = np.flatnonzero(known)
        number, first, counts = numbered(hashes[places])
        first = places[first]
        texts = pc.binary_join_element_wise(part.texts(first), part.texts(first + 1), " ")
        lang = part.lang[first]
        # A third word follows where the next place starts a frequent pair too.
        at = np.flatnonzero(np.append(known, False)[places + 1])
        word, word_at, _ = numbered(part.hashes[places[at] + 2])
        left, right, more = count_pairs(number[at], word)
        thirds = part.texts(places[at[word_at]] + 2)
        longer = pc.binary_join_element_wise(texts.take(pa.array(left)), thirds.take(pa.array(right)), " ")
        langs = pa.array(part.langs, pa.string()).take(pa.array(np.concatenate([lang, lang[left]])))
        return pa.RecordBatch.from_arrays([langs, pa.concat_arrays([texts, longer]), pa.array(np.concatenate([counts, more]))], ["lang", "phrase", "n"])

    return count


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """lang, phrase, size in words and n for all words of docs (text, lang), and longer phrases with n >= FREQUENT."""
    docs = docs.select("lang", "text")
    counts = docs.mapInArrow(by_part(_count_words), "lang string, phrase string, hash long, n long")
    words = written(counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.first("hash").alias("hash")), "words")
    often = F.col("n") >= FREQUENT
    pairs = docs.mapInArrow(by_part(_count_pairs(sieve(words.filter(often).select("hash")))), "hash long, n long")
    pairs = written(pairs.groupBy("hash").agg(F.sum("n").alias("n")).filter(often).select("hash"), "frequent-pairs")
    longer = docs.mapInArrow(by_part(_count_phrases(sieve(pairs))), "lang string, phrase string, n long")
    longer = longer.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(often)
    size = (F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1).alias("size")
    return written(words.select("lang", "phrase", F.lit(1).alias("size"), "n").union(longer.select("lang", "phrase", size, "n")), "phrases")


def collocations(docs: DataFrame) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase of two or three words with a >= FREQUENT occurrences is cut in two, with l and r
    occurrences; of the possible cuts, the one with the lowest score 1,000,000 a² / (l r) counts,
    then the earliest. n is the number of words in the language. Phrases that lie mostly in one
    longer phrase are left out. Words are lower-cased (A-Z) and phrases don't cross punctuation or
    line ends. Texts without a language count as UNKNOWN; null texts have no words, and no
    documents no phrases. Other columns of docs are ignored, and repeated rows count each time.
    """
    phrases = frequent_phrases(docs)
    totals = phrases.filter("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    found = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    word = F.split("phrase", " ")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(word, 1, F.col("k")), " ").alias("left"), F.array_join(F.slice(word, F.col("k") + 1, 3), " ").alias("right"),
    )
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals, as the products pass 64 bits; a is at most l and r, so the score is a million at most.
    score = F.expr("cast(1000000 as decimal(7,0)) * cast(cast(a as decimal(15,0)) * a as decimal(31,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = found.filter("size > 2").select("lang", F.explode(F.array(F.array_join(F.slice(word, 1, 2), " "), F.array_join(F.slice(word, 2, 2), " "))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = scored.join(inner, ["lang", "phrase"], "left").filter(F.expr(f"longer is null or 100 * longer < {ABSORBED} * a"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = "row_number() over (partition by {} order by score desc, a desc, phrase)"
    # The best of each of 64 parts come first, so no task sorts all phrases of a language.
    best = scored.withColumn("part", F.xxhash64("phrase") % 64).withColumn("rank", F.expr(order.format("lang, part"))).filter(F.col("rank") <= BEST)
    best = best.withColumn("rank", F.expr(order.format("lang")).cast("long")).filter(F.col("rank") <= BEST)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
