"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

1. Grams of two letters are counted over the vocabulary. A common one says little, so where it
   occurs it is extended to three: the dictionary has grams of different lengths.
2. Every letter of a word, with the word's end after it, starts one gram. An edit affects the
   grams that it falls into, three at most. All others stand in both spellings, at the same
   distance from the start or from the end.
3. So for each place where an edit may fall, the lists of words under the rarest unaffected
   grams are merged. What is in all of these lists has the same letters up to the last gram
   before the edit and from the first one after it, and is found by equality of these two parts.
4. Words that meet in a merged list are compared letter by letter.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.llm.storage import written
from wallclock.llm.texts import mix

#: Words that are grouped have this many letters and occurrences at least.
LETTERS, OCCURRENCES = 6, 5
#: A variant is led back to a near word that is this many times as frequent.
RATIO = 5
#: A gram of two letters is extended if it stands in over one of this many words.
COMMON = 5000
#: Lists that are merged for each place. Of six letters' grams three at least are unaffected.
LISTS = 4
#: Distinct words that a task counts before it hands their counts on.
COUNTED = 300_000

_RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: A number for each letter, a-z and U+00C0 to U+00FF; 0 is the end of the word.
_NUMBER = np.zeros(256, np.int64)
_NUMBER[97:123] = np.arange(1, 27)
_NUMBER[192:256] = np.arange(27, 91)
_ALPHABET = 91


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(_RUN.findall((text.as_py() or "").encode().translate(_LOWER)))
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def vocabulary(docs: DataFrame) -> DataFrame:
    """word and n for all words of docs (text) with enough letters and occurrences."""
    counts = docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= OCCURRENCES) & (F.length("word") >= LETTERS))


def letters(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of word, places in words and a row of letter numbers each, with the end after them."""
    data = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join([data[i] for i in at]), np.uint8).reshape(len(at), length)
        yield at, np.pad(_NUMBER[rows], ((0, 0), (0, 1)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of grams of two letters, as they are, and of three, after them."""
    counts = np.zeros(_ALPHABET**2 + _ALPHABET**3, np.int64)
    for batch in batches:
        for _, rows in letters(batch.column("word")):
            two = rows[:, :-1] * _ALPHABET + rows[:, 1:]
            three = two[:, :-1] * _ALPHABET + rows[:, 2:] + _ALPHABET**2
            for grams in (two, three):
                np.add.at(counts, grams.ravel(), 1)
    grams = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts[grams])], ["gram", "n"])


def gram_counts(words: DataFrame) -> np.ndarray:
    """How often each gram stands in the vocabulary: 761,852 numbers, however many words there are."""
    found = words.select("word").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_ALPHABET**2 + _ALPHABET**3, np.int64)
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    return counts


def merged_lists(rows: np.ndarray, counts: np.ndarray, common: float) -> np.ndarray:
    """For words of one length, the keys of their merged lists: a row of hashes for each word.

    rows: as letters has them. A key stands for the text before and after the affected grams.
    """
    n, length = len(rows), rows.shape[1] - 1
    start = np.arange(length)
    two = rows[:, :-1] * _ALPHABET + rows[:, 1:]
    three = two[:, :-1] * _ALPHABET + rows[:, 2:] + _ALPHABET**2
    longer = (counts[two] > common) & (start < length - 1)
    gram = np.where(longer, np.pad(three, ((0, 0), (0, 1))), two)
    end = start + 2 + longer
    # Rarest first, then by the gram; the same gram twice in a word stays in order.
    order = np.argsort(counts[gram] * len(counts) + gram, axis=1, kind="stable")
    start, end = order, np.take_along_axis(end, order, 1)
    # Hashes of all beginnings and ends of the word.
    before, after = np.zeros((2, n, length + 2), np.uint64)
    for i in range(length + 1):
        before[:, i + 1] = mix(before[:, i] * np.uint64(3) + rows[:, i].astype(np.uint64) + np.uint64(1))
        j = length - i
        after[:, j] = mix(after[:, j + 1] * np.uint64(5) + rows[:, j].astype(np.uint64) + np.uint64(1))
    each, keys = np.arange(n), []
    for place in range(length + 1):
        for rest in (place, place + 1)[: 1 + (place < length)]:  # a letter inserted here, or changed or deleted
            left, right = end <= place, start >= rest
            taken = np.cumsum(left | right, 1) <= LISTS
            upto = np.where(left & taken, end, 0).max(1)
            since = np.where(right & taken, start, length + 1).min(1)
            keys.append(mix(before[each, upto] + after[each, since] * np.uint64(7)))
    return np.stack(keys, 1)


def _index(dictionary: Broadcast, common: float):
    """key, word and n for all merged lists that a word is in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in letters(batch.column("word")):
                keys = np.sort(merged_lists(rows, dictionary.value, common), 1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                own = batch.take(pa.array(at[np.nonzero(new)[0]]))
                yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), own.column("word"), own.column("n")], ["key", "word", "n"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other and other_n for all pairs of words that differ by one letter, in both directions."""
    dictionary = words.sparkSession.sparkContext.broadcast(gram_counts(words))
    index = written(words.select("word", "n").mapInArrow(_index(dictionary, words.count() / COMMON), "key long, word string, n long"), "gram-lists")
    pairs = index.join(index.toDF("key", "other", "other_n"), "key").filter("word < other")
    pairs = pairs.filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n and root for all words of docs (text) with enough letters and occurrences.

    Words are runs of a-z, after A-Z is folded, and of U+00C0 to U+00FF. n_near: how many words
    differ by one letter. form: the most frequent of them, or the first in code-point order among
    equals, if it has RATIO times the word's occurrences; else null. root: where form leads, step
    by step; the word itself without a form. Null and empty texts have no words, repeated rows
    count each time, and no documents give no rows. Other columns of docs are ignored.
    """
    words = written(vocabulary(docs), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    led = -F.col("best.order") >= RATIO * F.col("n")
    found = written(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("best.other")).alias("form"), F.when(led, -F.col("best.order")).alias("form_n"),
    ), "forms")
    # Each step goes twice as far as the one before.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "next")
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
