"""A convolutional classifier of toxic texts, trained in numpy.

Words are hashed into two embedding tables, whose sum stands for a word; a chance collision
in one of them is only half a match. Filters over one, two and three words, max pooling over
the text and a logistic layer give the score. All labelled rows are dealt to parts of bounded
size. Tasks train a copy of the model on each part; the copies are averaged, and training goes
on from there. Scoring streams over texts of any length.

A score means the same in all languages, but labels and texts don't: the threshold above
which a text counts as toxic is calibrated for each language.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallclock.llm.storage import written
from wallclock.llm.texts import PUNCTUATION, give_back, words_of

#: Words of labelled texts that one task trains on; a million take 8 MB, twice that while they are sorted.
PART_WORDS = 4_000_000
BUCKETS, DIMENSIONS = 1 << 18, 8
WIDTHS, FILTERS = (1, 2, 3), 8
PASSES, BATCH, RATE, DROPPED = 12, 32, 0.05, 0.2
#: Bits that tell labelled documents from most others.
MARKS = 1 << 26
#: Passes over a part before the models of all parts are averaged.
PASSES_APART = 3
#: The threshold where a language has too few labelled rows, and the range of all others.
THRESHOLD, LOWEST, HIGHEST, ENOUGH = 0.7, 0.5, 0.9, 200


class Model(NamedTuple):
    tables: np.ndarray  # 2 x BUCKETS + 1 x DIMENSIONS; the last row stands for no word
    filters: list[np.ndarray]  # width x DIMENSIONS x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def buckets(hashes: np.ndarray) -> np.ndarray:
    """The rows of each word in both tables."""
    return np.stack([hashes & np.uint64(BUCKETS - 1), hashes >> np.uint64(46)]).astype(np.int64)


def columns(model: Model) -> np.ndarray:
    """All filters side by side: by width, then by place of the word, DIMENSIONS x FILTERS each."""
    return np.concatenate([x for f in model.filters for x in f], 1)


def convolve(model: Model, words: np.ndarray) -> list[np.ndarray]:
    """Responses of each width's filters (a row each) at every word; past the end there are no words."""
    n = words.shape[1]
    meaning = np.zeros((n + max(WIDTHS) - 1, DIMENSIONS), np.float32)
    np.add(model.tables[0].take(words[0], 0), model.tables[1].take(words[1], 0), out=meaning[:n])
    every = iter(np.ascontiguousarray((meaning @ columns(model)).T).reshape(-1, FILTERS, len(meaning)))
    return [sum(next(every)[:, i : i + n] for i in range(len(f))) for f in model.filters]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """The score of each text; one without words gets that of no response at all."""
    out = []
    for words in words_of(texts, lower=True, apart=PUNCTUATION):
        # Two absent words after each document keep filters from reaching into the next.
        gap = max(WIDTHS) - 1
        lengths = np.diff(words.bounds) + gap
        ends = np.cumsum(lengths)
        ids = np.full((2, ends[-1]), BUCKETS)
        inside = np.ones(ends[-1], bool)
        for i in range(1, gap + 1):
            inside[ends - i] = False
        ids[:, inside] = buckets(words.hashes)
        pooled = np.concatenate([np.maximum.reduceat(c, ends - lengths, 1) for c in convolve(model, ids)]).T
        out.append(logistic(np.maximum(pooled + model.bias, 0) @ model.weights + model.offset[0]))
    return np.concatenate(out).astype(np.float64) if out else np.zeros(0)


def initial(seen: np.ndarray, share: float, random: np.random.Generator) -> Model:
    """Random but for one dimension: how far a word leans to toxic texts, in standard errors.

    seen: for each table and label, in how many texts each row occurs. share: that of toxic texts.
    """
    tables = random.normal(0, 0.05, (2, BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    for table, (_, toxic), n in zip(tables, seen, seen.sum(1)):
        table[:, 0] = np.clip((toxic - share * n) / np.sqrt(n * share * (1 - share) + 1), -1, 6) / 6
        table[-1] = 0
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 1 / len(f)
    n = FILTERS * len(WIDTHS)
    return Model(tables, filters, np.full(n, -0.3, np.float32), random.normal(0.1, 0.05, n).astype(np.float32), np.full(1, -2, np.float32))


def pack(model: Model, past: list[np.ndarray]) -> np.ndarray:
    """A model and its sums of squared steps as one matrix, with a row for each row of the tables."""
    small = np.concatenate([x.ravel() for x in (*model.filters, *model[2:], *past[1:])])
    small = np.pad(small, (0, -len(small) % (DIMENSIONS + 1))).reshape(-1, DIMENSIONS + 1)
    return np.concatenate([np.c_[model.tables.reshape(-1, DIMENSIONS), past[0].ravel()], small])


def unpack(packed: np.ndarray) -> tuple[Model, list[np.ndarray]]:
    rows, small = packed[: 2 * (BUCKETS + 1)], packed[2 * (BUCKETS + 1) :].ravel()
    n = FILTERS * len(WIDTHS)
    shapes = [*((w, DIMENSIONS, FILTERS) for w in WIDTHS), (n,), (n,), (1,)] * 2
    ends = np.cumsum([np.prod(x) for x in shapes])
    parts = [x.reshape(shape).copy() for x, shape in zip(np.split(small, ends), shapes)]
    own, past = parts[: len(parts) // 2], parts[len(parts) // 2 :]
    tables = rows[:, :DIMENSIONS].reshape(2, BUCKETS + 1, DIMENSIONS).copy()
    return Model(tables, own[:-3], *own[-3:]), [rows[:, DIMENSIONS].reshape(2, BUCKETS + 1).copy(), *past]


def fit(model: Model, past: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray, passes: int, random: np.random.Generator) -> None:
    """Train the model on the buckets of each text's words and labels of 0 and 1, with Adagrad.

    Every pass leaves out some words at random, so no single word can carry a text.
    """
    tables, filters, bias, weights, offset = model
    owner = np.concatenate([k * FILTERS + np.arange(FILTERS) for k, w in enumerate(WIDTHS) for _ in range(w)])
    some = [i for i, t in enumerate(texts) if t.shape[1]]
    for _ in range(passes):
        order = random.permutation(some)
        for at in range(0, len(order), BATCH):
            steps = [np.zeros_like(x) for x in (*filters, bias, weights, offset)]
            rows, changes = ([], []), []
            every = np.ascontiguousarray(columns(model).T)
            changed = np.zeros_like(every)
            for i in order[at : at + BATCH]:
                words = texts[i][:, random.random(texts[i].shape[1]) >= DROPPED]
                if not words.shape[1]:
                    continue
                responses = convolve(model, words)
                best = [c.argmax(1) for c in responses]
                pooled = np.concatenate([c.max(1) for c in responses]) + bias
                active = np.maximum(pooled, 0)
                error = logistic(active @ weights + offset[0]) - labels[i]
                back = error * weights * (pooled > 0)
                steps[-1] += error
                steps[-2] += error * active
                steps[-3] += back
                place = np.concatenate([b + j for f, b in zip(filters, best) for j in range(len(f))])
                own = back[owner]
                at = np.flatnonzero((place < words.shape[1]) & (own != 0))
                ids, own = words[:, place[at]], own[at, None]
                changed[at] += (tables[0][ids[0]] + tables[1][ids[1]]) * own
                rows[0].append(ids[0])
                rows[1].append(ids[1])
                changes.append(every[at] * own)
            for step, own in zip(steps, np.split(changed.reshape(-1, FILTERS, DIMENSIONS), np.cumsum(WIDTHS)[:-1])):
                step += own.transpose(0, 2, 1)
            for x, step, sums in zip((*filters, bias, weights, offset), steps, past[1:]):
                step = step / BATCH + 1e-4 * x
                sums += step**2
                x -= RATE * step / np.sqrt(sums)
            for side in (0, 1) if changes else ():
                ids, where = np.unique(np.concatenate(rows[side]), return_inverse=True)
                step = np.zeros((len(ids), DIMENSIONS), np.float32)
                np.add.at(step, where, np.concatenate(changes) / BATCH)
                past[0][side, ids] += (step**2).sum(1)
                tables[side, ids] -= RATE * step / np.sqrt(past[0][side, ids])[:, None]


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), lower=True, apart=PUNCTUATION):
            n = len(words.bounds) - 1
            own = [words.hashes[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(words.first, n) for c in ("doc_id", "lang")), pa.array(own, pa.binary())], ["doc_id", "lang", "words"])


def _buckets(words: pa.Scalar) -> np.ndarray:
    return buckets(np.frombuffer(words.as_py(), np.uint64)).astype(np.int32)


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label the rows of both tables occur."""
    seen = np.zeros((2, 2, BUCKETS + 1), np.int64)
    for batch in batches:
        for words, toxic in zip(batch.column("words"), batch.column("toxic").to_pylist()):
            for side, rows in enumerate(_buckets(words)):
                seen[side, toxic, np.unique(rows)] += 1
    place = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(seen.ravel()[place])], ["place", "n"])


def _trained(start: Broadcast, passes: int, random: np.random.Generator):
    """Trains a copy of the packed model on each partition and gives its rows that changed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(toxic, _buckets(words)) for batch in batches for toxic, words in zip(batch.column("toxic").to_pylist(), batch.column("words"))]
        if not rows:
            return
        rows.sort(key=lambda row: (row[0], row[1].tobytes()))  # whatever order Spark returned
        own = np.random.Generator(random.bit_generator.jumped(TaskContext.get().partitionId()))
        model, past = unpack(start.value)
        fit(model, past, [words for _, words in rows], np.array([toxic for toxic, _ in rows]), passes, own)
        packed = pack(model, past)
        place = np.flatnonzero((packed != start.value).any(1))
        yield pa.RecordBatch.from_arrays([pa.array(place), *(pa.array(column) for column in packed[place].T)], ["place", *VALUES])
        del rows, model, past, packed
        give_back()

    return run


def _scored(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_score(model.value, _buckets(words)) for words in batch.column("words")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(scores, pa.float64())], ["lang", "toxic", "score"])

    return run


#: The columns of a packed model.
VALUES = [f"v{i}" for i in range(DIMENSIONS + 1)]


class Classifier(NamedTuple):
    model: Model | None  # None gives every text a score of 0
    thresholds: dict[str, float]  # by language


def best_thresholds(scored: DataFrame) -> dict[str, float]:
    """For each language, the threshold with the fewest errors; among equals, the one nearest to THRESHOLD."""
    steps = np.linspace(LOWEST, HIGHEST, 41)
    errors = [F.count_if((F.col("score") >= float(t)) != (F.col("toxic") == 1)) for t in steps]
    found = scored.filter("lang is not null").groupBy("lang").agg(F.count("*").alias("n"), F.array(*errors).alias("errors"))
    rows = found.filter(F.col("n") >= ENOUGH).orderBy("lang").collect()
    return {row.lang: float(min(zip(row.errors, abs(steps - THRESHOLD), steps))[2]) for row in rows}


def fitted(examples: DataFrame, parts: int, share: float, seed: int = 7) -> Model:
    """A model trained on all examples (toxic, words), which lie in this many partitions."""
    context = examples.sparkSession.sparkContext
    random = np.random.default_rng(seed)
    seen = np.zeros((2, 2, BUCKETS + 1))
    counts = examples.mapInArrow(_seen, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    seen.ravel()[counts["place"].to_numpy()] = counts["n"].to_numpy()
    model = initial(seen, share, random)
    past = [np.full((2, BUCKETS + 1), 0.1, np.float32), *(np.full_like(x, 0.1) for x in (*model.filters, *model[2:]))]
    packed = pack(model, past)
    apart = PASSES_APART if parts > 1 else PASSES
    for _ in range(0, PASSES, apart):
        start = context.broadcast(packed)
        trained = examples.mapInArrow(_trained(start, apart, random), "place long, " + ", ".join(f"{v} float" for v in VALUES))
        # A word counts as the parts that hold it see it; the others know nothing of it.
        means = trained.groupBy("place").agg(*(F.avg(v).cast("float").alias(v) for v in VALUES)).toArrow()
        packed = packed.copy()
        packed[means["place"].to_numpy()] = np.stack([means[v].to_numpy() for v in VALUES], 1)
        start.destroy()
        random = np.random.Generator(random.bit_generator.jumped(parts))
    return unpack(packed)[0]


def likely_in(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in known, and few others, without moving docs.

    Hashes of the ids mark bits of a map that is broadcast; it takes 8 MB at most.
    """
    h = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    bucket, place = F.bitmap_bucket_number(h), F.bitmap_bit_position(h)
    marks = known.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return docs.join(F.broadcast(marks), bucket == F.col("bucket")).filter(marked).select(*docs.columns)


def with_labels(words: DataFrame, known: DataFrame, parts: int) -> DataFrame:
    """The words of the documents that known (doc_id, toxic) marks, dealt to this many partitions by doc_id.

    A join would deal them to at least as many as the session's setting, and they would move twice.
    """
    dealt = words.unionByName(known, allowMissingColumns=True).repartition(parts, "doc_id")
    own = F.collect_list("toxic").over(Window.partitionBy("doc_id"))
    return dealt.select("lang", "words", own.alias("own")).filter("words is not null").select(F.explode("own").alias("toxic"), "lang", "words")


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a classifier to the texts of docs (doc_id, text, lang) that labels (doc_id, toxic) marks.

    Uses every labelled row; rows without a label don't count. Without any toxic or any other text
    there is nothing to learn: an error, unless there are no documents at all. Other columns of docs
    are ignored.
    """
    id = F.col("doc_id").cast("string").alias("doc_id")
    known = labels.filter("toxic is not null and doc_id is not null").select(id, F.col("toxic").cast("int").alias("toxic"))
    rows = likely_in(docs.select(id, "text", "lang"), known).mapInArrow(_word_hashes, "doc_id string, lang string, words binary")
    rows = written(rows, "labelled-words")
    sizes = rows.select("doc_id", (F.octet_length("words") / 8).alias("size")).join(known, "doc_id")
    n, toxic, words = sizes.agg(F.count("*"), F.sum("toxic"), F.sum("size")).first()
    if not n and docs.isEmpty():
        return Classifier(None, {})
    if not n or not 0 < toxic < n:
        raise ValueError("training needs labelled texts of both kinds")
    parts = max(1, math.ceil(words / PART_WORDS))
    examples = with_labels(rows, known, parts).persist(StorageLevel.DISK_ONLY)
    model = fitted(examples, parts, toxic / n)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    thresholds = best_thresholds(examples.mapInArrow(_scored(sent), "lang string, toxic int, score double"))
    sent.destroy()
    examples.unpersist()
    return Classifier(model, thresholds)


def _score(model: Model, words: np.ndarray) -> float:
    if not words.shape[1]:
        words = np.full((2, 1), BUCKETS)
    pooled = np.concatenate([c.max(1) for c in convolve(model, words)])
    return float(logistic(np.maximum(pooled + model.bias, 0) @ model.weights + model.offset[0]))


def score(text: Column, classifier: Classifier, docs: DataFrame) -> Column:
    """How likely a text of docs is toxic, from 0 to 1; a null text is an empty one."""
    if classifier.model is None:
        return F.lit(0.0)
    model = docs.sparkSession.sparkContext.broadcast(classifier.model)  # 17 MB, whatever the corpus
    return F.arrow_udf(lambda texts: pa.array(score_texts(model.value, texts), pa.float64()), "double")(text)


def threshold(lang: Column, classifier: Classifier) -> Column:
    """The score from which a text in this language counts as toxic."""
    out = F.lit(THRESHOLD)
    for name, value in classifier.thresholds.items():
        out = F.when(lang == name, value).otherwise(out)
    return out
