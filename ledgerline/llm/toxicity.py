"""Toxic texts, found by the character sequences of their words.

A word is the average of the vectors of its character n-grams and of one of its own,
a passage is the average of its words, and a linear softmax over that tells toxic
from clean. Vectors and softmax are trained together, so that a misspelling not seen
before has most of its n-grams, and so its meaning, in common with the known word.

A few words make a long text toxic, and an average over all of it would hide them. A
text is therefore as toxic as its worst passage, in training too. Since everything
after the vectors is linear, scoring needs just one number for each n-gram: what its
vector adds to the odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import BLANK, PIECE, Names, flat, folded, runs, term_parts, word_names

HALF = PIECE // 2
#: Lengths of n-grams in bytes, a blank at each end of a word included.
GRAMS = (3, 4, 5, 6)
#: Vectors, which n-grams share by their hash, and numbers in each.
VECTORS, SIZE = 1 << 20, 16
#: Words of a passage; the average of a shorter text counts the missing ones as 0.
PASSAGE = 4
#: Log of the odds that words never seen in training are toxic.
UNKNOWN = -2.0
#: Training texts that must have an n-gram, or else it stays at 0: rarer ones would only be learnt by heart.
LEAST = 5
#: Training texts of each class at most, and characters in each at most: this bounds the training task.
EXAMPLES, EXAMPLE_CHARACTERS = 2000, 20_000


def _grams(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vector numbers, and where those of each word begin and end among them: for the whole word, then for each length."""
    every = np.arange(len(starts))
    yield (word_names(text, starts, ends) % VECTORS).astype(np.int64), every, every + 1
    for n in GRAMS:
        names = [Names(text[at : at + HALF + n - 1]).every(n) for at in range(0, len(text) - n + 1, HALF)]
        if names:
            vector = (np.concatenate(names) % VECTORS).astype(np.int64)
            first = np.minimum(starts - 1, len(vector))
            yield vector, first, np.maximum(first, ends + 2 - n)


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a folded text."""
    blank = text == BLANK
    return np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1


def _passages(n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of texts with these numbers of words: text, first word and end; a text's last one is as long as the others."""
    count = -(-n // PASSAGE)
    text = np.repeat(np.arange(len(n)), count)
    base = np.cumsum(n) - n
    start = np.minimum((np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * PASSAGE, np.maximum(n[text] - PASSAGE, 0))
    return text, base[text] + start, base[text] + np.minimum(start + PASSAGE, n[text])


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each first one to before its end."""
    n = end - first
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


def _vectors_in_use(vector: np.ndarray, first: np.ndarray, size: np.ndarray, word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The vectors that enough texts have in their words."""
    texts, ends = np.zeros(VECTORS, np.int64), np.cumsum(lengths)
    for at, end in zip(ends - lengths, ends, strict=True):
        own = np.unique(word[at:end])
        texts[np.unique(vector[_ranges(first[own], first[own] + size[own])])] += 1
    return np.flatnonzero(texts >= LEAST)


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 2500, batch: int = 32, speed: float = 0.5, pull: float = 50.0) -> np.ndarray:
    """What each vector adds to the odds of being toxic, and last the odds of unknown words, which stay as they are.

    Stochastic gradient steps that shrink to nothing; vectors move ``pull`` times as
    fast as the softmax, as each has only a small share in an average.
    """
    data, bounds = flat(texts)
    text, marks = folded(data, bounds)
    starts, ends = _words(text)
    lengths = np.diff(np.searchsorted(starts, marks))
    _, place, word = np.unique(word_names(text, starts, ends), return_index=True, return_inverse=True)
    # the vectors of each distinct word, one word after the other
    found = [(np.repeat(np.arange(len(place)), (end - first)[place]), vector[_ranges(first[place], end[place])]) for vector, first, end in _grams(text, starts, ends)]
    owner, vector = (np.concatenate(x) for x in zip(*found, strict=True))
    vector, size = vector[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(place))
    first = np.cumsum(size) - size
    known = _vectors_in_use(vector, first, size, word, lengths)
    number = np.full(VECTORS, len(known))
    number[known] = np.arange(len(known))
    vector = number[vector]

    of, start, end = _passages(lengths)
    rng = np.random.default_rng(11)
    vectors, softmax, bias = rng.uniform(-1 / SIZE, 1 / SIZE, (len(known) + 1, SIZE)), rng.normal(0, 0.1, (SIZE, 2)), np.array([0, UNKNOWN])
    vectors[-1] = 0  # of all n-grams that stay at 0
    labels = np.stack([~toxic, toxic], axis=1).astype(float)
    worst = np.zeros(0, np.int64)
    for step in range(steps if len(of) else 0):
        if not len(worst):
            # another round: each text stands by its worst passage as of now
            adds = (vectors @ (softmax[:, 1] - softmax[:, 0]))[vector]
            worth = np.concatenate([[0], np.cumsum((np.add.reduceat(adds, first) / size)[word])])
            order = np.lexsort((worth[end] - worth[start], of))
            worst = rng.permutation(order[np.append(np.diff(of[order]) > 0, True)])
        some, worst = worst[:batch], worst[batch:]
        n, words = end[some] - start[some], word[_ranges(start[some], end[some])]
        used, column = np.unique(vector[_ranges(first[words], first[words] + size[words])], return_inverse=True)
        row = np.repeat(np.repeat(np.arange(len(some)), n), size[words])
        share = np.repeat(1 / PASSAGE / size[words], size[words])
        shares = np.bincount(row * len(used) + column, share, len(some) * len(used)).reshape(len(some), -1)
        average = shares @ vectors[used]
        odds = average @ softmax + bias
        chance = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = chance / chance.sum(axis=1, keepdims=True) - labels[of[some]]
        rate = speed * (1 - step / steps)
        # no step goes further than the curvature allows, or texts with much in common would make it overshoot
        steepest = np.square(softmax).sum() * (shares @ shares.T).sum(axis=1).max()
        slope = average.T @ error / len(some)
        vectors[used] -= min(rate * pull, 3 / steepest) * (shares.T @ error) @ softmax.T
        vectors[-1] = 0
        softmax -= min(rate, 3 / np.square(average).sum(axis=1).max()) * slope
    out = np.zeros(VECTORS + 1)
    out[known] = vectors[:-1] @ (softmax[:, 1] - softmax[:, 0])
    out[-1] = UNKNOWN
    return out


def scores(texts: pa.Array, adds: np.ndarray) -> np.ndarray:
    """How likely each text is toxic; 0 for one without words."""
    data, bounds = flat(texts)
    out = np.zeros(len(texts))
    for i, j in runs(bounds):
        text, marks = folded(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        values, places = [np.zeros(1)], []
        for at, part in term_parts(text):
            starts, ends = _words(part)
            total, size = np.zeros(len(starts)), np.zeros(len(starts))
            for vector, first, end in _grams(part, starts, ends):
                sums = np.concatenate([[0], np.cumsum(adds[vector])])
                total += sums[end] - sums[first]
                size += end - first
            values.append(total / size)
            places.append(starts + at)
        worth = np.cumsum(np.concatenate(values))
        lengths = np.diff(np.searchsorted(np.concatenate(places) if places else np.zeros(0), marks))
        of, start, end = _passages(lengths)
        worst = np.full(j - i, -np.inf)
        np.maximum.at(worst, of, (worth[end] - worth[start]) / PASSAGE + adds[-1])
        out[i:j] = 1 / (1 + np.exp(-np.clip(worst, -700, 700))) * (lengths > 0)
    return out


def _fitted(examples: DataFrame) -> np.ndarray:
    """Train on (body, toxic) rows, few enough for one task; without rows of both kinds, all texts are taken for the kind there is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(batch.column("body"), batch.column("toxic").to_numpy(zero_copy_only=False)) for batch in batches]
        toxic = np.concatenate([np.zeros(0, bool), *(t for _, t in rows)])
        if toxic.any():
            made = np.append(np.zeros(VECTORS), 20.0) if toxic.all() else train(pa.concat_arrays([body for body, _ in rows]), toxic)
            yield pa.RecordBatch.from_arrays([pa.array([made.astype(np.float32).tobytes()])], ["made"])

    made = examples.repartition(1).mapInArrow(run, "made binary").first()
    return np.append(np.zeros(VECTORS, np.float32), np.float32(-20)) if made is None else np.frombuffer(made["made"], np.float32)


def toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", examples: int = EXAMPLES) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to each document.

    ``labels`` (doc_id, toxic) tells for some documents whether they are toxic; the
    model learns from at most ``examples`` of each kind, chosen by a hash of their
    number, with texts of up to EXAMPLE_CHARACTERS characters. Only the text counts
    in a score. Documents without words score 0. Labels without number or value are
    left out; of several labels for a document, the highest counts. Input columns
    with a result's name are replaced.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("known")).agg(F.max(F.col(label).cast("int") > 0).alias("toxic"))
    order = F.xxhash64("known"), F.col("known")
    chosen = known.where("toxic").orderBy(*order).limit(examples).union(known.where("not toxic").orderBy(*order).limit(examples))
    texts = docs.select(F.col(doc_id).alias("known"), F.coalesce(text, F.lit("")).alias("body")).where(F.length("body") <= EXAMPLE_CHARACTERS)
    adds = docs.sparkSession.sparkContext.broadcast(_fitted(texts.join(F.broadcast(chosen), "known").select("body", "toxic")))

    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores(batch.column("row").field(place), adds.value))], ["row", "score"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns), F.lit(True).alias("_"))
    packed = docs.select(row.alias("row"))
    found = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, score double")
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("score", "predicted")]
    return found.select(*kept, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """A score for each of the folder's ``documents``; a fifth of the labels is held out, to measure by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity(docs.select("doc_id", "text"), labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
