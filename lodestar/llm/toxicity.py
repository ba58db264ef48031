"""Score texts for toxicity with a logistic regression trained on labelled documents.

The features of a text are its words, its pairs of neighbouring words and its pairs with
one or two words between them, each hashed to one of ``2 ** BITS`` numbers; how often
a feature occurs does not matter.  FTRL-proximal learns one weight for each number:
coordinates that were seen often take smaller steps, and the L1 penalty leaves all but
the telling ones at exactly zero.  Only weights other than zero go to the tasks that
score.  As they are few, a long text has no more chance of a high score than a short one.

Training sees at most ``MAX_TRAINING`` labelled documents and ``MAX_BYTES`` of their text,
taken in the order of a hash of their ids; rows without a label are passed over.  Every
document is scored on its whole text.  Null text is empty; texts without words get the score of
a text about which nothing is known.  Without any usable label all scores are 0.5.
Repeated rows are scored alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import text_of
from lodestar.llm.word_hash import NOT_ALPHANUMERIC, mixed, word_hashes
from lodestar.sources.tables import read_table

BITS = 20
MAX_TRAINING = 20_000
MAX_BYTES = 64 << 20
EPOCHS = 6
# Step size of a new coordinate, the slowdown it starts with, and the penalty that keeps weights at zero.
RATE, SLOWDOWN, L1 = 3.0, 1.0, 8.0
TOXIC_FROM = 0.7

_PAIR = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, with repeats, and the text that each belongs to."""
    words, bounds = word_hashes(texts, NOT_ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, owners = [words], [owner]
    for gap in (1, 2, 3):
        together = owner[gap:] == owner[:-gap]
        pairs = mixed(words[:-gap] * _PAIR + words[gap:] + np.uint64(gap))
        found.append(pairs[together])
        owners.append(owner[gap:][together])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def once_each(numbers: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's feature numbers without repeats, text by text."""
    keys = np.sort(owners << BITS | numbers)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys & ((1 << BITS) - 1), keys >> BITS


class FollowTheLeader:
    """FTRL-proximal logistic regression on sets of ``size`` features; the last one, in every set, is the constant."""

    def __init__(self, size: int):
        self.pull, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        penalty = np.full(len(pull), L1)
        penalty[-1] = 0.0
        step = (SLOWDOWN + np.sqrt(self.squares[at])) / RATE
        return np.where(np.abs(pull) <= penalty, 0.0, (np.sign(pull) * penalty - pull) / step)

    def learn(self, held: np.ndarray, label: int) -> None:
        """One step on a text that holds the features ``held``."""
        weights = self.weights(held)
        slope = logistic(weights.sum()) - label
        squares = self.squares[held]
        self.pull[held] += slope - (np.sqrt(squares + slope ** 2) - np.sqrt(squares)) / RATE * weights
        self.squares[held] = squares + slope ** 2


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def trained(batches: list[pa.Array], labels: np.ndarray) -> np.ndarray:
    """Weights learned from all texts with their labels 0 and 1."""
    sets: list[np.ndarray] = []
    for texts in batches:
        numbers, owners = once_each(*features(texts))
        sets += np.split(numbers.astype(np.int32), np.searchsorted(owners, np.arange(1, len(texts))))
    # One text pulls a weight by less than one, so rarer features could never pass the penalty.
    able = np.bincount(np.concatenate(sets), minlength=1 << BITS) * EPOCHS > L1
    kept, place = np.flatnonzero(able), np.cumsum(able) - 1
    sets = [np.append(place[held[able[held]]], len(kept)) for held in sets]
    model = FollowTheLeader(len(kept) + 1)
    for _ in range(EPOCHS):
        for held, label in zip(sets, labels.tolist()):
            model.learn(held, label)
    weights = np.zeros((1 << BITS) + 1)
    weights[[*kept, -1]] = model.weights()
    return weights


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    numbers, owners = features(texts)
    telling = np.flatnonzero(weights[numbers])
    held, owners = once_each(numbers[telling], owners[telling])
    return logistic(np.bincount(owners, weights[held], minlength=len(texts)) + weights[-1])


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents to learn from, in the order of a hash of their ids."""
    order = F.xxhash64("doc_id")
    listed = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(order, "doc_id", "toxic").limit(MAX_TRAINING)
    size = F.sum("size").over(Window.orderBy(order, "doc_id", "toxic").rowsBetween(Window.unboundedPreceding, 0))
    chosen = documents.select("doc_id", F.octet_length(text_of()).alias("size")).join(F.broadcast(listed), "doc_id").withColumn(
        "read", size).filter(F.col("read") <= MAX_BYTES).select("doc_id", "toxic").distinct()
    texts = documents.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.repartition(1).sortWithinPartitions(order, "doc_id", "toxic", "text").select("text", "toxic")


def fit(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights for all feature numbers and the constant, learned from ``labels`` (``doc_id``, ``toxic``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500)]
        if held:
            weights = trained([b.column("text") for b in held], np.concatenate([b.column("toxic").to_numpy() for b in held]))
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["number", "weight"])

    weights = np.zeros((1 << BITS) + 1)
    for row in training_sample(documents, labels).mapInArrow(run, "number long, weight double").collect():
        weights[row["number"]] = row["weight"]
    return weights


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    telling = np.flatnonzero(weights)
    values = weights[telling]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((1 << BITS) + 1)
        known[telling] = values
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores(part.column("text"), known))], ["doc_id", "score"])

    return documents.select("doc_id", text_of().alias("text")).mapInArrow(run, "doc_id long, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all stored documents; a third of their labels is held out from training."""
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = fit(documents, read_table(spark, folder, "labels").filter(~held_out))
    return score(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
