"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for how they combine, and
there are at most ``capacity`` lengths.  Spark counts them; the driver plans over
that histogram and Spark then deals the pieces out by the plan.

The plan comes from the configuration linear program: a configuration is a set
of lengths that fit one sequence, and the program uses as few configurations as
cover the histogram.  Multiplicative weights solve it: each round a knapsack
dynamic program values every room at the present prices, which gives for each
length the configuration worth most that holds it, and lengths lose price as they
are covered.  The fractional solution is rounded down to whole sequences, and the
few pieces left over are packed longest first, each time with the longest length
that still fits.

A document is its tokens and an end token.  One longer than the capacity is
cut into full pieces and a shorter last one.  Null text is empty and gives
the end token alone.  An empty table gives an empty plan.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import stored, text_of
from lodestar.sources.tables import read_table

CAPACITY = 4096
END_TOKEN = 1
PRICING_ROUNDS = 100
# How fast a length loses price once it is covered.
LEARNING_RATE = 4.0
# The program ends when a round covers no more than this share of the pieces still open.
LEAST_GAIN = 0.01
# Pieces of one length are numbered in this many groups, so that a common length spans tasks.
SALTS = 64
# Characters whose distinct words a worker encodes, and holds, at a time.
ENCODED_CHARACTERS = 32_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, encoding each distinct word of a call once.

    The tokenizer must drop white space and never join characters across it, so
    the ids of a text are those of its space-separated words in turn.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _parts(self, word: str) -> tuple[str, str]:
        """The word without a first capital and without the stop or comma after it, and these.

        The tokenizer reads lower case and cuts between letters and marks, so the ids are the same.
        """
        core = word.rstrip(".,")
        core = core if core[-1:].isalnum() else word
        return (core[:1].lower() if core[:1].isascii() else core[:1]) + core[1:], word[len(core):]

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of letters as one text; each ends with the one token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._singly(words)

    def _singly(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array(list(chain.from_iterable(found)), "<u4"), np.array([len(ids) for ids in found])

    def _runs(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts in one array, and where those of each part start and how many they are."""
        runs, starts, counts, total = [np.zeros(0, "<u4")], np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64), 0
        letters = np.array([p.isalpha() for p in parts], dtype=bool)
        for encode, places in ((self._together, np.flatnonzero(letters)), (self._singly, np.flatnonzero(~letters))):
            for at in range(0, len(places), 5_000):
                some = places[at:at + 5_000]
                ids, count = encode([parts[i] for i in some.tolist()])
                starts[some], counts[some] = total + np.cumsum(count) - count, count
                runs.append(ids)
                total += len(ids)
        return np.concatenate(runs), starts, counts

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words, edges = split.values.dictionary_encode(), split.offsets.to_pylist()
        index: dict[str, int] = {}
        parts = np.array([index.setdefault(part, len(index)) for word in words.dictionary.to_pylist() for part in self._parts(word)],
                         dtype=np.int64)
        ids, starts, counts = self._runs(list(index))
        ids = _joined(ids, starts, counts, parts)
        counts = counts[parts].reshape(-1, 2).sum(axis=1)
        starts, places = np.cumsum(counts) - counts, words.indices.to_numpy()
        for begin, end in zip(edges, edges[1:]):
            yield _joined(ids, starts, counts, places[begin:end]).tobytes()


def _joined(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that ``order`` names, one after another."""
    count = counts[order]
    ends = np.cumsum(count)
    return ids[np.repeat(starts[order] - ends + count, count) + np.arange(count.sum())]


@functools.cache
def encoder_of(path: str) -> WordEncoder:
    """One encoder for each worker process; its tasks share the tokenizer."""
    return WordEncoder(path)


def _slices(batch: pa.RecordBatch, size: int = ENCODED_CHARACTERS) -> Iterator[tuple[list, list]]:
    """Keys and texts of a batch, some million characters at a time."""
    keys, texts, total = [], [], 0
    for key, text in zip(batch.column(0), batch.column(1)):
        keys.append(key.as_py())
        texts.append(text.as_py())
        total += len(texts[-1])
        if total >= size:
            yield keys, texts
            keys, texts, total = [], [], 0
    if keys:
        yield keys, texts


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece with its place in the document, its length and a checksum of its ids.

    ``documents`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of the
    tokenizer file, which every executor must have.  ``with_ids`` adds the ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            for keys, texts in _slices(batch):
                rows = []
                for key, ids in zip(keys, encoder.encode(texts)):
                    ids = memoryview(ids + end)
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        row = (key, k, at // 4, len(part) // 4, zlib.crc32(part))
                        rows.append(row + (np.frombuffer(part, "<u4").tolist(),) if with_ids else row)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    schema = PIECES + (", ids array<int>" if with_ids else "")
    names = [x.split()[0] for x in schema.split(", ")]
    return documents.select("doc_id", text_of().alias("text")).mapInArrow(run, schema)


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Worth of the most valuable set of lengths for each room; ``prices[n]`` is the value of length n."""
    present = np.flatnonzero(prices > 0)
    value, best = prices[present], np.zeros(len(prices))
    for room in range(1, len(prices)):
        fits = np.searchsorted(present, room, "right")
        best[room] = max(best[room - 1], (value[:fits] + best[room - present[:fits]]).max(initial=0.0))
    return best


def configuration_with(length: int, prices: np.ndarray, best: np.ndarray, left: np.ndarray) -> Counter[int] | None:
    """The most valuable set that holds ``length``, fills a sequence and takes no more than is left, if one is found.

    ``prices`` is minus infinity for lengths of which none is left.
    """
    prices, items, room = prices.copy(), Counter(), len(prices) - 1
    while True:
        items[length] += 1
        room -= length
        if left[length] < items[length] + 1:
            prices[length] = -np.inf
        if room == 0:
            return items
        # Longest first, so equal values give few long pieces.
        values = prices[room:0:-1] + best[:room]
        k = int(values.argmax())
        if values[k] == -np.inf:
            return None
        length = room - k


def solve_configurations(counts: np.ndarray, rounds: int = PRICING_ROUNDS) -> list[tuple[np.ndarray, float]]:
    """Configurations with fractional numbers of uses that cover no length more than once over."""
    lengths, left, used = np.arange(len(counts)), counts.astype(float), []
    for _ in range(rounds):
        covered = 1 - left / np.maximum(counts, 1)
        prices = np.where(left >= 1, lengths * np.exp(-LEARNING_RATE * covered), -np.inf)
        best, before = knapsack_values(prices), left.sum()
        for length in np.flatnonzero(left >= 1)[::-1].tolist():
            found = configuration_with(length, prices, best, left) if left[length] >= 1 else None
            if found:
                items, times = np.array(list(found)), np.array(list(found.values()))
                uses = float((left[items] / times).min())
                left[items] -= uses * times
                prices[items[left[items] < 1]] = -np.inf
                used.append((np.repeat(items, times), uses))
        if before - left.sum() <= LEAST_GAIN * before:
            break
    return used


def plan_sequences(counts: np.ndarray, rounds: int = PRICING_ROUNDS) -> list[tuple[np.ndarray, int]]:
    """Configurations with whole numbers of uses that hold exactly the counted pieces."""
    capacity, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []

    def use(items: np.ndarray, most: int | None = None) -> None:
        kinds, times = np.unique(items, return_counts=True)
        uses = int((left[kinds] // times).min())
        uses = uses if most is None else min(uses, most)
        if uses > 0:
            left[kinds] -= uses * times
            plan.append((items, uses))

    for items, amount in solve_configurations(counts, rounds):
        use(items, int(amount + 1e-6))
    while left.any():
        room, items = capacity, []
        present = np.flatnonzero(left)
        while len(present := present[:np.searchsorted(present, room, "right")]):
            length = int(present[-1])
            times = min(int(left[length]), room // length)
            items += [length] * times
            room -= times * length
            present = present[:-1]
        use(np.array(items))
    return plan


def plan_table(plan: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Rows (length, first number, pieces per sequence, first sequence, offset), sorted.

    A row deals pieces of one length, by their number, to consecutive sequences.
    """
    rows, sequence, numbered = [], 0, {}
    for items, uses in plan:
        offset = 0
        for length, times in zip(*(x.tolist() for x in np.unique(items, return_counts=True))):
            first = numbered.get(length, 0)
            rows.append((length, first, times, sequence, offset))
            numbered[length] = first + times * uses
            offset += length * times
        sequence += uses
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def numbered_in_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each length, without one task per length."""
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    return (salted.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["length", "salt"])
            .withColumn("number", F.col("first") + F.col("place")).drop("salt", "place", "first"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = PRICING_ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (read twice)."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    table = plan_table(plan_sequences(counts, rounds))
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, times, sequences, offsets = shared.value.T
        keys = lengths * (1 << 48) + firsts
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = np.searchsorted(keys, length * (1 << 48) + number, "right") - 1
            turn, copy = np.divmod(number - firsts[row], times[row])
            columns = {n: batch.column(n) for n in names[:-2]}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(sequences[row] + turn), "offset": pa.array(offsets[row] + copy * length)})

    numbered = numbered_in_length(pieces)
    schema = PIECES + ", sequence_id long, offset long"
    names = [x.split()[0] for x in schema.split(", ")]
    return numbered.select(*names[:-2], "number").mapInArrow(place, schema)


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document goes.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    return pack_table(read_table(spark, folder, "documents"), tokenizer)


def pack_table(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(tokenized_pieces(documents, path), "packing-pieces"))
