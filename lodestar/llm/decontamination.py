"""Find and remove documents that hold passages of a benchmark.

Documents are taken in shards, each with its suffix array: the places of its
words, in the order of the words that follow them to the end of their text.
Every suffix of every benchmark text is looked up in each array by binary search,
one word further at a time, which leaves all places that agree; from there matches
are followed to their full length.

A match counts from ``WINDOW`` words on; a benchmark text of fewer words must
occur whole.  Words are runs of ASCII letters and digits and of non-ASCII
characters, with A-Z in lower case, compared by 64-bit hash.

The benchmark travels to the tasks in blocks of bounded size, one at a time, so
it may be of any length: each further block takes one more pass over the
documents, which are stored in between.  A document is never cut, so a very long
one is a shard by itself.  Null and empty documents have no words, benchmark texts
without words match nothing, and repeated benchmark ids count once.  An empty
table of documents gives an empty result; with an empty benchmark all are clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.staging import stored, text_of
from lodestar.llm.word_hash import NOT_ALPHANUMERIC, word_hashes
from lodestar.sources.tables import read_table

WINDOW = 10
# Characters of benchmark text in one block, and of documents under one suffix array.
BLOCK_CHARS = 16_000_000
SHARD_CHARS = 4_000_000


class Block(NamedTuple):
    """Benchmark texts as word hashes; text i has words bounds[i] to bounds[i + 1]."""

    items: list[str]
    words: np.ndarray
    bounds: np.ndarray


def benchmark_blocks(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[Block]:
    """The benchmark in blocks; the driver holds one at a time."""
    def block() -> Block:
        found = word_hashes(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        return Block(items, found.hashes, found.bounds)

    items, texts, chars = [], [], 0
    rows = benchmark.select(F.col(key).cast("string").alias("item"), text_of(text).alias("text"))
    for row in rows.toLocalIterator():
        items.append(row["item"] or "")
        texts.append(row["text"])
        chars += len(row["text"])
        if chars >= BLOCK_CHARS:
            yield block()
            items, texts, chars = [], [], 0
    if items:
        yield block()


class SuffixArray:
    """The places of all words of some texts, in the order of their suffixes.

    A suffix ends with its text.  Words are ordered by their hashes.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.alphabet, self.names, counts = np.unique(words, return_inverse=True, return_counts=True)
        self.starts = np.concatenate(([0], np.cumsum(counts)))
        self.left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
        # Places are sorted by their first word, then by 2, 4, 8, ... words; ``rank`` is where a
        # place's equals begin.  Only places that still have equals are sorted again.
        rank, span = self.starts[self.names], 1
        tied = np.flatnonzero(counts[self.names] > 1)
        while len(tied):
            after = np.zeros(len(tied), dtype=np.int64)
            longer = self.left[tied] > span
            after[longer] = rank[tied[longer] + span] + 1
            key = rank[tied] * (len(words) + 1) + after
            order = np.argsort(key)
            tied, key = tied[order], key[order]
            group = _first_of_equals(rank[tied])
            equals = _first_of_equals(key)
            size = np.bincount(equals, minlength=len(tied))[equals]
            rank[tied] += equals - group
            span *= 2
            tied = tied[(size > 1) & (self.left[tied] >= span)]
        self.places = np.argsort(rank, kind="stable")

    def _bisect(self, low: np.ndarray, high: np.ndarray, depth: int, name: np.ndarray) -> np.ndarray:
        """First entry from ``low`` to ``high`` whose word ``depth`` places on is not below ``name``."""
        low, high = low.copy(), high.copy()
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) // 2
            place = self.places[middle]
            inside = self.left[place] > depth
            below = ~inside
            below[inside] = self.names[place[inside] + depth] < name[going[inside]]
            low[going[below]] = middle[below] + 1
            high[going[~below]] = middle[~below]
            going = going[low[going] < high[going]]
        return low

    def find(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the runs of ``sizes`` words at ``starts`` of ``words`` occur, and their first and last entry plus 1."""
        name = np.searchsorted(self.alphabet, words)
        known = name < len(self.alphabet)
        known[known] = self.alphabet[name[known]] == words[known]
        run = np.flatnonzero(known[starts])
        low, high = self.starts[name[starts[run]]], self.starts[name[starts[run]] + 1]
        found, depth = [(run[:0], low[:0], high[:0])], 1
        while len(run):
            done = sizes[run] == depth
            found.append((run[done], low[done], high[done]))
            run, low, high = run[~done], low[~done], high[~done]
            here = known[starts[run] + depth]
            run, low, high = run[here], low[here], high[here]
            word = name[starts[run] + depth]
            low, high = self._bisect(low, high, depth, word), self._bisect(low, high, depth, word + 1)
            run, low, high = run[low < high], low[low < high], high[low < high]
            depth += 1
        return tuple(np.concatenate(part) for part in zip(*found))


def _first_of_equals(ordered: np.ndarray) -> np.ndarray:
    """For each entry of a sorted array, where its equals begin."""
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    return np.flatnonzero(fresh)[np.cumsum(fresh) - 1]


def longest_matches(words: np.ndarray, bounds: np.ndarray, block: Block, window: int) -> np.ndarray:
    """Rows (place, length, benchmark text) of all matches that no longer match contains."""
    sizes = np.diff(block.bounds)
    item = np.repeat(np.arange(len(sizes)), sizes)
    item_left = np.repeat(block.bounds[1:], sizes) - np.arange(len(item))
    least = np.minimum(window, sizes[item])
    array = SuffixArray(words, bounds)
    starts = np.flatnonzero(item_left >= least)
    run, first, last = array.find(block.words, starts, least[starts])
    count = last - first
    suffix = np.repeat(starts[run], count)
    place = array.places[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
    # A match that also agrees one word earlier is part of a longer one.
    text_start = np.repeat(bounds[:-1], np.diff(bounds))
    earlier = (place > text_start[place]) & (suffix > block.bounds[item[suffix]])
    earlier[earlier] = words[place[earlier] - 1] == block.words[suffix[earlier] - 1]
    place, suffix = place[~earlier], suffix[~earlier]
    length = least[suffix]
    going = np.arange(len(place))
    while len(going):
        going = going[length[going] < np.minimum(array.left[place[going]], item_left[suffix[going]])]
        going = going[words[place[going] + length[going]] == block.words[suffix[going] + length[going]]]
        length[going] += 1
    return np.stack([place, length, item[suffix]], 1)


MATCHES = "array<struct<first_word: long, words: long, item: string>>"


def _search(documents: DataFrame, block: Block, window: int) -> DataFrame:
    """Add the matches with one block to ``matches``, and set ``n_words``."""
    shared = documents.sparkSession.sparkContext.broadcast(block)
    match = pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("item", pa.string())])

    def searched(part: pa.RecordBatch) -> pa.RecordBatch:
        words, bounds = word_hashes(part.column("text"), NOT_ALPHANUMERIC)
        matches = part.column("matches").to_pylist()
        found = longest_matches(words, bounds, shared.value, window)
        text = np.searchsorted(bounds, found[:, 0], "right") - 1
        for t, (place, length, item) in zip(text.tolist(), found.tolist()):
            matches[t].append({"first_word": place - int(bounds[t]), "words": length, "item": shared.value.items[item]})
        return pa.RecordBatch.from_arrays(
            [part.column("kept"), part.column("text"), pa.array(np.diff(bounds), pa.int64()), pa.array(matches, pa.list_(match))],
            ["kept", "text", "n_words", "matches"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // SHARD_CHARS, prepend=0)).tolist() if len(batch) else []
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a < b:
                    yield searched(batch.slice(a, b - a))

    return documents.mapInArrow(run, documents.schema)


def with_matches(documents: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Columns ``keep`` of the documents as ``kept``, with what each shares with the benchmark.

    Added are the number of words and of words inside a match, the longest match,
    the benchmark texts found, and every match with its place.
    """
    blocks = benchmark_blocks(benchmark)
    none = Block([], np.zeros(0, np.uint64), np.zeros(1, np.int64))
    found = documents.select(F.struct(*keep).alias("kept"), text_of().alias("text"), F.lit(0).cast("long").alias("n_words"),
                             F.array().cast(MATCHES).alias("matches"))
    found = _search(found, next(blocks, none), window)
    for block in blocks:
        found = _search(stored(found, "contamination"), block, window)

    def cover(seen: Column, match: Column) -> Column:
        end = F.greatest(seen["end"], match["first_word"] + match["words"])
        return F.struct((seen["hit"] + end - F.greatest(seen["end"], F.least(match["first_word"], end))).alias("hit"), end.alias("end"))

    zero = F.lit(0).cast("long")
    ordered = found.select("kept", "n_words", F.array_sort("matches").alias("matches"))
    return ordered.select(
        "kept", "n_words",
        F.aggregate("matches", F.struct(zero.alias("hit"), zero.alias("end")), cover)["hit"].alias("n_hit"),
        F.coalesce(F.array_max(F.col("matches.words")), zero).alias("longest_match"),
        F.array_sort(F.array_distinct(F.col("matches.item"))).alias("items"), "matches")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    found = with_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "kept.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match", "matches")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no match with the benchmark, with all their columns."""
    return with_matches(documents, benchmark, documents.columns).filter("n_hit = 0").select("kept.*")
