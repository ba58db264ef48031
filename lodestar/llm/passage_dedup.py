"""Remove long passages that occur more than once in a corpus, wherever they stand.

A byte goes if it lies in any string of ``LENGTH`` bytes that also starts somewhere
else, in another document or in the same one.  Which strings repeat is decided
by suffix arrays: in sorted order equal strings are neighbours, so the common
prefix of neighbours tells.

No single machine can sort a corpus, and shards cut anywhere would part equal
strings.  So each string is filed under a mark taken from its own content: the
least hash of the 32-byte pieces in it.  Equal strings have equal marks.
Neighbouring strings mostly share their mark and travel as one *stretch* of text.
Only marks with two or more stretches are sorted.  Stretches with the same bytes
are represented by two of them, so a passage that is copied a million times costs
as much as one that is copied once; what still grows is the text around the two
ends of its copies.

Matches never cross documents and are judged on the input as it was.  Null text is
empty.  Texts below ``LENGTH`` bytes stay whole.  Rows that repeat a ``doc_id`` count as
one document.  Removing bytes may cut a character in two, so results are binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import stored, text_of
from lodestar.llm.suffix_array import Hashes, common_prefixes, suffix_array
from lodestar.llm.word_hash import mixed
from lodestar.sources.tables import read_table

LENGTH = 400
PIECE = 32
# Bytes of one text marked, or of many sorted, at a time.
SHARD_BYTES = 4_000_000
# Short texts are marked together up to this many bytes.
MARKED_BYTES = 250_000


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it."""
    count = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(rows, width)
    onward = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], onward[width - 1:width - 1 + count])


def _more_than_once(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each of ``wanted``, does it stand in ``values`` more than once?"""
    low = np.uint64(0xFFFF)
    marked = np.zeros(1 << 16, dtype=bool)
    marked[(wanted & low).astype(np.int64)] = True
    found = np.sort(values[marked[(values & low).astype(np.int64)]])
    return np.searchsorted(found, wanted, "right") - np.searchsorted(found, wanted, "left") > 1


def stretches(texts: list[np.ndarray], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text number, mark, content hash, start and number of strings of each stretch of ``texts``.

    Texts have ``length`` bytes or more.  The last array tells whether the mark's piece
    occurs more than once in its text, without which no string can repeat inside its stretch.
    """
    data, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    text, ends = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes), np.cumsum(sizes)
    hashes = Hashes(data)
    pieces = mixed(hashes.of(np.arange(len(data) - PIECE + 1), PIECE))
    marks = _least_ahead(pieces, length - PIECE + 1)
    # Strings that would reach into the next text are left out.
    across = np.zeros(len(data), dtype=bool)
    across[(ends[:, None] - np.arange(1, length)).ravel()] = True
    across = across[:len(marks)]
    edge = np.flatnonzero(np.concatenate(([True], (marks[1:] != marks[:-1]) | (across[1:] != across[:-1]))))
    inside = ~across[edge]
    start, count = edge[inside], np.diff(np.append(edge, len(marks)))[inside]
    number, mark = text[start], marks[start]
    # Equal pieces of different texts are told apart by the number of their text.
    again = _more_than_once(pieces + text[:len(pieces)], mark + number)
    content = mixed(hashes.of(start, count + length - 1) + count.astype(np.uint64))
    number = number.astype(np.int64)
    return number, mark, content, start - (ends - sizes)[number], count, again


def marked_stretches(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """All stretches of all documents."""
    names = ["doc_id", "mark", "content", "start", "strings", "again"]

    def report(places: list[tuple[int, int]], texts: list[np.ndarray]) -> pa.RecordBatch:
        number, mark, content, start, count, again = stretches(texts, length)
        keys, begins = (np.array(column, dtype=np.int64) for column in zip(*places))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (
            keys[number], mark.view(np.int64), content.view(np.int64), start + begins[number], count, again)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                # Long texts go in parts that overlap by one string less a byte.
                for at in range(0, len(data) - length + 1, SHARD_BYTES):
                    places.append((key, at))
                    texts.append(data[at:at + SHARD_BYTES + length - 1])
                    size += len(texts[-1])
                    if size >= MARKED_BYTES:
                        yield report(places, texts)
                        places, texts, size = [], [], 0
        if texts:
            yield report(places, texts)

    return documents.mapInArrow(run, "doc_id long, mark long, content long, start long, strings long, again boolean")


def repeated_in_shard(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, the starts of its strings of ``length`` bytes that also start elsewhere in ``parts``."""
    sizes = np.array([len(p) for p in parts])
    joined = np.frombuffer(b"\0".join(parts) + b"\0", dtype=np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = 1
    joined[-1] = 0
    array = suffix_array(joined)
    before, common = common_prefixes(joined, array, length)
    last = np.repeat(ends, sizes + 1)
    found = np.flatnonzero((common >= length) & (np.arange(len(joined)) + length <= last))
    repeated = np.zeros(len(joined), dtype=bool)
    repeated[found] = True
    repeated[before[found]] = True
    places = np.flatnonzero(repeated)
    cuts = np.searchsorted(places, ends[:-1])
    return [p - begin for p, begin in zip(np.split(places, cuts), ends - sizes)]


def covered(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of bytes that strings at the sorted ``starts`` cover."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + length


def repeated_contents(parts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Repeated byte runs of each stretch content, by suffix arrays over whole marks."""
    def report(names: list[tuple], texts: list[bytes]) -> pa.RecordBatch:
        runs = [covered(starts, length) for starts in repeated_in_shard(texts, length)]
        rows = [(m, c, b.tolist(), e.tolist()) for (m, c), (b, e) in zip(names, runs) if len(b)]
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["mark", "content", "begins", "ends"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, size = [], [], 0
        for batch in batches:
            for mark, content, text in zip(*(batch.column(n).to_pylist() for n in ("mark", "content", "part"))):
                if size >= SHARD_BYTES and mark != names[-1][0]:
                    yield report(names, texts)
                    names, texts, size = [], [], 0
                names.append((mark, content))
                texts.append(text)
                size += len(text)
        if names:
            yield report(names, texts)

    ordered = parts.repartition("mark").sortWithinPartitions("mark")
    return ordered.mapInArrow(run, "mark long, content long, begins array<long>, ends array<long>").dropDuplicates(["mark", "content"])


def repeated_runs(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``runs``: byte ranges of repeated passages, which may overlap."""
    found = stored(marked_stretches(documents, length), "passage-stretches")
    place = F.struct("doc_id", "start", "strings")
    contents = found.groupBy("mark", "content").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("again").alias("again"))
    shared = contents.withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("mark"))).filter("kinds > 1 or a != b or again")
    chosen = shared.select("mark", "content", F.explode(F.array_distinct(F.array("a", "b"))).alias("at"))
    by_document = chosen.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("mark", "content", "at.start", "at.strings")).alias("stretches"))
    body = documents.select("doc_id", F.encode("text", "UTF-8").alias("body")).dropDuplicates(["doc_id"])
    cut = F.transform("stretches", lambda s: F.struct(s["mark"].alias("mark"), s["content"].alias("content"), F.substring(
        F.col("body"), (s["start"] + 1).cast("int"), (s["strings"] + length - 1).cast("int")).alias("part")))
    parts = by_document.join(body, "doc_id").select(F.explode(cut).alias("p")).select("p.*")
    repeated = stored(repeated_contents(parts, length), "passage-repeats")
    ranges = F.transform(F.arrays_zip("begins", "ends"), lambda r: F.struct(
        (r["begins"] + F.col("start")).alias("begin"), (r["ends"] + F.col("start")).alias("end")))
    return found.join(repeated, ["mark", "content"]).select("doc_id", ranges.alias("runs")).groupBy("doc_id").agg(
        F.flatten(F.collect_list("runs")).alias("runs"))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document."""
    whole = documents.select("doc_id", text_of().alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                body = text.as_py().encode()
                edge = np.zeros(len(body) + 1, dtype=np.int32)
                for r in runs.as_py() or ():
                    edge[r["begin"]] += 1
                    edge[r["end"]] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(body, dtype=np.uint8)[~gone].tobytes() if gone.any() else body
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((kept, len(body), len(body) - len(kept), spans))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 3])]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return whole.join(repeated_runs(whole, length), "doc_id", "left").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, as a checksum."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
