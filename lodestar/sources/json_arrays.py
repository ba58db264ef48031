"""Read the elements of large JSON array files with many tasks.

A JSON array has no record separator: whether a brace closes an element depends on
all text before it.  Spark cuts the file into blocks that begin after some ``}``,
and the elements are found in two passes:

1. Every block reports whether it ends inside a string, and by how much it raises
   the nesting depth, for either way that it may begin.  Running sums over these few
   rows give each block its true beginning.
2. Every block then cuts its text where an element ends.  What stands before its
   first cut and after its last one belongs to elements that cross into other
   blocks; those parts, at most two for each block, are put together by position.
   They are found apart from the whole elements, and neither search returns the
   other's text.

A file that is cut short, or whose top level is not an array of objects, fails the read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.storage import file_system

# An escape pair; no pair holds a brace, so a block never begins within one.
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_STEP = np.zeros(256, dtype=np.int64)
_STEP[[ord("{"), ord("[")]] = 1
_STEP[[ord("}"), ord("]")]] = -1
_IS_MARK = _STEP != 0
_IS_MARK[ord('"')] = True


def _blocks(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The text of each block, named by its ``keys``, in reading order and a batch at a time."""
    def texts():
        for batch in batches:
            if batch.num_rows == 0:
                continue
            file, block, value = (batch.column(k) for k in ("file", "block", "value"))
            other = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
            starts = [0, *(np.flatnonzero(other) + 1).tolist()]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                place = tuple(batch.column(k)[start].as_py() for k in keys)
                yield place, ("}".join(value[start:end].to_pylist()) + "}").encode()

    for place, parts in groupby(texts(), key=itemgetter(0)):
        yield place, (text for _, text in parts)


def _nesting(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of quotes and brackets, whether an odd number of quotes stands up to each, and how it changes the depth."""
    letters = np.frombuffer(_ESCAPE.sub(b"__", text), dtype=np.uint8)
    places = np.flatnonzero(_IS_MARK[letters])
    marks = letters[places]
    return places, np.cumsum(marks == ord('"')) % 2 == 1, _STEP[marks]


def _block_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, block), texts in _blocks(batches, "file", "block"):
        odd, rises = False, [0, 0]  # where an even and where an odd number of the block's quotes came before
        for text in texts:
            _, quoted, step = _nesting(text)
            rises[odd] += int(step[~quoted].sum())
            rises[not odd] += int(step[quoted].sum())
            odd ^= bool(quoted[-1:].any())
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "odd": int(odd), "even_rise": rises[0], "odd_rise": rises[1]}])


def _element_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[tuple[int, bytes]]]]:
    """A block's text up to its first cut (part 0), the elements between cuts (1) and the text after the last cut (2)."""
    for (file, block, inside, depth), texts in _blocks(batches, "file", "block", "inside", "depth"):
        held, part = [], 0
        for text in texts:
            places, quoted, step = _nesting(text)
            step = np.where(quoted ^ bool(inside), 0, step)
            level = depth + np.cumsum(step)
            found, at = [], 0
            for end in (places[(step < 0) & (level == 1)] + 1).tolist():
                found.append((part, b"".join([*held, text[at:end]])))
                held, part, at = [], 1, end
            held.append(text[at:])
            inside, depth = bool(inside) ^ bool(quoted[-1:].any()), depth + int(step.sum())
            yield file, block, found
        yield file, block, [(2, b"".join(held))]


def _whole_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, found in _element_parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array([text for part, text in found if part == 1], pa.string())], ["value"])


def _crossing_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, block, found in _element_parts(batches):
        rows = [{"file": file, "block": block, "part": part, "value": text.decode()} for part, text in found if part != 1]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _checked(element: Column, before: Column) -> Column:
    """The object that ``element`` ends with; only the mark ``before`` may stand ahead of it."""
    ahead = F.regexp_replace(F.substring_index(element, "{", 1), r"\s", "")
    return F.when(ahead == before, F.substring(element, F.instr(element, "{"), F.length(element))).otherwise(
        F.raise_error(F.concat(F.lit("not a JSON array of objects: "), F.substring(element, 1, 80))))


def _check_not_empty(spark: SparkSession, text: DataFrame) -> None:
    """Files without a byte give no rows that could fail later."""
    for name in text.inputFiles():
        uri = spark._jvm.java.net.URI(name)
        place = spark._jvm.org.apache.hadoop.fs.Path(uri)
        if file_system(spark, name)[0].getFileStatus(place).getLen() == 0:
            raise ValueError(f"not a JSON array: {name} is empty")


def array_elements(spark: SparkSession, path: str) -> DataFrame:
    """The JSON text of every element (column ``value``) of the UTF-8 array files at ``path``."""
    text = spark.read.text(path, lineSep="}")
    _check_not_empty(spark, text)
    pieces = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    rise = F.when(F.col("inside") == 0, F.col("even_rise")).otherwise(F.col("odd_rise"))
    begins = (pieces.mapInArrow(_block_changes, "file string, block long, odd long, even_rise long, odd_rise long")
              .withColumn("inside", before("odd") % 2).withColumn("depth", before(rise)).select("file", "block", "inside", "depth"))
    # One short row for each block of many megabytes, so the broadcast stays small.
    begun = pieces.join(F.broadcast(begins), ["file", "block"]).select("file", "block", "inside", "depth", "value")
    inner = begun.mapInArrow(_whole_elements, "value string").select(_checked(F.col("value"), F.lit(",")).alias("value"))

    order = Window.partitionBy("file").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (begun.mapInArrow(_crossing_parts, "file string, block long, part long, value string")
                .withColumn("number", F.coalesce(F.count_if(F.col("part") == 0).over(order), F.lit(0)))
                .groupBy("file", "number").agg(
                    F.array_join(F.array_sort(F.collect_list(F.struct("block", "part", "value")))["value"], "").alias("value"),
                    F.min("part").alias("part")))
    # The last part of a file closes the array; a brace stands for the end of the text.
    closed = F.when(F.col("value").rlike(r"^\s*(\[\s*)?\]\s*\}$"), F.lit(False)).otherwise(
        F.raise_error(F.concat(F.lit("JSON array is cut short: "), F.col("file"))))
    outer = crossing.filter(F.when(F.col("part") == 2, closed).otherwise(True)).select(
        _checked(F.col("value"), F.when(F.col("number") == 0, "[").otherwise(",")).alias("value"))
    return inner.unionByName(outer)
