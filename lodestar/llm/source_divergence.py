"""Show how far each source's wording departs from the other sources of its language.

For each language and source the result lists every other source with the summed
divergence of their word frequencies (part ``pair``), and the terms that the source uses
most beyond the language as a whole (part ``term``).

*Late strings.*  Every task counts the terms of its documents and stores the partial
counts once, each with the term and its 64-bit digest.  All grouping and joining of counts
reads and shuffles the digests alone.  Terms come back in two places: the least and
the greatest term of every digest that is kept, which differ if two terms share one, and
the terms of the result.  Terms that share a digest get digests of their own before
anything is computed from them.

A term is a run of letters, where every character beyond ASCII counts as a letter and
A-Z become lower case.  Frequencies are whole billionths with 2 added to every count, so
all results are exact.  Null text, language or source counts as empty.  A source without
terms still has its pairs; a language without kept terms has pairs of value 0.  Texts may
be of any length and repeated documents all count.  An empty table gives an empty result.

Memory: a task holds up to ``MAX_HELD`` counts.  The list of sources, one short row each,
goes to every task; the result has a row for every two of them, so it is small beside that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import stored
from lodestar.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Counts that a task gathers before it passes them on.
MAX_HELD = 1_000_000
# Bytes of a text looked at together, and numbers compared together.
_PIECE = 1 << 20
_CELLS = 1 << 20

_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a piece of the text at a time."""
    at = 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and _SPACED[text[end]] != 32:
            end += 1
        yield text[at:end].translate(_SPACED).split()
        at = end


def count_terms(documents: DataFrame) -> DataFrame:
    """Partial counts: ``lang``, ``source``, ``term``, its occurrences and the documents that hold it.

    Every source also has a row without a term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def gathered() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, holders) in counts.items():
                terms = [None, *(t.decode() for t in occurrences)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                    pa.array([0, *occurrences.values()], pa.int64()),
                    pa.array([0, *(holders[t] for t in occurrences)], pa.int64())],
                    ["lang", "source", "term", "occurrences", "documents"])
            counts.clear()

        added = 0
        for batch in batches:
            for lang, source, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")]):
                occurrences, holders = counts.setdefault((lang, source), (Counter(), Counter()))
                distinct: set[bytes] = set()
                for terms in terms_of(text):
                    occurrences.update(terms)
                    distinct.update(terms)
                holders.update(distinct)
                added += len(distinct)
                if added >= MAX_HELD:
                    added = sum(len(held) for held, _ in counts.values())
                    if added >= MAX_HELD // 2:
                        yield from gathered()
                        added = 0
        yield from gathered()

    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    return documents.select(*named, F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, occurrences long, documents long")


def kept_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """Each language's terms that enough documents hold: ``digest``, ``total`` occurrences, first and last text."""
    enough = counts.filter("digest is not null").groupBy("lang", "digest").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("total")).filter(F.col("documents") >= min_documents)
    digests = stored(enough.drop("documents"), "divergence-kept")
    texts = counts.select("lang", "digest", "term").join(digests, ["lang", "digest"], "left_semi").groupBy("lang", "digest").agg(
        F.min("term").alias("item"), F.max("term").alias("last"))
    return stored(digests.join(texts, ["lang", "digest"]), "divergence-terms")


def billionths(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of ``count`` in ``total``, in billionths rounded down, plus one."""
    whole = lambda c: c.cast("decimal(19,0)")
    share = F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * whole(count + 2), whole(total + 2 * terms))
    return F.when(terms > 0, share + 1).otherwise(1)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_sums(vectors: DataFrame, unused: dict[str, np.ndarray]) -> DataFrame:
    """Summed divergence of every two sources: ``lang``, the two ``place`` numbers and ``value``.

    ``vectors`` has a row for each term with the places of the sources that use it and
    their shares; ``unused`` holds the share that a term has in sources without it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                size = len(unused[lang])
                total = sums.setdefault(lang, np.zeros((size, size), np.int64))
                step = max(1, _CELLS // size)
                for at in range(0, len(rows), step):
                    places, shares = (rows.column(c).slice(at, step) for c in ("places", "shares"))
                    share = np.tile(unused[lang], (len(places), 1))
                    row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
                    share[row, places.flatten().to_numpy()] = shares.flatten().to_numpy()
                    for place in range(size):
                        own = share[:, place:place + 1]
                        total[place] += ((share - own) ** 2 // (share + own)).sum(axis=0)
        for lang, total in sums.items():
            for place, values in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values)), pa.array([place] * len(values), pa.int32()),
                     pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["lang", "place", "other", "value"])

    partial = vectors.mapInArrow(run, "lang string, place int, other int, value long")
    return partial.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      digest_bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` as the module describes.

    ``documents`` has text, lang and source.  With fewer ``digest_bits`` more terms
    share a digest at first; the result stays the same.
    """
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    counts = stored(count_terms(documents).withColumn("digest", F.when(F.col("term").isNotNull(), digest)), "divergence-counts")
    terms, tries = kept_terms(counts, min_documents), 0
    while not (shared := terms.filter("item != last").select("lang", "digest")).isEmpty():
        tries += 1
        own = F.xxhash64("term", F.lit(tries))
        counts = stored(counts.join(shared.withColumn("shared", F.lit(True)), ["lang", "digest"], "left").withColumn(
            "digest", F.when(F.col("shared"), own).otherwise(F.col("digest"))).drop("shared"), "divergence-counts")
        terms = kept_terms(counts, min_documents)

    lang_size = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    used = stored(counts.join(terms.select("lang", "digest", "total"), ["lang", "digest"]).groupBy("lang", "source", "digest").agg(
        F.sum("occurrences").alias("occurrences"), F.first("total").alias("total")), "divergence-used")
    sizes = used.groupBy("lang", "source").agg(F.sum("occurrences").alias("source_total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stored(
        counts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(lang_size, "lang", "left")
        .fillna(0).withColumn("place", place)
        .withColumn("unused", billionths(F.lit(0), F.col("source_total"), F.col("terms"))), "divergence-sources")

    share = billionths(F.col("occurrences"), F.col("source_total"), F.col("terms"))
    lang_share = billionths(F.col("total"), F.col("lang_total"), F.col("terms"))
    shares = used.join(sources, ["lang", "source"]).select("lang", "source", "digest", "place", share.alias("p"), lang_share.alias("q"))

    unused: dict[str, np.ndarray] = {}
    for row in sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "unused")))["unused"].alias("u")).collect():
        unused[row["lang"]] = np.array(row["u"], dtype=np.int64)
    vectors = shares.groupBy("lang", "digest").agg(F.collect_list(F.struct("place", "p")).alias("v")).select(
        "lang", F.col("v.place").alias("places"), F.col("v.p").alias("shares"))
    others = sources.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = sources.select("lang", "source", "place").join(others, "lang").filter("place != other").join(
        pair_sums(vectors, unused), ["lang", "place", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    # Ties at the last rank all stay until their texts are there to settle them.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = shares.filter("p > q").withColumn("value", divergence(F.col("p"), F.col("q"))).withColumn(
        "rank", F.rank().over(by_value)).filter(F.col("rank") <= top_terms)
    named = leading.join(terms.select("lang", "digest", "item"), ["lang", "digest"]).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value")
    ranked = [df.withColumn("rank", F.row_number().over(best_first)) for df in (pairs, named)]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the stored documents differ in wording."""
    return source_divergence(read_table(spark, folder, "documents").select("text", "lang", "source"))
