"""Find license notices in documents.

Two ways work together.  Naming phrases such as "mit license" are located word
by word.  License texts are found as set-similarity join: a stretch of words
matches a notice when it holds at least ``MIN_CONTAINMENT`` of the notice's
distinct words, and what sets the license apart from its relatives.  Notices of fewer
than ``LOOSE_WORDS`` words must stand there word for word, but for "the".

Stretches are twice as long as the notice and start every half of its length,
wherever lines end, so a wrapped notice is found as well.  The join is exact and
skips nearly all stretches.  The notices' words are ordered by the number of
documents that hold them.  A stretch with enough of a notice's words must hold one
of its few rarest, its prefix, so documents and stretches without one are passed
over; so are documents that hold too few of all those words, or too few from the
rarest shared one on.  The notices are few and stand in the query itself, so
documents need no shuffle.  They are read twice, first for the frequencies.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
in lower case.  Null and empty texts have no words and no labels; texts of
any length are scanned whole, and an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.license_texts import NOTICES, Notice
from lodestar.llm.staging import lower_ascii, text_of
from lodestar.sources.tables import read_table

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

#: Label of each naming phrase.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

MIN_CONTAINMENT = 0.8
# Notices of fewer words say too little to be told by their words alone: they must stand word for word.
LOOSE_WORDS = 12


def notice_words(text: str) -> list[str]:
    """Lower-case words of a notice, in order."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    return "".join(c if c.isalnum() or not c.isascii() else " " for c in lowered).split()


def _places(phrase: str) -> tuple[Column, Column, Column]:
    """Number of places of ``phrase`` in ``spaced`` and its first and last word numbers."""
    mark = " " + phrase.replace(" ", "  ") + " "
    words = lambda text: F.length(text) - F.length(F.replace(text, F.lit("  "), F.lit(" "))) + (F.length(text) > 0).cast("int")
    found = F.contains("spaced", F.lit(mark))
    parts = F.split("spaced", mark)
    count = F.when(found, F.size(parts) - 1).otherwise(0)
    last = F.col("n_words") - len(phrase.split()) - words(F.element_at(parts, -1))
    return count, F.when(found, words(F.element_at(parts, 1))), F.when(found, last)


def by_frequency(spaced: DataFrame, vocabulary: set[str]) -> list[str]:
    """``vocabulary`` from the word in the fewest documents to the word in the most."""
    held = F.array_intersect(F.array(*map(F.lit, sorted(vocabulary))), F.split("spaced", " "))
    counts = spaced.select(F.explode(held).alias("word")).groupBy("word").count()
    documents = {row["word"]: row["count"] for row in counts.collect()}  # at most the vocabulary
    return sorted(vocabulary, key=lambda word: (documents.get(word, 0), word))


def _containments(notices: list[Notice], threshold: float, order: list[str]) -> Column:
    """For each notice, the largest share of its words in one stretch of ``spaced``, or null below the threshold.

    ``order`` holds all words of the notices, rarest first.
    """
    rows, rank = [], {word: i for i, word in enumerate(order)}
    for notice in notices:
        words = notice_words(notice.text)
        distinct = sorted(set(words), key=rank.__getitem__)
        needed = math.ceil(threshold * len(distinct) - 1e-9)
        step = math.ceil(len(words) / 2)
        name = notice.name if len(words) >= LOOSE_WORDS else f" {' '.join(words)} ".replace(" the ", " (the )?")
        # Whatever holds ``needed`` of the words holds one of the rarest ``prefix``.
        prefix = distinct[:len(distinct) - needed + 1]
        rows.append(F.struct(F.array(*map(F.lit, distinct)).alias("words"), F.array(*map(F.lit, prefix)).alias("prefix"),
                             F.lit(name).alias("name"), F.lit(needed).alias("needed"),
                             F.lit(f"(?: [^ ]+ ){{1,{step}}}").alias("piece")))
    # In the order of frequency, like the words of each notice.
    held = F.array_intersect(F.array(*map(F.lit, order)), F.split("spaced", " "))

    def share(notice: Column, pieces: Column, i: Column) -> Column:
        stretch = F.replace(F.concat(*[F.coalesce(F.get(pieces, i + k), F.lit("")) for k in range(4)]), F.lit("  "), F.lit(" "))
        # The name may be told by the words after it.
        beyond = F.replace(F.coalesce(F.get(pieces, i + 4), F.lit("")), F.lit("  "), F.lit(" "))
        found = F.size(F.array_intersect(notice["words"], F.split(stretch, " ")))
        named = F.regexp_like(F.concat(stretch, F.substr(beyond, F.lit(2))), notice["name"])
        return F.when(F.arrays_overlap(notice["prefix"], F.split(stretch, " ")) & (found >= notice["needed"]) & named,
                      found / F.size(notice["words"]))

    def best(notice: Column, pieces: Column) -> Column:
        return F.array_max(F.transform(F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: share(notice, pieces, i)))

    def possible(notice: Column, held: Column) -> Column:
        # Length, prefix and position: the rarest shared word and all that come after it must suffice.
        rarest = F.get(F.array_intersect(notice["prefix"], held), F.lit(0))
        return ((F.size(held) >= notice["needed"]) & F.arrays_overlap(notice["prefix"], held)
                & (F.size(held) - F.array_position(held, rarest) + 1 >= notice["needed"])
                & (F.size(F.array_intersect(notice["words"], held)) >= notice["needed"]))

    def whole(notice: Column, held: Column) -> Column:
        pieces = F.array(F.regexp_extract_all("spaced", notice["piece"], F.lit(0)))
        return F.when(possible(notice, held), F.get(F.transform(pieces, lambda p: best(notice, p)), F.lit(0)))

    return F.get(F.transform(F.array(held), lambda h: F.transform(F.array(*rows), lambda n: whole(n, h))), F.lit(0))


def scan(documents: DataFrame, key: str, text: str = "text", phrases: dict[str, str] = PHRASES,
         notices: list[Notice] = NOTICES, threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document with the places of phrases, all labels and the best containment."""
    lowered = documents.select(F.col(key), lower_ascii(text_of(text)).alias("lowered"))
    joined = F.trim(F.regexp_replace("lowered", NOT_WORD, "  "))
    spaced = lowered.withColumn("spaced", F.when(joined != "", F.concat(F.lit(" "), joined, F.lit(" "))).otherwise(""))

    halves = F.length("spaced") - F.length(F.replace("spaced", F.lit("  "), F.lit(" ")))
    counted = spaced.withColumn("n_words", F.when(F.col("spaced") == "", 0).otherwise(halves + 1).cast("long"))
    order = by_frequency(spaced, {word for notice in notices for word in notice_words(notice.text)})
    places = {p: _places(p) for p in phrases}
    found = counted.select(
        key, "n_words", F.array(*[n for n, _, _ in places.values()]).alias("counts"),
        F.array(*[a for _, a, _ in places.values()]).alias("first"),
        F.array(*[b for _, _, b in places.values()]).alias("last"),
        _containments(notices, threshold, order).alias("shares"))
    named = F.array_compact(F.array(*[F.when(F.get("counts", F.lit(i)) > 0, label) for i, label in enumerate(phrases.values())]))
    matched = F.array_compact(F.array(*[F.when(F.get("shares", F.lit(i)).isNotNull(), notice.label) for i, notice in enumerate(notices)]))
    text_list = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        key, "n_words", F.aggregate("counts", F.lit(0), lambda a, x: a + x).cast("long").alias("n_base"),
        F.array_min("first").cast("long").alias("first_word"), F.array_max("last").cast("long").alias("last_word"),
        text_list(named).alias("base_labels"), text_list(F.concat(named, matched)).alias("labels"),
        F.coalesce(F.array_max("shares"), F.lit(0.0)).alias("score"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return scan(read_table(spark, folder, "documents"), "doc_id")
