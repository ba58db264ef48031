"""Link documents whose word shingles overlap, and name the groups they form.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``PERCENT`` / 100.  The result is exact: a group is a
connected component of the link graph.

*Prefixes.*  Order a set's shingles by any order all sets share.  Linked sets of
``n`` shingles have at least ``t`` in common, so for every number ``m`` their first
``n - t + m`` shingles share ``m``.  A longer prefix must share more, which weeds
out pairs that agree by a passage only.

1. Copies with the same set become one class.
2. Shingles are ordered by hash.  A class none of whose prefixes could be matched
   by shingles that other classes hold leaves the search.
3. For the rest, the frequency of each shingle is known, and rare ones come
   first.  Each class picks its own ``m`` by the estimated cost of its candidates.
   A pair is compared only if it shares the smaller ``m`` of the two.
4. Each class is first compared with the most typical class among those that
   share its shingles.  In a large group of near copies this joins nearly all.  Then
   only pairs that are still apart are compared, and two texts near the same typical
   class only if they share what it lacks or fit it well enough.  So a group costs about
   its size and not its square.

Shingles and sets are compared by 64-bit hash.  A document with fewer than five
words has its whole sequence as its one shingle; null text and text without words
have none and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import maybe_listed, stored, text_of
from lodestar.llm.word_hash import WHITE_SPACE, mixed, window_hashes, word_hashes
from lodestar.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
# Shared shingles asked for in the first, hash-ordered prefix, per hundred of the set.
FIRST_MATCHES_PERCENT = 10
MAX_MATCHES = 16
# Cost of comparing two sets, in shingles read.
COMPARE_COST = 50
# A set this similar to its head is described by what it holds beyond the head.
NEAR_PERCENT = 60

SIMILAR = f"100 * common >= {PERCENT} * union"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, worked out for some hundred texts at a time."""
    for at in range(0, len(texts), 500):
        words, bounds = word_hashes(texts.slice(at, 500), WHITE_SPACE)
        runs = window_hashes(words, SHINGLE_WORDS)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(runs[a:b - SHINGLE_WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield window_hashes(words[a:b], b - a) if b > a else words[:0]


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total])).view(np.int64)[0])


def needed(n):
    """Shingles that a set of ``n`` shares with any set it links to."""
    return -(-PERCENT * n // 100)


def name_sets(documents: DataFrame) -> DataFrame:
    """One row per document: its set's size and name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_name(s)) for s in shingle_sets(batch.column("text"))]
            sizes, names = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["doc_id", "n", "name"])

    return documents.select("doc_id", text_of().alias("text")).mapInArrow(run, "doc_id long, n long, name long")


def first_prefixes(documents: DataFrame) -> DataFrame:
    """The hash-ordered prefix of every set: columns ``name``, ``shingle`` and ``wanted`` matches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies within a task
        for batch in batches:
            names, wants, prefixes = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                name, n = set_name(shingles), len(shingles)
                if n and name not in done:
                    done.add(name)
                    matches = max(1, n * FIRST_MATCHES_PERCENT // 100)
                    prefixes.append(shingles[:n - needed(n) + matches])
                    names.append(name)
                    wants.append(matches)
            sizes = [len(p) for p in prefixes]
            shingle = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
            for a in range(0, len(shingle), 100_000):
                part = slice(a, a + 100_000)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.array(names, np.int64), sizes)[part]), pa.array(shingle[part]),
                    pa.array(np.repeat(np.array(wants, np.int32), sizes)[part])], ["name", "shingle", "wanted"])

    return documents.select(text_of().alias("text")).mapInArrow(run, "name long, shingle long, wanted int")


def possible_links(documents: DataFrame) -> DataFrame:
    """Names of the sets that other sets match often enough for a link."""
    holders = Window.partitionBy("shingle")
    spread = first_prefixes(documents).repartition("shingle").dropDuplicates(["shingle", "name"])
    shared = spread.withColumn("holders", F.count(F.lit(1)).over(holders)).filter("holders > 1")
    return shared.groupBy("name").agg(F.count(F.lit(1)).alias("found"), F.max("wanted").alias("wanted")).filter(
        "found >= wanted").select("name")


def full_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole shingle sets of the documents in ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                    ["id", "n", "shingles"])

    texts = documents.select(F.col("doc_id").alias("id"), text_of().alias("text"))
    chosen = maybe_listed(texts, ids, "id").filter("listed").drop("listed").join(ids, "id", "left_semi")
    return chosen.mapInArrow(run, "id long, n long, shingles array<long>").dropDuplicates(["id"])


def adaptive_prefixes(sets: DataFrame) -> DataFrame:
    """Rare-first prefixes of a length each set chooses: ``id``, ``n``, ``shingle`` and required ``matches``.

    ``at`` is the shingle's place among those of the set that other sets hold too,
    and ``after`` is how many of these follow it.

    The larger set of a pair has at least ``PERCENT`` of its shingles in common with
    the other, the smaller one more.  ``short`` marks the shingles that are enough
    for a set as the smaller of two.
    """
    postings = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    shared = postings.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).filter("holders > 1")
    lists = shared.groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    # Shingles that no other set holds come first of all, so they only use up prefix length.
    spare = F.size("shared") - F.ceil(F.lit(PERCENT) * F.col("n") / 100).cast("int")
    spare_short = F.size("shared") - F.ceil(F.lit(2 * PERCENT) * F.col("n") / (100 + PERCENT)).cast("int")
    able = lists.withColumn("spare", spare).withColumn("spare_short", spare_short).filter("spare >= 0")

    def cost(matches: Column) -> Column:
        short = F.slice("shared", 1, F.greatest(F.lit(0), F.col("spare_short") + matches))
        read = F.aggregate(short, F.lit(0.0), lambda a, x: a + x["holders"])
        return F.struct((read + COMPARE_COST * read / matches).alias("cost"), matches.alias("matches"))

    most = F.least(F.lit(MAX_MATCHES), F.size("shared") - F.col("spare"))
    options = F.filter(F.array(*map(F.lit, (1, 2, 4, 8, MAX_MATCHES))), lambda m: m <= F.greatest(most, F.lit(1)))
    chosen = able.withColumn("matches", F.array_min(F.transform(options, cost))["matches"])
    as_smaller = F.col("spare_short") + F.col("matches")
    prefix = F.slice("shared", 1, F.col("spare") + F.col("matches"))["shingle"]
    listed = chosen.select("id", "n", "matches", as_smaller.alias("as_smaller"), F.size("shared").alias("held"),
                           F.posexplode(prefix).alias("at", "shingle"))
    return listed.select("id", "n", "matches", "shingle", (F.col("n") - F.col("held")).alias("own"), "at", (F.col("held") - F.col("at") - 1).alias("after"),
                         (F.col("at") < F.col("as_smaller")).alias("short"))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (columns a, b) with both whole sets, their shingles in ``common`` and in the ``union``."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("left", "right")))
    return both.withColumn("union", F.size("left") + F.size("right") - F.col("common"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose whole sets are similar enough."""
    return compared(pairs, sets).filter(SIMILAR).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links``.

    Each round an id takes the smallest component among its neighbours, then the
    component of that component.  The rounds needed grow with the logarithm of
    the longest path in practice.
    """
    edges = stored(links.union(links.select("b", "a")).distinct().toDF("id", "other"), "link-edges")
    labels = stored(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "link-labels")
    while True:
        near = edges.join(labels.toDF("other", "seen"), "other").groupBy("id").agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "seen").alias("next"))
        jump = labels.toDF("next", "beyond")
        moved = stored(lower.join(jump, "next", "left").select(
            "id", "component", F.least("next", "beyond").alias("next")), "link-labels")
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.filter("next < component").isEmpty():
            return labels


def _similar_size(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def head_pairs(prefixes: DataFrame) -> DataFrame:
    """Each set with the one that heads most of its shingles' lists.

    The set with the fewest shingles of its own comes first: in a group of near
    copies that is the text the others were made from, or close to it.
    """
    heads = prefixes.groupBy("shingle").agg(F.min(F.struct("own", "id", "n")).alias("head"))
    votes = prefixes.join(heads, "shingle").filter((F.col("id") != F.col("head.id")) & _similar_size(F.col("n"), F.col("head.n")))
    counted = votes.groupBy("id", F.col("head.id").alias("head")).agg(F.count(F.lit(1)).alias("votes"))
    return counted.groupBy(F.col("id").alias("a")).agg(F.max_by("head", "votes").alias("b"))


def beyond_heads(heads: DataFrame) -> DataFrame:
    """Postings of the shingles that a set holds beyond its head, where others with that head hold them too."""
    own = heads.select("id", "n", "head", "with_head", F.explode("beyond").alias("shingle")).withColumn(
        "shingle", F.xxhash64("head", "shingle"))
    shared = own.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1").select("shingle")
    return own.join(shared, "shingle").select(
        "*", F.lit(1).alias("matches"), F.lit(0).alias("at"), F.col("n").alias("after"), F.lit(True).alias("short"), F.lit(True).alias("outer"))


def apart_pairs(prefixes: DataFrame, groups: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs in different groups that share enough prefix shingles.

    In each shingle's list the largest group is set against the others; members of
    that group are never paired with each other.  The smaller set of a pair must
    hold the shingle in its short prefix.

    Two sets near the same head share at most as much of it as either has.  Where that is
    too little for a link, they must share a shingle beyond the head, and only such
    shingles pair them.
    """
    inner = prefixes.drop("own").join(heads.select("id", "head", "with_head"), "id", "left").withColumn("outer", F.lit(False))
    placed = stored(inner.unionByName(beyond_heads(heads)).join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "link-prefixes")
    sizes = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component"))["component"].alias("largest"),
                                           F.count(F.lit(1)).alias("groups")).filter("groups > 1").drop("groups")
    lists = placed.join(largest, "shingle").withColumn("outside", F.col("component") != F.col("largest"))
    smaller = lists.filter("short").select("shingle", "outside", *[
        F.col(c).alias(f"small_{c}") for c in ("id", "n", "matches", "component", "at", "after", "head", "with_head")])
    # What stands before and after a common shingle bounds what the two sets can share.
    reach = F.least("at", "small_at") + 1 + F.least("after", "small_after")
    enough = lambda common: (100 + PERCENT) * common >= PERCENT * (F.col("n") + F.col("small_n"))
    need_more = F.coalesce((F.col("head") == F.col("small_head")) & ~enough(F.least("with_head", "small_with_head")), F.lit(False))
    fits = ((F.struct("small_n", "small_id") < F.struct("n", "id")) & _similar_size(F.col("n"), F.col("small_n"))
            & (F.col("component") != F.col("small_component")) & enough(reach) & (need_more == F.col("outer")))
    pair = smaller.filter("outside").drop("outside").join(lists, "shingle").filter(fits).drop("outside").unionByName(
        smaller.filter("not outside").drop("outside").join(lists.filter("outside"), "shingle").filter(fits).drop("outside"))
    counted = pair.groupBy(F.col("id").alias("a"), F.col("small_id").alias("b")).agg(
        F.count(F.lit(1)).alias("common"), F.min(F.least("matches", "small_matches")).alias("matches"))
    return counted.filter("common >= matches").select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document."""
    named = stored(name_sets(documents), "link-names")
    classes = named.filter("n > 0").groupBy("name").agg(F.min("doc_id").alias("id"))
    ids = classes.join(possible_links(documents), "name").select("id")
    sets = stored(full_sets(documents, ids), "link-sets")
    prefixes = stored(adaptive_prefixes(sets), "link-prefixes")
    near = compared(head_pairs(prefixes), sets).filter(100 * F.col("common") >= NEAR_PERCENT * F.col("union"))
    heads = stored(near.select(F.col("a").alias("id"), F.col("b").alias("head"), F.size("left").cast("long").alias("n"), "common", "union",
                               F.col("common").alias("with_head"), F.array_except("left", "right").alias("beyond")), "link-heads")
    first = heads.filter(SIMILAR).select(F.col("id").alias("a"), F.col("head").alias("b"))
    rest = stored(linked(apart_pairs(prefixes, components(first), heads), sets), "links")
    groups = classes.join(components(first.union(rest)), "id").select("name", "component")
    return named.join(classes, "name", "left").join(groups, "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that have a near copy with a smaller id."""
    copies = stored(near_duplicates(documents.select("doc_id", "text")).filter("component_id < doc_id").select("doc_id"), "link-copies")
    rows = maybe_listed(documents.select(F.col("doc_id").alias("row_id"), F.struct("*").alias("row")), copies.toDF("row_id"), "row_id")
    unsure = rows.filter("listed").join(copies, F.col("row_id") == F.col("doc_id"), "left_anti")
    return rows.filter("not listed").unionByName(unsure).select("row.*")
