"""Rank places within a category by rating, then review count.

A naive ``rank().over(Window.partitionBy(category))`` sends a whole category
to one task and sorts it there; a category holding a third of all rows would
make that one task the job.  A place's rank depends only on its
(category, rating, count) triple, so the ranking runs in three steps:

1. aggregate rows to distinct triples with their row counts -- a partial
   aggregation, so every map task ships at most one row per triple;
2. rank the triples within their category (``ranks_in_key``): the triples are
   range-partitioned on (category, rating, count), so even a category with
   very many distinct pairs is split over several tasks, ranked within each
   part and shifted by the counts of the category's earlier parts;
3. join every row back to its triple's rank with a null-safe equi-join.
   Adaptive execution broadcasts the triple table when its measured size is
   under the broadcast threshold and otherwise splits skewed join partitions.

Dense rank is the rank among distinct triples; a gapped rank is one plus the
number of rows in strictly better triples, i.e. the running row count.  Ties
are never broken by another column, so equal pairs share a rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.sequence import ranks_in_key

RANK_METHODS = ("dense", "gapped")


def _order(rating: str, count: str) -> list[Column]:
    # Descending with NULL after every value, the order both SQL paths use.
    return [F.col(rating).desc_nulls_last(), F.col(count).desc_nulls_last()]


def rank_places(df: DataFrame, key: str = "category", method: str = "dense",
                rating: str = "rating", count: str = "user_ratings_total",
                out: str = "rating_rank", max_rank: int | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the rank of each row within ``key`` by rating, then count.

    ``method`` is 'dense' (ties share a rank, no gaps) or 'gapped' (ties share
    a rank and the next rank skips).  Columns of string type are compared as
    text, bytewise, which is how an all-text table sorts numbers.  NULL keys
    form one group.  With ``max_rank`` only rows ranked at most that are kept,
    and the cut is made on the small triple table before the join.
    """
    if method not in RANK_METHODS:
        raise ValueError(f"method must be one of {RANK_METHODS}, not {method!r}")
    triples = df.groupBy(key, rating, count).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = ranks_in_key(triples, key, _order(rating, count), "_rows", partitions)
    ranked = ranks.select(key, rating, count,
                          F.col("_dense" if method == "dense" else "_gapped").alias(out))
    if max_rank is not None:
        ranked = ranked.where(F.col(out) <= max_rank)
    r = ranked.select(F.col(key).alias("_k"), F.col(rating).alias("_r"),
                      F.col(count).alias("_c"), F.col(out))
    cond = (df[key].eqNullSafe(r["_k"]) & df[rating].eqNullSafe(r["_r"])
            & df[count].eqNullSafe(r["_c"]))
    return df.join(r, cond, "inner").drop("_k", "_r", "_c")


def rank_places_window(df: DataFrame, key: str = "category", method: str = "dense",
                       rating: str = "rating", count: str = "user_ratings_total",
                       out: str = "rating_rank") -> DataFrame:
    """The direct window form of ``rank_places``; one task sorts each category.

    Kept for small inputs and as the definition ``rank_places`` must agree with.
    """
    w = Window.partitionBy(key).orderBy(*_order(rating, count))
    fn = F.dense_rank() if method == "dense" else F.rank()
    return df.withColumn(out, fn.over(w).cast("bigint"))


def sort_ranked(df: DataFrame, key: str = "category", rank: str = "rating_rank",
                tie: str = "place_id") -> DataFrame:
    """Sort by category (NULL first, bytewise), then rank, then place id.

    The sort range-partitions on all three keys, so a large category is spread
    over many tasks.
    """
    return df.orderBy(F.col(key).asc_nulls_first(), F.col(rank).asc(), F.col(tie).asc())


def preview_ranked(df: DataFrame, n: int = 20, key: str = "main_type",
                   rank: str = "rating_rank", tie: str = "place_id") -> DataFrame:
    """The first ``n`` rows of the ranking in (key, rank, place id) order.

    The limit is global, not per group; it plans as a top-k that keeps ``n``
    rows per task instead of sorting everything.
    """
    return sort_ranked(df, key, rank, tie).limit(n)


def top_places(df: DataFrame, k: int = 20, key: str = "category") -> DataFrame:
    """Rows within the first ``k`` dense ranks of their category; ties at k all kept."""
    return rank_places(df, key=key, method="dense", max_rank=k)
