"""Keep the latest scraped version of each place.

A place recurs across crawl runs.  The kept version has the greatest
scrapedAt, then the greatest runId; because that choice is a maximum, merging
is associative, commutative and idempotent: batches can arrive in any order,
late rows never replace newer ones, and merging the same rows twice changes
nothing.  The maximum is a partial aggregation, so a place with many versions
is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the place store, in order; the first three decide which version wins.
STORE_ORDER = ("scrapedAt", "runId")


def latest_versions(items: DataFrame, columns: list[str], key: str = "placeId") -> DataFrame:
    """One row per ``key``: the version with the greatest (scrapedAt, runId).

    Remaining ties are settled by comparing the other columns, so the result
    does not depend on input order.
    """
    rest = [c for c in columns if c not in (key, *STORE_ORDER)]
    best = F.max(F.struct(*[F.col(c) for c in (*STORE_ORDER, *rest)])).alias("_v")
    return (items.groupBy(key).agg(best)
            .select(F.col(key), *[F.col("_v")[c].alias(c) for c in (*STORE_ORDER, *rest)])
            .select(*columns))


def merge_versions(store: DataFrame | None, batch: DataFrame, columns: list[str],
                   key: str = "placeId") -> DataFrame:
    """Merge a batch of rows into the current store contents."""
    rows = batch.select(*columns)
    if store is not None:
        rows = store.select(*columns).unionByName(rows)
    return latest_versions(rows, columns, key)
