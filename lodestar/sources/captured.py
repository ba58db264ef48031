"""Replay captured API responses as the paged source would return them.

Captured responses are rows (indicator_code, page, body).  Replaying them
gives, for every indicator, pages 1..count where count is page 1's
``meta.pages`` (1 when absent or when page 1 is not a ``[meta, records]``
array), exactly as ``read_paged_api`` does against a live API, but as one
Spark plan: responses are deduplicated per page, the page plan is derived
from page 1 and joined back, and a missing or ambiguous page in range raises
when the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.envelope import parsed_body, page_records


def _page_count(body, need_records: bool):
    doc = parsed_body(body)
    is_envelope = F.coalesce(F.size(F.try_variant_get(doc, "$", "array<variant>")), F.lit(0)) >= 2
    pages = F.try_variant_get(doc, "$[0].pages", "int")
    count = F.when(is_envelope & (pages >= 1), pages).otherwise(F.lit(1))
    if need_records:
        has_records = F.coalesce(F.size(page_records(body)), F.lit(0)) > 0
        count = F.when(has_records, count).otherwise(F.lit(1))
    return count


def replay_pages(captured: DataFrame, need_records_first: bool = False, max_concurrency: int | None = None) -> DataFrame:
    """Pages 1..count of every captured indicator: (indicator_code, page, body).

    Exact repeats are one response.  A page in range with no response, or
    with differing bodies, fails the job.  With ``need_records_first`` nothing
    past a first page without records is read.  With ``max_concurrency`` the pages
    come as at most that many runs of indicator and page, one partition each.
    """
    per_page = captured.groupBy("indicator_code", "page").agg(
        F.min("body").alias("body"), (F.min("body") != F.max("body")).alias("_differ"), F.lit(True).alias("_found"))
    first = per_page.groupBy("indicator_code").agg(F.max(F.when(F.col("page") == 1, F.col("body"))).alias("_first"))
    plan = first.select("indicator_code",
                        F.explode(F.sequence(F.lit(1), _page_count(F.col("_first"), need_records_first)))
                        .alias("page"))
    joined = plan.join(per_page, on=["indicator_code", "page"], how="left")
    where = F.concat(F.lit(" for "), F.col("indicator_code"), F.lit(" page "), F.col("page").cast("string"))
    body = (F.when(F.col("_found").isNull(), F.raise_error(F.concat(F.lit("no response"), where)))
            .when(F.col("_differ"), F.raise_error(F.concat(F.lit("differing responses"), where)))
            .otherwise(F.col("body")))
    pages = joined.select("indicator_code", "page", body.alias("body"))
    return pages if max_concurrency is None else pages.repartitionByRange(max_concurrency, "indicator_code", "page")
