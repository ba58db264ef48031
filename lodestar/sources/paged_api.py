"""A Spark data source for paged JSON APIs such as the indicator API.

Each indicator is fetched as pages ``1..pages``.  Page 1 is fetched while the
read is planned, on the driver, because its ``meta.pages`` decides how many
pages exist; the pages of all indicators, one after the other, are then cut into
``max_concurrency`` equal runs, one input partition each, and fetched by executors
in parallel, so no more requests than that run at once.  Every page
body is returned exactly once, as text; unnesting records is a separate
DataFrame step (``lodestar.operators.envelope``).

Pages are fetched with GET from ``url``, a template with ``{indicator}``, ``{page}``
and ``{per_page}``; ``file:`` URLs work too.  HTTP errors raise; there is no retry, so
a failed task is retried by Spark.  Pages that were captured earlier are read by
``lodestar.sources.captured`` instead.

Options: ``indicators`` (comma-separated), ``url``, ``per_page`` (1000), ``timeout``
seconds (30), ``max_concurrency`` (4) and ``skip_empty_first`` (fetch nothing past a
first page without records).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "indicator_code string, page int, body string"


def meta_pages(body: str | None, need_records: bool = False) -> int:
    """``meta.pages`` of a ``[meta, records]`` body; 1 when absent or not such an array.

    With ``need_records`` a first page whose records are null or empty also
    counts as 1, so nothing past it is fetched.
    """
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return 1
    if need_records and not (isinstance(doc, list) and len(doc) >= 2
                             and isinstance(doc[1], list) and doc[1]):
        return 1
    if isinstance(doc, list) and len(doc) >= 2 and isinstance(doc[0], dict):
        pages = doc[0].get("pages")
        try:
            return max(int(pages), 1) if pages is not None else 1
        except (TypeError, ValueError):
            return 1
    return 1


def fetch_page(options: dict, indicator: str, page: int) -> str:
    from urllib.request import urlopen
    target = options["url"].format(indicator=indicator, page=page, per_page=int(options.get("per_page", 1000)))
    with urlopen(target, timeout=float(options.get("timeout", 30))) as response:
        return response.read().decode("utf-8")


@dataclass
class PageRange:
    indicator: str
    first: int
    last: int
    first_body: str | None = None  # page 1's body, already fetched while planning


@dataclass
class PageRanges(InputPartition):
    ranges: list[PageRange]


def split_pages(counts: dict[str, int], parts: int, firsts: dict[str, str]) -> list[PageRanges]:
    """Cut pages 1..count of every indicator, laid end to end, into at most ``parts`` equal runs."""
    total = sum(counts.values())
    parts = max(1, min(parts, total))
    ends = [total * (i + 1) // parts for i in range(parts)]
    out, held, start = [], [], 0
    for indicator, count in counts.items():
        page = 1
        while page <= count:
            last = min(count, page + ends[len(out)] - start - 1)
            held.append(PageRange(indicator, page, last, firsts.get(indicator) if page == 1 else None))
            start += last - page + 1
            page = last + 1
            if start == ends[len(out)]:
                out.append(PageRanges(held))
                held = []
    return out


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        indicators = [s.strip() for s in self.options.get("indicators", "").split(",") if s.strip()]
        if not indicators:
            raise ValueError("option 'indicators' is required")
        cap = int(self.options.get("max_concurrency", 4))
        # Page 1 of every indicator decides its page count; fetch them with at
        # most ``cap`` requests in flight.
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=max(1, cap)) as pool:
            firsts = dict(zip(indicators, pool.map(lambda ind: fetch_page(self.options, ind, 1), indicators)))
        need = self.options.get("skip_empty_first", "false").lower() == "true"
        counts = {ind: meta_pages(body, need) for ind, body in firsts.items()}
        return split_pages(counts, cap, firsts)

    def read(self, partition: PageRanges):
        for part in partition.ranges:
            for page in range(part.first, part.last + 1):
                known = page == 1 and part.first_body is not None
                yield part.indicator, page, part.first_body if known else fetch_page(self.options, part.indicator, page)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: one row per (indicator, page) body."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def read_paged_api(spark, **options):
    """Register the source and read it with ``options`` (see the module docstring).

    The source's module is pickled by value, so executors run it without the
    package being installed on them.
    """
    import sys
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api")
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, str(v))
    return reader.load()
