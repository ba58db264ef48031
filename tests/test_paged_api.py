"""The paged API source, offline: file URLs and captured responses stand in for HTTP."""

import json
import os

import pytest

from lodestar.plans.indicators import land_indicator
from lodestar.sources.paged_api import read_paged_api, split_pages


def _page(meta, records):
    return json.dumps([meta, records])


def _write_pages(root, indicator, pages):
    os.makedirs(os.path.join(root, indicator), exist_ok=True)
    for number, body in pages.items():
        with open(os.path.join(root, indicator, f"{number}.json"), "w") as fh:
            fh.write(body)


def _read(spark, root, indicators, **kw):
    url = "file://" + root + "/{indicator}/{page}.json"
    return read_paged_api(spark, url=url, indicators=indicators, **kw)


@pytest.mark.parametrize("counts,parts", [([10], 3), ([2], 8), ([1] * 12, 4), ([5, 1, 9, 1], 2), ([3, 3], 1), ([], 4)])
def test_split_pages_covers_pages_once_within_the_limit(counts, parts):
    wanted = {f"I{i}": count for i, count in enumerate(counts)}
    runs = split_pages(wanted, parts, {name: "first" for name in wanted})
    pages = [(r.indicator, p) for run in runs for r in run.ranges for p in range(r.first, r.last + 1)]
    assert pages == [(name, p) for name, count in wanted.items() for p in range(1, count + 1)]
    assert all((r.first_body == "first") == (r.first == 1) for run in runs for r in run.ranges)
    assert len(runs) == min(parts, sum(counts))


def test_reads_every_page_once_with_capped_partitions(spark, scratch_dir):
    # Made-up API pages.
    records = [{"date": str(2000 + i), "value": i} for i in range(5)]
    _write_pages(scratch_dir, "A", {p: _page({"page": p, "pages": 5}, [records[p - 1]]) for p in range(1, 6)})
    _write_pages(scratch_dir, "B", {1: _page({"page": 1}, records)})
    df = _read(spark, scratch_dir, "A,B", max_concurrency=2)
    assert df.rdd.getNumPartitions() == 2
    got = sorted((r["indicator_code"], r["page"]) for r in df.collect())
    assert got == [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("A", 5), ("B", 1)]
    landed, _ = land_indicator(df)
    assert landed.count() == 10


def test_missing_later_page_fails(spark, scratch_dir):
    _write_pages(scratch_dir, "A", {1: _page({"pages": 3}, [{"v": 1}]), 2: _page({"pages": 3}, [{"v": 2}])})
    with pytest.raises(Exception):
        _read(spark, scratch_dir, "A").collect()


def test_bad_first_page_gives_no_rows_and_bad_later_page_fails(spark, scratch_dir):
    # Made-up responses: an error object as page 1, and a truncated later page.
    _write_pages(scratch_dir, "E", {1: json.dumps([{"message": [{"value": "Invalid"}]}])})
    _write_pages(scratch_dir, "M", {1: _page({"pages": 2}, [{"v": 1}]), 2: '[{"pages": 2}, [{"v": '})
    landed, _ = land_indicator(_read(spark, scratch_dir, "E"))
    assert landed.count() == 0
    with pytest.raises(Exception):
        land_indicator(_read(spark, scratch_dir, "M"))[0].collect()


def test_captured_pages_come_as_runs_within_the_limit(spark):
    from lodestar.sources.captured import replay_pages
    # Made-up captures: two indicators of 30 and 3 pages, some responses captured twice.
    rows = [(c, p, _page({"pages": n}, [p])) for c, n in (("A", 30), ("B", 3)) for p in range(1, n + 1)]
    captured = spark.createDataFrame(rows + rows[:5], "indicator_code string, page int, body string")
    pages = replay_pages(captured, max_concurrency=3)
    runs = [[(r["indicator_code"], r["page"]) for r in part] for part in pages.rdd.glom().collect()]
    assert len(runs) <= 3 and sorted(sum(runs, [])) == [(c, p) for c, p, _ in rows]
    ends = sorted((min(run), max(run)) for run in runs if run)
    assert all(a[1] < b[0] for a, b in zip(ends, ends[1:]))


def test_captured_replay_failures(spark):
    from lodestar.sources.captured import replay_pages
    ddl = "indicator_code string, page int, body string"
    # Made-up captures: page 2 of 3 missing; then page 2 captured twice with different bodies.
    gap = spark.createDataFrame([("A", 1, _page({"pages": 3}, [1])), ("A", 3, _page({}, [3]))], ddl)
    with pytest.raises(Exception):
        replay_pages(gap).collect()
    clash = spark.createDataFrame([("A", 1, _page({"pages": 2}, [1])), ("A", 2, _page({}, [2])),
                                   ("A", 2, _page({}, [9]))], ddl)
    with pytest.raises(Exception):
        replay_pages(clash).collect()
    empty_first = spark.createDataFrame([("A", 1, _page({"pages": 5}, []))], ddl)
    assert replay_pages(empty_first, need_records_first=True).count() == 1


def test_page_count_written_as_text(spark, scratch_dir):
    from lodestar.sources.captured import replay_pages
    from lodestar.sources.paged_api import meta_pages
    # Made-up captures whose meta gives the page count as a string.
    first = '[{"page": 1, "pages": "2"}, [{"v": 1}]]'
    rows = [("A", 1, first), ("A", 2, '[{"page": 2, "pages": "2"}, [{"v": 2}]]')]
    df = spark.createDataFrame(rows, "indicator_code string, page int, body string")
    assert sorted(r["page"] for r in replay_pages(df).collect()) == [1, 2]
    assert meta_pages(first) == 2
