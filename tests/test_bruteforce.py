"""Jobs without expected-result SQL, checked against plain-Python versions on the real tables."""

import json
import math
import os
from collections import Counter
from datetime import datetime

import pytest

from lodestar.jobs import indicators as ind_jobs
from lodestar.jobs import places as place_jobs
from lodestar.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, datetime):
        return v.isoformat()
    return v


def _bag(rows):
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def _review(r):
    return {"author_name": r["name"], "rating": r["stars"], "text": r["text"], "time": r["publishedAtDate"]}


def _geometry(item):
    first = item["placeLocation"]
    if first is None or (first["lat"] is None and first["lng"] is None):
        return item["location"]
    return first


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_places(spark, scale):
    items = read_table(spark, _folder(scale), "crawl_items").collect()
    expect = [(i["placeId"], i["title"], i["totalScore"], i["reviewsCount"], _geometry(i), i["address"],
               i["categories"], [_review(r) for r in (i["reviews"] or [])]) for i in items]
    got = place_jobs.normalize_places(spark, _folder(scale)).collect()
    assert _bag(got) == _bag(expect)
    assert _bag(place_jobs.geometry_fallback(spark, _folder(scale)).collect()) == \
        _bag([(i["placeId"], _geometry(i)) for i in items])
    assert _bag(place_jobs.normalize_reviews(spark, _folder(scale)).collect()) == \
        _bag([(i["placeId"], [_review(r) for r in (i["reviews"] or [])]) for i in items])


def _instant(text):
    if text is None:
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp()
    except ValueError:
        return None


def _newest(reviews, n=5):
    def key(r):
        t = _instant(r["time"])
        return (t is None, -(t or 0), r["author_name"] is None, r["author_name"] or "",
                r["text"] is None, r["text"] or "", r["rating"] is None, r["rating"] or 0)
    return sorted(reviews or [], key=key)[:n]


@pytest.mark.parametrize("scale", SCALES)
def test_newest_reviews(spark, scale):
    raw = read_table(spark, _folder(scale), "raw_places").collect()
    expect = [(p["place_id"], [r.asDict() for r in _newest(p["reviews"])]) for p in raw]
    assert _bag(place_jobs.newest_reviews(spark, _folder(scale)).collect()) == _bag(expect)


@pytest.mark.parametrize("scale", SCALES)
def test_category_size_estimates(spark, scale):
    rows = read_table(spark, _folder(scale), "clean_places").collect()
    exact_rows, exact_ids = Counter(), {}
    for r in rows:
        cat = (r["types"] or "").translate({ord(c): None for c in '[]"'}).strip(" ")
        exact_rows[cat] += 1
        exact_ids.setdefault(cat, set()).add(r["place_id"])
    got = {r["category"]: r for r in place_jobs.category_size_approx(spark, _folder(scale)).collect()}
    assert set(got) == set(exact_rows)
    for cat, r in got.items():
        n = len(exact_ids[cat])
        assert r["rows"] == exact_rows[cat]
        tolerance = 0.02 if n < 100 else 0.10
        assert abs(r["approx_places"] - n) <= tolerance * n, (cat, n, r["approx_places"])


def _records(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return []
    if isinstance(doc, list) and len(doc) >= 2 and isinstance(doc[1], list):
        return doc[1]
    return []


@pytest.mark.parametrize("scale", SCALES)
def test_unnest_page_envelope(spark, scale):
    pages = read_table(spark, _folder(scale), "indicator_pages").collect()
    expect = [(p["indicator_code"], p["page"], i + 1, json.dumps(rec, sort_keys=True))
              for p in pages for i, rec in enumerate(_records(p["body"]))]
    got = [(r["indicator_code"], r["page"], r["position"], json.dumps(json.loads(r["record"]), sort_keys=True))
           for r in ind_jobs.unnest_page_envelope(spark, _folder(scale)).collect()]
    assert Counter(got) == Counter(expect)


def _ingest(pages):
    """Plain paging over captured responses: pages 1..meta.pages of each indicator."""
    responses = {}
    for p in pages:
        responses.setdefault((p["indicator_code"], p["page"]), set()).add(p["body"])
    out = []
    for code in sorted({c for c, _ in responses}):
        first = responses.get((code, 1))
        assert first is not None and len(first) == 1
        body = next(iter(first))
        records = _records(body)
        if not records:
            continue
        meta = json.loads(body)[0]
        count = int(meta.get("pages") or 1) if isinstance(meta, dict) else 1
        for page in range(1, count + 1):
            bodies = responses[(code, page)]
            assert len(bodies) == 1
            for i, rec in enumerate(_records(next(iter(bodies)))):
                out.append((code, page, i + 1, json.dumps(rec, sort_keys=True)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_indicator(spark, scale):
    expect = _ingest(read_table(spark, _folder(scale), "indicator_pages").collect())
    got = [(r["indicator_code"], r["page"], r["position"], json.dumps(json.loads(r["record"]), sort_keys=True))
           for r in ind_jobs.ingest_indicator(spark, _folder(scale)).collect()]
    assert Counter(got) == Counter(expect)


@pytest.mark.parametrize("scale", SCALES)
def test_raw_json_round_trip(spark, scale):
    original = read_table(spark, _folder(scale), "raw_places").collect()
    back = place_jobs.sink_raw_json(spark, _folder(scale)).collect()
    assert _bag(back) == _bag(original)
