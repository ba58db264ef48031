"""Sources and sinks: round trips through CSV, JSON Lines and JSON array files."""

import glob
import os

import pytest

from lodestar.schemas import CLEAN_COLUMNS
from lodestar.sinks.files import sink_csv, sink_csv_report, sink_raw_json

# Made-up clean-file rows with commas, quotes, a newline, emoji, NA, outer spaces and 120.0.
CLEAN = [
    ("p1", 'Bar, "The" Place', "4.5", "120.0", "10.5", "106.25", " 1 Road ", "['Cafe', \"Men's club\"]"),
    ("p2", "Line\nbreak ☕", "", "", "", "", "", ""),
    ("p3", "NA", "0", "0", "1", "2", "x", "[]"),
]


def _clean(spark):
    return spark.createDataFrame(CLEAN, ", ".join(f"{c} string" for c in CLEAN_COLUMNS))


def _first_bytes(path, n):
    part = sorted(glob.glob(os.path.join(path, "part-*")))[0]
    with open(part, "rb") as fh:
        return fh.read(n)


def test_report_csv_has_crlf_and_no_bom(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    sink_csv_report(_clean(spark).select("place_id", "rating"), path)
    head = _first_bytes(path, 40)
    assert not head.startswith("\ufeff".encode("utf-8"))
    assert head.startswith(b"place_id,rating\r\n")


# Made-up elements whose strings hold what else marks the structure of JSON.
TRICKY = [{"place_id": '}{"][', "name": "back\\slash\\"}, {"place_id": "\\\"}", "name": "☕ } ,{"}, {},
          {"place_id": "n", "geometry": {"lat": 1.5, "lng": 2.5}, "types": ["a}", "[b"], "reviews": [{"text": "x" * 300}]}]


@pytest.mark.parametrize("indent", [None, 2])
@pytest.mark.parametrize("block", [25, 1000])
def test_one_json_array_is_read_by_several_tasks(spark, scratch_dir, indent, block):
    import json
    from lodestar.sources.json_arrays import array_elements
    path = os.path.join(scratch_dir, "array.json")
    wanted = TRICKY * 3
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(wanted, fh, indent=indent, ensure_ascii=False)
    size = os.path.getsize(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert spark.read.text(path, lineSep="}").rdd.getNumPartitions() >= min(8, size // block)
        got = [json.loads(r["value"]) for r in array_elements(spark, path).collect()]
        assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, wanted))
        whole = open(path, encoding="utf-8").read()
        for broken in (whole[:-1], whole[:len(whole) // 2], whole[1:], whole.rstrip("]").rstrip() + ",]", "", "[1, {}]", "{}"):
            with open(path, "w", encoding="utf-8") as fh:
                fh.write(broken)
            with pytest.raises(Exception):
                array_elements(spark, path).collect()
        with open(path, "w") as fh:
            fh.write(" [ ]\n")
        assert array_elements(spark, path).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_parts_of_crossing_elements_are_found_without_the_whole_ones():
    import pyarrow as pa
    from lodestar.sources.json_arrays import _crossing_parts, _whole_elements
    # Made-up blocks of two files in one task, cut at braces: repeated and empty elements, a null, and a block within one element.
    blocks = [("a", 0, 0, 0, '[{"k": "}"}, {}, {"k": null}, {"k": null}, {"x": {"y": 1}'), ("a", 70, 0, 2, ', "z": {}'),
              ("a", 90, 0, 2, ', "k": "\\""}, {"☕": [{}]}, {}\n]}'), ("b", 0, 0, 0, "[]}")]
    rows = [(*block[:4], piece) for block in blocks for piece in block[4].split("}")[:-1]]
    names = ["file", "block", "inside", "depth", "value"]
    for size in (1, 3, len(rows)):
        some = [pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows[i:i + size]]) for i in range(0, len(rows), size)]
        some.insert(1, some[0][:0])
        whole = [r["value"] for batch in _whole_elements(iter(some)) for r in batch.to_pylist()]
        assert whole == [", {}", ', {"k": null}', ', {"k": null}', ', {"☕": [{}]}', ", {}"]
        parts = [tuple(r.values()) for batch in _crossing_parts(iter(some)) for r in batch.to_pylist()]
        assert parts == [("a", 0, 0, '[{"k": "}"}'), ("a", 0, 2, ', {"x": {"y": 1}'), ("a", 70, 2, ', "z": {}'),
                         ("a", 90, 0, ', "k": "\\""}'), ("a", 90, 2, "\n]}"), ("b", 0, 2, "[]}")]
