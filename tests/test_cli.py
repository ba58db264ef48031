"""The command line finds jobs by name and replaces output only when asked."""

import os

import pytest

from lodestar.__main__ import find_job, main


def test_find_job():
    assert find_job("dense_rank_by_category").__name__ == "dense_rank_by_category"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("_typed_clean")


def test_output_is_replaced_only_on_request(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    main(["count_missing", sf0001, "--output", out])
    with pytest.raises(Exception):
        main(["count_missing", sf0001, "--output", out])
    main(["count_missing", sf0001, "--output", out, "--replace"])
    assert spark.read.parquet(out).count() == 1
