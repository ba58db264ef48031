"""Files per search, and place periods built up in batches."""

import os
import random
import uuid

import pytest

from lodestar.jobs import markets
from lodestar.operators.periods import VERSION_COLUMNS, place_periods, place_versions
from lodestar.plans.searches import reports_per_search


def test_periods_do_not_depend_on_the_order_of_batches(spark):
    # Made-up versions of two places with late, repeated and returning details.
    pick = random.Random(3)
    rows = [(p, t, pick.choice("ab"), pick.choice(["A", "B"]), None, 1, None, pick.choice([None, ["x"], ["x", None]]))
            for p in "pq" for t in range(9) for _ in range(pick.randrange(1, 3))]
    ddl = "placeId string, scrapedAt int, runId string, title string, totalScore double, reviewsCount long, address string, categories array<string>"
    want = sorted(map(str, place_periods(place_versions(spark.createDataFrame(rows, ddl))).collect()))
    held = spark.createDataFrame([], ddl)
    pick.shuffle(rows)
    for at in range(0, len(rows), 8):
        held = spark.createDataFrame(place_versions(held.unionByName(spark.createDataFrame(rows[at:at + 8], ddl))).collect(), ddl)
    assert sorted(map(str, place_periods(held.select(*VERSION_COLUMNS)).collect())) == want


def test_a_rerun_leaves_the_dimension_unchanged(spark, sf0001):
    database = f"periods_{uuid.uuid4().hex[:8]}"
    first = sorted(map(str, markets.place_periods(spark, sf0001, database).collect()))
    assert sorted(map(str, markets.place_periods(spark, sf0001, database).collect())) == first
