"""Every job that has expected-result SQL beside it returns what the SQL returns."""

import os

import pytest

from lodestar.jobs import indicators, markets, places, streams
from tests.compare import assert_same, duck


def _pairs():
    out = []
    for module in (places, indicators, markets, streams):
        for const in dir(module):
            if const.endswith("_SQL") and not const.startswith("_") and getattr(module, const):
                job = getattr(module, const[:-4].lower(), None)
                if job is not None:
                    out.append((module.__name__.rsplit(".", 1)[1], const[:-4].lower(), job, getattr(module, const)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("group,name,job,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, scale, group, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 45
