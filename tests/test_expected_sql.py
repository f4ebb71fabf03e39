"""Every job that has expected SQL returns exactly the rows the SQL states."""

import pytest

from shopstar.plans import analytics, feed, orders, quality, reports, reviews, star, streams
from shopstar.plans.expected_sql import available, expected_sql
from tests.compare import assert_same
from tests.conftest import sf_dir

JOBS = {}
for module in (reports, star, quality, feed, reviews, streams, analytics, orders):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            JOBS.setdefault(name, fn)


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", available())
def test_matches_expected_sql(spark, name, data):
    job = JOBS[name]
    assert_same(job(spark, sf_dir(data)), sf_dir(data), expected_sql(name))
