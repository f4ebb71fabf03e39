"""Records that differ only in nulls, and landed bodies that are almost JSON."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.operators.quality import duplicate_profile
from shopstar.sources.api_pages import landed_schema_report, quarantine_bad_pages

GOOD = '{"carts": [{"id": 7, "userId": null, "note": "x"}], "total": 1}'


@pytest.mark.parametrize(("schema", "a", "b"), [
    ("id long, x double, y double", (1, 7.0, None), (1, None, 7.0)),
    ("id long, x array<long>", (1, None), (1, [])),
    ("id long, x timestamp_ntz", (1, dt.datetime(2025, 1, 1)), (1, dt.datetime(2025, 1, 1, 0, 0, 0, 543))),
    ("id long, x array<struct<p:timestamp>>", (1, [(dt.datetime(2025, 1, 1),)]), (1, [(dt.datetime(2025, 1, 1, 0, 0, 0, 1),)])),
    ("id long, x array<struct<p:long,q:long>>", (1, [(5, None)]), (1, [(None, 5)])),
])
def test_nulls_tell_records_apart(spark, schema, a, b):
    found = duplicate_profile(spark.createDataFrame([a, b, a], schema), "t").first()
    assert (found.identical_repeats, found.conflicting_ids) == (1, 1)


def test_almost_json_is_quarantined(spark):
    # Made-up damage to a good body.
    bad = [GOOD + " tail", GOOD + "}", GOOD.replace('"', "'"), GOOD.replace("7", "NaN"), GOOD.replace("7", "007"), f"{GOOD},{GOOD}", "", None]
    pages = spark.createDataFrame([(i, "carts", i, 200, body) for i, body in enumerate([GOOD, *bad])], "page_id long, collection string, skip long, status int, body string")
    pages = pages.withColumn("fetched_at", F.lit("2026-07-01").cast("timestamp_ntz"))
    assert sorted((r.page_id, r.reason) for r in quarantine_bad_pages(pages).collect()) == [(i, "malformed") for i in range(1, len(bad) + 1)]
    report = {r.field: (r.records, r.nulls, r.text_values, r.declared) for r in landed_schema_report(pages).collect()}
    assert report == {"id": (1, 0, 0, True), "userId": (1, 1, 0, True), "note": (1, 0, 1, False)}
