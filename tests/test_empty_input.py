"""Every job accepts empty tables and gives empty (or zero) results rather than failing."""

import inspect
import os

import pytest

from shopstar.plans import analytics, feed, orders, pages, quality, reports, reviews, star, streams
from shopstar.schemas import RAW_TABLES


def _jobs():
    jobs = {}
    for module in (reports, star, quality, feed, reviews, streams, analytics, pages, orders):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            returns_frame = inspect.signature(fn).return_annotation == "DataFrame"
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if returns_frame and takes_folder and rest_optional:
                jobs[name] = fn
    return jobs


JOBS = _jobs()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


ONE_ROW = {"sales_summary", "validation_report", "count_invalid_quantity", "count_negative_price",
           "count_orphan_customers", "count_orphan_products"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    if name in ONE_ROW:
        assert len(rows) == 1 and all(v in (0, None) for v in rows[0])
    elif name in ("build_star_model", "build_star_from_pages", "publish_star_tables", "write_star_csv",
                  "duplicate_records_report"):
        assert all(v == 0 for r in rows for v in list(r)[1:])
    elif name != "column_quality_profile":
        assert rows == []
