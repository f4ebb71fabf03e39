"""Jobs over the landed API pages.

Pages that cannot be used are written to a quarantine table (under the
job's output folder unless one is given) so they can be refetched or
inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.plans.star import dataset_folder
from shopstar.sources import api_pages as ap
from shopstar.sources.catalog import write_parquet
from shopstar.sources.tables import read_api_pages


def _write_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    path = f"{out_dir or dataset_folder(spark, data_dir, 'pages')}/quarantine"
    write_parquet(ap.quarantine_bad_pages(read_api_pages(spark, data_dir)), path)
    return path


def read_json_envelope(spark: SparkSession, data_dir: str, collection: str = "products",
                       out_dir: str | None = None) -> DataFrame:
    """Typed records of one collection from the usable pages; unusable pages go to quarantine."""
    _write_quarantine(spark, data_dir, out_dir)
    return ap.read_json_envelope(read_api_pages(spark, data_dir), collection)


def quarantine_bad_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pages that contribute no records, with the reason, and return them."""
    return spark.read.parquet(_write_quarantine(spark, data_dir, out_dir))


def landed_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields the landed API records carry, how often, and whether the schema declares them."""
    return ap.landed_schema_report(read_api_pages(spark, data_dir))
