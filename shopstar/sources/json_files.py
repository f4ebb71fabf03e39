"""Landed JSON files of the shop's API, read with declared schemas.

Two layouts are accepted: envelope files (``{"<collection>": [records]}``,
one document per file, possibly spanning lines) and JSON Lines (one record
per line). Envelope documents are read whole by one task each, so large
collections should land as many files or as JSON Lines, which split.
Malformed input fails the read instead of turning into null records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.sources.api_pages import RECORD_SCHEMAS


def read_json_envelope_files(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Every record under ``collection`` in the envelope files at ``path``."""
    envelope = T.StructType([T.StructField(collection, T.ArrayType(RECORD_SCHEMAS[collection]))])
    docs = spark.read.schema(envelope).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return docs.select(F.inline(F.col(collection)))


def read_json_lines(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Records of ``collection`` stored one per line at ``path``."""
    return spark.read.schema(RECORD_SCHEMAS[collection]).option("mode", "FAILFAST").json(path)
