"""Publish tables to the Spark catalog under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstar.session import output_root


def publish_table(df: DataFrame, name: str, database: str | None = None) -> int:
    """Save ``df`` as catalog table ``name``, replacing any earlier version.

    The files lie in a folder of their own under the output folder, so that a
    session whose catalog forgot the table can publish it again. Returns the
    rows written, observed during the write.
    """
    full_name = f"{database}.{name}" if database else name
    obs = Observation(f"publish_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet").option(
        "path", f"{output_root(df.sparkSession)}/published/{full_name}").saveAsTable(full_name)
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet at ``path``, replacing earlier output; returns rows written."""
    obs = Observation(f"parquet_{abs(hash(path))}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])
