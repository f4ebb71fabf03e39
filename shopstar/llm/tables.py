"""Read the text tables of a data folder and keep callers' columns apart from an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``<name>.parquet``) under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(table: DataFrame, name: str) -> str:
    """``name`` behind as many underscores as it takes to differ from every column of ``table``."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(table: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``table`` with neutral names for all columns but ``used``, and the columns that restore it.

    An operator that adds columns can then run on any table: selecting the
    returned columns from its result gives the caller's own columns back.
    """
    names = [name if name in used else f"_column_{place}" for place, name in enumerate(table.columns)]
    return table.toDF(*names), [F.col(now).alias(name) for now, name in zip(names, table.columns, strict=True)]
