"""Running totals over a table in a given order, without one task seeing all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.session import ScratchTables


def with_totals_before(df: DataFrame, order: list[Column], values: list[str], group: str, scratch: ScratchTables, name: str) -> DataFrame:
    """``df`` with ``<value>_before`` for each of ``values``: its sum over the group's earlier rows.

    ``group`` is a whole number without nulls and orders the rows before
    ``order`` does; values hold no nulls. Rows are dealt out by range, so a
    large group is split among tasks. Each task adds up its own part, and the
    sums of the parts, a row for each part and group, then shift the later ones.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, carried = TaskContext.get().partitionId(), None, [0] * len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).to_numpy()
            begins = np.r_[True, groups[1:] != groups[:-1]]
            start = np.maximum.accumulate(np.where(begins, np.arange(len(groups)), 0))
            columns = [pa.array(np.full(len(groups), part))]
            for k, value in enumerate(values):
                own = batch.column(value).to_numpy()
                before = np.cumsum(own) - own
                before = before - before[start]
                if groups[0] == last:
                    before[start == 0] += carried[k]
                carried[k] = before[-1] + own[-1]
                columns.append(pa.array(before))
            last = groups[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "_part", *(f"{v}_before" for v in values)])

    schema = df.limit(0).withColumn("_part", F.lit(0).cast("long"))
    for value in values:
        schema = schema.withColumn(f"{value}_before", F.col(value))
    ordered = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    # Written, as range bounds are drawn anew each time they are computed.
    parts = scratch.put(ordered.mapInArrow(add, schema.schema), name)
    sums = parts.groupBy(group, "_part").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(group, "_part", *(F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    return parts.join(shifts, [group, "_part"]).withColumns(
        {f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}).select(*df.columns, *(f"{v}_before" for v in values))
