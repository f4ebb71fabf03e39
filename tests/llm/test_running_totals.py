import itertools

import numpy as np
from pyspark.sql import functions as F

from shopstar.llm.running_totals import with_totals_before
from shopstar.session import ScratchTables


def test_same_as_adding_up_in_order(spark):
    rng = np.random.default_rng(3)
    # Two thirds of the rows are in one group, and many keys repeat.
    rows = [(int(g), int(k), i, int(v)) for i, (g, k, v) in enumerate(zip(
        rng.choice([0, 1, 1, 1, 2, 7], 3000), rng.integers(0, 500, 3000), rng.integers(0, 9, 3000)))]
    df = spark.createDataFrame(rows, "g long, k long, i long, v long").repartition(5)
    out = with_totals_before(df, [F.desc("k"), F.asc("i")], ["v"], "g", ScratchTables(spark, "test"), "totals").collect()
    expected = {}
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r[0], -r[1], r[2])), key=lambda r: r[0]):
        total = 0
        for _, _, i, v in group:
            expected[i], total = total, total + v
    assert {r.i: r.v_before for r in out} == expected


def test_no_rows(spark):
    df = spark.createDataFrame([], "g long, v long")
    assert with_totals_before(df, [F.asc("v")], ["v"], "g", ScratchTables(spark, "test"), "totals").collect() == []
