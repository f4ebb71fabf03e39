"""Property checks of the column functions against plain Python and NumPy."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.functions.money import line_amounts
from shopstar.functions.text import lenient_double

prices = st.one_of(st.none(), st.floats(min_value=-1000, max_value=100000, allow_nan=False).map(lambda x: round(x, 2)))
quantities = st.one_of(st.none(), st.integers(min_value=-5, max_value=500))
discounts = st.one_of(st.none(), st.floats(min_value=0, max_value=30, allow_nan=False).map(lambda x: round(x, 2)))


def _numpy_amounts(p, q, d):
    if p is None or q is None:
        return None, None, None
    gross = float(np.round(np.float64(p) * np.float64(q), 2))
    if d is None:
        return gross, None, None
    disc = float(np.round(np.float64(gross) * np.float64(d) / 100.0, 2))
    return gross, disc, float(np.round(np.float64(gross) - np.float64(disc), 2))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(prices, quantities, discounts), min_size=1, max_size=300))
def test_line_amounts_match_numpy_rounding(spark, rows):
    df = spark.createDataFrame(rows, "p double, q bigint, d double")
    amounts = line_amounts(F.col("p"), F.col("q"), F.col("d"))
    got = df.select("p", "q", "d", *[c.alias(n) for n, c in amounts.items()]).collect()
    for r in got:
        expected = _numpy_amounts(r["p"], r["q"], r["d"])
        actual = tuple(None if v is None else float(v) for v in (r["valor_bruto"], r["valor_desconto"], r["valor_liquido"]))
        assert actual == expected, (r, expected)


_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(chr(c) for c in range(0x2000, 0x200B))

texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,-+eE aNn/\t\u3000\u00a0", max_size=12),
    st.from_regex(_NUMBER, fullmatch=True),
)


def _python_parse(s):
    if s is None:
        return None
    t = s.strip(_SPACE)
    return float(t) if _NUMBER.fullmatch(t) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=300))
def test_lenient_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["v"] for r in df.select(lenient_double(F.col("s")).alias("v")).collect()]
    assert got == [_python_parse(v) for v in values]
