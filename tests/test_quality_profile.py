"""Column null/blank profile against a plain-Python count."""

import os

import pyarrow.parquet as pq
import pytest

from shopstar.plans import quality
from shopstar.schemas import RAW_TABLES
from tests.conftest import sf_dir

# Unicode White_Space characters (what Java's (?U)\s matches).
WHITE_SPACE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_column_quality_profile(spark, data):
    expected = {}
    for table in ["products", "users", "carts"]:
        rows = pq.read_table(os.path.join(sf_dir(data), f"{table}.parquet")).to_pylist()
        for field in RAW_TABLES[table].fields:
            values = [r.get(field.name) for r in rows]
            kind = field.dataType.typeName()
            blanks = sum(1 for v in values if v is not None and all(ch in WHITE_SPACE for ch in v)) \
                if kind == "string" else None
            empties = sum(1 for v in values if v is not None and len(v) == 0) if kind == "array" else None
            expected[(table, field.name)] = (len(rows), sum(v is None for v in values), blanks, empties)
    got = {(r["table"], r["column"]): (r["rows"], r["nulls"], r["blanks"], r["empty_lists"])
           for r in quality.column_quality_profile(spark, sf_dir(data)).collect()}
    assert got == expected
