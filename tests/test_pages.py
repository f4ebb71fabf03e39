"""Landed API pages against a plain-Python reading of the same bodies."""

import json
import os

import pyarrow.parquet as pq
import pytest

from shopstar.plans import pages, star
from tests.conftest import sf_dir

COLLECTIONS = ["products", "users", "carts"]
FIELDS = ["id", "title", "category", "brand", "price", "discountPercentage", "rating", "stock", "availabilityStatus"]


def _parse(body):
    try:
        # numbers stay text exactly as written
        return json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None


def _expected(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "api_pages.parquet")).to_pylist()
    usable = {}
    reasons = {}
    for r in rows:
        doc = _parse(r["body"]) if r["status"] == 200 else None
        ok = isinstance(doc, dict) and isinstance(doc.get(r["collection"]), list)
        if r["status"] != 200:
            reasons[r["page_id"]] = "throttled"
        elif not ok:
            reasons[r["page_id"]] = "malformed"
        else:
            usable.setdefault((r["collection"], r["skip"]), []).append(r)
    counted = []
    for group in usable.values():
        group.sort(key=lambda r: (r["fetched_at"], r["page_id"]), reverse=True)
        counted.append(group[0])
        for r in group[1:]:
            reasons[r["page_id"]] = "superseded"
    return counted, reasons


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, data):
    _, reasons = _expected(sf_dir(data))
    got = {r["page_id"]: r["reason"] for r in pages.quarantine_bad_pages(spark, sf_dir(data)).collect()}
    assert got == reasons


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_read_json_envelope_products(spark, data):
    counted, _ = _expected(sf_dir(data))
    expected = []
    for page in counted:
        if page["collection"] != "products":
            continue
        for pos, rec in enumerate(_parse(page["body"])["products"]):
            vals = []
            for f in FIELDS:
                v = rec.get(f)
                if f in ("id", "stock") and v is not None:
                    v = int(v)
                elif f in ("discountPercentage", "rating") and v is not None:
                    v = float(v)
                vals.append(v)
            expected.append((page["page_id"], page["skip"], pos, *vals))
    got = [tuple(r) for r in pages.read_json_envelope(spark, sf_dir(data)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    return "other"


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_landed_schema_report(spark, data):
    from shopstar.schemas import RAW_TABLES

    counted, _ = _expected(sf_dir(data))
    stats = {}
    for page in counted:
        for rec in json.loads(page["body"])[page["collection"]]:
            for k, v in rec.items():
                s = stats.setdefault((page["collection"], k), [0, 0, 0])
                s[0] += 1
                s[1] += v is None
                s[2] += isinstance(v, str)
    expected = {(c, f): (n, nn, t, f in RAW_TABLES[c].fieldNames()) for (c, f), (n, nn, t) in stats.items()}
    got = {(r["collection"], r["field"]): (r["records"], r["nulls"], r["text_values"], r["declared"])
           for r in pages.landed_schema_report(spark, sf_dir(data)).collect()}
    assert got == expected


def test_build_star_from_pages(spark, scratch_dir):
    counted, reasons = _expected(sf_dir("sf0.01"))
    n = {c: sum(len(json.loads(p["body"])[c]) for p in counted if p["collection"] == c) for c in COLLECTIONS}
    got = {r["table"]: r["rows"] for r in star.build_star_from_pages(spark, sf_dir("sf0.01"), out_dir=scratch_dir).collect()}
    assert got["dim_produtos"] == n["products"]
    assert got["dim_clientes"] == n["users"]
    assert got["quarantine"] == len(reasons)
    lines = sum(len(rec.get("products") or []) for p in counted if p["collection"] == "carts"
                for rec in json.loads(p["body"])["carts"])
    assert got["fato_vendas"] == lines
