"""Landed JSON files and the star's CSV export folder."""

import json
import os

import pytest
from shopstar.sources.json_files import read_json_envelope_files, read_json_lines


def test_envelope_and_json_lines(spark, scratch_dir):
    # made-up catalogue records for the test
    records = [{"id": 1, "title": "Mug", "price": "9.90", "brand": None, "sku": "x"},
               {"id": 2, "title": "Lamp", "price": "n/a", "stock": 3}]
    env = os.path.join(scratch_dir, "env")
    os.makedirs(env)
    with open(os.path.join(env, "p0.json"), "w") as f:
        json.dump({"products": records[:1], "total": 2}, f, indent=2)
    with open(os.path.join(env, "p1.json"), "w") as f:
        json.dump({"products": records[1:], "total": 2}, f, indent=2)
    rows = sorted(read_json_envelope_files(spark, env, "products").select("id", "title", "price", "stock").collect())
    assert [tuple(r) for r in rows] == [(1, "Mug", "9.90", None), (2, "Lamp", "n/a", 3)]
    lines = os.path.join(scratch_dir, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "part.jsonl"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in records))
    assert read_json_lines(spark, lines, "products").count() == 2


def test_malformed_envelope_fails(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "p.json"), "w") as f:
        f.write('{"products": [{"id": 1, "title": "Mug"')  # truncated on purpose
    with pytest.raises(Exception):
        read_json_envelope_files(spark, bad, "products").collect()
