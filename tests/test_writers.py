"""Written tables keep their rows, replace earlier output and count what they write."""

import glob
import os

from pyspark.sql import functions as F

from shopstar.plans import star
from shopstar.plans.inputs import fact
from shopstar.schemas import MODEL_TABLES
from tests.conftest import sf_dir

DATA = "odd"


def _same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_star_model_writes_and_replaces(spark, scratch_dir):
    data = sf_dir(DATA)
    tables = star.star_tables(spark, data)
    for _ in range(2):
        counts = {r["table"]: r["rows"] for r in star.build_star_model(spark, data, out_dir=scratch_dir).collect()}
    for name, df in tables.items():
        written = spark.read.schema(MODEL_TABLES[name]).parquet(os.path.join(scratch_dir, name))
        assert counts[name] == df.count()
        _same_rows(written, df)
    summary = spark.read.parquet(os.path.join(scratch_dir, "sales_summary")).first()
    assert summary["faturamento_total"] == fact(spark, data).agg(F.sum("valor_liquido")).first()[0]


def test_publish_replaces_tables(spark):
    data = sf_dir(DATA)
    for _ in range(2):
        counts = {r["table"]: r["rows"] for r in star.publish_star_tables(spark, data).collect()}
    assert set(counts) == {"dim_produtos", "dim_clientes", "dim_calendario", "fato_vendas"}
    for name, n in counts.items():
        assert spark.table(name).count() == n
    _same_rows(spark.table("fato_vendas"), fact(spark, data))


def test_csv_round_trip_keeps_nulls(spark, scratch_dir):
    data = sf_dir(DATA)
    back = star.csv_round_trip(spark, data, out_dir=scratch_dir)
    _same_rows(back, fact(spark, data))
    assert back.where(F.col("valor_liquido").isNull()).count() == fact(spark, data).where(
        F.col("valor_liquido").isNull()).count()


def test_partitioned_fact_replaces_only_written_months(spark, scratch_dir):
    data = sf_dir(DATA)
    path = os.path.join(scratch_dir, "fact")
    full = fact(spark, data)
    first = {r["ano_mes"]: r["rows"] for r in star.write_by_month(full, path).collect()}
    some = full.where(F.date_format("data_pedido", "yyyy-MM") == "2026-01").limit(5)
    second = {r["ano_mes"]: r["rows"] for r in star.write_by_month(some, path).collect()}
    assert second == {"2026-01": 5}
    back = spark.read.parquet(path)
    per_month = {r["ano_mes"]: r["count"] for r in back.groupBy("ano_mes").count().collect()}
    assert per_month == {**first, "2026-01": 5}
    result = star.write_fact_partitioned(spark, data, out_dir=scratch_dir)
    assert {r["ano_mes"]: r["rows"] for r in result.collect()} == first


def test_line_quarantine_tables(spark, scratch_dir):
    from shopstar.plans import quality

    data = sf_dir(DATA)
    quarantined = quality.quarantine_invalid_lines(spark, data, out_dir=scratch_dir)
    clean = spark.read.parquet(os.path.join(scratch_dir, "lines", "kind=clean"))
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert clean.count() + quarantined.count() == fact(spark, data).count()


def test_page_quarantine_table(spark, scratch_dir):
    from shopstar.plans import pages

    data = sf_dir(DATA)
    listed = pages.quarantine_bad_pages(spark, data, out_dir=scratch_dir).count()
    records = pages.read_json_envelope(spark, data, out_dir=scratch_dir)
    written = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert written.count() == listed and records.count() > 0


def test_published_tables_answer_sql(spark):
    data = sf_dir(DATA)
    star.publish_star_tables(spark, data).collect()
    assert spark.sql("SELECT count(*) FROM fato_vendas").first()[0] == fact(spark, data).count()
