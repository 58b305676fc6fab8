"""Fetching with retries, typed loads, materialisation, union of batches and row filters."""

from __future__ import annotations

from spokewise.sources import csv_files

import datetime as dt
import urllib.error

from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.operators.frames import drop_incomplete, require_timestamp, union_batches
from spokewise.sources.fetch import fetch_payloads
from spokewise.sources.sinks import load_table, materialize


def test_fetch_reads_files_and_reports_failures(spark, tmp_path):
    # Made-up bytes standing in for a landed export.
    good = tmp_path / "a.zip"
    good.write_bytes(b"PK-made-up-bytes")
    urls = [good.as_uri(), (tmp_path / "missing.zip").as_uri()]
    rows = {r["url"]: r for r in fetch_payloads(spark.createDataFrame([(u,) for u in urls], "url string"),
                                                retries=1, backoff=0.0).collect()}
    assert rows[urls[0]]["content"] == b"PK-made-up-bytes" and rows[urls[0]]["error"] is None
    assert rows[urls[1]]["content"] is None and rows[urls[1]]["error"]


def test_fetch_retries_server_errors_then_gives_up(spark):
    calls = []

    def flaky(url):
        calls.append(url)
        raise urllib.error.HTTPError(url, 503, "unavailable", {}, None)

    df = spark.createDataFrame([("https://example.invalid/x",)], "url string")
    row = fetch_payloads(df, retries=2, backoff=0.0, fetcher=flaky).first()
    assert row["content"] is None and row["error"] == "HTTP 503" and row["http_status"] is None


def test_load_table_coerces_by_name(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([("x", 1), ("y", 2)], "b string, a long")
    out = load_table(df, schema, str(tmp_path / "t"))
    assert out.schema == schema and sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y")]


def test_materialize_kinds(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a int")
    assert materialize(df, "spokewise_view_test", "view").count() == 1
    assert materialize(df, "spokewise_table_test", "table", path=str(tmp_path / "m")).count() == 1
    assert materialize(df, "unused", "inline") is df


def test_union_by_name_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, id int")
    c = spark.createDataFrame([(3,)], "id int")
    rows = sorted(tuple(r) for r in union_batches([a, b, c]).select("id", "v").collect())
    assert rows == [(1, "x"), (1, "x"), (2, "y"), (3, None)]


def test_row_filters(spark):
    df = spark.createDataFrame([("a", 1.0, dt.datetime(2024, 1, 1)), ("NA", 2.0, None), ("b", float("nan"), None),
                                (None, 3.0, dt.datetime(2024, 1, 2))], "s string, x double, d timestamp_ntz")
    assert [r["s"] for r in drop_incomplete(df, ["s", "x"]).collect()] == ["a"]
    assert drop_incomplete(df, ["s"], tokens=False).count() == 3
    assert require_timestamp(df, "d").count() == 2
    assert drop_incomplete(df).where(F.col("s") == "a").count() == 1


def test_csv_files_with_other_column_orders_load_by_name(spark, tmp_path):
    # Made-up rows: two files of one folder with the same columns in another order.
    (tmp_path / "a.csv").write_text("x,y\n1,one\n")
    (tmp_path / "b.csv").write_text("y,x\ntwo,2\n")
    got = csv_files.read_csv(spark, str(tmp_path), T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.StringType())]))
    assert sorted(map(tuple, got.collect())) == [(1, "one"), (2, "two")]
