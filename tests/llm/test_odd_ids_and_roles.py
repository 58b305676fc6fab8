"""Missing ids and roles with line breaks, and one rule for groups of every size."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokewise.llm import chat_windows, packing, quality_outliers, warc


def test_roles_are_read_back_with_line_breaks(spark):
    # Made-up roles that look like the template's own marks and escapes.
    said = [(1, 0, "us\ner", "hello"), (1, 1, "100%0A\n%25", "a\nb"), (1, 2, "</s>\n<s>", None), (1, 3, "assistant", "yes"), (1, 4, None, "x")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    read = chat_windows.read_windows(chat_windows.chat_windows(turns)).first()
    assert [tuple(t) for t in read["turns"]] == [(role or "", text or "") for _, _, role, text in said]
    assert read["learned"] == ["yes"]


def test_large_ids_survive_beside_missing_ones(spark):
    large = 1152921504606846977
    docs = spark.createDataFrame([(large, "a b c"), (None, "d e"), (None, "d e"), (large + 2, "w " * 5000)], "doc_id long, text string")
    packed = packing.pack_documents(docs).collect()
    assert sorted((str(r["doc_id"]), r["start"], r["size"]) for r in packed) == \
        sorted([(str(large), 0, 3), ("None", 0, 2), ("None", 0, 2), (str(large + 2), 0, 4096), (str(large + 2), 4096, 904)])
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_pages_without_an_id_are_stored(spark, tmp_path):
    page = "<html>" + "same " * 100
    pages = spark.createDataFrame([(None, "u", page), (5, "u", page), (3, "u", page), (None, "u", None)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/streams", date="2024-01-01T00:00:00Z")
    records = warc.read_records(warc.normalise_archives(archives, f"file://{tmp_path}/members")).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in records) == \
        [("3", "response", None), ("5", "revisit", 3), ("None", "response", None), ("None", "response", None)]


def test_small_groups_leave_out_their_farthest(spark):
    parts = list(quality_outliers.PARTS)
    rows = [(f"g{n}", k, *([float(k == n - 1) * 50 + k * 0.001] * len(parts))) for n in (2, 3, 4, 9) for k in range(n)]
    vectors = spark.createDataFrame(rows, "group string, slot int, " + ", ".join(f"{p} double" for p in parts))
    centres = {r["group"]: r["centre"][0] for r in quality_outliers.usual_vectors(vectors.withColumn("slot", F.col("slot") % quality_outliers.SLOTS)).collect()}
    assert max(centres.values()) < 1
