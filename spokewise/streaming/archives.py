"""Structured Streaming of landed trip exports into the clean trip table.

Fetches stream in as rows of the archives table.  Per micro-batch:

1. each fetch is inspected, its member read to the end;
2. the winning fetch per (system_code, month) slot is re-decided over the
   slot table and the batch (latest fetched_at, then largest archive_id);
   the batch's other fetches are reported as skipped, with the reason;
3. the rows of every new winner are extracted from the batch's bytes into
   the fetch's own partition (``archive_id=N``) of the extracted-rows table;
4. the clean trip table is rebuilt from the rows of the current winners
   (a semi-join with the slot table, one row per slot).

Rows of superseded fetches stay in their partitions but are never read.
A replayed batch is recognised by its id among the complete runs and
skipped; re-running steps 1-3 for it rewrites the same partitions with the
same rows, so a failure between steps is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.plans.trips import clean_trips
from spokewise.schemas import CLEAN_TRIP_SCHEMA
from spokewise.session import path_exists
from spokewise.sources.archives import EXTRACTED_SCHEMA, inspect_archives, rows_of_archives
from spokewise.sources.runs import open_runs

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("system_code", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])


def _paths(out_dir: str) -> dict[str, str]:
    return {n: f"{out_dir}/{n}" for n in ("rows", "skipped")}


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    paths = _paths(out_dir)
    state = open_runs(spark, out_dir)
    if state.has(str(batch_id)):
        return
    run = state.start()
    batch = batch.persist()
    try:
        report = inspect_archives(batch, count_lines=True).persist()  # reads members to their end
        usable = (report.where(F.col("outcome") == "used")
                  .join(batch.select("archive_id", "fetched_at"), "archive_id")
                  .select("system_code", "month", "fetched_at", "archive_id"))
        slots = state.newest("slots")
        candidates = usable if slots is None else slots.unionByName(usable)
        winners = (candidates.groupBy("system_code", "month")
                   .agg(F.max(F.struct("fetched_at", "archive_id")).alias("_w"))
                   .select("system_code", "month", "_w.fetched_at", "_w.archive_id")).persist()
        # A usable fetch can still lose to a newer one from an earlier batch.
        late = (report.where(F.col("outcome") == "used").join(winners.select("archive_id"), "archive_id", "left_anti")
                .withColumn("outcome", F.lit("superseded")))
        (report.where(F.col("outcome") != "used").unionByName(late)
         .write.mode("overwrite").parquet(f"{paths['skipped']}/batch={batch_id}"))
        changed = winners.join(usable.select("archive_id"), "archive_id", "left_semi")
        new_rows = rows_of_archives(batch.join(changed.select("archive_id"), "archive_id", "left_semi"))
        (new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive_id").parquet(paths["rows"]))
        current = run.write("slots", winners).select("archive_id")
        rows = _read_rows(spark, paths["rows"]).join(current, "archive_id", "left_semi")
        run.write("clean_trips", clean_trips(rows))
        run.finish(note=str(batch_id))
        winners.unpersist()
        report.unpersist()
    finally:
        batch.unpersist()


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(EXTRACTED_SCHEMA).parquet(path)
    return spark.createDataFrame([], EXTRACTED_SCHEMA)


def stream_trip_archives(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None):
    """Start the stream over a folder of archive-table files; drains and stops by default."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean trip table maintained by the stream (empty until a batch ran)."""
    table = open_runs(spark, out_dir).newest("clean_trips")
    return spark.createDataFrame([], CLEAN_TRIP_SCHEMA) if table is None else table
