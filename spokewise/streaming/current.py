"""Structured Streaming load of current-conditions replies.

Replies stream from a folder of Parquet files (one table of polls, or many
landed files); each micro-batch is parsed, invalid replies are quarantined,
and the valid ones join the current-weather table, each with its comfort
class, and its history.  There is no watermark: late and repeated replies
are accepted, and the last-arriving reply per location and reading time
wins whatever the batch boundaries, because every stored reading keeps its
arrival (received_at, poll_id).

A batch writes only its own readings, the versions it closed, and the open
versions (one per location), so it costs its own size.  Each batch is a run
in the output folder (see ``sources.runs``), noted with its batch id: a
batch replayed after a failure is recognised and skipped, and a restart from
the checkpoint neither loses nor applies a reply twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions import comfort_index
from spokewise.operators.keys import newest_per_key
from spokewise.plans.current import ARRIVAL_ORDER, READING_VALUES, parse_current_replies
from spokewise.plans.history import reply_versions
from spokewise.schemas import COMFORT_SUMMARY_COLUMNS, CURRENT_WEATHER_COLUMNS, CURRENT_WEATHER_SCHEMA
from spokewise.sources.runs import open_runs

POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

_READINGS_SCHEMA = T.StructType(CURRENT_WEATHER_SCHEMA.fields + [
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("poll_id", T.LongType()),
    T.StructField("comfort_index", T.IntegerType())])
_HISTORY_SCHEMA = T.StructType(CURRENT_WEATHER_SCHEMA.fields + [
    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())])


def advance_reply_history(opened: DataFrame | None, readings: DataFrame) -> DataFrame:
    """The versions that a batch of readings touches: the open ones before it, closed or not, and the new ones.

    Each open version goes first, as the reply that opened it.
    """
    replies = readings.select(*CURRENT_WEATHER_COLUMNS, *ARRIVAL_ORDER)
    if opened is not None:
        replies = opened.select(*CURRENT_WEATHER_COLUMNS, F.col("valid_from").alias("received_at"),
                                F.lit(None).cast("long").alias("poll_id")).unionByName(replies)
    return reply_versions(replies)


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """One micro-batch: quarantine, readings with their comfort class, history."""
    state = open_runs(batch.sparkSession, out_dir)
    if state.has(str(batch_id)):
        return
    run = state.start()
    parsed = run.write("parsed", parse_current_replies(batch))
    run.write("quarantine", parsed.where(~F.col("valid")).select("poll_id").join(batch, "poll_id"))
    readings = parsed.where(F.col("valid"))
    newest = newest_per_key(readings, ["location_id", "date"], ARRIVAL_ORDER, READING_VALUES)
    run.write("readings", newest.withColumn("comfort_index", comfort_index()).select(*_READINGS_SCHEMA.names))
    touched = run.write("touched_versions", advance_reply_history(state.newest("history_open"), readings))
    run.write("history_closed", touched.where(F.col("valid_to").isNotNull()))
    run.write("history_open", touched.where(F.col("valid_to").isNull()))
    run.finish(note=str(batch_id))


def stream_current_weather(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None):
    """Start the stream; with no ``processing_time`` it drains what is there and stops.

    Returns the StreamingQuery; with ``processing_time`` (e.g. '30 minutes')
    it keeps polling the folder for new files.
    """
    reader = spark.readStream.schema(POLL_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def _newest_readings(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    stored = open_runs(spark, out_dir).all_rows("readings", _READINGS_SCHEMA)
    return newest_per_key(stored, keys, ARRIVAL_ORDER, [c for c in ("date", *READING_VALUES, "comfort_index") if c not in keys])


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-weather table maintained by the stream (empty until a batch ran)."""
    return _newest_readings(spark, out_dir, ["location_id", "date"]).select(*CURRENT_WEATHER_COLUMNS)


def latest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-weather table as refreshed by every poll: the last-arrived reading per location."""
    return _newest_readings(spark, out_dir, ["location_id"]).select(*CURRENT_WEATHER_COLUMNS)


def comfort_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The comfort summary maintained by the stream."""
    return _newest_readings(spark, out_dir, ["location_id", "date"]).select(*COMFORT_SUMMARY_COLUMNS)


def history_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The whole current-weather history: versions that complete batches closed, and those now open."""
    state = open_runs(spark, out_dir)
    closed, opened = state.all_rows("history_closed", _HISTORY_SCHEMA), state.newest("history_open")
    return closed if opened is None else closed.unionByName(opened)


def batches_committed(spark: SparkSession, out_dir: str) -> int:
    return len(open_runs(spark, out_dir).runs)
