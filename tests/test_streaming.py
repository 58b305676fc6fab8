"""Streams and the incremental load: any batch sizes and a restart give the batch result."""

from __future__ import annotations

import os

import pytest

from spokewise import queries
from spokewise.plans import current, history, marts
from spokewise.plans.trips import clean_trips
from spokewise.schemas import CLEAN_TRIP_COLUMNS, COMFORT_SUMMARY_COLUMNS, CURRENT_WEATHER_COLUMNS
from spokewise.sources.tables import read_table
from spokewise.streaming import current as stream_current
from spokewise.streaming import incremental
from test_history import POLLS, POLL_SCHEMA


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _land_in_chunks(df, order, chunks):
    """The rows split into consecutive chunks in arrival order (each is landed as its own file)."""
    pdf = df.toPandas().sort_values(order).reset_index(drop=True)
    size = -(-len(pdf) // chunks)
    parts = []
    for i in range(chunks):
        part = pdf.iloc[i * size:(i + 1) * size]
        if len(part):
            parts.append(part)
    return parts


def _append(spark, part, schema, path):
    spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)


def test_current_stream_restarts_to_the_batch_result(spark, sf, tmp_path):
    polls = read_table(spark, sf, "current_polls").unionByName(spark.createDataFrame(POLLS, read_table(
        spark, sf, "current_polls").schema))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = _land_in_chunks(polls, ["received_at", "poll_id"], 5)
    schema = polls.schema
    for part in parts[:2]:
        _append(spark, part, schema, landing)
    stream_current.stream_current_weather(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert stream_current.batches_committed(spark, out) == 2
    for part in parts[2:]:
        _append(spark, part, schema, landing)
    stream_current.stream_current_weather(spark, landing, out, ckpt, max_files_per_trigger=2)
    assert stream_current.batches_committed(spark, out) == 4
    expected = current.current_weather_upsert(polls)
    assert _rows(stream_current.current_table(spark, out), CURRENT_WEATHER_COLUMNS) == _rows(expected, CURRENT_WEATHER_COLUMNS)
    assert _rows(stream_current.comfort_table(spark, out), COMFORT_SUMMARY_COLUMNS) == \
        _rows(marts.comfort_summary(expected), COMFORT_SUMMARY_COLUMNS)
    assert _rows(stream_current.latest_table(spark, out), CURRENT_WEATHER_COLUMNS) == \
        _rows(current.current_weather_latest(polls), CURRENT_WEATHER_COLUMNS)
    hist_cols = CURRENT_WEATHER_COLUMNS + ["valid_from", "valid_to"]
    assert _rows(stream_current.history_table(spark, out), hist_cols) == \
        _rows(history.history_current_weather(polls), hist_cols)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == current.parse_current_replies(polls).where("NOT valid").count()


def test_replayed_batch_is_skipped(spark, tmp_path):
    polls = spark.createDataFrame(POLLS, POLL_SCHEMA)
    out = str(tmp_path / "out")
    stream_current.process_batch(polls, 0, out)
    stream_current.process_batch(polls, 0, out)
    assert stream_current.batches_committed(spark, out) == 1
    assert _rows(stream_current.current_table(spark, out), CURRENT_WEATHER_COLUMNS) == \
        _rows(current.current_weather_upsert(polls), CURRENT_WEATHER_COLUMNS)


def test_incremental_load_resumes_without_loss(spark, odd, tmp_path):
    rides = read_table(spark, odd, "rides")
    state = str(tmp_path / "state")
    incremental.incremental_trip_load(rides, state, stop_after=4)
    assert len(incremental.committed_months(spark, state)) == 4
    first_four = incremental.committed_months(spark, state)
    partial = incremental.table_as_of(spark, state)
    expected_partial = clean_trips(rides.where(rides.source_month.isin(first_four)))
    assert _rows(partial, CLEAN_TRIP_COLUMNS) == _rows(expected_partial, CLEAN_TRIP_COLUMNS)
    final = incremental.incremental_trip_load(rides, state)
    assert _rows(final, CLEAN_TRIP_COLUMNS) == _rows(clean_trips(rides), CLEAN_TRIP_COLUMNS)
    counts = incremental.month_counts(spark, state)
    assert counts.count() == rides.select("source_month").distinct().count()
    assert counts.groupBy().sum("read").first()[0] == rides.count()
    assert os.path.isdir(state)
