"""Bucketed order operators equal the whole-key windows they replace."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.operators.sequences import next_in_order, previous_in_order, prior_max


def _data(spark):
    rng = random.Random(3)
    rows = []
    for key in ("hot", "a", "b"):
        n = 400 if key == "hot" else 20
        for i in range(n):
            value = rng.choice([None, rng.randint(0, 50)])
            rows.append((key, i, i // 37, value))
    return spark.createDataFrame(rows, "k string, t long, day long, v long")


def test_previous_next_and_prior_max_match_whole_key_windows(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t")
    expected = {(r["k"], r["t"]): r for r in df.select(
        "k", "t", F.lag("v").over(w).alias("p"), F.lead("t").over(w).alias("n"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        (F.row_number().over(w) > 1).alias("h")).collect()}
    prev = {(r["k"], r["t"]): (r["_prev_v"], r["_has_prev"])
            for r in previous_in_order(df, ["k"], ["t"], "day", ["v"]).collect()}
    nxt = {(r["k"], r["t"]): r["nxt"] for r in next_in_order(df, ["k"], ["t"], F.col("day"), "t", "nxt").collect()}
    pm = {(r["k"], r["t"]): r["pm"] for r in prior_max(df, ["k"], ["t"], "day", "v", "pm").collect()}
    assert len(prev) == len(expected) == len(nxt) == len(pm)
    for key, e in expected.items():
        assert prev[key] == (e["p"], e["h"]), key
        assert nxt[key] == e["n"], key
        assert pm[key] == e["m"], key
