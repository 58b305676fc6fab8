"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from spokewise.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    names = jobs()
    assert {"clean_trips", "monthly_ride_summary", "stream_current_weather", "refresh_analytics"} <= set(names)
    assert main(["--list"]) == 0
    assert "clean_trips:" in capsys.readouterr().out


def test_a_job_runs_and_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "monthly")
    assert main(["monthly_ride_summary", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
