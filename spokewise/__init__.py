"""spokewise: bike-share trip and weather analytics on Spark.

The package is a set of DataFrame-to-DataFrame transforms and Column
expressions with I/O at the edges:

* ``functions``  - Column expressions (missing-value tokens, timestamp parsing,
  exact rounding, the comfort index).
* ``sources``    - readers and writers (Parquet tables, landed ZIP exports,
  CSV round trips, request builders, full-refresh loads).
* ``operators``  - reusable relational building blocks (unique-key filter,
  newest-row-per-key, Type-2 history, quality checks).
* ``plans``      - the jobs: clean trips, marts, hourly and current weather,
  station and ride analytics, histories, the analytics refresh.
* ``streaming``  - Structured Streaming and incremental loads.
* ``queries``    - every job as a function of (spark, data_dir), also runnable
  with ``python -m spokewise JOB DATA_DIR OUTPUT``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas", "session", "queries"]
