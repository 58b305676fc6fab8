"""Tables that a job builds run by run, in one folder that later runs find again.

Every run writes folders of its own, ``TABLE/run=NAME``.  When all are
written, one row in the table ``runs`` says so.  Readers use only complete
runs, so a run that was stopped changes nothing and no job overwrites what
it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.session import path_exists

RUNS_SCHEMA = "number int, run string, note string, tables array<string>"


def small_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A few rows as a table of one partition, made of literals so that no Python worker has to start."""
    fields = spark.createDataFrame([], schema).schema.fields
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


@dataclass
class Run:
    """A run in progress: ``write`` its tables, then ``finish``."""

    spark: SparkSession
    folder: str
    number: int
    name: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    tables: list[str] = field(default_factory=list)

    def write(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write this run's rows of a table and read them back."""
        path = f"{self.folder}/{table}/run={self.name}"
        df.write.partitionBy(*partition_by).parquet(path)
        self.tables.append(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, note: str = "") -> Row:
        """List the run as complete; returns its row."""
        row = Row(number=self.number, run=self.name, note=note, tables=self.tables)
        small_table(self.spark, [row], RUNS_SCHEMA).write.mode("append").parquet(f"{self.folder}/runs")
        return row


@dataclass(frozen=True)
class RunFolder:
    """A job's folder with the runs that were complete when it was opened, oldest first."""

    spark: SparkSession
    folder: str
    runs: tuple[Row, ...]

    def _paths(self, table: str) -> list[str]:
        return [f"{self.folder}/{table}/run={r['run']}" for r in self.runs if table in r["tables"]]

    def all_rows(self, table: str, schema: T.StructType) -> DataFrame:
        """What all complete runs wrote for a table; empty before the first."""
        paths = self._paths(table)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def newest(self, table: str) -> DataFrame | None:
        """What the last run that wrote a table wrote for it."""
        paths = self._paths(table)
        return self.spark.read.parquet(paths[-1]) if paths else None

    def has(self, note: str) -> bool:
        return any(r["note"] == note for r in self.runs)

    def after(self, finished: Row) -> RunFolder:
        """The same folder with one more complete run."""
        return replace(self, runs=(*self.runs, finished))

    def start(self) -> Run:
        return Run(self.spark, self.folder, self.runs[-1]["number"] + 1 if self.runs else 1)


def open_runs(spark: SparkSession, folder: str) -> RunFolder:
    """The job's folder as it is now; it need not exist yet."""
    if not path_exists(spark, f"{folder}/runs"):
        return RunFolder(spark, folder, ())
    rows = spark.read.schema(RUNS_SCHEMA).parquet(f"{folder}/runs").collect()
    return RunFolder(spark, folder, tuple(sorted(rows, key=lambda r: r["number"])))
