"""CSV folders with a header: written by Spark's CSV writer, read back with a declared schema.

Spark's CSV reader applies a declared schema by position; here the files are
read with their header's column names (all text), those with the same header
together, then each declared column is selected by name and cast.  So a file
whose columns come in another order loads correctly and a missing column is
an error.  Fields are quoted with
'"' and quotes inside are doubled; NULL is written as an empty field and
empty text as a quoted empty field.  Timestamps keep microseconds, and
doubles are written in a form that parses back to the same value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE = {**_COMMON, "emptyValue": '""'}
_READ = {**_COMMON, "multiLine": "true", "inferSchema": "false", "mode": "FAILFAST", "enforceSchema": "false"}


class MissingColumns(ValueError):
    """The CSV header lacks columns of the declared schema."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header and no index column (a new one)."""
    df.write.options(**_WRITE).csv(path)


def _typed(text: Column, data_type: T.DataType, strict: bool) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampNTZType):
        return F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT))
    if isinstance(data_type, T.DateType):
        return F.to_date(text, "yyyy-MM-dd")
    return text.cast(data_type) if strict else text.try_cast(data_type)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a CSV folder, binding the declared columns by header name and casting them.

    With ``strict`` a value that does not parse as its type is an error;
    otherwise it becomes NULL (for raw extracts, where it counts as missing).
    """
    reader = spark.read.options(**_READ)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in reader.csv(path).inputFiles():
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    parts = []
    for header, files in by_header.items():
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise MissingColumns(f"CSV header lacks {missing}")
        parts.append(reader.csv(files).select(*[_typed(F.col(f"`{f.name}`"), f.dataType, strict).alias(f.name)
                                                for f in schema.fields]))
    return reduce(DataFrame.union, parts)
