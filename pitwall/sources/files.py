"""CSV and Parquet sinks for lap tables and reports, and readers for them.

CSV is written with a header, no index column and RFC 4180 quoting (a quote
inside a field is doubled), so commas, quotes and non-ASCII text survive and
other tools can read it. Line breaks inside a text survive too; as a file with
such texts is read by one task, large tables are written as many files. Integer columns are read back through double, so a
value written by another tool as ``3.0`` still reads as 3.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import large_writes, many_partitions

#: Rows of a CSV file, unless a single file is asked for.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    order: Sequence[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing earlier output.

    ``order`` sorts the rows over all files (a distributed range sort).
    ``single_file`` brings them to one task, which sorts and writes them; use
    it for report-sized tables only.
    """
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order) if order else out
    else:
        out = df.orderBy(*order) if order else df
    # An empty text field is written as nothing, so it reads back as NULL.
    writer = out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", "")
    with large_writes(df.sparkSession):
        writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema; integer columns go through double."""
    wire = T.StructType(
        [
            T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.IntegerType) else f.dataType)
            for f in schema.fields
        ]
    )
    raw = spark.read.options(**_CSV_OPTIONS).option("mode", "FAILFAST").option("multiLine", True).schema(wire).csv(path)
    return raw.select(
        *[
            F.col(f.name).try_cast(f.dataType).alias(f.name)
            if isinstance(f.dataType, T.IntegerType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet at ``path``, replacing earlier output, optionally partitioned."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with large_writes(df.sparkSession), many_partitions(df.sparkSession) if partition_by else nullcontext():
        writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def data_files(spark: SparkSession, path: str, fmt: str) -> list[str]:
    """Data files stored at ``path`` (hidden and marker files excluded)."""
    return list(spark.read.format(fmt).load(path).inputFiles())
