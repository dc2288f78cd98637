"""Writers for the monitor's append-only tables.

Plain Parquet has no transactions, so every run writes its own partition
(`<table>/run_id=<id>`), replacing only that partition. A retried or replayed run rewrites
the same partition instead of adding rows twice, and readers see whole runs only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import tables
from tidemark.sources.workspace import table_location

RUN_COLUMN = "run_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach.

    Resolving a binary-file source checks the path without reading any file.
    """
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as error:
        if _is_missing_path(error):
            return False
        raise


def _is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_parquet_if_present(spark: SparkSession, location: str, schema=None) -> DataFrame | None:
    """The Parquet table at `location`, or None where nothing has been written there yet.

    Resolving the read itself is the existence check, so a folder with many partitions is
    listed once rather than once to check and again to read.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(location)
    except AnalysisException as error:
        if _is_missing_path(error):
            return None
        raise


def write_partition(df: DataFrame, location: str, column: str, value) -> str:
    """Write rows as the partition `column=value` of a table, at most once.

    A partition whose write committed (it holds `_SUCCESS`) is left as it is, so a retried
    run or a replayed micro-batch does not add its rows twice. Nothing is ever deleted.
    """
    path = f"{location.rstrip('/')}/{column}={value}"
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("append").parquet(path)
    return path


def write_run(df: DataFrame, location: str, run_id: str) -> str:
    """Write the rows of one run as the table's partition for that run; returns its path."""
    return write_partition(df, location, RUN_COLUMN, run_id)


def read_run(spark: SparkSession, location: str, run_id: str, schema=None) -> DataFrame:
    path = f"{location.rstrip('/')}/{RUN_COLUMN}={run_id}"
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_all_runs(spark: SparkSession, location: str) -> DataFrame:
    """Every run of an append-only table, with its run id as a column."""
    return spark.read.parquet(location)


def append_load_log(spark: SparkSession, rows: DataFrame, run_id: str, location: str | None = None) -> DataFrame:
    """Append profile rows to the load log; returns the rows as written."""
    location = location or table_location(spark, "load_log")
    write_run(rows.select(*tables.LOAD_LOG_COLUMNS), location, run_id)
    return read_run(spark, location, run_id, tables.LOAD_LOG)


def append_diagnostics(spark: SparkSession, rows: DataFrame, run_id: str, location: str | None = None) -> DataFrame:
    location = location or table_location(spark, "error_log")
    write_run(rows.select(*tables.DIAGNOSTIC_COLUMNS), location, run_id)
    return read_run(spark, location, run_id, tables.DIAGNOSTICS)


def empty_diagnostics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], tables.DIAGNOSTICS)


def diagnostic_rows(keys: DataFrame, description: str, proc_group: str | None) -> DataFrame:
    """Diagnostics in the error log's six columns for each (schema_name, table_name) row."""
    return keys.select(
        "schema_name",
        "table_name",
        F.lit("").alias("error_code"),
        F.lit("").alias("system_message"),
        F.lit(description).alias("description"),
        F.lit(proc_group).cast("string").alias("proc_group"),
    )
