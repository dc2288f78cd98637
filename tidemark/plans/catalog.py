"""Profiling tables that are stored separately, one table per registry entry.

When each monitored table is its own catalog table or folder, a profile is one aggregate per
table. The driver holds only the registry's names: tables are profiled in chunks whose
one-row aggregates are combined with unionByName and written by one job as one committed
partition of a shared profile table, so planning stays bounded however many tables are
registered and no profile passes through the driver. A few chunks run at once, as
concurrent Spark jobs. A chunk that fails is retried table by table, and a table that still
fails is logged as unreadable, so one broken table never stops the others. Rerunning with
the same `location` skips the chunks that already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import profile as prof
from tidemark.sources import sinks
from tidemark.sources.tables import TABLE_KEYS, table_path
from tidemark.sources.workspace import new_run_id, table_location

PROFILE_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("load_column", T.StringType()), T.StructField("date_column", T.StringType()),
    T.StructField("exists", T.BooleanType()), T.StructField("landed_rows", T.LongType()),
    T.StructField("configured_max", T.TimestampType()), T.StructField("configured_count", T.LongType()),
    T.StructField("default_max", T.TimestampType()), T.StructField("default_count", T.LongType()),
    T.StructField("maxrecdate", T.TimestampType()),
])


def catalog_reader(spark: SparkSession) -> Callable[[str, str], DataFrame]:
    """Read `schema.table` from the session catalog, quoting both parts."""
    def read(schema: str, table: str) -> DataFrame:
        quoted = ".".join("`" + part.replace("`", "``") + "`" for part in (schema, table))
        return spark.table(quoted)
    return read


def folder_reader(spark: SparkSession, root: str) -> Callable[[str, str], DataFrame]:
    """Read `<root>/<schema>/<table>` as Parquet."""
    return lambda schema, table: spark.read.parquet(f"{root.rstrip('/')}/{schema}/{table}")


def _null(kind: str):
    return F.lit(None).cast(kind)


def one_table(df: DataFrame, schema: str, table: str, load_column: str | None, date_column: str | None) -> DataFrame:
    """The one-row profile of one table: a single aggregate over the columns it names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    # Columns are taken by place, so names with dots or differing only in case mean exactly themselves.
    places = {name: F.col(f"c{n}") for n, name in enumerate(types)}
    df = df.toDF(*(f"c{n}" for n in range(len(types))))

    def usable(name):
        return name is not None and name in types and prof.convertible(types[name])

    aggs = [F.count(F.lit(1)).alias("landed_rows")]
    if usable(load_column):
        aggs += [F.max(places[load_column]).alias("_cmax"), F.count(places[load_column]).alias("configured_count")]
    if usable(prof.DEFAULT_LOAD_COLUMN):
        aggs += [F.max(places[prof.DEFAULT_LOAD_COLUMN]).alias("_dmax"),
                 F.count(places[prof.DEFAULT_LOAD_COLUMN]).alias("default_count")]
    if usable(date_column):
        aggs.append(F.max(places[date_column]).alias("_bmax"))
    row = df.agg(*aggs)
    return row.select(
        F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
        F.lit(load_column).cast("string").alias("load_column"), F.lit(date_column).cast("string").alias("date_column"),
        F.lit(True).alias("exists"), "landed_rows",
        (prof.to_timestamp(F.col("_cmax"), types[load_column]) if usable(load_column) else _null("timestamp")).alias("configured_max"),
        (F.col("configured_count") if usable(load_column) else _null("long")).alias("configured_count"),
        (prof.to_timestamp(F.col("_dmax"), types[prof.DEFAULT_LOAD_COLUMN]) if usable(prof.DEFAULT_LOAD_COLUMN) else _null("timestamp")).alias("default_max"),
        (F.col("default_count") if usable(prof.DEFAULT_LOAD_COLUMN) else _null("long")).alias("default_count"),
        (prof.to_timestamp(F.col("_bmax"), types[date_column]) if usable(date_column) else _null("timestamp")).alias("maxrecdate"),
    )


def stored_pair_reader(spark: SparkSession, root: str) -> Callable[[str, str], DataFrame]:
    """Read `<root>/<schema>__<table>.parquet`."""
    return lambda schema, table: spark.read.parquet(table_path(root, f"{schema}__{table}"))


def stored_pairs(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(schema, table) of every table stored as `<root>/<schema>__<table>.parquet`, split at the first `__`."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "*__*"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    names = [status.getPath().getName().removesuffix(".parquet") for status in found]
    return sorted(tuple(name.split("__", 1)) for name in names)


def registered_tables(registry: DataFrame, pairs: list[tuple[str, str]] | None = None) -> list:
    """(schema, table, load column, business-date column) per registered pair, or per given pair, names only."""
    per_pair, per_name = prof.registry_resolution(registry)
    if pairs is not None:
        wanted = registry.sparkSession.createDataFrame(pairs, "schema_name string, table_name string")
        per_pair = wanted.join(per_pair, list(TABLE_KEYS), "left")
    resolved = per_pair.join(per_name, "table_name", "left").select(
        *TABLE_KEYS, "load_column", F.coalesce("_own_date_column", "_any_date_column").alias("date_column")
    )
    return [tuple(r) for r in resolved.orderBy(*TABLE_KEYS).collect()]


def _profile_chunk(spark: SparkSession, read, chunk: list, location: str, number: int) -> None:
    """Write one chunk's profiles as partition `chunk=number`; fall back table by table."""
    try:
        frames = [one_table(read(s, t), s, t, load, date) for s, t, load, date in chunk]
        sinks.write_partition(reduce(DataFrame.unionByName, frames), location, "chunk", number)
        return
    except Exception:
        pass
    rows = []
    for s, t, load, date in chunk:
        try:
            rows.extend(one_table(read(s, t), s, t, load, date).collect())
        except Exception:
            rows.append((s, t, load, date, False) + (None,) * 6)
    sinks.write_partition(spark.createDataFrame(rows, PROFILE_SCHEMA), location, "chunk", number)


def profile_catalog(spark: SparkSession, registry: DataFrame, read: Callable[[str, str], DataFrame],
                    tables: list | None = None, chunk_size: int = 64, location: str | None = None,
                    parallel_chunks: int = 4) -> DataFrame:
    """Profiles of separately stored tables, with the same tiers as the landed-table profile.

    `tables` defaults to every registered pair; `read(schema, table)` opens one table.
    Profiles are written under `location` (a fresh folder of the workspace by default) and
    read back from there; pass the folder of an interrupted run to finish it.
    """
    entries = tables if tables is not None else registered_tables(registry)
    if not entries:
        return prof.with_tiers(spark.createDataFrame([], PROFILE_SCHEMA))
    location = location or table_location(spark, f"catalog_profile/run={new_run_id()}")
    chunks = [entries[start:start + chunk_size] for start in range(0, len(entries), chunk_size)]
    with ThreadPoolExecutor(max_workers=max(1, parallel_chunks)) as pool:
        for done in [pool.submit(_profile_chunk, spark, read, chunk, location, n) for n, chunk in enumerate(chunks)]:
            done.result()
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(location).select(*PROFILE_SCHEMA.fieldNames())
    return prof.with_tiers(profiles)
