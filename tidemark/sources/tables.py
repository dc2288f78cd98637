"""The monitor's tables: declared schemas and readers.

A warehouse folder holds one Parquet table per name (`<root>/<name>.parquet`, a file or a
folder). Reading with the declared schema skips inference and makes a schema drift fail
loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, B, L = T.StringType(), T.BooleanType(), T.LongType()
TS, NTZ, D = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


REGISTRY = _schema(
    ("table_name", S), ("incident_id", S), ("dataflow_id", S), ("dataflow_desc", S),
    ("update_timestamp_column_name", S), ("maxrecdate_column_name", S), ("periodicl", S),
    ("shuptime", S), ("data_engineer", S), ("schema_name", S), ("frequency", S),
    ("deprecated", B), ("nifi_url", S),
)
# Columns the registry requires to be present (NOT NULL in its definition).
REGISTRY_REQUIRED = (
    "table_name", "incident_id", "dataflow_id", "dataflow_desc",
    "update_timestamp_column_name", "periodicl", "data_engineer", "schema_name",
)
# Identifier columns limited to nine characters.
REGISTRY_SHORT_IDS = ("incident_id", "dataflow_id")
REGISTRY_ID_MAX_LENGTH = 9

LANDED = _schema(
    ("row_id", L), ("schema_name", S), ("table_name", S), ("loaded_at", TS),
    ("update_timestamp", TS), ("load_ts_text", S), ("biz_date", D), ("biz_date_num", L),
    ("payload", S),
)

LOAD_LOG = _schema(
    ("table_name", S), ("rowscount", L), ("time_up", TS), ("maxrecdate", TS),
    ("update_timestamp", TS), ("schema_name", S),
)
LOAD_LOG_COLUMNS = tuple(LOAD_LOG.fieldNames())

NOTICES = _schema(
    ("notice_id", L), ("log_catalog", S), ("log_table", S), ("proc_group", S), ("sent_at", TS),
)

DIAGNOSTICS = _schema(
    ("schema_name", S), ("table_name", S), ("error_code", S), ("system_message", S),
    ("description", S), ("proc_group", S),
)
DIAGNOSTIC_COLUMNS = tuple(DIAGNOSTICS.fieldNames())

TASKS = _schema(
    ("schema_name", S), ("table_name", S), ("incident_id", S), ("dataflow_id", S),
    ("periodicl", S), ("last_timestamp", S), ("status", S), ("stage", S),
    ("data_engineer", S), ("id_task", S), ("update_timestamp", NTZ), ("assignee_name", S),
    ("type_of_problem", S),
)
TASK_COLUMNS = tuple(TASKS.fieldNames())

CALENDAR = _schema(("full_date", D), ("dayoff", B), ("dow_name", S))

SCHEMAS = {
    "control_registry": REGISTRY,
    "landed_rows": LANDED,
    "load_log": LOAD_LOG,
    "load_notices": NOTICES,
    "error_log": DIAGNOSTICS,
    "control_tasks": TASKS,
    "work_calendar": CALENDAR,
}

TABLE_KEYS = ("schema_name", "table_name")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of a warehouse table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a warehouse table: new files under its path arrive as micro-batches.

    The path is given as a glob so that a table stored as a single file streams as well as a
    table stored as a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}[.]parquet")


def registry(spark, root):
    return read(spark, root, "control_registry")


def landed(spark, root):
    return read(spark, root, "landed_rows")


def load_log(spark, root):
    return read(spark, root, "load_log")


def notices(spark, root):
    return read(spark, root, "load_notices")


def diagnostics(spark, root):
    return read(spark, root, "error_log")


def tasks(spark, root):
    return read(spark, root, "control_tasks")


def work_calendar(spark, root):
    return read(spark, root, "work_calendar")
