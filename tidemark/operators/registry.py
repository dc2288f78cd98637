"""The table registry: which tables are monitored, how, and whether its rows are valid.

The registry is keyed by table_name alone, but the schema is a second join key everywhere
it is used. Nothing is trimmed or case folded: names and codes compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.sources import tables as T

REPORT_REGISTRY_COLUMNS = (
    "table_name", "schema_name", "incident_id", "dataflow_id", "dataflow_desc",
    "periodicl", "shuptime", "data_engineer", "nifi_url",
)


def active(registry: DataFrame) -> DataFrame:
    """Registry rows the freshness report covers: deprecated is FALSE or NULL."""
    return registry.where(~F.col("deprecated").eqNullSafe(True)).select(*REPORT_REGISTRY_COLUMNS)


ACTIVE_REGISTRY_SQL = """
SELECT table_name, schema_name, incident_id, dataflow_id, dataflow_desc, periodicl,
       shuptime, data_engineer, nifi_url
FROM control_registry
WHERE deprecated IS NOT TRUE
"""


def _violation(rule: str, column: str, condition) -> F.Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))


def with_violations(registry: DataFrame) -> DataFrame:
    """Each registry row with an array of the (rule, column) constraints it breaks."""
    name_counts = (
        registry.where(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("_name_rows"))
    )
    checks = [_violation("not_null", c, F.col(c).isNull()) for c in T.REGISTRY_REQUIRED]
    checks += [
        _violation(f"max_length_{T.REGISTRY_ID_MAX_LENGTH}", c, F.length(c) > T.REGISTRY_ID_MAX_LENGTH)
        for c in T.REGISTRY_SHORT_IDS
    ]
    checks.append(_violation("duplicate_key", "table_name", F.coalesce(F.col("_name_rows"), F.lit(0)) > 1))
    return (
        registry.join(name_counts, "table_name", "left")
        .withColumn("violations", F.filter(F.array(*checks), lambda v: v.isNotNull()))
        .drop("_name_rows")
    )


def violations(registry: DataFrame) -> DataFrame:
    """Every constraint violation: (table_name, schema_name, rule, column), distinct."""
    return (
        with_violations(registry)
        .select("table_name", "schema_name", F.explode("violations").alias("v"))
        .select("table_name", "schema_name", "v.rule", "v.column")
        .distinct()
    )


VALIDATE_REGISTRY_SQL = """
WITH dup AS (
  SELECT table_name FROM control_registry WHERE table_name IS NOT NULL
  GROUP BY table_name HAVING count(*) > 1
), v AS (
  SELECT table_name, schema_name, 'not_null' AS rule, 'table_name' AS "column" FROM control_registry WHERE table_name IS NULL
  UNION ALL SELECT table_name, schema_name, 'not_null', 'incident_id' FROM control_registry WHERE incident_id IS NULL
  UNION ALL SELECT table_name, schema_name, 'not_null', 'dataflow_id' FROM control_registry WHERE dataflow_id IS NULL
  UNION ALL SELECT table_name, schema_name, 'not_null', 'dataflow_desc' FROM control_registry WHERE dataflow_desc IS NULL
  UNION ALL SELECT table_name, schema_name, 'not_null', 'update_timestamp_column_name' FROM control_registry WHERE update_timestamp_column_name IS NULL
  UNION ALL SELECT table_name, schema_name, 'not_null', 'periodicl' FROM control_registry WHERE periodicl IS NULL
  UNION ALL SELECT table_name, schema_name, 'not_null', 'data_engineer' FROM control_registry WHERE data_engineer IS NULL
  UNION ALL SELECT table_name, schema_name, 'not_null', 'schema_name' FROM control_registry WHERE schema_name IS NULL
  UNION ALL SELECT table_name, schema_name, 'max_length_9', 'incident_id' FROM control_registry WHERE length(incident_id) > 9
  UNION ALL SELECT table_name, schema_name, 'max_length_9', 'dataflow_id' FROM control_registry WHERE length(dataflow_id) > 9
  UNION ALL SELECT table_name, schema_name, 'duplicate_key', 'table_name' FROM control_registry WHERE table_name IN (SELECT table_name FROM dup)
)
SELECT DISTINCT * FROM v
"""


def split_valid(registry: DataFrame):
    """(accepted, rejected): rows without violations, and the others with their reasons."""
    checked = with_violations(registry)
    accepted = checked.where(F.size("violations") == 0).select(*T.REGISTRY.fieldNames())
    rejected = checked.where(F.size("violations") > 0).select(
        *T.REGISTRY.fieldNames(),
        F.transform("violations", lambda v: F.concat_ws(":", v["rule"], v["column"])).alias("reasons"),
    )
    return accepted, rejected


INGEST_REGISTRY_SQL = """
WITH dup AS (
  SELECT table_name FROM control_registry GROUP BY table_name HAVING count(*) > 1
)
SELECT * FROM control_registry
WHERE table_name IS NOT NULL AND incident_id IS NOT NULL AND dataflow_id IS NOT NULL
  AND dataflow_desc IS NOT NULL AND update_timestamp_column_name IS NOT NULL
  AND periodicl IS NOT NULL AND data_engineer IS NOT NULL AND schema_name IS NOT NULL
  AND length(incident_id) <= 9 AND length(dataflow_id) <= 9
  AND table_name NOT IN (SELECT table_name FROM dup)
"""


def cadence_audit(registry: DataFrame) -> DataFrame:
    """Registry rows whose cadence code no freshness rule knows, with the kind of problem."""
    code = F.col("periodicl")
    cleaned = F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))
    near = cleaned.isin(*P.KNOWN_CODES) | (code == F.lit(P.LOOKALIKE_UNGRADED))
    return (
        registry.where(code.isNull() | ~code.isin(*P.KNOWN_CODES))
        .select(
            "schema_name", "table_name", "periodicl",
            F.when(code.isNull(), "null").when(near, "near_known").otherwise("unknown").alias("issue"),
        )
        .distinct()
    )


PERIODICL_AUDIT_SQL = """
SELECT DISTINCT schema_name, table_name, periodicl,
  CASE WHEN periodicl IS NULL THEN 'null'
       WHEN upper(trim(periodicl)) IN ('5МИН','10МИН','20МИН','ЧС','ЕЖ','ДН','МС','КВ','ПГ','ГД','ПН','ВТ','СР','ЧТ','ПТ','СБ','ВС','РД','X')
            OR periodicl = 'Х' THEN 'near_known'
       ELSE 'unknown' END AS issue
FROM control_registry
WHERE periodicl IS NULL
   OR periodicl NOT IN ('5МИН','10МИН','20МИН','ЧС','ЕЖ','ДН','МС','КВ','ПГ','ГД','ПН','ВТ','СР','ЧТ','ПТ','СБ','ВС','РД','X')
"""


def missing_columns(registry: DataFrame, landed_columns) -> DataFrame:
    """Registry rows naming a load or business-date column the landed data does not have."""
    exact = [F.lit(c) for c in landed_columns]
    lower = [F.lit(c.lower()) for c in landed_columns]
    roles = F.array(
        F.struct(F.lit("load").alias("role"), F.col("update_timestamp_column_name").alias("column_name")),
        F.struct(F.lit("date").alias("role"), F.col("maxrecdate_column_name").alias("column_name")),
    )
    named = registry.select("schema_name", "table_name", F.explode(roles).alias("r")).select(
        "schema_name", "table_name", "r.role", "r.column_name"
    )
    return (
        named.where(F.col("column_name").isNotNull() & ~F.col("column_name").isin(*exact))
        .withColumn("case_only", F.lower("column_name").isin(*lower))
        .distinct()
    )


MISSING_CONFIG_COLUMNS_SQL = """
WITH cols(c) AS (VALUES ('row_id'),('schema_name'),('table_name'),('loaded_at'),('update_timestamp'),
                        ('load_ts_text'),('biz_date'),('biz_date_num'),('payload')),
named AS (
  SELECT schema_name, table_name, 'load' AS role, update_timestamp_column_name AS column_name FROM control_registry
  UNION ALL
  SELECT schema_name, table_name, 'date', maxrecdate_column_name FROM control_registry
)
SELECT DISTINCT schema_name, table_name, role, column_name,
       lower(column_name) IN (SELECT lower(c) FROM cols) AS case_only
FROM named
WHERE column_name IS NOT NULL AND column_name NOT IN (SELECT c FROM cols)
"""


def upsert_entry(registry: DataFrame, entry: DataFrame) -> DataFrame:
    """The registry with entry rows added, replacing any row with the same table_name.

    Raises ValueError when an entry breaks a registry constraint, so a bad operator input
    never reaches the registry.
    """
    entry = entry.select(*T.REGISTRY.fieldNames())
    keys = entry.select("table_name").distinct()
    candidate = registry.join(keys, "table_name", "left_anti").select(*T.REGISTRY.fieldNames()).unionByName(entry)
    broken = violations(candidate).join(keys, "table_name", "left_semi")
    shown = 20
    problems = broken.take(shown + 1)
    if problems:
        listed = ", ".join(f"{r['table_name']}:{r['rule']}:{r['column']}" for r in problems[:shown])
        more = f", and {broken.count() - shown} more" if len(problems) > shown else ""
        raise ValueError(f"registry entry rejected: {listed}{more}")
    return candidate
