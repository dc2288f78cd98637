"""End-of-load notices: which registered table each one names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.tasks import strip
from tidemark.sources.tables import TABLE_KEYS


def clean(c):
    return F.lower(strip(c))


def match_notices(notices: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per notice id: 'exact', 'cleaned' (after trimming and lower-casing) or 'none'."""
    unique = notices.dropDuplicates(["notice_id"])
    pairs = registry.select(*TABLE_KEYS).distinct()
    exact = pairs.select(
        F.col("schema_name").alias("log_catalog"), F.col("table_name").alias("log_table"),
        F.struct("schema_name", "table_name").alias("_exact"),
    )
    cleaned = pairs.groupBy(clean(F.col("schema_name")).alias("_c"), clean(F.col("table_name")).alias("_t")).agg(
        F.min(F.struct("schema_name", "table_name")).alias("_clean")
    )
    joined = (
        unique.join(exact, ["log_catalog", "log_table"], "left")
        .withColumn("_c", clean(F.col("log_catalog")))
        .withColumn("_t", clean(F.col("log_table")))
        .join(cleaned, ["_c", "_t"], "left")
    )
    chosen = F.coalesce(F.col("_exact"), F.col("_clean"))
    return joined.select(
        "notice_id", "log_catalog", "log_table",
        F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_clean").isNotNull(), "cleaned")
        .otherwise("none").alias("match"),
        chosen["schema_name"].alias("schema_name"), chosen["table_name"].alias("table_name"),
    )


NOTICE_MATCHING_SQL = r"""
WITH n AS (SELECT DISTINCT notice_id, log_catalog, log_table FROM load_notices),
p AS (SELECT DISTINCT schema_name, table_name FROM control_registry),
c AS (
  SELECT lower(regexp_replace(schema_name, '^\s+|\s+$', '', 'g')) AS c, lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) AS t,
         min((schema_name, table_name)) AS m
  FROM p GROUP BY ALL
)
SELECT notice_id, log_catalog, log_table,
  CASE WHEN e.schema_name IS NOT NULL THEN 'exact' WHEN c.m IS NOT NULL THEN 'cleaned' ELSE 'none' END AS match,
  coalesce(e.schema_name, c.m[1]) AS schema_name, coalesce(e.table_name, c.m[2]) AS table_name
FROM n
LEFT JOIN p e ON e.schema_name = n.log_catalog AND e.table_name = n.log_table
LEFT JOIN c ON c.c = lower(regexp_replace(n.log_catalog, '^\s+|\s+$', '', 'g')) AND c.t = lower(regexp_replace(n.log_table, '^\s+|\s+$', '', 'g'))
"""
