"""The diagnostics table the profiler appends to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diagnostic_counts(errors: DataFrame) -> DataFrame:
    """Diagnostics per (schema, table, message, process group); NULL and '' groups differ."""
    return errors.groupBy("schema_name", "table_name", "description", "proc_group").agg(
        F.count(F.lit(1)).alias("diagnostics")
    )


DIAGNOSTIC_COUNTS_SQL = """
SELECT schema_name, table_name, description, proc_group, count(*) AS diagnostics FROM error_log GROUP BY ALL
"""
