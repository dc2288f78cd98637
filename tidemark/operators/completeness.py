"""Business days that are missing or were reported before they were complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import utc_date
from tidemark.operators import registry as reg
from tidemark.sources.tables import TABLE_KEYS

KEYS = list(TABLE_KEYS)
DAILY_CODE = "ЕЖ"


def business_date_gaps(registry: DataFrame, landed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of expected business days that a daily or working-day table lacks between two days that it has.

    Expected days are numbered without gaps, so two successive days of a table enclose a gap when their numbers
    are more than one apart. Only distinct days of a table are ordered, however many rows it has.
    """
    tables = reg.active(registry).where(F.col("periodicl").isin(DAILY_CODE, P.WORKDAY_CODE)).select(*KEYS, "periodicl").distinct()
    days = landed.where(F.col("biz_date").isNotNull()).groupBy(*KEYS, "biz_date").agg(F.lit(1)).select(*KEYS, "biz_date").join(tables, KEYS)
    in_order = Window.orderBy("biz_date")  # the calendar alone, one row per day
    working = calendar.where(F.col("dayoff").eqNullSafe(False)).select(F.col("full_date").alias("biz_date")).distinct().select(
        "biz_date", F.row_number().over(in_order).alias("number"), F.lag("biz_date").over(in_order).alias("before"), F.lead("biz_date").over(in_order).alias("after"))
    every_day = days.where(F.col("periodicl") == DAILY_CODE).select(
        "*", F.unix_date("biz_date").alias("number"), F.date_sub("biz_date", 1).alias("before"), F.date_add("biz_date", 1).alias("after"))
    present = every_day.unionByName(days.where(F.col("periodicl") == P.WORKDAY_CODE).join(working, "biz_date"))
    of_table = Window.partitionBy(*KEYS, "periodicl").orderBy("number")
    return present.select(
        *KEYS, "periodicl", F.lag("after").over(of_table).alias("gap_start"), F.col("before").alias("gap_end"),
        (F.col("number") - F.lag("number").over(of_table) - 1).cast("long").alias("missing_days")).where("missing_days > 0")


BUSINESS_DATE_GAPS_SQL = """
WITH t AS (SELECT schema_name, table_name, periodicl FROM control_registry WHERE deprecated IS NOT TRUE AND periodicl IN ('ЕЖ', 'РД')),
e AS (SELECT 'РД' AS periodicl, full_date AS day FROM work_calendar WHERE dayoff = false
      UNION ALL SELECT 'ЕЖ', unnest(generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE),
p AS (SELECT DISTINCT t.*, biz_date AS day FROM t JOIN landed_rows USING (schema_name, table_name) JOIN e ON e.periodicl = t.periodicl AND e.day = biz_date),
s AS (SELECT *, lead(day) OVER (PARTITION BY schema_name, table_name ORDER BY day) AS next_day FROM p)
SELECT s.schema_name, s.table_name, s.periodicl, min(e.day) AS gap_start, max(e.day) AS gap_end, count(*) AS missing_days
FROM s JOIN e ON e.periodicl = s.periodicl AND e.day > s.day AND e.day < next_day GROUP BY s.schema_name, s.table_name, s.periodicl, s.day
"""


def reported_completeness(landed: DataFrame, log: DataFrame) -> DataFrame:
    """How many records of each business day had landed when the log first reported that day or a later one."""
    rows = landed.where(F.col("biz_date").isNotNull() & F.col("loaded_at").isNotNull())
    records = rows.groupBy(*KEYS, "biz_date", "row_id").agg(F.min("loaded_at").alias("landed_at"))
    days = rows.groupBy(*KEYS, "biz_date").agg(F.lit(None).cast("timestamp").alias("logged_at"))
    logged = log.groupBy(*KEYS, utc_date(F.col("maxrecdate")).alias("biz_date")).agg(F.min("update_timestamp").alias("logged_at"))
    days = days.union(logged.where("biz_date IS NOT NULL")).groupBy(*KEYS, "biz_date").agg(F.min("logged_at").alias("logged_at"))
    later = Window.partitionBy(*KEYS).orderBy(F.desc("biz_date"))
    reported = days.select(*KEYS, "biz_date", F.min("logged_at").over(later).alias("reported_at"))
    counts = records.join(reported, [*KEYS, "biz_date"]).groupBy(*KEYS, "biz_date", "reported_at").agg(
        F.count("*").alias("records"), F.count_if(F.col("landed_at") <= F.col("reported_at")).alias("in_time"))
    in_time = F.when(F.col("reported_at").isNotNull(), F.col("in_time"))
    return counts.select(*KEYS, "biz_date", "reported_at", "records", in_time.alias("records_in_time"), (in_time / F.col("records")).alias("share"))


REPORTED_COMPLETENESS_SQL = """
WITH r AS (SELECT schema_name, table_name, biz_date, row_id, min(loaded_at) AS first_load FROM landed_rows
           WHERE biz_date IS NOT NULL AND loaded_at IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT schema_name, table_name, biz_date FROM r),
m AS (SELECT d.*, (SELECT min(update_timestamp) FROM load_log l WHERE l.schema_name = d.schema_name AND l.table_name = d.table_name
                   AND l.maxrecdate::DATE >= d.biz_date) AS reported_at FROM d)
SELECT *, records_in_time / records AS share FROM (
  SELECT schema_name, table_name, biz_date, reported_at, count(*) AS records,
         CASE WHEN reported_at IS NOT NULL THEN count(*) FILTER (WHERE first_load <= reported_at) END AS records_in_time
  FROM r JOIN m USING (schema_name, table_name, biz_date) GROUP BY schema_name, table_name, biz_date, reported_at)
"""
