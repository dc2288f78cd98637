"""The working-day calendar: weekday codes, working-day context and grace deadlines.

A calendar row is working when dayoff is FALSE; a NULL dayoff is neither working nor off.
Weekday codes come from the dow_name text alone, never from the date.

Deadlines are forward as-of lookups ("the first working day with code c on or after x").
They are answered from a dense grid holding, for every date of the calendar's span and each
of the seven weekly codes, the next such working day. The grid's size is bounded by the
calendar span, which is checked before the grid is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import date_midnight, utc_date, utc_midnight

# Largest grid (days x codes) that is broadcast to the joined rows; beyond it, a shuffle join.
BROADCAST_GRID_ROWS = 2_000_000


def weekday_codes(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        "full_date", "dow_name",
        P.weekday_code(F.col("dow_name")).alias("code"),
        F.col("dayoff").eqNullSafe(False).alias("working"),
    )


WEEKDAY_CODES_SQL = """
SELECT full_date, dow_name,
  CASE dow_name WHEN 'Понедельник' THEN 'ПН' WHEN 'Вторник' THEN 'ВТ' WHEN 'Среда' THEN 'СР'
    WHEN 'Четверг' THEN 'ЧТ' WHEN 'Пятница' THEN 'ПТ' WHEN 'Суббота' THEN 'СБ' WHEN 'Воскресенье' THEN 'ВС' END AS code,
  coalesce(dayoff = false, false) AS working
FROM work_calendar
"""


def working_day_context(calendar: DataFrame, as_of: Column) -> DataFrame:
    """One row: today, the last working day before it, the gap in days, the next working day."""
    today = utc_date(as_of)
    working = F.col("dayoff").eqNullSafe(False)
    d = F.col("full_date")
    return calendar.agg(
        F.max(F.when(working & (d < today), d)).alias("last_wd"),
        F.min(F.when(working & (d >= today), d)).alias("next_wd"),
    ).select(
        today.alias("today"), "last_wd",
        F.datediff(today, F.col("last_wd")).alias("gap"), "next_wd",
    )


WORKING_DAY_CONTEXT_SQL = """
WITH c AS (
  SELECT max(full_date) FILTER (WHERE dayoff = false AND full_date < DATE '2024-12-20') AS last_wd,
         min(full_date) FILTER (WHERE dayoff = false AND full_date >= DATE '2024-12-20') AS next_wd
  FROM work_calendar
)
SELECT DATE '2024-12-20' AS today, last_wd, (DATE '2024-12-20' - last_wd)::INTEGER AS gap, next_wd FROM c
"""


def next_working_grid(calendar: DataFrame) -> DataFrame:
    """(code, from_date, deadline): first working day with that weekly code on or after from_date.

    from_date runs over the calendar span plus one day; deadline is NULL past the last one.
    """
    span = calendar.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    codes = F.array(*[F.lit(c) for c in P.WEEKLY_CODES])
    grid = span.select(
        F.explode(F.sequence(F.col("lo"), F.date_add(F.col("hi"), 1))).alias("from_date")
    ).select("from_date", F.explode(codes).alias("code"))
    candidates = (
        weekday_codes(calendar)
        .where(F.col("working") & F.col("code").isNotNull())
        .select("code", F.col("full_date").alias("from_date"), F.col("full_date").alias("_candidate"))
        .distinct()
    )
    later_first = Window.partitionBy("code").orderBy(F.col("from_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(candidates, ["code", "from_date"], "left")
        .withColumn("deadline", F.min("_candidate").over(later_first))
        .select("code", "from_date", "deadline")
    )


def _grid_for_join(calendar: DataFrame) -> tuple[DataFrame, Column]:
    """The deadline grid, broadcast when its checked size allows, and the span's first day."""
    bounds = calendar.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).first()
    grid = next_working_grid(calendar)
    if bounds["lo"] is None:
        return grid, F.lit(None).cast("date")
    days = (bounds["hi"] - bounds["lo"]).days + 2
    if days * len(P.WEEKLY_CODES) <= BROADCAST_GRID_ROWS:
        grid = F.broadcast(grid)
    return grid, F.lit(bounds["lo"])


def first_day_at_or_after(ts: Column) -> Column:
    """The first date whose UTC midnight is at or after ts."""
    return F.when(utc_midnight(ts) == ts, utc_date(ts)).otherwise(F.date_add(utc_date(ts), 1))


def attach_deadline(rows: DataFrame, calendar: DataFrame, code_col: str, ts_col: str) -> DataFrame:
    """Add `deadline`: first working day with the row's weekly code whose midnight >= its time."""
    grid, first_day = _grid_for_join(calendar)
    keyed = rows.withColumn(
        # greatest() skips nulls, but without a load there is no deadline.
        "_from", F.when(F.col(ts_col).isNotNull(), F.greatest(first_day_at_or_after(F.col(ts_col)), first_day))
    ).withColumn("_code", F.col(code_col))
    cond = (keyed["_code"] == grid["code"]) & (keyed["_from"] == grid["from_date"])
    return keyed.join(grid, cond, "left").drop("_from", "_code", "code", "from_date")


def weekly_deadlines(rwl: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per weekly code present in the report rows: its oldest load and the shared deadline."""
    oldest = (
        rwl.where(F.col("periodicl").isin(*P.WEEKLY_CODES))
        .groupBy("periodicl")
        .agg(F.min("time_up").alias("oldest_time_up"))
    )
    return attach_deadline(oldest, calendar, "periodicl", "oldest_time_up").select(
        "periodicl", "oldest_time_up", "deadline"
    )


_WEEK_SQL = """
, wd AS (
  SELECT full_date,
    CASE dow_name WHEN 'Понедельник' THEN 'ПН' WHEN 'Вторник' THEN 'ВТ' WHEN 'Среда' THEN 'СР'
      WHEN 'Четверг' THEN 'ЧТ' WHEN 'Пятница' THEN 'ПТ' WHEN 'Суббота' THEN 'СБ' WHEN 'Воскресенье' THEN 'ВС' END AS code
  FROM work_calendar WHERE dayoff = false
)
"""
WEEK_CTE_SQL = _WEEK_SQL


def table_scope_deadlines(rwl: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per weekly report row with a load: the deadline computed from its own load time."""
    rows = rwl.where(F.col("periodicl").isin(*P.WEEKLY_CODES) & F.col("time_up").isNotNull())
    return attach_deadline(rows, calendar, "periodicl", "time_up").select(
        "schema_name", "table_name", "periodicl", "time_up", "deadline"
    )


# Russian weekday names by Spark's dayofweek number (1 = Sunday ... 7 = Saturday).
_NAMES_BY_SPARK_DOW = ["Воскресенье", "Понедельник", "Вторник", "Среда", "Четверг", "Пятница", "Суббота"]


def calendar_audit(calendar: DataFrame) -> DataFrame:
    """Problems of the calendar: wrong weekday names, NULL day-off flags, gaps and repeats."""
    expected = F.element_at(F.array(*[F.lit(n) for n in _NAMES_BY_SPARK_DOW]), F.dayofweek("full_date"))
    mismatch = calendar.where(~F.col("dow_name").eqNullSafe(expected)).select(
        "full_date", F.lit("dow_mismatch").alias("issue"), F.col("dow_name").alias("value")
    )
    null_flag = calendar.where(F.col("dayoff").isNull()).select(
        "full_date", F.lit("dayoff_null").alias("issue"), F.lit(None).cast("string").alias("value")
    )
    span = calendar.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    every_day = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("full_date")
    )
    missing = every_day.join(calendar.select("full_date"), "full_date", "left_anti").select(
        "full_date", F.lit("missing_date").alias("issue"), F.lit(None).cast("string").alias("value")
    )
    repeated = (
        calendar.groupBy("full_date").count().where(F.col("count") > 1)
        .select("full_date", F.lit("repeated_date").alias("issue"), F.lit(None).cast("string").alias("value"))
    )
    return mismatch.unionByName(null_flag).unionByName(missing).unionByName(repeated).distinct()


CALENDAR_AUDIT_SQL = """
WITH span AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM work_calendar),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS full_date FROM span)
SELECT DISTINCT * FROM (
  SELECT full_date, 'dow_mismatch' AS issue, dow_name AS value FROM work_calendar
  WHERE dow_name IS DISTINCT FROM (['Воскресенье','Понедельник','Вторник','Среда','Четверг','Пятница','Суббота'])[dayofweek(full_date) + 1]
  UNION ALL SELECT full_date, 'dayoff_null', NULL FROM work_calendar WHERE dayoff IS NULL
  UNION ALL SELECT full_date, 'missing_date', NULL FROM days WHERE full_date NOT IN (SELECT full_date FROM work_calendar)
  UNION ALL SELECT full_date, 'repeated_date', NULL FROM work_calendar GROUP BY full_date HAVING count(*) > 1
)
"""
