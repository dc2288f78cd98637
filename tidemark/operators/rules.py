"""Freshness rules: each decides, for one report row, whether its latest load is on time.

A report row is an active registry entry joined to its latest log row. `age` is the
elapsed time from the row's time_up to the clock `as_of`; `today` is the UTC date of
`as_of`. A rule whose operands are NULL does not pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import US_PER_DAY, elapsed_us, utc_date, utc_midnight, utc_weekday, whole_days, utc_hour
from tidemark.operators import workdays


def age_us(as_of: Column) -> Column:
    return elapsed_us(as_of, F.col("time_up"))


def age_rule_status(rwl: DataFrame, as_of: Column, policy: P.Policy = P.DEFAULT_POLICY,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Age and limit of each report row; `keep` names further columns to carry along."""
    limit = P.limit_us(F.col("periodicl"), policy)
    return rwl.select(
        "schema_name", "table_name", "periodicl", "time_up",
        age_us(as_of).alias("age_us"), limit.alias("limit_us"), *keep,
    ).withColumn("within_limit", F.col("age_us") < F.col("limit_us"))


def _limit_case_sql() -> str:
    arms = " ".join(
        f"WHEN '{code}' THEN {seconds * 1_000_000}" for code, seconds in P.AGE_LIMIT_SECONDS.items()
    )
    return f"CASE periodicl {arms} END"


AGE_RULE_STATUS_SQL_TEMPLATE = """
SELECT schema_name, table_name, periodicl, time_up, age_us, limit_us, age_us < limit_us AS within_limit
FROM (SELECT *, epoch_us(TIMESTAMPTZ '{as_of}+00') - epoch_us(time_up) AS age_us, {limit} AS limit_us FROM rwl)
"""


def monthly_cutoff(time_up: Column) -> Column:
    """The 26th of the month holding (UTC date of the load) + 32 days."""
    return F.date_add(F.trunc(F.date_add(utc_date(time_up), 32), "month"), 25)


def monthly_grace(rwl: DataFrame, as_of: Column, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    today = utc_date(as_of)
    rows = rwl.where((F.col("periodicl") == P.MONTHLY_CODE) & F.col("time_up").isNotNull())
    cutoff = monthly_cutoff(F.col("time_up"))
    in_grace = (
        (age_us(as_of) >= P.MONTHLY_GRACE_DAYS * US_PER_DAY)
        & F.col("dataflow_id").isin(*policy.monthly_grace_flows)
        & (today < cutoff)
    )
    return rows.select(
        "schema_name", "table_name", "dataflow_id", "time_up", cutoff.alias("cutoff"),
        F.coalesce(in_grace, F.lit(False)).alias("in_grace"),
    )


def _workday_ok(as_of: Column) -> Column:
    today = utc_date(as_of)
    age = age_us(as_of)
    fresh = age < US_PER_DAY
    day_off = (today != F.col("next_wd")) & (F.datediff(today, utc_date(F.col("time_up"))) <= F.col("gap"))
    working = (today == F.col("next_wd")) & (whole_days(age) < F.col("gap"))
    return F.coalesce(fresh, F.lit(False)) | F.coalesce(day_off, F.lit(False)) | F.coalesce(working, F.lit(False))


def with_context(rows: DataFrame, calendar: DataFrame, as_of: Column) -> DataFrame:
    """Attach the working-day context (gap, next_wd) as uncorrelated scalar subqueries."""
    context = workdays.working_day_context(calendar, as_of)
    scalar = context.select(F.struct("gap", "next_wd").alias("c")).scalar()
    return rows.withColumn("_context", scalar).withColumn("gap", F.col("_context.gap")).withColumn(
        "next_wd", F.col("_context.next_wd")
    ).drop("_context")


def workday_rule_status(rwl: DataFrame, calendar: DataFrame, as_of: Column) -> DataFrame:
    rows = with_context(rwl.where(F.col("periodicl") == P.WORKDAY_CODE), calendar, as_of)
    return rows.select("schema_name", "table_name", "time_up", _workday_ok(as_of).alias("ok"))


def holiday_grace(rwl: DataFrame, calendar: DataFrame, as_of: Column) -> DataFrame:
    """Weekly rows older than seven days excused until their code's shared deadline."""
    today = utc_date(as_of)
    deadlines = workdays.weekly_deadlines(rwl, calendar).select("periodicl", "deadline")
    rows = rwl.where(F.col("periodicl").isin(*P.WEEKLY_CODES) & F.col("time_up").isNotNull())
    # At most one row per weekly code: a bounded broadcast.
    joined = rows.join(F.broadcast(deadlines), "periodicl", "left")
    in_grace = (age_us(as_of) >= P.WEEKLY_GRACE_DAYS * US_PER_DAY) & (today < F.col("deadline"))
    return joined.select(
        "schema_name", "table_name", "periodicl", "time_up", "deadline",
        F.coalesce(in_grace, F.lit(False)).alias("in_grace"),
    )


def exemption(as_of: Column, policy: P.Policy = P.DEFAULT_POLICY) -> Column:
    return (
        F.col("table_name").isin(*policy.exempt_tables)
        & ~F.col("periodicl").eqNullSafe(P.UNGRADED_CODE)
        & utc_weekday(as_of).isin(*policy.exempt_weekdays)
    )


def weekday_exemption(rwl: DataFrame, as_of: Column, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    return rwl.select(
        "schema_name", "table_name", "periodicl",
        F.coalesce(exemption(as_of, policy), F.lit(False)).alias("exempt"),
    )


def time_columns() -> list[Column]:
    """The report's calendar parts of the latest log stamp and the load day, in UTC."""
    stamp = F.col("update_timestamp")
    day = utc_date(stamp)
    return [
        F.year(day).cast("double").alias("update_year"),
        F.month(day).cast("double").alias("update_month"),
        F.dayofmonth(day).cast("double").alias("update_day"),
        utc_hour(stamp).cast("double").alias("update_hour"),
        F.date_format(day, "dd.MM.yyyy").alias("update_timestamp_text"),
        utc_midnight(F.col("time_up")).alias("time_up_without_time"),
    ]


def report_time_columns(rwl: DataFrame) -> DataFrame:
    return rwl.select("schema_name", "table_name", *time_columns())


def grade(as_of: Column, policy: P.Policy = P.DEFAULT_POLICY) -> Column:
    """Status of a report row carrying gap, next_wd and deadline columns.

    X for the ungraded code; otherwise OK when any rule passes, else WARNING.
    """
    today = utc_date(as_of)
    age = age_us(as_of)
    code = F.col("periodicl")

    def passes(cond):
        return F.coalesce(cond, F.lit(False))

    within = passes(age < P.limit_us(code, policy))
    monthly = passes(
        (code == P.MONTHLY_CODE)
        & (age >= P.MONTHLY_GRACE_DAYS * US_PER_DAY)
        & F.col("dataflow_id").isin(*policy.monthly_grace_flows)
        & (today < monthly_cutoff(F.col("time_up")))
    )
    weekly = passes(
        code.isin(*P.WEEKLY_CODES)
        & (age >= P.WEEKLY_GRACE_DAYS * US_PER_DAY)
        & (today < F.col("deadline"))
    )
    workday = (code == P.WORKDAY_CODE) & _workday_ok(as_of)
    exempt = passes(exemption(as_of, policy))
    ok = within | monthly | weekly | passes(workday) | exempt
    return (
        F.when(code.eqNullSafe(P.UNGRADED_CODE), P.UNGRADED)
        .when(ok, P.OK)
        .otherwise(P.WARNING)
    )
