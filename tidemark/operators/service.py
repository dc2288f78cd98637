"""Service levels over time: how long tables were fresh, and loads whose profiling left no log row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import elapsed_us, instant, instant_micros, utc_day_number, utc_month
from tidemark.operators import registry as reg
from tidemark.operators.ordering import with_previous
from tidemark.sources.tables import TABLE_KEYS

KEYS = list(TABLE_KEYS)


def known_loads(log: DataFrame, start: Column, end: Column) -> DataFrame:
    """(schema, table, at, load): from `at` on, the table's newest logged load is `load`, until its next row.

    What was known at `start` is given at `start`. Of rows logged at one moment the greatest load counts.
    """
    known = log.where(F.col("update_timestamp") < end).groupBy(*KEYS, F.greatest("update_timestamp", start).alias("at"))
    return known.agg(F.max(F.struct("update_timestamp", "time_up"))["time_up"].alias("load"))


def freshness_uptime(registry: DataFrame, log: DataFrame, start: str, end: str, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Microseconds of [start, end) in which each active table with an age limit was within it, and late stretches.

    Between two log rows the known load stays the same, so a table is fresh up to the load plus its limit. A late
    stretch is counted where it ends: where a newer load makes the table fresh, or with the period.
    """
    first, last = instant(start), instant(end)
    limit = P.limit_us(F.col("periodicl"), policy)
    tables = reg.active(registry).select(*KEYS, "periodicl", limit.alias("limit")).where("limit IS NOT NULL").distinct()
    bounds = tables.select(*KEYS, F.explode(F.array(first, last)).alias("at"), F.lit(None).cast("timestamp").alias("load"))
    moments = known_loads(log, first, last).union(bounds).groupBy(*KEYS, "at").agg(F.max("load").alias("load"))
    moments = moments.join(tables, KEYS)
    spans = with_previous(moments, [*KEYS, "periodicl"], "at", ["load", "limit"], utc_day_number(F.col("at"))).where("prev_at IS NOT NULL")
    since, until = F.unix_micros("prev_at"), F.unix_micros("at")
    fresh_until = F.coalesce(F.unix_micros("prev_load") + F.col("limit"), since)
    fresh = F.greatest(F.least(fresh_until, until) - since, F.lit(0))
    recovers = (F.col("at") == last) | F.coalesce(elapsed_us(F.col("at"), F.col("load")) < F.col("limit"), F.lit(False))
    return spans.groupBy(*KEYS, "periodicl").agg(
        F.sum(fresh).alias("fresh_us"), F.count_if((fresh_until < until) & recovers).alias("breaches"),
    ).select(*KEYS, "periodicl", "fresh_us", (F.col("fresh_us") / F.lit(instant_micros(end) - instant_micros(start))).alias("fresh_share"), "breaches")


#: Stands for the end of time: what has not ended by then is open.
OPEN_END = "9999-01-01"


def late_stretches(registry: DataFrame, known: DataFrame, as_of: str | None, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Every unbroken stretch in which an active table was past its age limit, from its first log row up to `as_of` (None: now).

    `known` has one row (schema, table, at, load) per moment at which a table's newest logged load changed. Between
    two such moments a table can only turn late, when its load reaches the limit; it recovers only at one of them.
    So each pair of neighbouring moments tells the turns between them by itself, and each turn to late ends with the
    table's next turn. Moments after `as_of` change nothing before it.
    """
    end, now = instant(OPEN_END), instant(as_of)
    limit = P.limit_us(F.col("periodicl"), policy)
    tables = reg.active(registry).select(*KEYS, "periodicl", limit.alias("limit")).where("limit IS NOT NULL").distinct()
    ends = tables.select(*KEYS, end.alias("at"), F.lit(None).cast("timestamp").alias("load"))
    moments = known.select(*KEYS, "at", "load").where(F.col("at") <= now).union(ends).join(tables, KEYS)
    spans = with_previous(moments, [*KEYS, "periodicl"], "at", ["load"], utc_month(F.col("at")))

    def within_limit(at: str, load: str) -> Column:
        return F.coalesce(elapsed_us(F.col(at), F.col(load)) < F.col("limit"), F.lit(False))

    expires = F.timestamp_micros(F.unix_micros("prev_load") + F.col("limit"))
    late_before = F.col("prev_at").isNotNull() & F.coalesce(expires < F.col("at"), F.lit(True))
    is_end, fresh = F.col("at") == end, within_limit("at", "load")

    def turn(happens: Column, since: Column, late: bool, load: Column) -> Column:
        return F.when(happens, F.struct(since.alias("since"), F.lit(late).alias("late"), load.alias("load")))

    turns = F.array_compact(F.array(
        turn(within_limit("prev_at", "prev_load") & (expires < F.col("at")), expires, True, F.col("prev_load")),
        turn(~is_end & ~fresh & ~late_before, F.col("at"), True, F.col("load")),
        turn(is_end | (fresh & late_before), F.col("at"), False, F.col("load")),
    ))
    turned = spans.select(*KEYS, "periodicl", F.inline(turns))
    stretches = with_previous(turned, [*KEYS, "periodicl"], "since", ["late", "load"], utc_month(F.col("since")))
    return stretches.where(F.col("prev_late") & (F.col("prev_since") <= now)).select(
        *KEYS, "periodicl", F.col("prev_since").alias("late_since"), F.col("prev_load").alias("time_up"),
        F.when(F.col("since") <= now, F.col("since")).alias("recovered_at"))


def at_or_before(events: DataFrame, points: DataFrame) -> DataFrame:
    """(schema, table, at, point): for each event the newest point of its table that is not later, or null.

    Both have (schema, table, at). They are ordered within each table's month only; what earlier months hold is
    carried over from one row per month, so no task receives all rows of a busy table.
    """
    both = events.select(*KEYS, "at", F.lit(None).cast("timestamp").alias("point")).union(points.select(*KEYS, "at", F.col("at").alias("point")))
    both = both.withColumn("month", utc_month(F.col("at")))
    within = Window.partitionBy(*KEYS, "month").orderBy("at")
    months = both.groupBy(*KEYS, "month").agg(F.max("point").alias("newest"))
    earlier = Window.partitionBy(*KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*KEYS, "month", F.max("newest").over(earlier).alias("carried"))
    placed = both.withColumn("found", F.max("point").over(within)).where("point IS NULL").join(months, [*KEYS, "month"])
    return placed.select(*KEYS, "at", F.coalesce("found", "carried").alias("point"))


def missed_profiles(notices: DataFrame, log: DataFrame) -> DataFrame:
    """Every end-of-load notice with its table's next one and the first log row between the two, if any."""
    notices = notices.dropDuplicates(["notice_id"]).select(
        "notice_id", "log_catalog", "log_table", F.col("log_catalog").alias("schema_name"), F.col("log_table").alias("table_name"), "sent_at")
    sent = notices.select(*KEYS, F.col("sent_at").alias("at")).where("at IS NOT NULL")
    # Of notices sent at one moment only the first has an earlier one before it, so each moment is followed once.
    following = with_previous(sent, KEYS, "at", [], utc_month(F.col("at"))).where("prev_at < at").select(
        *KEYS, F.col("prev_at").alias("sent_at"), F.col("at").alias("next_sent_at"))
    stamps = log.select(*KEYS, F.col("update_timestamp").alias("at")).where("at IS NOT NULL")
    logged = at_or_before(stamps, sent).groupBy(*KEYS, F.col("point").alias("sent_at")).agg(F.min("at").alias("logged_at"))
    found = notices.join(following, [*KEYS, "sent_at"], "left").join(logged, [*KEYS, "sent_at"], "left")
    return found.select("notice_id", "log_catalog", "log_table", "sent_at", "next_sent_at", "logged_at", F.col("logged_at").isNull().alias("missed"))


MISSED_PROFILES_SQL = """
WITH n AS (SELECT DISTINCT notice_id, log_catalog, log_table, sent_at FROM load_notices),
f AS (SELECT *, (SELECT min(sent_at) FROM n m WHERE m.log_catalog = n.log_catalog AND m.log_table = n.log_table
                 AND m.sent_at > n.sent_at) AS next_sent_at FROM n),
g AS (SELECT f.notice_id, min(l.update_timestamp) AS logged_at FROM f JOIN load_log l
      ON l.schema_name = log_catalog AND l.table_name = log_table AND l.update_timestamp >= sent_at
         AND (next_sent_at IS NULL OR l.update_timestamp < next_sent_at) GROUP BY 1)
SELECT f.*, logged_at, logged_at IS NULL AS missed FROM f LEFT JOIN g USING (notice_id)
"""
