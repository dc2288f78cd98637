"""Analytics over the landed rows of all monitored tables (one long table, the largest input).

Every aggregate here is grouped by the table key and runs with map-side partial
aggregation; distinct counts are Spark's two-phase distinct aggregation, which shuffles by
(group, value) first, so a table holding a third of all rows still spreads across tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import load_text_to_timestamp
from tidemark.functions.time import US_PER_HOUR, date_midnight, utc_date
from tidemark.sources.tables import LANDED, TABLE_KEYS
from tidemark.sources.workspace import checkpoint_dir

KEYS = list(TABLE_KEYS)
DEFAULT_LATE_DAYS = 30
# Most tables broadcast to a scan of the landed rows.
BROADCAST_TABLES = 200_000


def parse_load_text(landed: DataFrame) -> DataFrame:
    return landed.select(
        "row_id", *KEYS, "load_ts_text", load_text_to_timestamp(F.col("load_ts_text")).alias("load_ts")
    )


PARSE_LOAD_TEXT_SQL = r"""
SELECT row_id, schema_name, table_name, load_ts_text,
  coalesce(
    CASE WHEN regexp_full_match(load_ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(load_ts_text, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(load_ts_text, '\d{8}') THEN try_strptime(load_ts_text, '%Y%m%d') END
  )::TIMESTAMPTZ AS load_ts
FROM landed_rows
"""


def _lag_days():
    return F.datediff(utc_date(F.col("loaded_at")), F.col("biz_date"))


def daily_load_volume(landed: DataFrame, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    load_date = utc_date(F.col("loaded_at"))
    return landed.groupBy(*KEYS, load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("row_id").alias("distinct_records"),
        F.count_if(F.coalesce(_lag_days() > late_days, F.lit(False))).alias("late_rows"),
    )


DAILY_LOAD_VOLUME_SQL = """
SELECT schema_name, table_name, loaded_at::DATE AS load_date, count(*) AS rows,
       count(DISTINCT row_id) AS distinct_records,
       count(*) FILTER (WHERE loaded_at::DATE - biz_date > 30) AS late_rows
FROM landed_rows GROUP BY ALL
"""


def late_arrivals(landed: DataFrame, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    lag = _lag_days()
    out = landed.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(lag > late_days, F.lit(False))).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )
    return out.select(
        *KEYS, "rows", "late_rows", (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
    )


LATE_ARRIVALS_SQL = """
SELECT schema_name, table_name, count(*) AS rows,
  count(*) FILTER (WHERE loaded_at::DATE - biz_date > 30) AS late_rows,
  (count(*) FILTER (WHERE loaded_at::DATE - biz_date > 30))::DOUBLE / count(*) AS late_share,
  max(loaded_at::DATE - biz_date)::INTEGER AS max_lag_days
FROM landed_rows GROUP BY ALL
"""


def duplicate_records(landed: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, distinct versions and first/last load times."""
    versions = landed.groupBy(*LANDED.fieldNames()).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("row_id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
    )


DUPLICATE_RECORDS_SQL = """
WITH v AS (
  SELECT row_id, schema_name, table_name, loaded_at, update_timestamp, load_ts_text, biz_date, biz_date_num, payload,
         count(*) AS c
  FROM landed_rows GROUP BY ALL
)
SELECT row_id, sum(c)::BIGINT AS copies, count(*) AS versions, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM v GROUP BY row_id HAVING sum(c) > 1
"""

# Order of preference among deliveries of one record: later load, then later update, then
# greater payload; NULLs rank lowest. The remaining columns make the choice deterministic.
_PREFERENCE = ("loaded_at", "update_timestamp", "payload", "schema_name", "table_name",
               "load_ts_text", "biz_date", "biz_date_num")


def current_records(landed: DataFrame) -> DataFrame:
    """One row per record id: its most recent delivery (order-independent, so re-applying is safe)."""
    best = F.max(F.struct(*_PREFERENCE)).alias("_best")
    return landed.groupBy("row_id").agg(best).select(
        "row_id", *[F.col(f"_best.{c}").alias(c) for c in LANDED.fieldNames() if c != "row_id"]
    ).select(*LANDED.fieldNames())


def upsert_records(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new deliveries into a current-state table; idempotent and order-independent."""
    return current_records(current.select(*LANDED.fieldNames()).unionByName(updates.select(*LANDED.fieldNames())))


def approx_distinct_records(landed: DataFrame, rsd: float = 0.01, exact_below: int = 1_000) -> DataFrame:
    """Row count and distinct record ids per table.

    A HyperLogLog++ estimate (relative standard deviation `rsd`) serves large tables; tables
    whose estimate is under `exact_below` get an exact distinct count in a second, small
    pass over only their rows.
    """
    checkpoint_dir(landed.sparkSession)
    # One row per table, materialised once: it is counted, filtered and joined below.
    estimated = landed.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("row_id", rsd).alias("_estimate")
    ).checkpoint(eager=True)
    small = estimated.where(F.col("_estimate") < exact_below).select(*KEYS)
    # Broadcast the small tables to the landed scan only when their checked count allows.
    chosen = F.broadcast(small) if small.count() <= BROADCAST_TABLES else small
    exact = landed.join(chosen, KEYS, "left_semi").groupBy(*KEYS).agg(F.countDistinct("row_id").alias("_exact"))
    return estimated.join(exact, KEYS, "left").select(
        *KEYS, "rows", F.coalesce(F.col("_exact"), F.col("_estimate")).cast("long").alias("distinct_ids")
    )


def lag_hours():
    return (F.unix_micros(F.col("loaded_at")) - F.unix_micros(date_midnight(F.col("biz_date")))) / F.lit(US_PER_HOUR)


def load_lag_quantiles(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of load lag after the business date, in hours."""
    lag = lag_hours()
    rows = landed.where(F.col("loaded_at").isNotNull() & F.col("biz_date").isNotNull()).select(*KEYS, lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("samples"), q.alias("_q")).select(
        *KEYS, "samples", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours")
    )


def largest_tables(landed: DataFrame, k: int = 20) -> DataFrame:
    """The k tables with the most landed rows; ties broken by schema, then table name."""
    order = [F.col("rows").desc(), F.col("schema_name").asc(), F.col("table_name").asc()]
    top = landed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *KEYS, "rows")


LARGEST_TABLES_SQL = """
SELECT row_number() OVER (ORDER BY rows DESC, schema_name, table_name) AS rank, schema_name, table_name, rows
FROM (SELECT schema_name, table_name, count(*) AS rows FROM landed_rows GROUP BY ALL)
ORDER BY rows DESC, schema_name, table_name LIMIT 20
"""


def profile_history(landed: DataFrame, start: str, end: str) -> DataFrame:
    """Per day in [start, end] and table: rows loaded before the day's end, and the newest load.

    Rows are counted once into their UTC load day (earlier days fold into `start`), then a
    running total over a per-table window of at most one row per day rebuilds each day.
    """
    first = _dt.date.fromisoformat(start)
    last = _dt.date.fromisoformat(end)
    day = F.greatest(utc_date(F.col("loaded_at")), F.lit(first))
    daily = (
        landed.where(F.col("loaded_at").isNotNull())
        .withColumn("day", day)
        .where(F.col("day") <= F.lit(last))
        .groupBy(*KEYS, "day")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("loaded_at").alias("_max"))
    )
    starts = daily.groupBy(*KEYS).agg(F.min("day").alias("_first"))
    grid = starts.select(*KEYS, F.explode(F.sequence(F.col("_first"), F.lit(last))).alias("day"))
    running = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(daily, KEYS + ["day"], "left").select(
        "day", *KEYS,
        F.sum(F.coalesce(F.col("_rows"), F.lit(0))).over(running).cast("long").alias("rows"),
        F.max("_max").over(running).alias("max_loaded_at"),
    )


PROFILE_HISTORY_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2024-12-01', DATE '2024-12-19', INTERVAL 1 DAY))::DATE AS day)
SELECT d.day, schema_name, table_name, count(*) AS rows, max(loaded_at) AS max_loaded_at
FROM days d JOIN landed_rows l ON l.loaded_at < (d.day + 1)::TIMESTAMPTZ
GROUP BY ALL
"""
