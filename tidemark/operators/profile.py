"""Table profiling: row count, newest load time and newest business date of every table.

All monitored tables live in one long landed table keyed by (schema_name, table_name). A
profile is therefore one grouped aggregate over the landed rows: every candidate column's
maximum and non-null count are computed in a single scan with map-side partial
aggregation, so a table holding a third of all rows costs one partial row per map task.
Which candidate a table uses is then decided per table from its registry entry.

Fallback tiers, the first with a non-NULL newest value wins:
    configured   the registry's load column (exact name) exists and its maximum converts
    default      else the table's update_timestamp column has a value
    count_only   else time_up is NULL and rowscount counts all rows (0 for a table without rows)
    unreadable   the requested table neither has rows nor is registered (all values NULL)

Maxima are taken in the column's own type and converted afterwards, so text compares as
text: timestamps are kept, dates become midnight UTC, text is read as
'yyyy-MM-dd HH:mm:ss' or 'yyyyMMdd', integers as yyyyMMdd. Other types count as absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import date_number_to_timestamp, load_text_to_timestamp
from tidemark.functions.time import date_midnight
from tidemark.sources.tables import TABLE_KEYS

DEFAULT_LOAD_COLUMN = "update_timestamp"
NO_TIMESTAMP_MESSAGE = "Нет update_timestamp. Произведен подсчёт строк по всем столбцам"
LOG_WRITE_FAILED_MESSAGE = "Ошибка в момент записи в лог"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Most table names whose text columns are profiled through a broadcast semi-join.
BROADCAST_TABLE_NAMES = 200_000


def convertible(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType) + _INTEGRAL)


def to_timestamp(value: Column, dtype: T.DataType) -> Column:
    """Convert a column maximum to a timestamp, NULL when it cannot be read."""
    if isinstance(dtype, T.TimestampType):
        return value
    if isinstance(dtype, T.TimestampNTZType):
        return value.cast("timestamp")
    if isinstance(dtype, T.DateType):
        return date_midnight(value)
    if isinstance(dtype, T.StringType):
        return load_text_to_timestamp(value)
    if isinstance(dtype, _INTEGRAL):
        return date_number_to_timestamp(value)
    return F.lit(None).cast("timestamp")


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _choose(name: Column, options: dict) -> Column:
    """CASE name WHEN option THEN value ... END over a small dict of columns."""
    out = F.lit(None)
    for key, value in options.items():
        out = F.when(name == F.lit(key), value).otherwise(out)
    return out


def registry_resolution(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-pair load column and per-name business-date column, from the registry.

    The load column comes from the row registered under both names; the business-date
    column may come from any row with the same table_name: the row's own one, else the one
    registered under the smallest schema_name.
    """
    per_pair = registry.groupBy(*TABLE_KEYS).agg(
        F.min("update_timestamp_column_name").alias("load_column"),
        F.min("maxrecdate_column_name").alias("_own_date_column"),
        F.lit(True).alias("registered"),
    )
    per_name = (
        registry.where(F.col("maxrecdate_column_name").isNotNull())
        .groupBy("table_name")
        .agg(F.min(F.struct("schema_name", "maxrecdate_column_name"))["maxrecdate_column_name"].alias("_any_date_column"))
    )
    return per_pair, per_name


class ProfilePlan:
    """Which landed columns a profile measures, and how each table picks among them.

    The plan depends only on the registry's column names and the landed schema, so the same
    plan can measure a batch of landed rows or keep running totals over a stream.
    """

    def __init__(self, registry: DataFrame, landed_schema: T.StructType, names: list[str] | None = None):
        """`names` fixes the measured columns, so that kept totals stay good whatever the registry comes to name."""
        self.schema = {f.name: f.dataType for f in landed_schema.fields}
        self.load_names, self.date_names, self.text_tables = _named(registry, self.schema) if names is None else (names, names, 0)
        self.has_default = DEFAULT_LOAD_COLUMN in self.schema and convertible(self.schema[DEFAULT_LOAD_COLUMN])
        counted = set(self.load_names) | ({DEFAULT_LOAD_COLUMN} if self.has_default else set())
        self.counted = sorted(counted)
        self.index = {name: i for i, name in enumerate(sorted(counted | set(self.date_names)))}
        self.text_names = [n for n in self.index if isinstance(self.schema[n], T.StringType)]

    def aggregates(self, names=None, rows: bool = True) -> list[Column]:
        aggs = [F.count(F.lit(1)).alias("_rows")] if rows else []
        for name, i in self.index.items():
            if names is not None and name not in names:
                continue
            aggs.append(F.max(quoted(name)).alias(f"_max{i}"))
            if name in self.counted:
                aggs.append(F.count(quoted(name)).alias(f"_cnt{i}"))
        return aggs

    def merged(self, totals: DataFrame) -> DataFrame:
        """One row per table of several rows of totals: counts added, maxima kept."""
        measures = [c for c in totals.columns if c not in TABLE_KEYS]
        return totals.groupBy(*TABLE_KEYS).agg(*((F.max if c.startswith("_max") else F.sum)(c).alias(c) for c in measures))

    def measure(self, landed: DataFrame, registry: DataFrame | None = None) -> DataFrame:
        """One row per landed table with every measured maximum and count.

        The maximum of a text column cannot be kept in a fixed-width hash-aggregation buffer,
        so folding it into the main pass would turn the whole aggregate into a sort-based
        one. Instead the main pass hashes the fixed-width measures, and text maxima are taken
        only over the tables whose registry entries name a text column, selected by a
        broadcast semi-join when the number of such names passes a size check.
        """
        if not self.text_names or registry is None:
            return landed.groupBy(*TABLE_KEYS).agg(*self.aggregates())
        # text_tables counts (with possible repeats across roles) an upper bound of the names.
        if self.text_tables > BROADCAST_TABLE_NAMES:
            return landed.groupBy(*TABLE_KEYS).agg(*self.aggregates())
        naming = registry.where(
            F.col("update_timestamp_column_name").isin(*self.text_names)
            | F.col("maxrecdate_column_name").isin(*self.text_names)
        ).select("table_name").distinct()
        fixed = [n for n in self.index if n not in self.text_names]
        main = landed.groupBy(*TABLE_KEYS).agg(*self.aggregates(fixed))
        text = (
            landed.join(F.broadcast(naming), "table_name", "left_semi")
            .groupBy(*TABLE_KEYS)
            .agg(*self.aggregates(self.text_names, rows=False))
        )
        return main.join(text, list(TABLE_KEYS), "left")

    def _max(self, name):
        return to_timestamp(F.col(f"_max{self.index[name]}"), self.schema[name])

    def _count(self, name):
        return F.col(f"_cnt{self.index[name]}")

    def resolve(self, tables: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Pick tier, time_up, rowscount and maxrecdate for measured-and-resolved table rows; `keep` names further columns."""
        load_column = F.col("load_column")
        date_column = F.coalesce(F.col("_own_date_column"), F.col("_any_date_column"))
        configured_max = _choose(load_column, {n: self._max(n) for n in self.load_names})
        configured_count = _choose(load_column, {n: self._count(n) for n in self.load_names})
        if self.has_default:
            default_max, default_count = self._max(DEFAULT_LOAD_COLUMN), self._count(DEFAULT_LOAD_COLUMN)
        else:
            default_max, default_count = F.lit(None).cast("timestamp"), F.lit(None).cast("long")
        newest_date = _choose(date_column, {n: self._max(n) for n in self.date_names})
        exists = F.col("_rows").isNotNull() | F.col("registered").eqNullSafe(True)
        landed_names = [F.lit(n) for n in self.schema]
        out = tables.select(
            *TABLE_KEYS, *keep,
            load_column.alias("load_column"),
            load_column.isin(*landed_names).eqNullSafe(True).alias("load_present"),
            date_column.alias("date_column"),
            date_column.isin(*landed_names).eqNullSafe(True).alias("date_present"),
            F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
            exists.alias("exists"),
            F.col("_rows").alias("landed_rows"),
            configured_max.cast("timestamp").alias("configured_max"),
            configured_count.cast("long").alias("configured_count"),
            default_max.alias("default_max"),
            default_count.alias("default_count"),
            F.when(exists, newest_date).cast("timestamp").alias("maxrecdate"),
        )
        return with_tiers(out)


def with_tiers(measured: DataFrame) -> DataFrame:
    """Add tier, time_up and rowscount from exists, landed_rows and the two tiers' values."""
    tier = (
        F.when(~F.col("exists"), "unreadable")
        .when(F.col("configured_max").isNotNull(), "configured")
        .when(F.col("default_max").isNotNull(), "default")
        .otherwise("count_only")
    )
    return (
        measured.withColumn("tier", tier)
        .withColumn(
            "time_up",
            F.when(F.col("tier") == "configured", F.col("configured_max"))
            .when(F.col("tier") == "default", F.col("default_max")),
        )
        .withColumn(
            "rowscount",
            F.when(F.col("tier") == "configured", F.col("configured_count"))
            .when(F.col("tier") == "default", F.col("default_count"))
            .when(F.col("tier") == "count_only", F.coalesce(F.col("landed_rows"), F.lit(0)))
            .cast("long"),
        )
    )


def _named(registry: DataFrame, schema: dict) -> tuple[list[str], list[str], int]:
    """Landed columns the registry names as load and as business-date columns, and the
    number of table names that name a text column, in one small query.

    The driver receives at most two rows per landed column plus one count.
    """
    present = [n for n, t in schema.items() if convertible(t)]
    text = [n for n in present if isinstance(schema[n], T.StringType)]
    if not present:
        return [], [], 0
    roles = F.explode(F.array(
        F.struct(F.lit("load").alias("role"), F.col("update_timestamp_column_name").alias("name")),
        F.struct(F.lit("date").alias("role"), F.col("maxrecdate_column_name").alias("name")),
    ))
    named = registry.select("table_name", roles.alias("r")).where(F.col("r.name").isin(*present))
    rows = named.groupBy("r.role", "r.name").agg(
        F.count_distinct(F.when(F.col("r.name").isin(*text) if text else F.lit(False), F.col("table_name"))).alias("_t")
    ).collect()
    loads = sorted(r["name"] for r in rows if r["role"] == "load")
    dates = sorted(r["name"] for r in rows if r["role"] == "date")
    return loads, dates, sum(r["_t"] for r in rows)


def profile_frame(registry: DataFrame, landed: DataFrame, requests: DataFrame | None = None,
                  measured: DataFrame | None = None, plan: ProfilePlan | None = None,
                  include_registered: bool = True) -> DataFrame:
    """One row per table with its resolved columns, tier and profile values.

    Without `requests`, the tables are every pair in the landed rows or the registry (only
    the landed ones with include_registered=False). With a DataFrame of
    (schema_name, table_name) requests, only those pairs are scanned and returned, each
    once; a pair that neither has rows nor is registered is 'unreadable'. `measured` lets a
    caller supply running totals (from a stream) made with the same `plan`.
    """
    plan = plan or ProfilePlan(registry, landed.schema)
    if requests is not None:
        requests = requests.select(*TABLE_KEYS).distinct()
        landed = landed.join(requests, list(TABLE_KEYS), "left_semi")
        # Namesakes under other schemas are kept: they lend their business-date column.
        registry = registry.join(requests.select("table_name").distinct(), "table_name", "left_semi")
    if measured is None:
        measured = plan.measure(landed, registry)

    per_pair, per_name = registry_resolution(registry)
    if requests is not None:
        per_pair = per_pair.join(requests, list(TABLE_KEYS), "left_semi")
        tables = requests.join(measured, list(TABLE_KEYS), "left").join(per_pair, list(TABLE_KEYS), "left")
    elif include_registered:
        tables = measured.join(per_pair, list(TABLE_KEYS), "full")
    else:
        tables = measured.join(per_pair, list(TABLE_KEYS), "left")
    tables = tables.join(per_name, "table_name", "left")
    return plan.resolve(tables)


def log_rows(profiles: DataFrame, logged_at: Column) -> DataFrame:
    """Profiles as load-log rows, stamped with the logging time."""
    return profiles.select(
        "table_name", "rowscount", "time_up", "maxrecdate",
        logged_at.alias("update_timestamp"), "schema_name",
    )


def tiers(profiles: DataFrame) -> DataFrame:
    return profiles.select(*TABLE_KEYS, "tier", "rowscount", "time_up", "maxrecdate")


def configured_high_water(profiles: DataFrame) -> DataFrame:
    """Newest value and non-null count of each landed table's registered load column."""
    return profiles.where(F.col("landed_rows").isNotNull() & F.col("load_present")).select(
        *TABLE_KEYS,
        "load_column",
        F.col("configured_max").alias("max_value"),
        F.coalesce(F.col("configured_count"), F.lit(0)).alias("value_count"),
    )


def default_high_water(landed: DataFrame) -> DataFrame:
    """Newest update_timestamp and its non-null count per landed table."""
    return landed.groupBy(*TABLE_KEYS).agg(
        F.max(DEFAULT_LOAD_COLUMN).alias("max_update_timestamp"),
        F.count(DEFAULT_LOAD_COLUMN).alias("update_count"),
    )


def count_rows(profiles: DataFrame) -> DataFrame:
    """Rows per table of the landed data or the registry (0 for registered tables without rows)."""
    return profiles.select(*TABLE_KEYS, F.coalesce(F.col("landed_rows"), F.lit(0)).alias("row_count"))


def business_date_high_water(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("landed_rows").isNotNull()).select(*TABLE_KEYS, "maxrecdate")


def resolved_columns(profiles: DataFrame) -> DataFrame:
    return profiles.select(*TABLE_KEYS, "load_column", "load_present", "date_column", "date_present")


def readable_without_timestamp(profiles: DataFrame) -> DataFrame:
    """Tables whose profile found no load time although the table could be read."""
    return profiles.where(F.col("exists") & F.col("time_up").isNull()).select(*TABLE_KEYS)


# Shared DuckDB statement of the profile, for tests: same tier rules, same column choice.
PROFILE_SQL_BASE = r"""
WITH reg_pair AS (
  SELECT schema_name, table_name, min(update_timestamp_column_name) AS load_column,
         min(maxrecdate_column_name) AS own_date
  FROM control_registry GROUP BY schema_name, table_name
), reg_name AS (
  SELECT table_name, arg_min(maxrecdate_column_name, schema_name) AS any_date
  FROM control_registry WHERE maxrecdate_column_name IS NOT NULL GROUP BY table_name
), m AS (
  SELECT schema_name, table_name, count(*) AS n,
         max(loaded_at) AS mx_loaded_at, count(loaded_at) AS c_loaded_at,
         max(update_timestamp) AS mx_upd, count(update_timestamp) AS c_upd,
         max(load_ts_text) AS mx_text, count(load_ts_text) AS c_text,
         max(biz_date) AS mx_biz, max(biz_date_num) AS mx_biznum
  FROM landed_rows GROUP BY schema_name, table_name
), pairs AS (
  SELECT schema_name, table_name FROM m UNION SELECT schema_name, table_name FROM reg_pair
), t AS (
  SELECT p.schema_name, p.table_name, m.n, r.load_column, coalesce(r.own_date, rn.any_date) AS date_column,
    CASE r.load_column
      WHEN 'loaded_at' THEN m.mx_loaded_at
      WHEN 'update_timestamp' THEN m.mx_upd
      WHEN 'load_ts_text' THEN coalesce(
          CASE WHEN regexp_full_match(m.mx_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN try_strptime(m.mx_text, '%Y-%m-%d %H:%M:%S') END,
          CASE WHEN regexp_full_match(m.mx_text, '\d{8}') THEN try_strptime(m.mx_text, '%Y%m%d') END)::TIMESTAMPTZ
      WHEN 'biz_date' THEN m.mx_biz::TIMESTAMPTZ
      WHEN 'biz_date_num' THEN try_strptime(m.mx_biznum::VARCHAR, '%Y%m%d')::TIMESTAMPTZ
    END AS cfg_max,
    CASE r.load_column
      WHEN 'loaded_at' THEN m.c_loaded_at WHEN 'update_timestamp' THEN m.c_upd
      WHEN 'load_ts_text' THEN m.c_text END AS cfg_cnt,
    m.mx_upd, m.c_upd, m.mx_biz, m.mx_biznum, m.mx_loaded_at,
    r.schema_name IS NOT NULL AS registered
  FROM pairs p
  LEFT JOIN m USING (schema_name, table_name)
  LEFT JOIN reg_pair r USING (schema_name, table_name)
  LEFT JOIN reg_name rn ON rn.table_name = p.table_name
), prof AS (
  SELECT schema_name, table_name, n, load_column, date_column,
    CASE WHEN cfg_max IS NOT NULL THEN 'configured' WHEN mx_upd IS NOT NULL THEN 'default'
         ELSE 'count_only' END AS tier,
    coalesce(cfg_max, mx_upd) AS time_up,
    CASE WHEN cfg_max IS NOT NULL THEN cfg_cnt WHEN mx_upd IS NOT NULL THEN c_upd
         ELSE coalesce(n, 0) END AS rowscount,
    CASE date_column
      WHEN 'biz_date' THEN mx_biz::TIMESTAMPTZ
      WHEN 'biz_date_num' THEN try_strptime(mx_biznum::VARCHAR, '%Y%m%d')::TIMESTAMPTZ
      WHEN 'loaded_at' THEN mx_loaded_at
      WHEN 'update_timestamp' THEN mx_upd
    END AS maxrecdate,
    cfg_max, cfg_cnt, mx_upd, c_upd
  FROM t
)
"""

PROFILE_TIERS_SQL = PROFILE_SQL_BASE + """
SELECT schema_name, table_name, tier, rowscount, time_up, maxrecdate FROM prof
"""

PROFILE_TABLES_SQL = PROFILE_SQL_BASE + """
SELECT table_name, rowscount, time_up, maxrecdate,
       TIMESTAMPTZ '2024-12-20 12:00:00+00' AS update_timestamp, schema_name
FROM prof
"""

COUNT_ROWS_SQL = PROFILE_SQL_BASE + """
SELECT schema_name, table_name, coalesce(n, 0) AS row_count FROM prof
"""

BUSINESS_DATE_HIGH_WATER_SQL = PROFILE_SQL_BASE + """
SELECT schema_name, table_name, maxrecdate FROM prof WHERE n IS NOT NULL
"""

CONFIGURED_HIGH_WATER_SQL = PROFILE_SQL_BASE + """
SELECT schema_name, table_name, load_column, cfg_max AS max_value, coalesce(cfg_cnt, 0) AS value_count
FROM prof
WHERE n IS NOT NULL AND load_column IN ('row_id','schema_name','table_name','loaded_at','update_timestamp',
                                        'load_ts_text','biz_date','biz_date_num','payload')
"""

NO_TIMESTAMP_DIAGNOSTICS_SQL = PROFILE_SQL_BASE + """
SELECT schema_name, table_name, '' AS error_code, '' AS system_message,
       'Нет update_timestamp. Произведен подсчёт строк по всем столбцам' AS description, '' AS proc_group
FROM prof WHERE time_up IS NULL
"""

RECORD_LOAD_SQL = PROFILE_SQL_BASE + """
SELECT table_name, rowscount, time_up, maxrecdate,
       TIMESTAMPTZ '2024-12-20 12:00:00+00' AS update_timestamp, schema_name
FROM prof WHERE schema_name = 'nsi' AND table_name = 'currency_rate'
"""

RESOLVE_COLUMNS_SQL = PROFILE_SQL_BASE + """
SELECT schema_name, table_name, load_column,
  coalesce(load_column IN ('row_id','schema_name','table_name','loaded_at','update_timestamp',
                           'load_ts_text','biz_date','biz_date_num','payload'), false) AS load_present,
  date_column,
  coalesce(date_column IN ('row_id','schema_name','table_name','loaded_at','update_timestamp',
                           'load_ts_text','biz_date','biz_date_num','payload'), false) AS date_present
FROM prof
"""

DEFAULT_HIGH_WATER_SQL = """
SELECT schema_name, table_name, max(update_timestamp) AS max_update_timestamp,
       count(update_timestamp) AS update_count
FROM landed_rows GROUP BY schema_name, table_name
"""
