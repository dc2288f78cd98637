"""Log rows that failed profilings should have left, rebuilt from the landed data as it stood then.

Each landed row belongs to the first missed notice at or after its load, so one aggregate of the landed rows gives
what every notice added; running totals over a table's notices then give what it held at each. No landed row is
joined to more than one notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day_number
from tidemark.operators import profile as prof
from tidemark.sources.tables import TABLE_KEYS

KEYS = list(TABLE_KEYS)


def _with_next_point(landed: DataFrame, points: DataFrame) -> DataFrame:
    """Landed rows of tables with points (schema, table, at), with `at`: the first point not before their load.

    A table's points are looked up by day: those of the load's day, else the first of a later day.
    """
    day = utc_day_number(F.col("loaded_at")).alias("day")
    by_day = points.groupBy(*KEYS, utc_day_number(F.col("at")).alias("day")).agg(F.sort_array(F.collect_set("at")).alias("of_day"))
    loads = landed.select(*KEYS, day).distinct().join(points.select(*KEYS).distinct(), KEYS, "left_semi")
    after = Window.partitionBy(*KEYS).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.join(loads, [*KEYS, "day"], "full").withColumn("later", F.min(F.get("of_day", F.lit(0))).over(after))
    placed = landed.withColumn("day", day).join(days, [*KEYS, "day"])
    same_day = F.get(F.filter("of_day", lambda at: at >= F.col("loaded_at")), F.lit(0))
    return placed.withColumn("at", F.coalesce(same_day, "later")).where("at IS NOT NULL")


def missed_log_rows(missed: DataFrame, registry: DataFrame, landed: DataFrame) -> DataFrame:
    """A log row per table and time of the missed notices, if the table had landed rows by then.

    `missed` is the result of `missed_profiles`. Rows without a load time never count.
    """
    points = missed.where("missed AND sent_at IS NOT NULL").select(
        F.col("log_catalog").alias("schema_name"), F.col("log_table").alias("table_name"), F.col("sent_at").alias("at")).distinct()
    plan = prof.ProfilePlan(registry, landed.schema)
    added = _with_next_point(landed.where(F.col("loaded_at").isNotNull()), points).groupBy(*KEYS, "at").agg(*plan.aggregates())
    so_far = Window.partitionBy(*KEYS).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = points.join(added, [*KEYS, "at"], "left").select(*KEYS, "at", *(
        (F.max if c.startswith("_max") else F.sum)(c).over(so_far).alias(c) for c in added.columns if c.startswith("_")))
    per_pair, per_name = prof.registry_resolution(registry)
    tables = totals.where("_rows IS NOT NULL").join(per_pair, KEYS, "left").join(per_name, "table_name", "left")
    return prof.log_rows(plan.resolve(tables, keep=("at",)), F.col("at"))
