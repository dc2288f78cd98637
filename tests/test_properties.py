"""Properties of the report: order and partitioning do not matter, older rows change nothing,
no status is NULL, and the shared weekly deadline is never more lenient than the per-table one."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.plans import status
from tidemark.sources import tables as T

AS_OF = "2024-12-20 12:00:00"
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def inputs(spark, data_root):
    root = os.path.join(data_root, "odd")
    return T.registry(spark, root), T.load_log(spark, root), T.work_calendar(spark, root)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 9))
def test_order_and_partitioning_do_not_matter(spark, data_root, seed, parts):
    registry, log, calendar = inputs(spark, data_root)
    base = status.status_report(registry, log, calendar, AS_OF)
    shuffled = log.orderBy(F.rand(seed)).repartition(parts)
    assert rows(status.status_report(registry.orderBy(F.rand(seed + 1)), shuffled, calendar, AS_OF)) == rows(base)


@SETTINGS
@given(seed=st.integers(0, 10_000), days=st.integers(1, 400))
def test_an_older_log_row_changes_nothing(spark, data_root, seed, days):
    registry, log, calendar = inputs(spark, data_root)
    base = status.status_report(registry, log, calendar, AS_OF)
    newest = log.groupBy("schema_name", "table_name").agg(F.max("update_timestamp").alias("m"))
    older = (
        newest.where(F.col("m").isNotNull()).sample(fraction=0.3, seed=seed)
        .select(
            "table_name", F.lit(1).cast("long").alias("rowscount"),
            (F.col("m") - F.expr(f"INTERVAL {days} DAYS")).alias("time_up"),
            F.lit(None).cast("timestamp").alias("maxrecdate"),
            (F.col("m") - F.expr("INTERVAL 1 SECOND")).alias("update_timestamp"), "schema_name",
        )
    )
    assert rows(status.status_report(registry, log.unionByName(older), calendar, AS_OF)) == rows(base)


@SETTINGS
@given(hour=st.integers(0, 24 * 60))
def test_status_is_never_null_and_shared_deadline_is_stricter(spark, data_root, hour):
    registry, log, calendar = inputs(spark, data_root)
    as_of = F.timestamp_micros(F.lit(1_730_000_000_000_000 + hour * 3_600_000_000))
    keys = ["schema_name", "table_name", "update_timestamp"]
    shared = status.status_report(registry, log, calendar, as_of)
    per_table = status.status_report(registry, log, calendar, as_of, P.Policy(weekly_scope="table"))
    assert shared.where(F.col("status").isNull()).count() == 0
    joined = shared.select(*keys, F.col("status").alias("a")).join(
        per_table.select(*keys, F.col("status").alias("b")), keys, "inner"
    )
    assert joined.where((F.col("a") == "OK") & (F.col("b") != "OK")).count() == 0
