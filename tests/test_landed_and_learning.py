"""Approximate aggregates against exact answers, merges, backfill resume and learned views."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tidemark import jobs
from tidemark.functions import policy as P
from tidemark.operators import landed as land
from tidemark.operators import tasks as task_ops
from tidemark.plans import learning, status
from tidemark.sources import tables as T, workspace


def test_approx_distinct_within_bound_and_exact_when_small(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r[0], r[1]): r[3] for r in land.approx_distinct_records(T.landed(spark, root)).collect()}
    con = oracle.connect(root)
    exact = con.execute("SELECT schema_name, table_name, count(DISTINCT row_id) FROM landed_rows GROUP BY ALL").fetchall()
    assert len(exact) == len(got)
    for s, t, n in exact:
        estimate = got[(s, t)]
        if n <= 100:
            assert estimate == n
        assert abs(estimate - n) <= 0.05 * n


def test_lag_quantiles_within_one_percent_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r["schema_name"], r["table_name"]): r for r in land.load_lag_quantiles(T.landed(spark, root)).collect()}
    rows = land.lag_hours()
    lags = (
        T.landed(spark, root).where(F.col("loaded_at").isNotNull() & F.col("biz_date").isNotNull())
        .select("schema_name", "table_name", rows.alias("lag")).collect()
    )
    by_table = {}
    for r in lags:
        by_table.setdefault((r[0], r[1]), []).append(r[2])
    for key, values in by_table.items():
        values.sort()
        n = len(values)
        assert got[key]["samples"] == n
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours")):
            v = got[key][col]
            low = sum(1 for x in values if x < v)
            high = sum(1 for x in values if x <= v)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_current_records_merge_is_idempotent_and_order_free(spark, data_root):
    root = os.path.join(data_root, "odd")
    landed = T.landed(spark, root)
    current = land.current_records(landed)
    again = land.upsert_records(current, landed)
    halves = landed.randomSplit([0.5, 0.5], seed=3)
    staged = land.upsert_records(land.current_records(halves[1]), halves[0])
    assert current.count() == landed.select("row_id").distinct().count()
    assert current.exceptAll(again).count() == 0 and again.exceptAll(current).count() == 0
    assert current.exceptAll(staged).count() == 0


def test_profile_history_resumes_without_duplicates(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = jobs.profile_history(spark, root, "2024-12-01", "2024-12-05").count()
    full = jobs.profile_history(spark, root, "2024-12-01", "2024-12-10")
    expected = land.profile_history(T.landed(spark, root), "2024-12-01", "2024-12-10")
    assert full.exceptAll(expected).count() == 0 and expected.exceptAll(full).count() == 0
    assert 0 < first < full.count()


def test_profile_history_starts_at_the_first_missing_day(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    location = workspace.table_location(spark, f"profile_history/source={jobs.source_key(root)}/edition=resumed")
    jobs.profile_history(spark, root, "2024-12-01", "2024-12-03", edition="resumed")
    written = set(glob.glob(f"{location}/day=*/*.parquet"))
    assert {os.path.basename(os.path.dirname(p)) for p in written} == {"day=2024-12-01", "day=2024-12-02", "day=2024-12-03"}
    found = jobs.profile_history(spark, root, "2024-12-02", "2024-12-05", edition="resumed")
    assert written < set(glob.glob(f"{location}/day=*/*.parquet"))
    expected = land.profile_history(T.landed(spark, root), "2024-12-02", "2024-12-05")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))



def test_profile_history_follows_rows_that_land_later(spark, data_root, scratch):
    landed = T.landed(spark, os.path.join(data_root, "sf0.001"))
    period = ("2024-12-01", "2024-12-04")
    late = F.col("loaded_at").between("2024-12-03", "2024-12-04")
    for rows in (landed.where(~late), landed, landed.where(~late), landed.where("false")):
        rows.write.mode("overwrite").parquet(f"{scratch}/landed_rows.parquet")
        found = jobs.profile_history(spark, scratch, *period)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, land.profile_history(rows, *period).collect()))
    location = workspace.table_location(spark, f"profile_history/source={jobs.source_key(scratch)}/edition=1")
    assert len(glob.glob(f"{location}/day=2024-12-02*")) == 2 and len(glob.glob(f"{location}/day=2024-12-03*")) == 3


def test_open_tasks_use_current_state(spark):
    ntz = dt.datetime
    rows = [
        (None, None, None, None, None, None, "Closed ", None, "ann", "T1", ntz(2024, 1, 2), None, None),
        (None, None, None, None, None, None, "new", None, "ann", "T1", ntz(2024, 1, 1), None, None),
        (None, None, None, None, None, None, "new", None, "bob", "T2", None, None, None),
        (None, None, None, None, None, None, None, None, None, "T3", ntz(2024, 1, 1), None, None),
    ]
    state = task_ops.current_state(spark.createDataFrame(rows, T.TASKS))
    got = {r["id_task"]: r["status_clean"] for r in state.collect()}
    assert got == {"T1": "closed", "T2": "new", "T3": None}
    counts = {r["data_engineer"]: r["open_tasks"] for r in task_ops.open_by_engineer(state).collect()}
    assert counts == {"bob": 1, None: 1}


def test_cadence_classifier_beats_majority_on_held_out_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(root):
        pytest.skip("no sf0.1 tables")
    predicted = jobs.cadence_classifier(spark, root)
    active = T.registry(spark, root).where(~F.col("deprecated").eqNullSafe(True))
    held = active.where(F.col("periodicl").isin(*P.KNOWN_CODES) & learning.byte_parity_holdout())
    joined = held.select("schema_name", "table_name", "periodicl").join(predicted, ["schema_name", "table_name"])
    n = joined.count()
    assert n >= 200
    accuracy = joined.where(F.col("periodicl") == F.col("predicted")).count() / n
    majority = held.groupBy("periodicl").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy >= majority + 0.05
    assert predicted.where(~F.col("predicted").isin(*P.KNOWN_CODES)).count() == 0


def test_forecast_and_anomalies_on_built_log(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(12):
        count = 1000 + 10 * i if i != 8 else 50_000
        rows.append(("t", count, base + dt.timedelta(days=i), None, base + dt.timedelta(days=i, hours=1), "s"))
    log = spark.createDataFrame(rows, T.LOAD_LOG)
    registry = spark.createDataFrame(
        [("t", "I", "F", "d", "loaded_at", None, "ЕЖ", None, "e", "s", None, False, None)], T.REGISTRY
    )
    forecast = learning.next_load_forecast(registry, log, status.clock("2024-01-12 12:00:00")).first()
    assert forecast["predicted_next"] == base + dt.timedelta(days=12)
    assert forecast["late_before_next"] is True and forecast["late_now"] is False
    flagged = learning.rowscount_anomalies(log).collect()
    assert sorted(r["rowscount"] for r in flagged) == [1090, 50_000]
