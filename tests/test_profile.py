"""Profiler tiers and failure paths on a three-row table built here."""

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import registry, registry_row, ts
from tidemark.operators import profile as prof
from tidemark.plans import monitor
from tidemark.sources import sinks, workspace

BASE_SCHEMA = "row_id bigint, schema_name string, table_name string, loaded_at timestamp, update_timestamp timestamp, biz_date date, load_text string"


def landed(spark, rows=None, drop=()):
    import datetime as dt

    d = dt.datetime
    rows = rows if rows is not None else [
        (1, "s", "t", d(2024, 1, 10), d(2024, 1, 20), dt.date(2024, 1, 5), "n/a"),
        (2, "s", "t", d(2024, 1, 11), None, dt.date(2024, 1, 6), "n/a"),
        (3, "s", "t", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, BASE_SCHEMA)
    return df.drop(*drop)


def profile_of(spark, reg_rows, land, schema="s", table="t"):
    req = monitor.single_table(spark, schema, table)
    got = prof.profile_frame(registry(spark, reg_rows), land, req).collect()
    assert len(got) == 1
    r = got[0]
    return r["rowscount"], r["time_up"], r["maxrecdate"], r["tier"]


def day(n):
    return ts(f"2024-01-{n:02d} 00:00:00")


@pytest.mark.parametrize("reg_kw", [{}, {"deprecated": True}])
def test_configured_tier(spark, reg_kw):
    assert profile_of(spark, [registry_row("t", **reg_kw)], landed(spark)) == (2, day(11), day(6), "configured")


@pytest.mark.parametrize("date", [None, "report_dt"])
def test_missing_date_column(spark, date):
    assert profile_of(spark, [registry_row("t", date=date)], landed(spark))[:3] == (2, day(11), None)


@pytest.mark.parametrize("load", ["load_dttm", "Loaded_At", "load_text"])
def test_load_column_falls_back_to_update_timestamp(spark, load):
    assert profile_of(spark, [registry_row("t", load=load)], landed(spark)) == (1, day(20), day(6), "default")


def test_all_null_load_column_falls_back(spark):
    land = landed(spark).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    assert profile_of(spark, [registry_row("t")], land) == (1, day(20), day(6), "default")


def test_no_timestamp_counts_all_rows(spark):
    land = landed(spark, drop=("update_timestamp",))
    assert profile_of(spark, [registry_row("t", load="load_dttm")], land) == (3, None, day(6), "count_only")


def test_unregistered_and_namesake(spark):
    assert profile_of(spark, [], landed(spark)) == (1, day(20), None, "default")
    assert profile_of(spark, [registry_row("t", schema="other")], landed(spark)) == (1, day(20), day(6), "default")


def test_empty_and_missing_tables(spark):
    empty = landed(spark, rows=[])
    assert profile_of(spark, [registry_row("t")], empty) == (0, None, None, "count_only")
    assert profile_of(spark, [], empty, "s", "nothing") == (None, None, None, "unreadable")


def test_text_and_integer_columns_convert(spark):
    import datetime as dt

    rows = [(1, "s", "t", None, None, None, "2024-01-03 04:05:06"), (2, "s", "t", None, None, None, "20240102")]
    land = landed(spark, rows=rows).withColumn("biz_num", F.lit(20240107).cast("bigint"))
    got = profile_of(spark, [registry_row("t", load="load_text", date="biz_num")], land)
    # The maximum is taken as text first: '20240102' sorts after '2024-01-03 ...' ('0' > '-').
    assert got == (2, dt.datetime(2024, 1, 2), day(7), "configured")
    rows = [(1, "s", "t", None, None, None, "2024-01-03 04:05:06"), (2, "s", "t", None, None, None, "2024-01-01 00:00:00")]
    got = profile_of(spark, [registry_row("t", load="load_text")], landed(spark, rows=rows))
    assert got[:2] == (2, dt.datetime(2024, 1, 3, 4, 5, 6))


def test_record_load_writes_one_row_and_diagnostic(spark, scratch):
    land = landed(spark, drop=("update_timestamp",))
    run = monitor.record_load(spark, registry(spark, [registry_row("t", load="load_dttm")]), land, "s", "t",
                              "grp", "2024-12-20 12:00:00",
                              log_location=os.path.join(scratch, "log"),
                              diagnostics_location=os.path.join(scratch, "err"))
    rows = run.log_rows.collect()
    assert len(rows) == 1 and rows[0]["rowscount"] == 3 and rows[0]["time_up"] is None
    diag = run.no_timestamp.collect()
    assert [(d["table_name"], d["proc_group"], d["description"]) for d in diag] == [("t", "grp", prof.NO_TIMESTAMP_MESSAGE)]


def test_missing_table_logs_nulls_without_diagnostic(spark, scratch):
    run = monitor.record_load(spark, registry(spark, []), landed(spark), "s", "absent", "",
                              log_location=os.path.join(scratch, "log"),
                              diagnostics_location=os.path.join(scratch, "err"))
    row = run.log_rows.first()
    assert (row["rowscount"], row["time_up"], row["maxrecdate"]) == (None, None, None)
    assert run.no_timestamp.count() == 0 and run.write_failures.count() == 0


def test_log_write_failure_raises_diagnostic(spark, scratch):
    blocker = os.path.join(scratch, "log")
    with open(blocker, "w") as handle:
        handle.write("a file where the log folder should be")
    run = monitor.record_load(spark, registry(spark, [registry_row("t")]), landed(spark), "s", "t", "",
                              log_location=blocker, diagnostics_location=os.path.join(scratch, "err"))
    assert run.log_rows.count() == 0
    failures = run.write_failures.collect()
    assert [(f["table_name"], f["description"]) for f in failures] == [("t", prof.LOG_WRITE_FAILED_MESSAGE)]


def test_partition_write_happens_once(spark, scratch):
    df = spark.range(3)
    location = os.path.join(scratch, "sink")
    sinks.write_partition(df, location, "batch_id", 0)
    sinks.write_partition(df, location, "batch_id", 0)
    assert spark.read.parquet(location).count() == 3


def test_path_exists(spark, scratch):
    assert sinks.path_exists(spark, scratch)
    assert not sinks.path_exists(spark, os.path.join(scratch, "missing", "_SUCCESS"))


def test_read_parquet_if_present(spark, scratch):
    location = os.path.join(scratch, "present")
    assert sinks.read_parquet_if_present(spark, location) is None
    sinks.write_partition(spark.range(4), location, "batch_id", 0)
    sinks.write_partition(spark.range(2), location, "batch_id", 1)
    rows = sinks.read_parquet_if_present(spark, location)
    assert sorted(r.batch_id for r in rows.collect()) == [0, 0, 0, 0, 1, 1]


def test_unreadable_column_only_disables_its_measure(spark, scratch):
    land = landed(spark).withColumn(
        "loaded_at", F.when(F.col("row_id") == 3, F.raise_error(F.lit("damaged"))).otherwise(F.col("loaded_at"))
    )
    run = monitor.profile_tables(spark, registry(spark, [registry_row("t")]), land, "2024-12-20 12:00:00", "",
                                 log_location=os.path.join(scratch, "log"),
                                 diagnostics_location=os.path.join(scratch, "err"))
    row = run.log_rows.first()
    assert (row["rowscount"], row["time_up"], row["maxrecdate"]) == (1, day(20), day(6))


def test_damaged_table_leaves_the_others_exact(spark, scratch):
    healthy = landed(spark)
    copies = [healthy.withColumn("table_name", F.lit(name)).withColumn("schema_name", F.lit(schema))
              for name, schema in (("a", "s"), ("t", "s"), ("t", "other"), ("z", "s"), (None, "s"))]
    rows = copies[0]
    for copy in copies[1:]:
        rows = rows.unionByName(copy)
    entries = registry(spark, [registry_row("t"), registry_row("a"), registry_row("never")])
    broken = (F.col("table_name") == "t") & (F.col("schema_name") == "s")
    damaged = rows.withColumn("loaded_at", F.when(broken, F.raise_error(F.lit("damaged")).cast("timestamp")).otherwise(F.col("loaded_at")))

    def logged(source, name):
        run = monitor.profile_tables(spark, entries, source, "2024-12-20 12:00:00", "",
                                     log_location=os.path.join(scratch, name, "log"),
                                     diagnostics_location=os.path.join(scratch, name, "err"))
        return {(r["schema_name"], r["table_name"]): r for r in run.log_rows.collect()}

    exact, found = logged(rows, "exact"), logged(damaged, "damaged")
    assert found.keys() == exact.keys() and len(found) == 6
    assert [key for key in exact if found[key] != exact[key]] == [("s", "t")]


def test_workspace_stays_when_an_application_starts_anew(spark):
    assert workspace.workspace(spark) == spark.conf.get("spark.checkpoint.dir") + "/tidemark"
