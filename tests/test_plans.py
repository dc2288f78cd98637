"""Plan shape: one scan of the landed rows per profile, no Python in the plan, no Cartesian product."""

import contextlib
import io
import os
import re

from tidemark import jobs
from tidemark.operators import profile as prof, service
from tidemark.sources import tables as T


def plan_text(df):
    """The physical plan as `explain` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_profile_scans_landed_rows_once_per_kind_without_python(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    df = prof.profile_frame(T.registry(spark, root), T.landed(spark, root))
    text = plan_text(df)
    landed_scans = [schema for schema in read_schemas(text) if "row_id" in schema or "loaded_at" in schema
                    or "load_ts_text" in schema]
    # One pass for the fixed-width measures; text maxima read only keys and the text column
    # of the tables that name it, selected by a broadcast semi-join.
    assert len(landed_scans) <= 2 and all("payload" not in s for s in landed_scans)
    if len(landed_scans) == 2:
        assert "LeftSemi" in text and any("loaded_at" not in s and "load_ts_text" in s for s in landed_scans)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert marker not in text


def test_status_report_has_no_cartesian_product_or_python(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    text = plan_text(jobs.status_report(spark, root))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_latest_rows_limit_before_shuffle(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    text = plan_text(jobs.latest_loads(spark, root))
    assert "WindowGroupLimit" in text


def read_schemas(text):
    return [part.split("\n")[0].split("]")[0] for part in text.split("ReadSchema: ")[1:]]


def test_scans_read_only_the_columns_they_need(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    (schema,) = read_schemas(plan_text(jobs.default_high_water(spark, root)))
    assert "payload" not in schema and "update_timestamp" in schema
    for schema in read_schemas(plan_text(prof.profile_frame(T.registry(spark, root), T.landed(spark, root)))):
        assert "payload" not in schema


def test_single_table_profile_pushes_names_into_the_scan(spark, data_root):
    from tidemark.plans import monitor

    root = os.path.join(data_root, "sf0.001")
    landed = T.landed(spark, root)
    registry = T.registry(spark, root)
    pushed = landed.where((landed.schema_name == "nsi") & (landed.table_name == "currency_rate"))
    df = prof.profile_frame(registry, pushed, monitor.single_table(spark, "nsi", "currency_rate"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(schema_name), IsNotNull(table_name), EqualTo(schema_name,nsi)" in text


def test_shared_weekly_deadline_aggregates_instead_of_windowing_by_code(spark, data_root):
    # A cadence code may cover most tables; a window partitioned by it alone would put all
    # of them in one task, where a grouped minimum combines them map-side.
    root = os.path.join(data_root, "sf0.001")
    for df in (jobs.status_report(spark, root), jobs.status_history(spark, root)):
        text = plan_text(df)
        windows = [line for line in text.splitlines() if "Window [" in line and "periodicl" in line]
        assert not windows
        assert "HashAggregate(keys=[periodicl" in text or "HashAggregate(keys=[day" in text


def assert_carried_over_months(text):
    # Most tables load once a day or less, so a row carried over per day would be as many rows as the log has.
    buckets = [line for line in text.splitlines() if " AS month#" in line or " AS _bucket#" in line]
    assert buckets and all("trunc(" in line for line in buckets)


def test_notice_lookup_carries_over_months_not_days(spark, data_root):
    assert_carried_over_months(plan_text(jobs.missed_profiles(spark, os.path.join(data_root, "sf0.001"))))


def test_missed_profiles_do_not_shuffle_rows_only_to_drop_repeats(spark, data_root):
    # Repeated moments change no minimum or maximum, so rows are dealt by table and moment only where results are put together.
    text = plan_text(jobs.missed_profiles(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange hashpartitioning" in text
    assert not re.search(r"Exchange hashpartitioning\(schema_name#\d+, table_name#\d+, at#", text)


def test_late_stretches_carry_over_months_not_days(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    known = T.load_log(spark, root).selectExpr("schema_name", "table_name", "update_timestamp AS at", "time_up AS load")
    assert_carried_over_months(plan_text(service.late_stretches(T.registry(spark, root), known, jobs.AS_OF)))
