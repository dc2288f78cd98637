"""Freshness rules on single rows, including each age limit at and around its boundary."""

import pytest
from pyspark.sql import functions as F

from tests.builders import calendar, report_rows
from tidemark.functions import policy as P
from tidemark.functions.time import instant, instant_micros
from tidemark.operators import rules, workdays
from tidemark.plans import status

POLICY = P.Policy(monthly_grace_flows=("GRACE.001",), exempt_tables=("currency_rate",))
TABLE_POLICY = P.Policy(monthly_grace_flows=("GRACE.001",), exempt_tables=("currency_rate",), weekly_scope="table")

# (case, code, time_up, as_of, dataflow, table, expected status)
CASES = [
    ("C01", "ЕЖ", "2024-01-16 12:00:01", "2024-01-17 12:00:00", None, "t", "OK"),
    ("C02", "ЕЖ", "2024-01-16 12:00:00", "2024-01-17 12:00:00", None, "t", "WARNING"),
    ("C03", "5МИН", "2024-01-18 12:00:00", "2024-01-17 12:00:00", None, "t", "OK"),
    ("C04", "ЕЖ", None, "2024-01-17 12:00:00", None, "t", "WARNING"),
    ("C05", "X", None, "2024-01-17 12:00:00", None, "t", "X"),
    ("C06", "Х", "2024-01-17 12:00:00", "2024-01-17 12:00:00", None, "t", "WARNING"),
    ("C07", "ДН", "2024-01-04 12:00:00", "2024-01-17 12:00:00", None, "t", "OK"),
    ("C08", "МС", "2024-01-10 12:00:00", "2024-02-25 23:59:59", "GRACE.001", "t", "OK"),
    ("C09", "МС", "2024-01-10 12:00:00", "2024-02-26 00:00:00", "GRACE.001", "t", "WARNING"),
    ("C10", "МС", "2024-01-10 12:00:00", "2024-02-25 12:00:00", None, "t", "WARNING"),
    ("C11", "МС", "2024-01-29 12:00:00", "2024-03-25 12:00:00", "GRACE.001", "t", "OK"),
    ("C12", "МС", "2024-01-28 12:00:00", "2024-02-27 12:00:00", "GRACE.001", "t", "WARNING"),
    ("C13", "ВТ", "2024-01-09 09:00:00", "2024-01-16 09:00:00", None, "t", "WARNING"),
    ("C14", "ПТ", "2024-01-26 09:00:00", "2024-02-08 12:00:00", None, "t", "OK"),
    ("C15", "ПТ", "2024-01-26 09:00:00", "2024-02-09 00:00:00", None, "t", "WARNING"),
    ("C16", "ПТ", "2024-01-26 00:00:00", "2024-02-08 12:00:00", None, "t", "WARNING"),
    ("C18", "СБ", "2024-01-06 09:00:00", "2024-01-13 10:00:00", None, "t", "WARNING"),
    ("C19", "РД", "2024-01-12 00:00:00", "2024-01-14 23:00:00", None, "t", "OK"),
    ("C20", "РД", "2024-01-11 23:00:00", "2024-01-13 12:00:00", None, "t", "WARNING"),
    ("C21", "РД", "2024-01-12 09:00:00", "2024-01-15 08:59:59", None, "t", "OK"),
    ("C22", "РД", "2024-01-12 09:00:00", "2024-01-15 09:00:00", None, "t", "WARNING"),
    ("C24", "ЕЖ", None, "2024-01-14 12:00:00", None, "currency_rate", "OK"),
    ("C25", "ЕЖ", None, "2024-01-15 12:00:00", None, "currency_rate", "OK"),
    ("C26", "ЕЖ", None, "2024-01-13 12:00:00", None, "currency_rate", "WARNING"),
    ("C27", "X", None, "2024-01-14 12:00:00", None, "currency_rate", "X"),
]


@pytest.fixture(scope="module")
def cal(spark):
    return calendar(spark)


def grade(spark, cal, rows, as_of, policy=POLICY):
    out = status.grade_rows(report_rows(spark, rows), cal, as_of, policy)
    return {r["table_name"]: r["status"] for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_rule_case(spark, cal, case):
    _, code, time_up, as_of, flow, table, expected = case
    assert grade(spark, cal, [(table, code, time_up, flow)], as_of) == {table: expected}


def test_shared_weekly_deadline_lets_a_stale_peer_cancel_grace(spark, cal):
    rows = [("t", "ПТ", "2024-01-26 09:00:00", None), ("peer", "ПТ", "2024-01-12 09:00:00", None)]
    assert grade(spark, cal, rows, "2024-02-08 12:00:00")["t"] == "WARNING"
    assert grade(spark, cal, rows, "2024-02-08 12:00:00", TABLE_POLICY)["t"] == "OK"


def test_working_day_rule_fails_when_calendar_ends_today(spark):
    short = calendar(spark, last="2024-01-14")
    assert grade(spark, short, [("t", "РД", "2024-01-12 00:00:00", None)], "2024-01-14 23:00:00") == {"t": "WARNING"}


@pytest.mark.parametrize("code", list(P.AGE_LIMIT_SECONDS))
def test_age_limits_are_strict(spark, code):
    as_of = "2024-06-10 12:00:00"
    limit = P.AGE_LIMIT_SECONDS[code] * 1_000_000
    base = instant_micros(as_of)
    rows = []
    for name, offset in (("below", -1), ("at", 0), ("above", 1)):
        micros = base - (limit + offset)
        rows.append((name, code, None, None, micros))
    df = report_rows(spark, [(n, c, None, f) for n, c, _, f, _ in rows])
    micros = {n: m for n, _, _, _, m in rows}
    expr = F.create_map(*[x for n, m in micros.items() for x in (F.lit(n), F.lit(m))])
    df = df.withColumn("time_up", F.timestamp_micros(F.element_at(expr, F.col("table_name"))))
    got = {r["table_name"]: r["within_limit"] for r in rules.age_rule_status(df, instant(as_of)).collect()}
    assert got == {"below": True, "at": False, "above": False}


def test_dst_day_counts_elapsed_hours(spark):
    # 2024-03-31 has 23 hours in Europe/Berlin; elapsed time does not depend on the zone.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = report_rows(spark, [("t", "ЕЖ", None, None)])
        df = df.withColumn("time_up", instant("2024-03-30 11:00:00"))
        got = rules.age_rule_status(df, instant("2024-03-31 10:00:00")).first()
        assert got["age_us"] == 23 * 3600 * 1_000_000 and got["within_limit"] is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_working_day_context(spark, cal):
    ctx = workdays.working_day_context(cal, instant("2024-01-14 12:00:00")).first()
    assert str(ctx["last_wd"]) == "2024-01-12" and ctx["gap"] == 2 and str(ctx["next_wd"]) == "2024-01-15"


def test_weekly_deadline_skips_holiday_and_matches_midnight_load(spark, cal):
    rows = report_rows(spark, [("a", "ПТ", "2024-01-26 09:00:00", None), ("b", "ЧТ", "2024-01-25 00:00:00", None)])
    got = {r["periodicl"]: str(r["deadline"]) for r in workdays.weekly_deadlines(rows, cal).collect()}
    assert got == {"ПТ": "2024-02-09", "ЧТ": "2024-02-08"}
    per_table = {r["table_name"]: str(r["deadline"]) for r in workdays.table_scope_deadlines(rows, cal).collect()}
    assert per_table == {"a": "2024-02-09", "b": "2024-02-08"}


def test_age_rule_status_carries_kept_columns(spark):
    df = report_rows(spark, [("t", "ЕЖ", "2024-06-10 11:00:00", None)])
    got = rules.age_rule_status(df, instant("2024-06-10 12:00:00"), keep=("data_engineer",)).first()
    assert got["data_engineer"] == "eng" and got["within_limit"] is True


def test_freshness_by_engineer_counts_never_loaded_and_late(spark):
    df = report_rows(spark, [
        ("fresh", "ЕЖ", "2024-06-10 11:00:00", None),
        ("late", "ЕЖ", "2024-06-01 00:00:00", None),
        ("never", "ЕЖ", None, None),
    ])
    owner = F.when(F.col("table_name") == "never", F.lit("bo")).otherwise(F.lit("ann"))
    df = df.withColumn("data_engineer", owner)
    got = {r["data_engineer"]: (r["tables"], r["never_loaded"], r["over_limit"])
           for r in status.freshness_by_engineer(df, "2024-06-10 12:00:00").collect()}
    assert got == {"ann": (2, 0, 1), "bo": (1, 1, 0)}
