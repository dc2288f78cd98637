"""Rules and parsers on rows made up for the test, with the expected results typed in."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import parse
from tidemark.operators import registry, workdays


def test_load_times_are_read_strictly(spark):
    texts = ["2024-01-02 10:00:59", "2024-01-02 10:00:60", "2024-01-02 10:00:00\n", " 20240102", "20240102\n", "20240102", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    read = {r.n: r.at for r in rows.select("n", parse.load_text_to_timestamp(F.col("t")).cast("string").alias("at")).collect()}
    assert read == {0: "2024-01-02 10:00:59", 1: None, 2: None, 3: None, 4: None, 5: "2024-01-02 00:00:00", 6: None}


def test_white_space_around_a_cadence_code_is_near_known(spark):
    rows = spark.createDataFrame([("s", "a", "\tЕЖ"), ("s", "b", "ЕЖ "), ("s", "c", "??")], "schema_name string, table_name string, periodicl string")
    assert {r.table_name: r.issue for r in registry.cadence_audit(rows).collect()} == {"a": "near_known", "b": "near_known", "c": "unknown"}


def test_weekly_code_without_a_load_has_no_deadline(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(n), n % 7 > 4) for n in range(14)]
    names = ["понедельник", "вторник", "среда", "четверг", "пятница", "суббота", "воскресенье"]
    calendar = spark.createDataFrame([(d, off, names[d.weekday()].capitalize()) for d, off in days], "full_date date, dayoff boolean, dow_name string")
    rows = spark.createDataFrame([("ПТ", None), ("ПН", dt.datetime(2024, 1, 2, 12))], "periodicl string, time_up timestamp")
    assert {r.periodicl: r.deadline for r in workdays.weekly_deadlines(rows, calendar).collect()} == {"ПТ": None, "ПН": dt.date(2024, 1, 8)}
