"""Small tables built by the tests themselves."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.operators.loadlog import REGISTRY_WITH_LATEST_COLUMNS
from tidemark.sources import tables as T

DAY_NAMES = list(P.WEEKDAY_CODES)  # Monday first
HOLIDAYS = {dt.date(2024, 1, 25), dt.date(2024, 2, 1), dt.date(2024, 2, 2)}


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def calendar(spark, first="2022-01-01", last="2024-12-31", holidays=HOLIDAYS):
    day = dt.date.fromisoformat(first)
    end = dt.date.fromisoformat(last)
    rows = []
    while day <= end:
        rows.append((day, day.weekday() >= 5 or day in holidays, DAY_NAMES[day.weekday()]))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, T.CALENDAR)


def report_rows(spark, rows):
    """Registry-with-latest rows from (table, code, time_up, dataflow_id) tuples."""
    data = []
    for i, (table, code, time_up, flow) in enumerate(rows):
        t = ts(time_up)
        data.append(("s", table, f"INC{i}", flow or "PLAIN.001", "d", code, None, "eng", 1 if t else None,
                     None, t, t, None))
    schema = ("schema_name string, table_name string, incident_id string, dataflow_id string, "
              "dataflow_desc string, periodicl string, shuptime string, data_engineer string, rowscount bigint, "
              "maxrecdate timestamp, time_up timestamp, update_timestamp timestamp, nifi_url string")
    return spark.createDataFrame(data, schema).select(*REGISTRY_WITH_LATEST_COLUMNS)


def registry_row(table, schema="s", load="loaded_at", date="biz_date", code="ЕЖ", deprecated=False, **kw):
    row = dict(table_name=table, incident_id="INC1", dataflow_id="FLOW.001", dataflow_desc="d",
               update_timestamp_column_name=load, maxrecdate_column_name=date, periodicl=code, shuptime=None,
               data_engineer="eng", schema_name=schema, frequency=None, deprecated=deprecated, nifi_url=None)
    row.update(kw)
    return tuple(row[c] for c in T.REGISTRY.fieldNames())


def registry(spark, rows):
    return spark.createDataFrame(rows, T.REGISTRY)


def utc(spark_value):
    return F.lit(spark_value)
