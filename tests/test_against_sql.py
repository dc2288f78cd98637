"""Every job with a DuckDB statement returns exactly that statement's rows."""

import os

import pytest

from tests import oracle
from tidemark import jobs
from tidemark.operators import diagnostics, landed, notices, registry, tasks
from tidemark.streaming import sql as stream_sql


def test_stream_on_load_values_match_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    con = oracle.connect(root)
    got = jobs.stream_on_load(spark, root)
    columns = ["table_name", "rowscount", "time_up", "maxrecdate", "schema_name"]
    missing, extra = oracle.diff(got, con, stream_sql.STREAM_ON_LOAD_VALUES_SQL, columns)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
    assert got.where("update_timestamp IS NULL").count() == 0
