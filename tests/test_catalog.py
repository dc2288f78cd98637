"""Profiling separately stored tables: tiers, isolation of a missing table, chunking."""

import datetime as dt
import os

from tests.builders import registry, registry_row
from tidemark.plans import catalog


def write_table(spark, folder, schema, table, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(os.path.join(folder, schema, table))


def test_catalog_tiers_and_isolation(spark, scratch):
    d = dt.datetime
    write_table(spark, scratch, "s", "a", [(1, d(2024, 1, 10), dt.date(2024, 1, 5)), (2, None, None)],
                "id bigint, loaded_at timestamp, biz_date date")
    write_table(spark, scratch, "s", "b", [(1, d(2024, 1, 20)), (2, None)], "id bigint, update_timestamp timestamp")
    write_table(spark, scratch, "s", "c", [(1,), (2,), (3,)], "id bigint")
    reg = registry(spark, [registry_row(t) for t in ("a", "b", "c", "missing")])
    read = catalog.folder_reader(spark, scratch)
    for chunk in (1, 2, 64):
        got = {r["table_name"]: (r["tier"], r["rowscount"], r["time_up"], r["maxrecdate"])
               for r in catalog.profile_catalog(spark, reg, read, chunk_size=chunk).collect()}
        assert got == {
            "a": ("configured", 1, d(2024, 1, 10), d(2024, 1, 5)),
            "b": ("default", 1, d(2024, 1, 20), None),
            "c": ("count_only", 3, None, None),
            "missing": ("unreadable", None, None, None),
        }


def test_catalog_rerun_into_the_same_location_adds_no_rows_twice(spark, scratch):
    write_table(spark, scratch, "s", "a", [(1, dt.datetime(2024, 1, 10))], "id bigint, update_timestamp timestamp")
    write_table(spark, scratch, "s", "b", [(1,), (2,)], "id bigint")
    reg = registry(spark, [registry_row(t) for t in ("a", "b")])
    read = catalog.folder_reader(spark, scratch)
    location = os.path.join(scratch, "profiles")
    first = sorted(tuple(r) for r in catalog.profile_catalog(spark, reg, read, chunk_size=1, location=location).collect())
    again = sorted(tuple(r) for r in catalog.profile_catalog(spark, reg, read, chunk_size=1, location=location).collect())
    assert first == again and len(first) == 2
