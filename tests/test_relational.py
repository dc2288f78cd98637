"""Registry, latest-load and join semantics on rows built here."""

from tests.builders import registry, registry_row, ts
from tidemark.operators import loadlog, registry as reg
from tidemark.sources import tables as T


def log(spark, rows):
    return spark.createDataFrame(
        [(t, n, ts(tu), None, ts(st), s) for (s, t, n, tu, st) in rows], T.LOAD_LOG
    )


def test_deprecated_hidden_null_shown(spark):
    rows = [registry_row("a", deprecated=True), registry_row("b", deprecated=False), registry_row("c", deprecated=None)]
    assert sorted(r["table_name"] for r in reg.active(registry(spark, rows)).collect()) == ["b", "c"]


def test_latest_rows_keep_ties_and_newer_row_wins(spark):
    rows = [
        ("s", "a", 1, "2024-01-05 00:00:00", "2024-01-10 00:00:00"),
        ("s", "a", 2, "2024-01-06 00:00:00", "2024-01-10 00:00:00"),
        ("s", "a", 3, "2024-01-07 00:00:00", "2024-01-09 00:00:00"),
        ("s", "b", 4, "2024-01-07 00:00:00", "2024-01-08 00:00:00"),
        ("s", "b", 5, None, "2024-01-09 00:00:00"),
        ("s", "c", 6, "2024-01-07 00:00:00", None),
    ]
    got = sorted((r["table_name"], r["rowscount"]) for r in loadlog.latest_loads(log(spark, rows)).collect())
    assert got == [("a", 1), ("a", 2), ("b", 5)]


def test_left_join_keeps_never_loaded_and_drops_other_schema(spark):
    registry_rows = [registry_row("a"), registry_row("b")]
    rows = [("s", "a", 1, "2024-01-05 00:00:00", "2024-01-10 00:00:00"),
            ("other", "b", 2, "2024-01-05 00:00:00", "2024-01-10 00:00:00")]
    rwl = loadlog.registry_with_latest(reg.active(registry(spark, registry_rows)),
                                       loadlog.latest_loads(log(spark, rows)))
    got = sorted((r["table_name"], r["rowscount"]) for r in rwl.collect())
    assert got == [("a", 1), ("b", None)]


def test_registry_violations(spark):
    rows = [registry_row("dup", schema="x"), registry_row("dup", schema="y"),
            registry_row("long", incident_id="INC0000001"), registry_row("owner", data_engineer=None)]
    got = sorted((r["table_name"], r["schema_name"], r["rule"], r["column"]) for r in reg.violations(registry(spark, rows)).collect())
    assert got == [
        ("dup", "x", "duplicate_key", "table_name"), ("dup", "y", "duplicate_key", "table_name"),
        ("long", "s", "max_length_9", "incident_id"), ("owner", "s", "not_null", "data_engineer"),
    ]
    accepted, rejected = reg.split_valid(registry(spark, rows))
    assert accepted.count() == 0 and rejected.count() == 4


def test_upsert_replaces_by_name_and_refuses_bad_entries(spark):
    import pytest

    current = registry(spark, [registry_row("a"), registry_row("b")])
    updated = reg.upsert_entry(current, registry(spark, [registry_row("a", code="ЧС"), registry_row("c")]))
    assert sorted((r["table_name"], r["periodicl"]) for r in updated.collect()) == [("a", "ЧС"), ("b", "ЕЖ"), ("c", "ЕЖ")]
    with pytest.raises(ValueError):
        reg.upsert_entry(current, registry(spark, [registry_row("d", dataflow_id="TOO.LONG.ID")]))
