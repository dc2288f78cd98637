"""The stored log, registry and task log: edits that survive, stops halfway, and a view that other sessions read."""

import datetime as dt
import os

import pytest

from tests.builders import calendar, registry, registry_row, ts
from tidemark import jobs
from tidemark.operators.loadlog import latest_loads
from tidemark.plans import incidents, registry_jobs, status, status_view, upkeep
from tidemark.functions import policy as P
from tidemark.sources import tables as T
from tidemark.sources.store import ARCHIVE, StoredTable


def log_row(table, stamp, load=None, rows=1):
    return (table, rows, ts(load), None, ts(stamp), "s")


def rows_of(frame):
    return sorted(map(repr, map(tuple, frame.collect())))


def stored_log(spark, folder, rows):
    return StoredTable(spark, os.path.join(folder, "log"), T.LOAD_LOG).begun_with(spark.createDataFrame(rows, T.LOAD_LOG))


def stop_before_commit(monkeypatch, run):
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            run()


def test_a_stopped_append_or_rewrite_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    log = stored_log(spark, scratch, [log_row("a", "2024-01-01")] * 3 + [log_row("b", "2024-01-02")])
    more = spark.createDataFrame([log_row("c", "2024-01-03")] * 2, T.LOAD_LOG)
    before = rows_of(log.read())
    for run in (lambda: log.append(more, "batch 1"), lambda: upkeep.compact_log(log)):
        stop_before_commit(monkeypatch, run)
        assert rows_of(log.read()) == before
    for _ in range(2):
        assert log.append(more, "batch 1").count() == 2
    upkeep.compact_log(log)
    assert rows_of(log.read()) == rows_of(spark.createDataFrame([log_row(t, f"2024-01-0{n}") for n, t in enumerate("abc", 1)], T.LOAD_LOG))


def test_rows_appended_during_a_rewrite_stay(spark, scratch):
    log = stored_log(spark, scratch, [log_row("a", "2024-01-01")] * 2)

    def change(rows):
        log.append(spark.createDataFrame([log_row("late", "2024-01-05")], T.LOAD_LOG))
        return rows.distinct()

    log.rewrite(change)
    assert sorted(r.table_name for r in log.read().collect()) == ["a", "late"]


def test_archiving_moves_rows_once_and_keeps_latest_loads(spark, scratch, monkeypatch):
    rows = [log_row("old", "2023-01-01"), *[log_row("old", "2023-05-01")] * 2, log_row("old", "2023-05-01", rows=7), log_row("old", None),
            log_row("busy", "2023-06-01"), log_row("busy", "2024-02-01"), log_row("busy", "2024-01-01"), log_row("none", None)]
    log = stored_log(spark, scratch, rows)
    whole = rows_of(log.read())
    latest = rows_of(latest_loads(log.read()))
    stop_before_commit(monkeypatch, lambda: upkeep.archive_log(log, "2024-01-01"))
    for _ in range(2):
        upkeep.archive_log(log, "2024-01-01")
        assert (log.read().count(), log.read(ARCHIVE).count()) == (5, 4)
        assert rows_of(log.read().union(log.read(ARCHIVE))) == whole and rows_of(latest_loads(log.read())) == latest


def test_registry_edits_of_several_jobs_survive(spark, scratch):
    stored = StoredTable(spark, os.path.join(scratch, "registry"), T.REGISTRY).begun_with(
        registry(spark, [registry_row("dead"), registry_row("fresh"), registry_row("new", deprecated=None)]))
    log = spark.createDataFrame([log_row("dead", "2024-12-01", "2023-01-01"), log_row("fresh", "2024-12-01", "2024-12-01"), log_row("new", "2024-12-01")], T.LOAD_LOG)
    registry_jobs.register_tables(stored, registry(spark, [registry_row("added", code="ЧС")]))
    for _ in range(2):
        found = registry_jobs.retire_dead_tables(stored, log, "2024-12-20", 540)
        assert {r.table_name: r.deprecated for r in found.collect()} == {"dead": True, "fresh": False, "new": None, "added": False}
    with pytest.raises(ValueError):
        registry_jobs.register_tables(stored, registry(spark, [registry_row("bad", incident_id=None)]))
    assert stored.read().count() == 4


@pytest.mark.parametrize("scope", ["shared", "table"])
def test_view_text_grades_like_the_report(spark, data_root, scope):
    root, policy = os.path.join(data_root, "odd"), P.Policy(weekly_scope=scope)
    sources = [f"SELECT * FROM parquet.`{T.table_path(root, name)}`" for name in ("control_registry", "load_log", "work_calendar")]
    for clock in ("2024-12-20 12:00:00", "2024-12-22 12:00:00", "2024-05-02 03:00:00"):
        found = spark.sql(status_view.report_sql(*sources, now=f"TIMESTAMP '{clock}Z'", policy=policy))
        expected = status.status_report(T.registry(spark, root), T.load_log(spark, root), T.work_calendar(spark, root), clock, policy)
        assert found.schema.names == expected.schema.names and rows_of(found) == rows_of(expected)


def test_cycle_grades_the_log_it_extends_and_other_sessions_see_later_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    log = jobs.stored(spark, root, "load_log", "cycle test")
    given = log.read().count()
    graded = jobs.monitor_cycle(spark, root, view="cycle_report", edition="cycle test")
    profiled = jobs.profile_tables(spark, root)
    assert log.read().count() == given + profiled.count()
    assert graded.where("update_timestamp = timestamp'2024-12-20 12:00:00Z'").count() > 0.9 * graded.count()
    other = spark.newSession()
    table = other.table("cycle_report").where("status = 'WARNING' AND periodicl = 'ЕЖ'").first()
    now = dt.datetime.now()
    log.append(spark.createDataFrame([(table.table_name, 1, now, None, now, table.schema_name)], T.LOAD_LOG))
    assert [r.status for r in other.table("cycle_report").where(f"table_name = '{table.table_name}' AND schema_name = '{table.schema_name}'").collect()] == ["OK"]


def test_tasks_open_for_late_tables_and_close_when_they_recover(spark, scratch):
    entries = registry(spark, [registry_row(t) for t in ("late", "tracked", "fine", "again")] + [registry_row("plain", code="X")])
    log = spark.createDataFrame([log_row(t, "2024-12-20", "2024-12-01 10:00:00") for t in ("late", "tracked", "again")]
                                + [log_row("fine", "2024-12-20", "2024-12-20 01:00:00")], T.LOAD_LOG)

    def event(task, table, state, stamp):
        return ("s", table, None, None, None, None, state, None, None, task, ts(stamp), None, None)

    tasks = spark.createDataFrame([
        event("1", "tracked", "Open", "2024-12-02"), event("2", "again", "open", "2024-11-01"), event("2", "again", " CLOSED ", "2024-11-02"),
        event("3", "fine", None, "2024-12-02"), event("4", "fine", "open", "2024-12-02"), event("4", "tracked", "open", "2024-12-02"),
        event("5", "plain", "open", None), event("6", "fine", "open", "2024-12-21"), event(None, "late", "open", "2024-12-02")], T.TASKS)
    clock = "2024-12-20 12:00:00"
    graded = status.status_report(entries, log, calendar(spark), clock)
    opened, closed = incidents.tasks_for_late_tables(graded, tasks, clock), incidents.recovered_tasks(graded, tasks, clock)
    assert {(r.table_name, r.last_timestamp) for r in opened.collect()} == {("late", "2024-12-01 10:00:00"), ("again", "2024-12-01 10:00:00")}
    assert [(r.id_task, r.table_name, r.status) for r in closed.collect()] == [("3", "fine", "closed")]
    stored = StoredTable(spark, os.path.join(scratch, "tasks"), T.TASKS).begun_with(tasks)
    for _ in range(2):
        incidents.append_once(stored, opened)
        incidents.append_once(stored, closed)
        assert stored.read().count() == tasks.count() + 3
    assert not incidents.tasks_for_late_tables(graded, stored.read(), clock).count() + incidents.recovered_tasks(graded, stored.read(), clock).count()
