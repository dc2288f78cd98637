"""Time spent fresh and missed profiles, against a direct reading of their definitions."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests.builders import registry, registry_row
from tidemark import jobs
from tidemark.functions import policy as P
from tidemark.operators import profile, service
from tidemark.plans import backfill
from tidemark.sources import tables as T
from tidemark.streaming import jobs as streams

START, END = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 6, 12)


def timeline(rows, limit):
    """Fresh microseconds and late stretches from every moment at which freshness can change."""
    loads = [r[2] for r in rows if r[2]]
    moments = sorted({START, END, *(r[4] for r in rows if r[4]), *(x + limit for x in loads)})
    moments = [m for m in moments if START <= m <= END]
    fresh_us, breaches, was_late = 0, 0, False
    for since, until in zip(moments, moments[1:]):
        newest = max((r[4] for r in rows if r[4] and r[4] <= since), default=None)
        known = max((r[2] for r in rows if r[4] and r[4] == newest and r[2]), default=None)
        fresh = known is not None and since - known < limit
        fresh_us += (until - since) // dt.timedelta(microseconds=1) if fresh else 0
        breaches += not fresh and not was_late
        was_late = not fresh
    return fresh_us, breaches


def test_uptime_equals_a_timeline(spark):
    rng = random.Random(4)
    codes = ["5МИН", "ЧС", "ЕЖ", "РД", "ПН"]
    tables = [(f"t{n}", codes[n % len(codes)]) for n in range(25)] + [("never", "ЕЖ")]
    log = []
    for table, code in tables[:-1]:
        limit = P.AGE_LIMIT_SECONDS[code]
        for _ in range(rng.randint(1, 30)):
            stamp = START + dt.timedelta(seconds=rng.randint(-2, 6) * limit if rng.random() < 0.3 else rng.randint(-90_000, 500_000), microseconds=rng.choice([0, 1, 999_999]))
            load = None if rng.random() < 0.1 else stamp - dt.timedelta(seconds=rng.choice([0, limit, limit - 1, -60, limit // 2]))
            log += [(table, 1, load, None, stamp, "s")] * rng.choice([1, 1, 2])
            if rng.random() < 0.1:
                log.append((table, 1, stamp, None, stamp, "s"))
        log.append((table, 1, START, None, None, "s"))
    entries = [registry_row(table, code=code) for table, code in tables] + [registry_row("plain", code="X"), registry_row("gone", deprecated=True)]
    found = service.freshness_uptime(registry(spark, entries), spark.createDataFrame(log, T.LOAD_LOG), str(START), str(END)).collect()
    expected = {table: timeline([r for r in log if r[0] == table], dt.timedelta(seconds=P.AGE_LIMIT_SECONDS[code])) for table, code in tables}
    assert {r.table_name: (r.fresh_us, r.breaches) for r in found} == expected
    assert all(r.fresh_share == r.fresh_us / 475_200_000_000 for r in found)


def alerts(rows, limit, as_of):
    """Late stretches (since, known load, recovery) from every moment at which freshness can change."""
    stamps = [r[4] for r in rows if r[4]]
    moments = sorted({*stamps, *(r[2] + limit for r in rows if r[2])})
    found, late = [], False
    for at in (m for m in moments if min(stamps) <= m <= as_of):
        newest = max(s for s in stamps if s <= at)
        known = max((r[2] for r in rows if r[4] == newest and r[2]), default=None)
        fresh = known is not None and at - known < limit
        if fresh and late:
            found[-1] = (*found[-1][:2], at)
        elif not fresh and not late:
            found.append((at, known, None))
        late = not fresh
    return found


def test_streamed_alerts_equal_a_timeline(spark, scratch):
    rng = random.Random(8)
    codes = {f"t{n}": ["5МИН", "ЧС", "ЕЖ", "ПН"][n % 4] for n in range(16)}
    log = []
    for table, code in codes.items():
        limit = P.AGE_LIMIT_SECONDS[code]
        for _ in range(rng.randint(1, 25)):
            stamp = START + dt.timedelta(seconds=rng.randint(-3, 6) * limit if rng.random() < 0.4 else rng.randint(-90_000, 500_000))
            load = None if rng.random() < 0.1 else stamp - dt.timedelta(seconds=rng.choice([0, limit, limit - 1, -60, limit // 2]))
            log += [(table, 1, load, None, stamp, "s")] * rng.choice([1, 1, 2])
        log.append((table, 1, START, None, None, "s"))
    rng.shuffle(log)
    entries = registry(spark, [registry_row(table, code=code) for table, code in codes.items()] + [registry_row("silent", code="ЕЖ")])
    # Rows arrive in any order, in two runs of the stream; each run reads what the one before has left.
    for part in (log[::2], log[1::2]):
        spark.createDataFrame(part, T.LOAD_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        streams.known_loads_stream(spark, spark.readStream.schema(T.LOAD_LOG).parquet(f"{scratch}/log"), f"{scratch}/known", f"{scratch}/progress")
    for as_of in (END, END - dt.timedelta(days=3), END + dt.timedelta(days=30)):
        found = streams.read_late_alerts(spark, entries, f"{scratch}/known", str(as_of)).collect()
        expected = [(table, *alert) for table, code in codes.items() if any(r[0] == table and r[4] and r[4] <= as_of for r in log)
                    for alert in alerts([r for r in log if r[0] == table], dt.timedelta(seconds=P.AGE_LIMIT_SECONDS[code]), as_of)]
        assert sorted((r.table_name, r.late_since, str(r.time_up), str(r.recovered_at)) for r in found) == sorted((t, s, str(u), str(r)) for t, s, u, r in expected)


def test_streamed_alerts_with_repeated_and_incomplete_rows(spark, scratch):
    def day(month, day):
        return dt.datetime(2024, month, day)

    # Two loads logged at one moment: the greater counts. Rows without a stamp or a name change nothing.
    rows = [("t", day(1, 1), day(1, 1)), ("t", None, day(1, 31)), ("t", day(1, 20), day(1, 31)), ("t", day(1, 31), day(1, 31)), ("t", day(1, 31), day(1, 31)),
            ("t", day(4, 30), day(5, 1)), ("t", day(5, 1), None), (None, day(2, 1), day(2, 1)), ("never", None, day(3, 1)), ("never", None, day(4, 1))]
    entries = registry(spark, [registry_row("t"), registry_row("never"), registry_row("silent")])
    stream = spark.readStream.schema(T.LOAD_LOG)
    for name, part in (("none", []), ("all", rows)):
        log = spark.createDataFrame([(table, 1, load, None, stamp, "s") for table, load, stamp in part], T.LOAD_LOG)
        log.coalesce(1).write.parquet(f"{scratch}/{name}")
        streams.known_loads_stream(spark, stream.parquet(f"{scratch}/{name}"), f"{scratch}/known-{name}", f"{scratch}/progress-{name}")
    assert streams.read_late_alerts(spark, entries, f"{scratch}/known-none", "2024-06-01").count() == 0
    found = streams.read_late_alerts(spark, entries, f"{scratch}/known-all", "2024-06-01").collect()
    assert sorted((r.table_name, r.late_since, r.time_up, r.recovered_at) for r in found) == [
        ("never", day(3, 1), None, None), ("t", day(1, 2), day(1, 1), day(1, 31)), ("t", day(2, 1), day(1, 31), None)]


def test_missed_profiles_at_equal_and_boundary_stamps(spark):
    at = [dt.datetime(2024, 12, day) for day in range(1, 8)]
    sent = [(1, at[0]), (2, at[0]), (1, at[0]), (3, at[2]), (4, at[4])]
    notices = spark.createDataFrame([(n, "s", "t", None, x) for n, x in sent] + [(9, "s", "T", None, at[0])], T.NOTICES)
    log = spark.createDataFrame([("t", 1, None, None, x, "s") for x in (at[2], at[2], at[3], at[6], None)], T.LOAD_LOG)
    found = {r.notice_id: (r.next_sent_at, r.logged_at, r.missed) for r in service.missed_profiles(notices, log).collect()}
    assert found == {1: (at[2], None, True), 2: (at[2], None, True), 3: (at[4], at[2], False), 4: (None, at[6], False), 9: (None, None, True)}


def test_missed_profiles_across_months_and_with_missing_values(spark):
    at = [dt.datetime(2024, month, 1) for month in range(1, 10)]
    just_before = at[3] - dt.timedelta(microseconds=1)
    sent = [(1, "s", "t", at[0]), (2, "s", "t", just_before), (2, "s", "t", just_before), (3, "s", "t", at[3]), (4, "s", "t", at[6]),
            (5, None, "t", at[0]), (6, None, "t", at[1]), (7, "s", "t", None), (8, "s", "silent", at[0])]
    notices = spark.createDataFrame([(n, schema, table, None, x) for n, schema, table, x in sent], T.NOTICES)
    stamps = [("s", at[2]), ("s", at[2]), ("s", at[5]), ("s", at[8]), ("s", None), (None, at[0]), (None, at[4])]
    log = spark.createDataFrame([("t", 1, None, None, x, schema) for schema, x in stamps], T.LOAD_LOG)
    found = {r.notice_id: (r.next_sent_at, r.logged_at, r.missed) for r in service.missed_profiles(notices, log).collect()}
    assert found == {1: (just_before, at[2], False), 2: (at[3], None, True), 3: (at[6], at[5], False), 4: (None, at[8], False),
                     5: (None, None, True), 6: (None, None, True), 7: (None, None, True), 8: (None, None, True)}
    assert service.missed_profiles(notices.limit(0), log).count() == 0
    assert service.missed_profiles(notices, log.limit(0)).where("missed").count() == 8


def test_backfilled_rows_equal_profiles_of_the_data_as_it_stood(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    entries, landed, log = T.registry(spark, root), T.landed(spark, root), T.load_log(spark, root)
    missed = service.missed_profiles(T.notices(spark, root), log)
    rows = backfill.missed_log_rows(missed, entries, landed).cache()
    found = rows.orderBy(F.xxhash64("table_name", "update_timestamp")).limit(5).collect()
    assert len(found) == 5
    for row in found:
        then = landed.where((F.col("loaded_at") <= row.update_timestamp) & (F.col("table_name") == row.table_name) & (F.col("schema_name") == row.schema_name))
        expected = profile.profile_frame(entries, then, then.select("schema_name", "table_name")).first()
        assert (row.rowscount, row.time_up, row.maxrecdate) == (expected.rowscount, expected.time_up, expected.maxrecdate)
    points = missed.where("missed").selectExpr("log_catalog AS schema_name", "log_table AS table_name", "sent_at").distinct()
    by_then = points.join(landed, ["schema_name", "table_name"]).where("loaded_at <= sent_at").select("schema_name", "table_name", "sent_at").distinct()
    assert rows.count() == by_then.count()
    again = service.missed_profiles(T.notices(spark, root), log.unionByName(rows))
    assert backfill.missed_log_rows(again, entries, landed).count() == 0
    before = jobs.stored(spark, root, "load_log").read().count()
    for _ in range(2):
        jobs.backfill_missed_profiles(spark, root)
        assert jobs.stored(spark, root, "load_log").read().count() == before + rows.count()
