"""Causes of lateness, on logs of tables that wait for one another."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.functions.time import US_PER_HOUR
from tidemark.plans import causes
from tidemark.sources import tables as T

REPORT = "schema_name string, table_name string, data_engineer string, time_up timestamp, status string"


def test_chains_of_late_tables_lead_to_the_first(spark):
    rng, start = random.Random(2), dt.datetime(2024, 10, 1)
    loads = {}
    for day in range(60):
        morning = start + dt.timedelta(days=day, minutes=rng.randint(0, 1_000))
        for minutes, name in enumerate(["source", "middle", "mart", "report"]):
            loads.setdefault(name, []).append(morning + dt.timedelta(minutes=minutes * 9 + rng.randint(0, 5)))
        for n in range(25):
            loads.setdefault(f"other{n}", []).append(start + dt.timedelta(days=day, minutes=rng.randint(0, 1_439)))
    loads["rare"] = loads["source"][:3]
    log = [(name, 1, at, None, at, "s") for name, times in loads.items() for at in times]
    rng.shuffle(log)
    log += log[:50] + [("source", 1, None, None, start, "s"), ("never", 1, None, None, start, "s")]
    fine = {"other1", "other2"}
    report = [("s", name, None, max(times), "OK" if name in fine else "WARNING") for name, times in loads.items()]
    report += [("s", "never", "e", None, "WARNING"), ("s", "mart", "e", max(loads["mart"]), "WARNING")]
    found = {r.table_name: r for r in causes.late_root_causes(spark.createDataFrame(report, REPORT), spark.createDataFrame(log, T.LOAD_LOG)).collect()}
    assert set(found) == {*loads, "never"} - fine
    assert {found[name].root_table for name in ("source", "middle", "mart", "report")} == {"source"}
    assert found["source"].cause_table is None and found["middle"].cause_table == "source" and found["middle"].share > 0.9
    alone = [r for name, r in found.items() if name.startswith("other") or name in ("rare", "never")]
    assert all(r.cause_table is None and r.root_table == r.table_name for r in alone)


def test_a_table_that_is_on_time_causes_nothing(spark):
    start = dt.datetime(2024, 10, 1)
    log = [(name, 1, at, None, at, "s") for day in range(60) for name, at in
           [("a", start + dt.timedelta(days=day)), ("b", start + dt.timedelta(days=day, minutes=5))]]
    log += [(f"x{n}", 1, start + dt.timedelta(hours=7 * n), None, start, "s") for n in range(400)]
    log = spark.createDataFrame(log, T.LOAD_LOG)
    assert {(r.table.table_name, r.before.table_name) for r in causes.usual_predecessors(log).collect()} == {("b", "a")}
    for status, cause in (("OK", None), ("WARNING", "a")):
        rows = [("s", "a", "e", start, status), ("s", "b", "e", start + dt.timedelta(minutes=5), "WARNING")]
        found = causes.late_root_causes(spark.createDataFrame(rows, REPORT), log).where("table_name = 'b'").first()
        assert found.cause_table == cause
    assert causes.late_root_causes(spark.createDataFrame([], REPORT), log.where("false")).count() == 0


def test_the_loads_of_busy_hours_are_shared_among_tasks(spark):
    rng, busy = random.Random(4), US_PER_HOUR * 2 // 3
    loads = sorted({(rng.choice([rng.randrange(busy), 7 * 60_000_000]), rng.randrange(60)) for _ in range(9_000)} | {(9 * US_PER_HOUR, 1), (15 * US_PER_HOUR + 1, 2)})
    frame = spark.createDataFrame([(table, at, True) for at, table in loads], "id long, at long, asked boolean")
    found = causes._nearest_before(frame, 8, 16).withColumn("task", F.spark_partition_id()).collect()
    expected = {load: [other for other in loads[max(0, place - 8):place] if other[1] != load[1] and load[0] - other[0] <= 6 * US_PER_HOUR]
                for place, load in enumerate(loads)}
    assert len(found) == len(loads) and {(r.at, r.id): [(o.at, o.id) for o in r.recent] for r in found} == expected
    assert max(Counter(r.task for r in found).values()) < len(loads) / 4
