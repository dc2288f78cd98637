"""Why tables are late: which table each one usually waits for, and where a chain of late tables began.

No table says what it is built from, but the load log shows the order of loads. A table that is built from
another loads shortly after it nearly every time, far more often than chance would place the two together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import US_PER_HOUR
from tidemark.sources.tables import TABLE_KEYS
from tidemark.sources.workspace import checkpoint_dir

KEYS = list(TABLE_KEYS)

#: A load may wait for the loads of this many hours before it, of which the nearest ones are looked at. Where more
#: unrelated loads usually come between a table and its source, that dependency is not found; look at more of them.
HOURS_BEFORE = 6
LOADS_BEFORE = 8
#: A dependency holds for this share of at least so many loads, and stands out from chance by so many deviations.
LEAST_SHARE = 0.6
LEAST_LOADS = 8
LEAST_DEVIATIONS = 6.0
#: Loads are dealt to so many more tasks that none orders, or counts the pairs of, many more than this.
LOADS_PER_TASK = 1 << 17


def _nearest_before(loads: DataFrame, loads_before: int, tasks: int) -> DataFrame:
    """The loads (id, at, asked) with `recent`, the nearest earlier ones of other tables in the hours before.

    Loads are ordered within minutes. The first ones of a minute also follow loads of the minutes before: those are
    looked up among the first and last loads of all minutes, in spans of hours that each have the loads of the span
    before as context. So no group grows with the log but by the loads of one minute.
    """
    load = F.struct("id", "at", "asked")
    loads = loads.withColumn("minute", F.floor(F.col("at") / F.lit(US_PER_HOUR / 60))).repartition(tasks, "minute")
    order = Window.partitionBy("minute").orderBy("at", "id")
    placed = loads.select(
        "*", F.lag("id", loads_before).over(order).isNull().alias("first"), F.lead("id", loads_before).over(order).isNull().alias("last"),
        F.collect_list(load).over(order.rowsBetween(-loads_before, -1)).alias("recent"))
    span = F.floor(F.col("at") / F.lit(HOURS_BEFORE * US_PER_HOUR))
    edges = placed.where("first or last").select("id", "at", "asked", "first", F.posexplode(F.array(span, span + 1)).alias("context", "span"))
    across = Window.partitionBy("span").orderBy("at", "id").rowsBetween(-loads_before, -1)
    edges = edges.repartition(tasks, "span").withColumn("recent", F.collect_list(load).over(across)).where("first and context = 0")
    columns = ["id", "at", "asked", "recent"]
    return placed.where("not first").select(columns).union(edges.select(columns)).withColumn("recent", F.filter(
        "recent", lambda load: (load["at"] >= F.col("at") - HOURS_BEFORE * US_PER_HOUR) & (load["id"] != F.col("id"))))


def usual_predecessors(log: DataFrame, loads_before: int = LOADS_BEFORE, among: DataFrame | None = None) -> DataFrame:
    """Pairs (table, before, share, loads): `before` loaded shortly before this share of the table's loads.

    With `among`, distinct tables in a column `table`, only pairs of these are returned; the loads of all others
    still count as loads in between. Loads without a time tell nothing.
    """
    checkpoint_dir(log.sparkSession)
    table = F.struct(*KEYS).alias("table")
    loads = log.where(F.col("time_up").isNotNull()).select(table, "time_up").distinct()
    counts = loads.groupBy("table").agg(F.count("*").alias("loads"))
    if among is None:
        counts = counts.withColumn("asked", F.lit(True))
    else:
        counts = counts.join(among.select("table", F.lit(True).alias("asked")), "table", "left").fillna(False, "asked")
    # Numbers in the order of the names stand for the tables, as there are many pairs to count.
    tables = counts.orderBy("table").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    total = tables.agg(F.sum("loads")).first()[0] or 0
    tasks = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // LOADS_PER_TASK)
    at = F.unix_micros("time_up")
    numbered = loads.join(tables, "table").select("id", at.alias("at"), "asked")
    pairs = _nearest_before(numbered, loads_before, tasks).where("asked").select(
        "id", F.explode(F.array_distinct(F.transform(F.filter("recent", lambda load: load["asked"]), lambda load: load["id"]))).alias("before_id"))
    together = pairs.repartition(tasks, "id", "before_id").groupBy("id", "before_id").agg(F.count("*").alias("times"))
    # By chance a table is among the nearest loads as often as its part of all loads has it.
    chance = 1 - F.pow(1 - F.col("loads") / F.lit(total), F.lit(loads_before))
    parts = tables.select(F.col("id").alias("before_id"), F.col("table").alias("before"), chance.alias("chance"))
    share = F.col("times") / F.col("loads")
    deviations = (F.col("times") - F.col("loads") * F.col("chance")) / F.sqrt(F.col("loads") * F.col("chance") * (1 - F.col("chance")))
    likely = together.join(tables.where(F.col("loads") >= LEAST_LOADS), "id").where(share >= LEAST_SHARE)
    return likely.join(parts, "before_id").where(deviations >= LEAST_DEVIATIONS).select("table", "before", share.alias("share"), "loads")


def late_root_causes(report: DataFrame, log: DataFrame, loads_before: int = LOADS_BEFORE) -> DataFrame:
    """Per late table: the late table it probably waits for (cause) and the one where that chain began (root).

    Only a table that is late itself, and stopped loading earlier, can be a cause; of several the one that
    precedes most loads counts, then the one that stopped last. Tables without one are late on their own
    account: cause and share are null and the root is the table itself. Tables that never loaded have no place
    in the order and are treated so too.
    """
    checkpoint_dir(report.sparkSession)
    late = (
        report.where(F.col("status") == P.WARNING).groupBy(F.struct(*KEYS).alias("table"))
        .agg(F.max("time_up").alias("time_up"), F.min("data_engineer").alias("data_engineer")).checkpoint()
    )
    stopped = late.select(F.col("table").alias("before"), F.col("time_up").alias("stopped"))
    causes = usual_predecessors(log, loads_before, late).join(late, "table").join(stopped, "before").where("stopped < time_up")
    chosen = causes.groupBy("table").agg(F.max(F.struct("share", "stopped", "before")).alias("c"))
    chosen = chosen.select("table", F.col("c.before").alias("cause"), F.col("c.share").alias("share")).checkpoint()
    # Each round doubles the length of chain that is followed; causes stopped earlier, so no chain is a circle.
    roots, open_chains = chosen.select("table", F.col("cause").alias("root")), True
    while open_chains:
        further = roots.select(F.col("table").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("table", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        open_chains = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    found = late.join(chosen, "table", "left").join(roots, "table", "left").withColumn("root", F.coalesce("root", "table"))
    return found.select(
        "table.*", "data_engineer", "time_up",
        F.col("cause.schema_name").alias("cause_schema"), F.col("cause.table_name").alias("cause_table"), "share",
        F.col("root.schema_name").alias("root_schema"), F.col("root.table_name").alias("root_table"),
    )
