"""Streams over inputs split into files: restarts resume, replays add nothing, totals equal batch."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import oracle
from tidemark.operators import profile as prof
from tidemark.sources import tables as T
from tidemark.sources.store import StoredTable
from tidemark.streaming import jobs as streams
from tidemark.streaming import sql as stream_sql


def split_table(spark, root, name, target, parts):
    """Write a table as `parts` files, returning the folder holding it as `<name>.parquet`."""
    df = T.read(spark, root, name).withColumn("_part", F.abs(F.xxhash64(*T.SCHEMAS[name].fieldNames())) % parts)
    chunks = []
    for p in range(parts):
        chunk = os.path.join(target, f"chunk{p}")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(chunk)
        chunks.append(chunk)
    return chunks


def feed(spark, chunk, stream_root, name):
    """Move one chunk's data into the stream's input folder as a new file."""
    spark.read.parquet(chunk).coalesce(1).write.mode("append").parquet(os.path.join(stream_root, f"{name}.parquet"))


def test_profile_stream_resumes_and_equals_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    chunks = split_table(spark, root, "landed_rows", os.path.join(scratch, "split"), 4)
    stream_root = os.path.join(scratch, "in")
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    registry = T.registry(spark, root)
    for i, chunk in enumerate(chunks):
        feed(spark, chunk, stream_root, "landed_rows")
        if i in (1, 3):  # two runs: the second resumes from the checkpoint, after the registry has changed
            named = registry if i == 3 else registry.where("update_timestamp_column_name = 'loaded_at'").withColumn("maxrecdate_column_name", F.lit("biz_date_num"))
            streams.profile_stream(spark, named, T.read_stream(spark, stream_root, "landed_rows", 1), sink, checkpoint)
    got = streams.read_profile_stream(spark, registry, T.LANDED, sink).select("schema_name", "table_name", "rowscount", "time_up", "maxrecdate")
    missing, extra = oracle.diff(got, oracle.connect(root), stream_sql.STREAM_PROFILE_SQL)
    assert not missing and not extra


def test_merged_batches_keep_one_row_per_key_in_few_files(spark, scratch):
    table = StoredTable(spark, os.path.join(scratch, "kept"), StructType.fromDDL("k bigint, n bigint"))
    for bid in (*range(6), 5, 3):  # the last two are replays
        rows = spark.range(bid, bid + 40).selectExpr("id AS k", "1 AS n")
        table.merge(rows, ["k"], lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), f"batch {bid}", buckets=4)
    assert {r.k: r.n for r in table.read(None).collect()} == {k: sum(b <= k < b + 40 for b in range(6)) for k in range(45)}
    assert table.read(None).select(F.input_file_name()).distinct().count() <= 4


def test_notice_dedup_replay_and_restart(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    notices = T.notices(spark, root)
    stream_root = os.path.join(scratch, "in")
    chunks = split_table(spark, root, "load_notices", os.path.join(scratch, "split"), 3)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    for i, chunk in enumerate(chunks):
        feed(spark, chunk, stream_root, "load_notices")
        streams.dedup_notices(spark, T.read_stream(spark, stream_root, "load_notices"), sink, checkpoint)
    # Redelivering every notice again adds nothing.
    feed(spark, chunks[0], stream_root, "load_notices")
    streams.dedup_notices(spark, T.read_stream(spark, stream_root, "load_notices"), sink, checkpoint)
    got = streams.read_notices(spark, sink)
    assert got.count() == notices.select("notice_id").distinct().count()
    assert got.select("notice_id").distinct().count() == got.count()


def test_latest_loads_stream_ignores_late_older_stamps(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    stream_root = os.path.join(scratch, "in")
    chunks = split_table(spark, root, "load_log", os.path.join(scratch, "split"), 3)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    for i, chunk in enumerate(chunks):
        feed(spark, chunk, stream_root, "load_log")
        streams.latest_loads_stream(spark, T.read_stream(spark, stream_root, "load_log"), sink, checkpoint)
    got = streams.read_latest(spark, sink)
    missing, extra = oracle.diff(got, oracle.connect(root), stream_sql.STREAM_LATEST_LOADS_SQL)
    assert not missing and not extra


def test_on_load_writes_one_row_per_named_table_per_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    stream_root = os.path.join(scratch, "in")
    chunks = split_table(spark, root, "load_notices", os.path.join(scratch, "split"), 2)
    log_location, diag_location = os.path.join(scratch, "log"), os.path.join(scratch, "err")
    checkpoint = os.path.join(scratch, "ck")
    registry, landed = T.registry(spark, root), T.landed(spark, root)
    for i, chunk in enumerate(chunks):
        feed(spark, chunk, stream_root, "load_notices")
        streams.on_load(spark, registry, landed, T.read_stream(spark, stream_root, "load_notices"),
                        log_location, diag_location, checkpoint)
    log = spark.read.parquet(os.path.join(log_location, "pieces"))
    per_batch = log.groupBy("piece", "schema_name", "table_name").count()
    assert per_batch.where("count > 1").count() == 0
    got = streams.read_on_load(spark, log_location)
    columns = ["table_name", "rowscount", "time_up", "maxrecdate", "schema_name"]
    missing, extra = oracle.diff(got, oracle.connect(root), stream_sql.STREAM_ON_LOAD_VALUES_SQL, columns)
    assert not missing and not extra
    diags = spark.read.parquet(diag_location).where(F.col("description") == prof.NO_TIMESTAMP_MESSAGE)
    assert diags.count() > 0
