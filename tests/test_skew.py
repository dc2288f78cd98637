"""A single table holding over a third of all rows: results stay exact, aggregation stays partial."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tests.test_plans import plan_text
from tidemark import jobs
from tidemark.operators import loadlog, profile
from tidemark.sources import tables as T

SKEWED = ["landed_rows", "load_log"]


@pytest.fixture(scope="module")
def skewed_root(spark, data_root, tmp_path_factory):
    source = os.path.join(data_root, "sf0.001")
    target = str(tmp_path_factory.mktemp("skewed"))
    for name in os.listdir(source):
        if name.endswith(".parquet") and name[: -len(".parquet")] not in SKEWED:
            shutil.copy(os.path.join(source, name), os.path.join(target, name))
    hot = F.col("table_name") == "currency_rate"
    for name in SKEWED:
        df = T.read(spark, source, name)
        total, hot_rows = df.count(), df.where(hot).count()
        extra = (total - hot_rows) // (2 * hot_rows) + 1
        copies = df.where(hot).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(extra)))).drop("_copy")
        skewed = df.unionByName(copies)
        skewed.repartition(6).write.parquet(os.path.join(target, f"{name}.parquet"))
        share = skewed.where(hot).count() / skewed.count()
        assert share > 1 / 3
    return target


@pytest.mark.parametrize("job,sql", [
    (jobs.profile_tiers, profile.PROFILE_TIERS_SQL),
    (jobs.latest_loads, loadlog.LATEST_LOADS_SQL),
    (jobs.load_intervals, loadlog.LOAD_INTERVALS_SQL),
    (jobs.rowscount_drops, loadlog.ROWSCOUNT_DROPS_SQL),
    (jobs.log_tie_conflicts, loadlog.LOG_TIE_CONFLICTS_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_exact_under_skew(spark, skewed_root, job, sql):
    missing, extra = oracle.diff(job(spark, skewed_root), oracle.connect(skewed_root), sql)
    assert not missing and not extra


def test_landed_profile_aggregates_partially_with_hashing(spark, skewed_root):
    df = profile.profile_frame(T.registry(spark, skewed_root), T.landed(spark, skewed_root))
    text = plan_text(df)
    assert "HashAggregate(keys=[schema_name" in text and "partial_max(loaded_at" in text
