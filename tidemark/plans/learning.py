"""Learned and statistical views of the load history: cadence suggestions, next-load
forecasts and row-count anomalies.

Features are grouped aggregates over the log (partial aggregation, whatever the skew);
the classifier is Spark ML's random forest, trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import US_PER_DAY, US_PER_HOUR, utc_date, utc_hour, utc_weekday
from tidemark.operators import loadlog, registry as reg
from tidemark.operators.ordering import with_previous
from tidemark.sources.tables import TABLE_KEYS
from tidemark.sources.workspace import checkpoint_dir

KEYS = list(TABLE_KEYS)
FEATURES = (
    "log_profiles", "log_mean_gap_h", "log_mean_load_gap_h", "load_repeat_share", "weekend_share",
    "top_weekday_share", "night_share", "log_lag_h",
) + tuple(f"weekday_share_{d}" for d in range(7))


def _log10(c: Column) -> Column:
    return F.log10(F.greatest(c, F.lit(1e-6)))


def cadence_features(log: DataFrame) -> DataFrame:
    """Per table, features of how often and when it is profiled and loaded."""
    stamped = log.where(F.col("update_timestamp").isNotNull())
    dow = utc_weekday(F.col("update_timestamp"))
    counts = [F.count_if(dow == d).alias(f"_dow{d}") for d in range(7)]
    agg = stamped.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("time_up").alias("_loads"),
        F.min("update_timestamp").alias("_first"), F.max("update_timestamp").alias("_last"),
        F.min("time_up").alias("_first_load"), F.max("time_up").alias("_last_load"),
        F.count_if(utc_hour(F.col("update_timestamp")) < 6).alias("_night"),
        F.avg(F.unix_micros("update_timestamp") - F.unix_micros("time_up")).alias("_lag"),
        *counts,
    )
    n = F.col("_n").cast("double")
    span_h = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(US_PER_HOUR)
    load_span_h = (F.unix_micros("_last_load") - F.unix_micros("_first_load")) / F.lit(US_PER_HOUR)
    shares = [(F.col(f"_dow{d}") / n).alias(f"weekday_share_{d}") for d in range(7)]
    return agg.select(
        *KEYS,
        F.log10(n).alias("log_profiles"),
        _log10(span_h / F.greatest(n - 1, F.lit(1.0))).alias("log_mean_gap_h"),
        _log10(load_span_h / F.greatest(F.col("_loads") - 1, F.lit(1))).alias("log_mean_load_gap_h"),
        (1 - F.col("_loads") / n).alias("load_repeat_share"),
        ((F.col("_dow0") + F.col("_dow6")) / n).alias("weekend_share"),
        (F.greatest(*[F.col(f"_dow{d}") for d in range(7)]) / n).alias("top_weekday_share"),
        (F.col("_night") / n).alias("night_share"),
        _log10(F.abs(F.coalesce(F.col("_lag"), F.lit(0.0))) / F.lit(US_PER_HOUR)).alias("log_lag_h"),
        *shares,
    )


def utf8_byte_sum(text: Column) -> Column:
    """Sum of the UTF-8 bytes of a text."""
    pairs = F.split(F.regexp_replace(F.hex(F.encode(text, "UTF-8")), "(..)", "$1,"), ",")
    return F.aggregate(
        F.filter(pairs, lambda p: p != ""), F.lit(0).cast("long"),
        lambda acc, p: acc + F.conv(p, 16, 10).cast("long"),
    )


def byte_parity_holdout() -> Column:
    """Deterministic split: a table is held out when 'schema.table' has an odd UTF-8 byte sum."""
    return F.pmod(utf8_byte_sum(F.concat_ws(".", F.col("schema_name"), F.col("table_name"))), F.lit(2)) == 1


def cadence_classifier(registry: DataFrame, log: DataFrame, held_out: Column | None = None,
                       num_trees: int = 60, max_depth: int = 8, seed: int = 7) -> DataFrame:
    """Suggest a known cadence code for every active table from its load history alone.

    Trained on active tables whose code is known (excluding `held_out` ones), applied to
    all active tables. Tables without history get the features' fill value. The feature rows
    (one per active table) are checkpointed once, so the indexer, the forest's passes and the
    scoring read them instead of aggregating the whole log again each time.
    """
    active = reg.active(registry).groupBy(*KEYS).agg(F.min("periodicl").alias("periodicl"))
    features = cadence_features(log)
    checkpoint_dir(registry.sparkSession)
    rows = active.join(features, KEYS, "left").fillna(-1.0, subset=list(FEATURES)).checkpoint(eager=True)
    labelled = rows.where(F.col("periodicl").isin(*P.KNOWN_CODES))
    if held_out is not None:
        labelled = labelled.where(~held_out)
    indexer = StringIndexer(inputCol="periodicl", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed, labelCol="label")
    model = Pipeline(stages=[indexer, assembler, forest]).fit(labelled)
    labels = model.stages[0].labelsArray[0]
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = model.transform(rows.withColumn("periodicl", F.lit(labels[0])))
    return decode.transform(scored).select(*KEYS, "predicted")


def next_load_forecast(registry: DataFrame, log: DataFrame, as_of: Column,
                       policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """When each active table's next load should arrive, and whether it turns late first.

    The expected gap is the median interval between the table's successive distinct load
    times (an approximate percentile over the skew-safe interval pairs).
    """
    gaps = loadlog.load_intervals(log).groupBy(*KEYS).agg(
        F.percentile_approx("gap_us", 0.5, 1000).alias("median_gap_us"), F.count(F.lit(1)).alias("intervals")
    )
    last = log.where(F.col("time_up").isNotNull()).groupBy(*KEYS).agg(F.max("time_up").alias("last_time_up"))
    active = reg.active(registry).select(*KEYS, "periodicl")
    limit = P.limit_us(F.col("periodicl"), policy)
    last_us = F.unix_micros("last_time_up")
    return (
        active.join(last, KEYS, "left").join(gaps, KEYS, "left")
        .select(
            *KEYS, "periodicl", "last_time_up", "intervals", "median_gap_us",
            F.timestamp_micros(last_us + F.col("median_gap_us")).alias("predicted_next"),
            F.timestamp_micros(last_us + limit).alias("late_at"),
        )
        .withColumn("late_before_next", F.col("predicted_next") >= F.col("late_at"))
        .withColumn("late_now", as_of >= F.col("late_at"))
    )


def rowscount_anomalies(log: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Profiles whose row-count change departs from the table's usual change.

    Changes between successive logging stamps are scored by their distance from the
    table's median change in units of its median absolute deviation (robust z-score).
    The changes feed three passes (median, deviation, scoring), so they are checkpointed
    once instead of re-running the previous-row pipeline over the log for each pass.
    `changes` tells how many changes the table's usual one rests on; short histories are
    scored like long ones.
    """
    stamps = (
        log.where(F.col("update_timestamp").isNotNull() & F.col("rowscount").isNotNull())
        .groupBy(*KEYS, "update_timestamp")
        .agg(F.max("rowscount").alias("rowscount"))
    )
    paired = with_previous(stamps, KEYS, "update_timestamp", ["rowscount"], utc_date(F.col("update_timestamp")))
    checkpoint_dir(log.sparkSession)
    deltas = (
        paired.where(F.col("prev_rowscount").isNotNull())
        .withColumn("delta", F.col("rowscount") - F.col("prev_rowscount"))
        .checkpoint(eager=True)
    )
    medians = deltas.groupBy(*KEYS).agg(
        F.percentile_approx("delta", 0.5, 1000).alias("median_delta"), F.count(F.lit(1)).alias("changes")
    )
    centred = deltas.join(medians, KEYS, "inner").withColumn("_dev", F.abs(F.col("delta") - F.col("median_delta")))
    spread = centred.groupBy(*KEYS).agg(F.percentile_approx("_dev", 0.5, 1000).alias("mad_delta"))
    scored = centred.join(spread, KEYS, "inner").withColumn(
        "score", F.col("_dev") / (F.lit(1.4826) * F.col("mad_delta") + F.lit(1.0))
    )
    return scored.where(F.col("score") > threshold).select(
        *KEYS, "update_timestamp", "prev_rowscount", "rowscount", "delta", "median_delta", "mad_delta", "score", "changes"
    )
