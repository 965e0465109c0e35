"""Approximate answers with stated error: quantile and distinct-count sketches,
frequent pairs and sample-based estimates.

All sketches are mergeable aggregate buffers, so they take part in Spark's
partial aggregation: each task summarises its rows and only the small
summaries are shuffled, whatever the skew of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.sums import SumSpec, final_sum, partial_sums
from ridelens.functions.trips import valid_filter
from ridelens.operators.cleaning import with_trip_columns

# Rank error 1/accuracy of Spark's quantile sketch; 10,000 gives 0.01% of rank.
QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the base fare per month, with the exact count."""
    q = F.percentile_approx("base_passenger_fare", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("pickup_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("q"))
        .select(
            "pickup_month",
            "trips",
            F.col("q")[0].alias("p50_fare"),
            F.col("q")[1].alias("p90_fare"),
            F.col("q")[2].alias("p99_fare"),
        )
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )


def approx_trip_time_quantiles_by_zone(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per pickup zone, with the exact count."""
    q = F.percentile_approx("trip_time", [0.5, 0.9], accuracy)
    return (
        clean.groupBy("PULocationID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("q"))
        .select(
            "PULocationID",
            "trips",
            F.col("q")[0].cast("bigint").alias("p50_trip_time"),
            F.col("q")[1].cast("bigint").alias("p90_trip_time"),
        )
        .orderBy("PULocationID")
    )


def approx_distinct_zone_pairs(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct zone pairs and pickup zones per month."""
    return (
        clean.groupBy("pickup_month")
        .agg(
            F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias(
                "approx_zone_pairs"
            ),
            F.approx_count_distinct("PULocationID", rsd).cast("double").alias("approx_pickup_zones"),
        )
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )


def heavy_hitter_od_pairs(clean: DataFrame, share: float = 0.002, support: float = 0.001) -> DataFrame:
    """Zone pairs carrying at least ``share`` of all trips, with their counts.

    A frequent-items sketch (bounded memory per task, at most 1/``support``
    candidates) proposes every pair above ``support``; one more pass counts
    the candidates exactly while counting all trips, and pairs reaching
    ``share`` of them are reported.  The work never depends on how many
    distinct pairs exist.
    """
    pairs = clean.select(
        (F.col("PULocationID").cast("bigint") * F.lit(1 << 32) + F.col("DOLocationID").cast("bigint")).alias("pair")
    )
    found = pairs.stat.freqItems(["pair"], support).first()
    candidates = [int(c) for c in (found[0] if found and found[0] else [])]
    spark = clean.sparkSession
    cand = F.broadcast(spark.createDataFrame([(c,) for c in candidates], "cand long"))
    tagged = pairs.join(cand, pairs["pair"] == cand["cand"], "left")
    counts = tagged.groupBy("cand").agg(F.count(F.lit(1)).alias("n_pair"))
    with_total = counts.select("cand", "n_pair", F.sum("n_pair").over(Window.partitionBy()).alias("n_all"))
    return (
        with_total.filter(F.col("cand").isNotNull() & (F.col("n_pair") >= F.col("n_all") * F.lit(share)))
        .select(
            F.shiftright(F.col("cand"), 32).cast("int").alias("PULocationID"),
            (F.col("cand") % F.lit(1 << 32)).cast("int").alias("DOLocationID"),
            F.col("n_pair").cast("bigint").alias("est_trips"),
        )
        .orderBy(F.col("est_trips").desc(), "PULocationID", "DOLocationID")
    )


def sampled_monthly_revenue(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Trips and revenue per month estimated from a Bernoulli sample of the input rows.

    Each row is kept independently with probability ``fraction`` (repeatable
    for a given ``seed`` and input layout); sampled valid trips are counted and
    their revenue summed, then both are scaled by 1 / ``fraction``.
    """
    sample = with_trip_columns(trips.sample(withReplacement=False, fraction=fraction, seed=seed).filter(valid_filter()))
    agg = sample.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("sample_trips"), *partial_sums(SumSpec("revenue", F.col("total_revenue")))
    )
    return agg.select(
        "pickup_month",
        F.col("sample_trips").cast("bigint"),
        (F.col("sample_trips") / F.lit(fraction)).alias("est_trips"),
        (final_sum("revenue") / F.lit(fraction)).alias("est_revenue"),
    ).orderBy(F.col("pickup_month").asc_nulls_first())
