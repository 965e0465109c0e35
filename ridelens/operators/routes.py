"""Typical travel times between zones, directly and by way of other zones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridelens.operators.distributions import nearest_rank_percentiles


def direct_times(clean: DataFrame, zones: DataFrame, least_trips: int = 5) -> DataFrame:
    """Median trip duration ``direct_s`` from one zone to another, where at least ``least_trips`` trips tell it.

    Zones without a known borough, trips within a zone and trips without a duration are left out.
    """
    known = zones.where("borough <> 'Unknown'").select("location_id").distinct()
    trips = clean.where("trip_time > 0 AND PULocationID <> DOLocationID").select(
        F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone"), "trip_time"
    )
    medians = nearest_rank_percentiles(trips, ["from_zone", "to_zone"], "trip_time", {"direct_s": 0.5}, step=60)
    medians = medians.where(F.col("trips") >= least_trips)
    for side in ("from_zone", "to_zone"):
        medians = medians.join(known, F.col(side) == F.col("location_id"), "left_semi")
    return medians.select("from_zone", "to_zone", F.col("direct_s").cast("bigint"))


def travel_time_matrix(direct: DataFrame, work_dir: str) -> DataFrame:
    """Travel time between every two zones that a chain of direct times joins.

    ``travel_s`` is the direct time where there is one, else the smallest sum over all chains, and ``legs`` the fewest
    legs with that sum.  Every step makes the routes that the last one improved a leg longer and keeps the best per
    pair of zones, until none improves.  A step holds at most one row per pair of zones, however many
    trips there are, and is written to ``work_dir`` (a shared folder), which cuts the lineage.
    """
    spark = direct.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work_dir, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    direct = stored(direct, "direct")
    legs = direct.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("next"), F.col("direct_s").alias("leg_s"))
    route = F.struct(F.col("direct_s").alias("s"), F.lit(1).alias("legs"), F.lit(True).alias("improved"))
    routes = direct.withColumn("route", route)
    improved, step = 1, 0
    while improved:
        step += 1
        longer = F.struct(
            (F.col("route.s") + F.col("leg_s")).alias("s"), (F.col("route.legs") + 1).alias("legs"), F.lit(True).alias("improved")
        )
        extended = (
            routes.where("route.improved")
            .join(legs, F.col("to_zone") == F.col("via"))
            .where("from_zone <> next")
            .select("from_zone", F.col("next").alias("to_zone"), F.lit(None).cast("bigint").alias("direct_s"), longer.alias("route"))
        )
        settled = routes.withColumn("route", F.col("route").withField("improved", F.lit(False)))
        # Of two equally good routes the settled one is the smaller, so a tie is no improvement.
        best = settled.unionByName(extended).groupBy("from_zone", "to_zone").agg(F.max("direct_s").alias("direct_s"), F.min("route").alias("route"))
        seen = Observation(f"routes_{step}")
        routes = stored(best.observe(seen, F.count_if("route.improved").alias("improved")), f"routes_{step}")
        improved = seen.get["improved"]
    is_direct = F.col("direct_s").isNotNull()
    return routes.select(
        "from_zone",
        "to_zone",
        "direct_s",
        F.coalesce("direct_s", "route.s").alias("travel_s"),
        F.when(is_direct, 1).otherwise(F.col("route.legs")).alias("legs"),
    ).orderBy("from_zone", "to_zone")
