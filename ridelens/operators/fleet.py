"""Trips near each other in time: the fleet in service at its peak, shared trips and vehicles used again."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.clock import micros_between
from ridelens.operators.cleaning import dedup_trips


def peak_concurrent_trips(clean: DataFrame, max_hours: int = 24) -> DataFrame:
    """Most trips under way at one moment, per calendar date and licence, and the first such moment.

    A trip is under way from its pickup up to, but not at, its dropoff; repeated rows count once.  Trips without
    pickup, or that don't end within ``max_hours`` after it, are left out.

    Starts and ends are first summed per moment.  Minutes then pass their sums on to later minutes, and the
    moments within a minute are summed up from there, so a busy licence is spread over as many groups as it has
    minutes.  Every date that a trip reaches over midnight gets a moment at 00:00.
    """
    latest = F.col("pickup_datetime") + F.make_dt_interval(hours=F.lit(max_hours))
    ends = (F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("dropoff_datetime") <= latest)
    trips = dedup_trips(clean).where(ends)
    midnight = F.date_trunc("day", "dropoff_datetime").cast("timestamp_ntz")
    events = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step")),
        F.struct(F.greatest(midnight, F.col("pickup_datetime")).alias("at"), F.lit(0).alias("step")),
    )
    licence = "hvfhs_license_num"
    moments = (
        trips.select(licence, F.explode(events).alias("e"))
        .groupBy(licence, "e.at")
        .agg(F.sum("e.step").alias("step"))
        .withColumn("minute", F.date_trunc("minute", "at").cast("timestamp_ntz"))
    )
    earlier = Window.partitionBy(licence).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy(licence, "minute").agg(F.sum("step").alias("step"))
    carried = minutes.select(
        F.col(licence).alias("of"), F.col("minute").alias("from"), F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("carried")
    )
    within = Window.partitionBy(licence, "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = (
        moments.withColumn("so_far", F.sum("step").over(within))
        .join(carried, F.col(licence).eqNullSafe(F.col("of")) & (F.col("minute") == F.col("from")))
        .select(licence, "at", (F.col("so_far") + F.col("carried")).alias("n"))
    )
    return (
        under_way.groupBy(F.to_date("at").alias("service_date"), licence)
        .agg(F.max("n").alias("peak_trips"), F.max_by("at", F.struct("n", -since_midnight(F.col("at")))).alias("peak_time"))
        .where("peak_trips > 0")
        .orderBy("service_date", F.col(licence).asc_nulls_first())
    )


def since_midnight(at: F.Column) -> F.Column:
    """Seconds since midnight, with their fraction."""
    return (at - F.date_trunc("day", at).cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")


def pooling_potential(clean: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Largest number of pairs of unshared trips that could have ridden together, per month and licence.

    Two trips can when licence, both zones and pickup date are equal and the pickups are at most ``within_seconds``
    apart; no trip is in two pairs.  Repeated rows count once.  Between neighbours further apart than that no pair is possible, and
    a run of n trips without such a gap has ``floor(n / 2)`` pairs of neighbours.  Trips are counted per moment first, so
    runs are found among distinct moments.
    """
    route = ["hvfhs_license_num", "PULocationID", "DOLocationID", "pickup_date"]
    unshared = F.coalesce(F.col("shared_match_flag") != "Y", F.lit(True))
    trips = dedup_trips(clean).where(F.col("pickup_datetime").isNotNull() & unshared)
    moments = trips.groupBy(*route, "pickup_datetime").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*route).orderBy("pickup_datetime")
    allowed = F.lag("pickup_datetime").over(in_order) + F.make_dt_interval(secs=F.lit(within_seconds))
    starts = F.when(F.col("pickup_datetime") <= allowed, 0).otherwise(1)
    runs = moments.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order)).groupBy(*route, "run").agg(F.sum("n").alias("n"))
    month = F.date_format("pickup_date", "yyyy-MM").alias("pickup_month")
    return (
        runs.groupBy(month, "hvfhs_license_num")
        .agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).cast("bigint").alias("pairs"))
        .withColumn("saved_share", F.col("pairs") / F.col("trips"))
        .orderBy("pickup_month", F.col("hvfhs_license_num").asc_nulls_first())
    )


def most_links(at: np.ndarray, dropoffs: np.ndarray, pickups: np.ndarray, within: int) -> int:
    """Largest number of pickups that can each have a dropoff of their own, at most ``within`` earlier.

    ``at`` are distinct moments in order, with their numbers of dropoffs and pickups.  Every pickup takes the
    earliest dropoff still free and recent enough, which leaves the most for later ones.
    """
    arrived = np.cumsum(dropoffs)
    expired = np.concatenate(([0], arrived))[np.searchsorted(at, at - within, side="left")]
    links = gone = 0
    for i in np.flatnonzero(pickups):
        gone = max(gone, int(expired[i]))
        taken = min(int(pickups[i]), int(arrived[i]) - gone)
        gone += taken
        links += taken
    return links


def vehicle_reuse_by_zone(clean: DataFrame, within_seconds: int = 900) -> DataFrame:
    """Per month, licence and zone: how many vehicles could take their next passenger where the last one got out.

    A trip can follow another of the same licence that ended in its pickup zone at most ``within_seconds`` before, in the same
    month; ``links`` is the largest number of such pairs with each trip followed once and following once at most.  Pickups
    and dropoffs left over are empty drives to and from the zone.  Repeated rows count once; trips that don't end after
    their pickup are left out.

    Pickups and dropoffs are first counted per moment.  A task then gets one month of a zone, at most a row per
    second of it for times in whole seconds, however many trips a busy zone has.
    """
    trips = dedup_trips(clean).where(F.col("dropoff_datetime") > F.col("pickup_datetime"))

    def event(time: str, zone: str, pickups: int) -> F.Column:
        return F.struct(
            F.col(time).alias("at"), F.col(zone).alias("location_id"), F.lit(pickups).alias("pickups"), F.lit(1 - pickups).alias("dropoffs")
        )

    events = F.array(event("pickup_datetime", "PULocationID", 1), event("dropoff_datetime", "DOLocationID", 0))
    place = ["month", "hvfhs_license_num", "location_id"]
    moments = (
        trips.select("hvfhs_license_num", F.inline(events))
        .groupBy("hvfhs_license_num", "location_id", "at")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
        .withColumn("month", F.date_format(F.to_date("at"), "yyyy-MM"))
        .withColumn("at", micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at")))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        links = most_links(*(rows[c].to_numpy() for c in ("at", "dropoffs", "pickups")), within_seconds * 1_000_000)
        return rows[place].head(1).assign(pickups=rows["pickups"].sum(), dropoffs=rows["dropoffs"].sum(), links=links)

    return (
        moments.groupBy(*place)
        .applyInPandas(link, "month string, hvfhs_license_num string, location_id int, pickups bigint, dropoffs bigint, links bigint")
        .withColumns({"empty_arrivals": F.col("pickups") - F.col("links"), "empty_departures": F.col("dropoffs") - F.col("links")})
        .orderBy("month", F.col("hvfhs_license_num").asc_nulls_first(), "location_id")
    )
