"""PageRank of zones over the trip flow graph, as iterated DataFrame joins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def flow_edges(clean: DataFrame) -> DataFrame:
    """Weighted directed edges: trips from pickup zone to dropoff zone (self-trips included)."""
    return clean.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    work_dir: str,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
) -> DataFrame:
    """PageRank of a weighted directed graph, ranks summing to 1.

    r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/out(a) + sum over sink nodes a of r(a)/N).

    Each iteration is one Spark job: a join of the ranks with the normalised
    edges, an aggregation by destination, and a uniform shift for teleport
    plus sink mass, ``((1-d) + d * sink_mass) / N``.  The sink mass of the
    ranks being written, and their L1 change from the previous ranks, are
    read from an ``observe`` on that same job, so the next shift is known
    before the next job starts.  Each iteration's ranks are written to
    ``work_dir`` (a shared folder), which cuts the lineage and lets a lost
    executor recompute only the last step.  The loop stops when the change
    bounds the remaining error below ``tol``: error <= change * d / (1 - d).
    ``edges`` are stored first, so that what they derive from is read once.
    """
    flow_path = os.path.join(work_dir, "flows")
    edges.write.parquet(flow_path)
    edges = spark.read.schema(edges.schema).parquet(flow_path)
    edge_path = os.path.join(work_dir, "edges")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .write.parquet(edge_path)
    )
    node_path = os.path.join(work_dir, "nodes")
    nodes_obs = Observation("pagerank_nodes")
    all_nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    sources = out_w.select(F.col("src").alias("node"), F.lit(False).alias("is_sink"))
    (
        all_nodes.join(sources, "node", "left")
        .select("node", F.coalesce(F.col("is_sink"), F.lit(True)).alias("is_sink"))
        .observe(nodes_obs, F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_sink")).alias("sinks"))
        .write.parquet(node_path)
    )
    n = int(nodes_obs.get["n"])
    if n == 0:
        return spark.createDataFrame([], "node int, rank double")
    norm_edges = spark.read.parquet(edge_path)
    nodes = spark.read.parquet(node_path)

    def ranks_at(step: int) -> DataFrame:
        return spark.read.parquet(os.path.join(work_dir, f"rank_{step}"))

    nodes.select("node", F.lit(1.0 / n).alias("r")).write.parquet(os.path.join(work_dir, "rank_0"))
    sink_mass = int(nodes_obs.get["sinks"]) / n
    step = 0
    while step < max_iter:
        prev = ranks_at(step)
        shift = ((1.0 - damping) + damping * sink_mass) / n
        contrib = (
            norm_edges.join(prev, norm_edges["src"] == prev["node"])
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        )
        obs = Observation(f"pagerank_step_{step + 1}")
        new = nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", "is_sink", (F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(shift)).alias("r")
        )
        (
            new.join(prev.withColumnRenamed("r", "r_prev"), "node")
            .observe(
                obs,
                F.sum(F.when(F.col("is_sink"), F.col("r")).otherwise(F.lit(0.0))).alias("sink_mass"),
                F.sum(F.abs(F.col("r") - F.col("r_prev"))).alias("change"),
            )
            .select("node", "r")
            .write.parquet(os.path.join(work_dir, f"rank_{step + 1}"))
        )
        step += 1
        sink_mass = float(obs.get["sink_mass"] or 0.0)
        change = obs.get["change"]
        if change is not None and float(change) * damping / (1.0 - damping) < tol:
            break
    return ranks_at(step).select(F.col("node"), F.col("r").alias("rank"))


def zone_flow_pagerank(spark: SparkSession, clean: DataFrame, work_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of zones over valid trips, edge weights = trip counts."""
    ranks = pagerank(spark, flow_edges(clean), work_dir, damping)
    return ranks.select(F.col("node").cast("int").alias("location_id"), "rank").orderBy("location_id")
