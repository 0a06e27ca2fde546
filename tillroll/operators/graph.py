"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize, run_dir


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``(node, root)`` from ``links(a, b)``.

    Alternates two star contractions: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows, until the edges no
    longer change (a number of rounds logarithmic in the longest path).  Minima
    are aggregated before they are joined back, so a node with very many
    neighbours is never gathered in one task.  Each round is written to the
    shared folder, which keeps the plan short and survives lost executors.
    Nodes that are their component's smallest are absent from ``node``, as are
    nodes without links; a link from a node to itself or to NULL has no effect.
    """
    folder = run_dir(links.sparkSession, "components")
    a, b = F.col("a"), F.col("b")
    edges = materialize(
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        f"{folder}/0",
    )
    before, now, step = None, _signature(edges), 0
    while now != before:
        step += 1
        both = edges.unionByName(
            edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
        )
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (
            both.join(lowest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root"),
        )
        edges = materialize(smaller.distinct(), f"{folder}/{step}")
        before, now = now, _signature(edges)
    return edges
