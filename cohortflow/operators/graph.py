"""Graph operators on ``vertices(id, ...)`` and ``edges(src, dst, ...)`` DataFrames.

Connected components use the large-star / small-star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014): every round rewires each vertex's neighbours
to the smallest id nearby, so components shrink to stars around their smallest vertex in
O(log^2 n) rounds even on long paths. Each step is a grouped ``min`` (partially aggregated on
the map side, so a hub vertex holding a third of all edges is no hotter than any other key)
and a join against one row per vertex. That table is checkpointed first: adaptive execution
splits the hub's partition only when neither side of the join is an aggregate. Every round's
edge set is checkpointed to the shared checkpoint folder too, which cuts the lineage and lets a
round survive executor loss without recomputing the earlier rounds. Spark deletes checkpoints
that are no longer used when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import shared_dir


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops and repeats removed."""
    fwd = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.unionByName(back).where(F.col("a") != F.col("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    back = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.unionByName(back).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest of u and its neighbours."""
    both = _both_ways(links)
    smallest = both.groupBy("a").agg(F.min("b").alias("_m")).checkpoint()
    joined = both.join(smallest, "a").withColumn("_m", F.least(F.col("a"), F.col("_m")))
    return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link u and its neighbours smaller than u to the smallest of them."""
    smaller = _both_ways(links).where(F.col("b") < F.col("a"))
    smallest = smaller.groupBy("a").agg(F.min("b").alias("_m")).checkpoint()
    rewired = smaller.join(smallest, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    centre = smallest.select("a", F.col("_m").alias("b"))
    return rewired.unionByName(centre).where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """``(id, component)`` where component is the smallest vertex id of the vertex's component.

    Direction is ignored and an isolated vertex is its own component. Raises when the edge
    set has not settled after ``max_iter`` rounds.
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    links = undirected(edges).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    size = links.count()
    for _ in range(max_iter):
        settled = _small_star(_large_star(links)).checkpoint()
        before, size = size, settled.count()
        # Both sides hold distinct links, so equal sizes and no new link mean equal sets.
        changed = size != before or not settled.subtract(links).isEmpty()
        links = settled
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_iter} rounds")
    centres = _both_ways(links).groupBy("a").agg(F.min("b").alias("_m"))
    ids = vertices.select("id").distinct()
    labelled = ids.join(centres, ids["id"] == centres["a"], "left")
    return labelled.select("id", F.least(F.col("id"), F.coalesce(F.col("_m"), F.col("id"))).alias("component"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edge count per destination vertex; weights are ignored, degree 0 is absent."""
    return edges.groupBy(F.col("dst").alias("vertex_id")).agg(F.count("*").alias("in_degree"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Number of vertices of each component."""
    return components.groupBy("component").agg(F.count("*").alias("size"))


def size_histogram(components: DataFrame) -> DataFrame:
    """Number of components of each size, ascending by size."""
    sizes = component_sizes(components)
    return sizes.groupBy("size").agg(F.count("*").alias("n_components")).orderBy("size")


def graph_totals(vertices: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """One row: vertex, edge and component counts (three one-row aggregates side by side)."""
    nv = vertices.agg(F.count("*").alias("n_vertices"))
    ne = edges.agg(F.count("*").alias("n_edges"))
    nc = components.agg(F.countDistinct("component").alias("n_components"))
    return nv.crossJoin(ne).crossJoin(nc)
