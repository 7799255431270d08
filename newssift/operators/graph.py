"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize, steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each node connected to a different node, given edges from ``node`` to ``other``.

    Each step maps every node to the lowest-hashing node among itself and its neighbours, then contracts the graph to
    the edges between these groups. The number of steps is logarithmic in the graph size, even for long chains
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with steps(edges.sparkSession) as checkpoint:
        edges = checkpoint(_simplify_edges(edges))
        merge_maps = []
        while not edges.isEmpty():
            merge_maps.append(checkpoint(_select_merge_targets(edges, len(merge_maps))))
            edges = checkpoint(_contract_edges(edges, merge_maps[-1]))

        components = (
            merge_maps.pop()
            if merge_maps
            else edges.withColumnRenamed("other", "component")
        )
        while merge_maps:
            final_labels = components.select(
                F.col("node").alias("component"), F.col("component").alias("final")
            )
            resolved = skew_aware_join(
                merge_maps.pop(), final_labels, ["component"], "left"
            )
            components = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
            components = checkpoint(components) if merge_maps else components
        return materialize(components, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    ordered = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return ordered.filter(F.col("node") != F.col("other")).distinct()


def merge_priority(node_col: str, step: int) -> Column:
    """Return a node's sort key for the given step. The node with the lowest key is chosen as the merge target."""
    return F.struct(
        F.xxhash64(node_col, F.lit(step)).alias("hash"), F.col(node_col).alias("node")
    )


def _select_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    min_priority = F.least(merge_priority("node", step), merge_priority("other", step))
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_priority.alias("best")
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    for endpoint_col in ("node", "other"):
        joined = skew_aware_join(
            edges, merge_map.withColumnRenamed("node", endpoint_col), [endpoint_col]
        )
        edges = joined.withColumn(endpoint_col, F.col("component")).drop("component")
    return _simplify_edges(edges)
