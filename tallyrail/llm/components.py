"""Connected components by hooking and graph contraction, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyrail.llm.frames import WorkingTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component``, the smallest vertex reachable from it.

    ``edges`` must have two columns of the same orderable type. Edge direction, duplicate edges,
    self-loops and edges with a null endpoint are ignored. The smallest vertex of each component is
    omitted from the result.

    Each round hooks every vertex to its smallest neighbour, flattens the resulting trees by pointer
    jumping, and contracts them, leaving only the edges between trees. The number of trees halves at
    least every two rounds and tree height halves with every jump, so long chains converge quickly.
    Edges of high-degree vertices are partially aggregated before the shuffle, and no task has to
    collect a whole component.
    """
    tables = WorkingTables(edges.sparkSession, "components")
    active_edges, num_edges = tables.save_counting("links", _orient_edges(edges))
    parents = active_edges.limit(0)
    while num_edges:
        min_neighbours = active_edges.groupBy("vertex").agg(
            F.min("component").alias("component")
        )
        parents = tables.save("parents", parents.union(min_neighbours))
        changed = True
        while changed:
            updated = with_component(
                parents.toDF("vertex", "parent"), "parent", parents
            )
            updated, changed = tables.save_counting(
                "parents", updated, "count_if(component < parent)"
            )
            parents = updated.select("vertex", "component")
        contracted = active_edges.toDF("a", "b")
        for endpoint in ("a", "b"):
            contracted = with_component(contracted, endpoint, parents, name=endpoint)
        active_edges, num_edges = tables.save_counting(
            "links", _orient_edges(contracted)
        )
    return parents


def with_component(
    df: DataFrame, vertex_col: str, components: DataFrame, name: str = "component"
) -> DataFrame:
    """Add the component of ``vertex_col`` as column ``name``, defaulting to the vertex itself."""
    joined = df.join(components.toDF(vertex_col, "_least"), vertex_col, "left")
    return joined.withColumn(name, coalesce("_least", vertex_col)).drop("_least")


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr(
        "greatest(a, b) as vertex", "least(a, b) as component"
    ).distinct()
