"""Graph algorithms implemented as iterative joins and aggregations.

Iterations are checkpointed to shared storage, which truncates lineage and limits recomputation
after executor loss. Map-side aggregation and hot-key salting keep tasks balanced, even when one
vertex has a third of all edges. Every search runs until convergence. Broadcasts pass through the
driver, so the component algorithms broadcast only very small tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tallyrail.functions.times import epoch_micros
from tallyrail.operators.frames import cached, union_all
from tallyrail.operators.ordered import OrderedGroups, preceding_max
from tallyrail.operators.skew import (
    SALT,
    IterativeJoiner,
    SkewProfile,
    join_in_loop,
    join_keyed,
)
from tallyrail.sources.scratch import IterationState, materialize
from tallyrail.sources.tables import create_empty_df

# Number of PageRank iterations between checkpoints.
RANK_STEPS_PER_SAVE = 4

# Number of hops after which an unfinished traversal also starts using path doubling.
HOPS_BEFORE_DOUBLING = 12


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` (vertex, name) and distinct directed ``edges`` (src, dst, weight).

    Vertex IDs are numeric because they join faster than names. Their order is random, so the
    component algorithms converge quickly regardless of the names.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, raw_edges: DataFrame) -> Self:
        """Build a graph from (src, dst, weight) edges between names, summing duplicates' weights."""
        aggregated = raw_edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        named_edges = materialize(aggregated, "links")
        names = named_edges.selectExpr("explode(array(src, dst)) as name").distinct()
        # xxhash64 is a bijection on a single 64-bit value, so vertex IDs cannot collide.
        with_ids = names.withColumn("vertex", xxhash64(monotonically_increasing_id()))
        vertices = materialize(with_ids, "vertices")
        edges = label_endpoints(named_edges, vertices, "name", "vertex").selectExpr(
            "src_label as src", "dst_label as dst", "weight"
        )
        return cls(vertices, materialize(edges, "edges"))

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``vertex`` with its ``name`` in a DataFrame with one row per vertex."""
        return df.join(self.vertices, "vertex").drop("vertex")


def label_endpoints(
    edges: DataFrame,
    labels: DataFrame,
    key: str,
    label_expr: str,
    join_fn: Callable = join_keyed,
) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, keeping only edges with both endpoints labelled."""
    labelled = edges
    for endpoint in ("src", "dst"):
        lookup = labels.selectExpr(
            f"{key} as {endpoint}", f"{label_expr} as {endpoint}_label"
        )
        labelled = join_fn(
            labelled, lookup, [endpoint], row_id=["src", "dst"], probe=edges
        )
    return labelled


def connected_components(graph: Graph) -> DataFrame:
    """Label each ``vertex`` with the minimum vertex ID in its weakly connected ``component``.

    Combines label propagation with hooking and shortcutting from FastSV (Zhang, Azad and Hu, 2020):
    a vertex sends a smaller label to its previous parent and adopts its current parent's label.
    Whole chain segments update at once, so a 1,000-edge chain takes about 20 iterations.
    """
    adjacency = graph.edges.selectExpr(
        "stack(2, src, dst, dst, src) as (vertex, neighbour)"
    )
    initial_labels = adjacency.selectExpr(
        "vertex", "least(vertex, neighbour) as component"
    )
    shortcut_expr = "stack(2, vertex, old_component, component, vertex)"
    labels = _propagate_min_labels(
        initial_labels, adjacency, shortcut_expr, ["component"]
    )
    return labels.select("vertex", "component")


def strong_components(graph: Graph) -> DataFrame:
    """Return each ``vertex`` that lies on a cycle, with its strongly connected ``component``.

    Some vertices that are not on a cycle are also returned, as singleton components.

    A vertex whose minimum ancestor equals its minimum descendant belongs to that vertex's
    component. Other vertices can share a component only if both labels match, so edges with
    mismatched labels are removed and the remaining subgraphs are searched again together. Each
    round prunes vertices that clearly cannot be on a cycle and gives the best-connected remaining
    vertex the lowest ID, so a giant component is resolved in the first round.
    """
    spark = graph.edges.sparkSession
    state = IterationState(spark, "strong-components")
    edges = graph.edges
    components = create_empty_df(spark, "vertex bigint, component bigint")
    while True:
        candidates, pivot = _find_cycle_candidates(edges)
        if pivot is None:
            return components
        # XOR with this mask maps the pivot to the minimum bigint; a second XOR restores the IDs.
        mask = f"{pivot ^ -(2**63)}L"
        subgraph = label_endpoints(
            edges, candidates, "vertex", f"vertex ^ {mask}", join_in_loop
        )
        subgraph = state.save(
            "core", subgraph.selectExpr("src_label as src", "dst_label as dst")
        )
        labels = _min_reachable_labels(subgraph)

        resolved = labels.filter("ancestor = descendant")
        components = components.union(
            resolved.selectExpr(f"vertex ^ {mask}", f"ancestor ^ {mask}")
        )
        unresolved = labels.filter("ancestor != descendant")
        label_expr = "struct(ancestor, descendant)"
        labelled = label_endpoints(
            subgraph, unresolved, "vertex", label_expr, join_in_loop
        )
        remaining_edges = labelled.filter("src_label = dst_label")
        remaining_edges = remaining_edges.selectExpr(
            f"src ^ {mask} as src", f"dst ^ {mask} as dst"
        )
        edges, num_edges = state.save_counting("edges", remaining_edges)
        if not num_edges:
            return components


def _find_cycle_candidates(edges: DataFrame) -> tuple[DataFrame, int | None]:
    """Return vertices that may be on a cycle, and the pivot maximizing min(in-degree, out-degree).

    A vertex is pruned if it lacks incoming or outgoing edges, or if its only predecessor
    (``source``) is pruned. Pointer jumping removes a one-way chain in O(log n) iterations.
    """
    state = IterationState(edges.sparkSession, "cycle-candidates")
    endpoints = edges.selectExpr("stack(2, dst, src, src, null) as (vertex, sender)")
    degrees = endpoints.groupBy("vertex").agg(
        expr("least(count(sender), count_if(sender is null)) as traffic"),
        expr("if(count(sender) = 1, max(sender), vertex) as source"),
    )
    remaining = degrees.filter("traffic > 0")
    previous_size = None
    while True:
        stats_expr = "array(count(1), max_by(vertex, traffic))"
        candidates, (size, pivot) = state.save_counting(
            "candidates", remaining, stats_expr
        )
        if size in (0, previous_size):
            return candidates, pivot
        predecessors = candidates.selectExpr("vertex as source", "source as further")
        joined = join_in_loop(candidates, predecessors, ["source"], row_id=["vertex"])
        remaining = joined.selectExpr("vertex", "traffic", "further as source")
        previous_size = size


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return the minimum ``ancestor`` and ``descendant`` of each ``vertex``, including itself.

    This is the directed variant of ``connected_components``. Ancestor labels propagate downstream,
    along edges and to known descendants; descendant labels propagate upstream in the same way.
    """
    adjacency = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) as (vertex, neighbour, is_downstream)"
    )
    initial_labels = edges.selectExpr(
        "stack(2, src, src, least(src, dst), dst, least(src, dst), dst)"
        " as (vertex, ancestor, descendant)"
    )
    shortcut_expr = """stack(6,
        vertex, descendant, true, vertex, old_descendant, true, ancestor, vertex, true,
        vertex, ancestor, false, vertex, old_ancestor, false, descendant, vertex, false)"""
    message_exprs = [
        "if(is_downstream, ancestor, null) as ancestor",
        "if(is_downstream, null, descendant) as descendant",
    ]
    return _propagate_min_labels(
        initial_labels, adjacency, shortcut_expr, message_exprs
    )


def _propagate_min_labels(
    initial_labels: DataFrame,
    edges: DataFrame,
    shortcut_expr: str,
    message_exprs: list[str],
) -> DataFrame:
    """Propagate labels until convergence, keeping the minimum that each vertex receives.

    ``initial_labels`` has a ``vertex`` column and one column per label. Along each edge, ``vertex``
    sends ``message_exprs`` to its ``neighbour``. ``shortcut_expr`` generates extra edges from a
    vertex's labels and their ``old_`` values. Only updated labels move; ``edges`` is not
    reshuffled. A shortcut needs a join only if its source is not the vertex that generated it.
    """
    state = IterationState(initial_labels.sparkSession, "labels")
    label_cols = [name for name in initial_labels.columns if name != "vertex"]
    state_cols = [
        "vertex",
        *label_cols,
        *(f"{name} as old_{name}" for name in label_cols),
    ]
    message_cols = ["neighbour", *message_exprs, *["null"] * len(label_cols)]
    is_updated = " or ".join(f"{name} < old_{name}" for name in label_cols)
    min_aggs = [
        F.min(name).alias(name)
        for name in (*label_cols, *(f"old_{name}" for name in label_cols))
    ]

    initial_state = (
        initial_labels.selectExpr(*state_cols).groupBy("vertex").agg(*min_aggs)
    )
    labels, num_updated = state.save_counting("labels", initial_state)
    updated = labels
    with IterativeJoiner(edges, ["vertex"], ["neighbour"]) as joiner:
        while num_updated:
            shortcuts = labels.selectExpr("vertex", *label_cols, shortcut_expr)
            shortcuts = shortcuts.toDF("owner", *label_cols, *edges.columns)
            incoming = shortcuts.filter("vertex != owner").select(*edges.columns)
            joined = join_in_loop(incoming, labels, ["vertex"], row_id=["neighbour"])
            labelled = union_all(
                [joiner.join(updated), joined, shortcuts.filter("vertex = owner")]
            )
            messages = labelled.selectExpr(*message_cols)
            merged = (
                labels.selectExpr(*state_cols)
                .union(messages)
                .groupBy("vertex")
                .agg(*min_aggs)
            )
            labels, num_updated = state.save_counting(
                "labels", merged, f"count_if({is_updated})"
            )
            updated = labels.filter(is_updated)
    return labels


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``vertex`` in a fixed number of iterations.

    Dangling vertices (no outgoing edges) distribute their score over all vertices. Summing those
    scores would need an extra job per iteration, so a virtual vertex receives a copy of their
    incoming contributions and redistributes it. Each iteration is then one join and one
    aggregation, and the edges are shuffled only once.
    """
    spark = graph.edges.sparkSession
    vertices = graph.vertices.select("vertex")
    out_weights = materialize(
        graph.edges.groupBy("src").agg(F.sum("weight").alias("sent")), "sent"
    )
    size = max(vertices.count(), 1)
    # Vertex IDs are hashes of non-negative numbers, so this ID cannot collide with them.
    virtual_id = expr("xxhash64(-1L)")
    base_score = when(
        col("vertex") == virtual_id, 1 - out_weights.count() / size
    ).otherwise(1 / size)

    transitions = join_keyed(graph.edges, out_weights, ["src"], row_id=["dst"])
    transitions = transitions.selectExpr("src", "dst", "weight / sent as share")
    transitions = materialize(
        transitions.union(vertices.select(virtual_id, "vertex", lit(1 / size))),
        "shares",
    )
    dangling = vertices.toDF("dst").join(
        out_weights.selectExpr("src as dst"), "dst", "left_anti"
    )
    to_dangling = join_keyed(transitions, dangling, ["dst"], row_id=["src"]).groupBy(
        "src"
    )
    edges = transitions.union(
        materialize(to_dangling.agg(virtual_id.alias("dst"), F.sum("share")), "pooled")
    )

    skew = SkewProfile.of(edges, ["src"])
    edges = (
        skew.spread(edges, ["dst"])
        .repartition("src", SALT)
        .sortWithinPartitions("src", SALT)
    )
    state = IterationState(spark, "ranks")
    scores = vertices.union(spark.range(1).select(virtual_id)).withColumn(
        "score", base_score
    )
    new_score = (
        (1 - damping) * base_score + damping * expr("sum(share * score)")
    ).alias("score")
    with cached(edges):
        for iteration in range(1, iterations + 1):
            src_scores = skew.replicate(scores.withColumnRenamed("vertex", "src"))
            contribs = edges.join(src_scores.hint("merge"), ["src", SALT])
            scores = (
                contribs.withColumnRenamed("dst", "vertex")
                .groupBy("vertex")
                .agg(new_score)
            )
            if iteration % RANK_STEPS_PER_SAVE == 0 or iteration == iterations:
                scores = state.save("scores", scores)
    return scores.filter(col("vertex") != virtual_id)


def earliest_arrivals(edges: DataFrame, origin: str) -> DataFrame:
    """Return each ``vertex`` reachable from ``origin`` with its earliest arrival time.

    ``edges`` are temporal edges (src, dst, time), and times must strictly increase along a path.
    The origin itself is excluded. Each iteration advances one hop from the frontier, the vertices
    whose arrival time just improved. Only the frontier moves; the edges are not reshuffled. A long
    chain would need one iteration per edge, so after ``HOPS_BEFORE_DOUBLING`` hops the unvisited
    edges also seed shortcut paths, which double in length each iteration.
    """
    state = IterationState(edges.sparkSession, "arrivals")
    edges = edges.filter(col("dst") != origin).select("src", "dst", "time")
    first_hops = edges.filter(col("src") == origin).groupBy(col("dst").alias("vertex"))
    next_arrivals = first_hops.agg(
        F.min("time").alias("reached_at"), lit(True).alias("changed")
    )
    paths, num_paths = None, 0

    with IterativeJoiner(
        edges.filter(col("src") != origin), ["src"], ["dst", "time"]
    ) as joiner:
        for hop in count(1):
            min_time_expr = "string(min(if(changed, reached_at, null)))"
            arrivals, frontier_time = state.save_counting(
                "arrivals", next_arrivals, min_time_expr
            )
            if frontier_time is None:
                return arrivals.drop("changed")
            reached = arrivals.withColumnRenamed("vertex", "src")
            is_later = col("time") > lit(frontier_time).cast("timestamp_ntz")
            next_hops = (
                joiner.join(reached.filter("changed"))
                .filter(is_later)
                .filter("time > reached_at")
            )
            if hop == HOPS_BEFORE_DOUBLING:
                unvisited = _filter_unvisited_trips(
                    joiner.join(reached, "left").filter(is_later)
                )
                seed_paths = _prune_dead_ends(unvisited, arrivals)
                paths, num_paths = state.save_counting("strides", seed_paths)
            if num_paths:
                paths, num_paths = state.save_counting("strides", _double_routes(paths))
                shortcuts = join_keyed(paths, reached, ["src"], row_id=["leaves"])
                next_hops = union_all(
                    [next_hops, shortcuts.filter("leaves > reached_at")]
                )
            candidates = next_hops.selectExpr("dst as vertex", "time")
            current = arrivals.selectExpr(
                "vertex", "reached_at as time", "reached_at as held"
            )
            is_improved = expr("min(time) is distinct from min(held) as changed")
            by_vertex = union_all([current, candidates]).groupBy("vertex")
            next_arrivals = by_vertex.agg(
                F.min("time").alias("reached_at"), is_improved
            )


def _filter_unvisited_trips(edges: DataFrame) -> DataFrame:
    """Keep edges not yet traversed. ``edges`` must include the arrival at each source vertex."""
    unvisited = edges.filter("reached_at is null or time <= reached_at or changed")
    return materialize(unvisited.select("src", "dst", "time"), "untaken").selectExpr(
        "src", "dst", "time as leaves", "time"
    )


def _prune_dead_ends(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep edges that reach ``dst`` before both its last departure and its best known arrival."""
    reached = arrivals.selectExpr("vertex as dst", "reached_at")
    vertex_times = union_all([edges.selectExpr("src as dst", "leaves"), reached])
    cutoffs = vertex_times.groupBy("dst").agg(
        expr(
            "if(count(leaves) > 0, least(max(leaves), min(reached_at)), null) as until"
        )
    )
    joined = join_keyed(
        edges, materialize(cutoffs, "open"), ["dst"], row_id=["src", "time"]
    )
    return joined.filter("time < until").select(*edges.columns)


def _double_routes(paths: DataFrame) -> DataFrame:
    """Extend each path with the first path that leaves its destination after it arrives."""
    # Negate the timestamps so that the next departure can be found with a preceding max.
    departures = paths.withColumn("back", -epoch_micros("leaves")).selectExpr(
        "src as vertex", "back", "dst as other", "struct(back, dst, time) as departure"
    )
    arrivals = paths.withColumn("back", -epoch_micros("time")).selectExpr(
        "dst as vertex", "back", "src as other", "leaves"
    )
    timeline = union_all([departures, arrivals]).distinct()
    matched = OrderedGroups.of(timeline, ["vertex"], "back", row_id="other").measure(
        onward=preceding_max("departure")
    )
    extended = matched.rows.filter("leaves is not null and onward is not null")
    return extended.selectExpr("other as src", "onward.dst", "leaves", "onward.time")
