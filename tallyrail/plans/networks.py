"""Graph analyses of account transfers: connected components, rings, PageRank and fund tracing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyrail.catalog import job
from tallyrail.operators import graph as graphs
from tallyrail.operators.skew import join_keyed
from tallyrail.plans.inputs import read_payments
from tallyrail.sources.scratch import materialize


def filter_transfers(payments: DataFrame) -> DataFrame:
    """Return accepted payments that transfer a positive amount between two different accounts."""
    return payments.filter("amount > 0 and from_account != to_account").selectExpr(
        "from_account as src", "to_account as dst", "gbp_amount", "event_time as time"
    )


def build_transfer_graph(payments: DataFrame, weight_expr: str) -> graphs.Graph:
    return graphs.Graph.of(
        filter_transfers(payments).selectExpr("src", "dst", f"{weight_expr} as weight")
    )


def networks(payments: DataFrame) -> DataFrame:
    """Label each account with its connected component's ID (lowest account ID) and size."""
    graph = build_transfer_graph(payments, "1")
    members_df = materialize(graph.named(graphs.connected_components(graph)), "members")
    networks_df = materialize(_summarize_components(members_df), "networks")
    return join_keyed(
        members_df, networks_df, ["component"], row_id=["name"]
    ).selectExpr(
        "name as account_id", "least_name as network_id", "size as network_size"
    )


def rings(payments: DataFrame) -> DataFrame:
    """Return the accounts in rings (strongly connected components of two or more accounts).

    Each row includes the ring's ID (lowest account ID), size and total internal transfer amount.
    """
    graph = build_transfer_graph(payments, "gbp_amount")
    components_df = graphs.strong_components(graph)
    members_df = materialize(graph.named(components_df), "members")
    edges_df = graphs.label_endpoints(graph.edges, components_df, "vertex", "component")
    internal_edges = edges_df.filter("src_label = dst_label").groupBy(
        col("src_label").alias("component")
    )
    # Single-account components have no internal edges, so the inner join keeps only rings.
    rings_df = _summarize_components(members_df).join(
        internal_edges.agg(F.sum("weight").alias("value")), "component"
    )
    ring_members_df = join_keyed(
        members_df, materialize(rings_df, "rings"), ["component"], row_id=["name"]
    )
    return ring_members_df.selectExpr(
        "name as account_id",
        "least_name as ring_id",
        "size as ring_size",
        "value as ring_amount",
    )


def flow_rank(
    payments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the transfer graph, weighted by amount. The scores sum to 1."""
    graph = build_transfer_graph(payments, "double(gbp_amount)")
    scores_df = graph.named(graphs.page_rank(graph, iterations, damping))
    return scores_df.selectExpr("name as account_id", "score")


def trace(payments: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the accounts reachable by funds from ``origin``, with the earliest arrival times.

    ``origin`` defaults to the account with the most outgoing transfers.
    """
    transfers_df = materialize(
        filter_transfers(payments).drop("gbp_amount").sortWithinPartitions("time"),
        "trips",
    )
    if origin is None:
        top_sender = (
            transfers_df.groupBy("src").count().orderBy(desc("count"), "src").first()
        )
        origin = top_sender["src"] if top_sender else ""
    arrivals_df = graphs.earliest_arrivals(transfers_df, origin)
    return arrivals_df.select(
        col("vertex").alias("account_id"), lit(origin).alias("origin"), "reached_at"
    )


@job
def account_networks(spark: SparkSession, tables: str) -> DataFrame:
    """Find networks of accounts linked by payments, which can be settled or analyzed separately."""
    return networks(read_payments(spark, tables))


@job
def payment_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of accounts with circular payments, which can inflate sent balances."""
    return rings(read_payments(spark, tables))


@job
def account_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score each account by the share of funds flowing through it, using weighted PageRank."""
    return flow_rank(read_payments(spark, tables))


@job
def funds_trace(
    spark: SparkSession, tables: str, origin: str | None = None
) -> DataFrame:
    """Trace where an account's funds could have gone, following payments in chronological order."""
    return trace(read_payments(spark, tables), origin)


def _summarize_components(members_df: DataFrame) -> DataFrame:
    grouped = members_df.groupBy("component")
    return grouped.agg(F.min("name").alias("least_name"), count("*").alias("size"))
