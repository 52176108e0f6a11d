"""Readers for the source tables used by most jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyrail.flows import FLOWS, PAYMENTS, SALES, Flow
from tallyrail.operators.frames import union_all, with_flow
from tallyrail.operators.routing import accepted_payments, accepted_sales
from tallyrail.sources.tables import read_table


def read_events(spark: SparkSession, tables: str, flow: Flow) -> DataFrame:
    """Read a flow's events as recorded by its producers."""
    return read_table(spark, tables, flow.events_table)


def read_messages(spark: SparkSession, tables: str, flow: Flow) -> DataFrame:
    """Read the raw messages consumed from a flow's input topic."""
    return read_table(spark, tables, flow.messages_table)


def read_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Read the accepted payment events."""
    return accepted_payments(read_events(spark, tables, PAYMENTS))


def read_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Read the accepted sale events."""
    return accepted_sales(read_events(spark, tables, SALES))


def union_topic_reports(
    spark: SparkSession, tables: str, report_fn: Callable[[DataFrame, Flow], DataFrame]
) -> DataFrame:
    """Run ``report_fn`` on each input topic and union the results, adding a ``flow`` column."""
    return union_all(
        with_flow(report_fn(read_messages(spark, tables, flow), flow), flow)
        for flow in FLOWS
    )
