"""Streaming service that runs both flows concurrently on file-based or broker topics."""

from dataclasses import dataclass
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import FLOWS, Flow
from tallyrail.functions.money import sum_or_zero
from tallyrail.operators.frames import union_all
from tallyrail.operators.totals import topic_totals
from tallyrail.outputs import FlowOutputs, Relay
from tallyrail.settings import ServiceSettings
from tallyrail.sources.broker import BrokerTopics
from tallyrail.sources.topics import FolderTopics
from tallyrail.streaming.flow import start_flow
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, await_queries

Topics = FolderTopics | BrokerTopics | Playback


@dataclass(frozen=True)
class Service:
    """A deployment. Each flow stores its output and checkpoint under ``<service id>/<flow>``."""

    spark: SparkSession
    settings: ServiceSettings
    topics: Topics
    run: Run

    def start(self) -> list[StreamingQuery]:
        """Start every enabled flow, resuming from the checkpoints for this service ID.

        With a broker, the output topics are published there as well as written to files.
        """
        settings = self.settings
        run = self.run.part(self.settings.service_id)
        start_query = partial(
            start_flow,
            relay=(
                self.topics.publish if isinstance(self.topics, BrokerTopics) else None
            ),
            stop_on_invalid=settings.stop_on_invalid,
            count_stages=settings.count_stages,
        )
        # Open all inputs first, so that a missing one does not leave the other flow running.
        flows = settings.flows()
        inputs = [self.topics.stream(self.spark, flow.inbound_topic) for flow in flows]
        return [
            start_query(messages, run.part(flow.name), flow)
            for messages, flow in zip(inputs, flows)
        ]

    def serve(self, stop_event: Event | None = None) -> None:
        """Run the flows until they terminate or ``stop_event`` is set. A failure stops both."""
        await_queries(*self.start(), stop=stop_event)

    def outputs(self) -> list[FlowOutputs]:
        """Return the outputs of each enabled flow."""
        flows = self.settings.flows()
        return [
            get_flow_outputs(self.spark, self.settings, self.run.output, flow)
            for flow in flows
        ]


def get_flow_outputs(
    spark: SparkSession,
    settings: ServiceSettings,
    output: str,
    flow: Flow,
    relay: Relay | None = None,
) -> FlowOutputs:
    """Return a flow's outputs under the service's output directory."""
    return FlowOutputs(
        spark, f"{output}/{settings.service_id}/{flow.name}", flow, relay
    )


def summarise(outputs: FlowOutputs) -> DataFrame:
    """Return the row count and total for each of a flow's topics, its quarantine and its store."""
    flow = outputs.flow
    topics = topic_totals(outputs.entries(*flow.output_topics), flow.output_topics)
    quarantine = outputs.quarantine().agg(
        lit(flow.quarantine_topic), count("*"), lit(None)
    )
    store = outputs.totals().agg(
        lit(flow.store), count("*"), sum_or_zero(flow.store_value)
    )
    return topics.toDF("output_name", "entries", "total").union(quarantine).union(store)


def describe(flow: Flow) -> str:
    """Format a flow's stages and outputs as text, for checking a deployment's topology."""
    routes = (
        f"{flow.route_column} {value} -> {topic}"
        for value, topic in flow.routes.items()
    )
    stages = [
        ("source", flow.inbound_topic),
        ("keep", f"{flow.route_column} in {', '.join(flow.routes)}"),
        (
            "branch",
            f"{flow.plain_branch} unchanged, {flow.adjusted_branch} at rate {flow.rate}",
        ),
        *(("sink", route) for route in routes),
        ("store", f"{flow.store}: sum of {flow.amount_column} by {flow.group_column}"),
        ("rejects", f"{flow.quarantine_topic}, {flow.dropped_topic}"),
    ]
    return "\n".join([flow.name, *(f"  {stage:<8}{text}" for stage, text in stages)])


def create_playback_service(
    spark: SparkSession, tables: str, output: str | None
) -> tuple[Playback, Service]:
    """Create a playback and a service that reads from it using the default topic names."""
    playback = Playback(
        spark, tables, *(flow.messages_table for flow in FLOWS), output=output
    )
    settings = ServiceSettings.with_default_topics("playback")
    return playback, Service(spark, settings, playback, playback.run)


@job
def service_run_both_flows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run both flows concurrently, restart them, and summarise every output."""
    playback, service = create_playback_service(spark, tables, output)
    for _ in playback.deliveries():
        service.serve()
    return union_all(map(summarise, service.outputs()))
