"""Run or query the payment and sales service, or run a job on input tables."""

import argparse
import inspect
import signal
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyrail.catalog import all_jobs
from tallyrail.flows import FLOWS, Flow
from tallyrail.functions.times import timestamp_literal, utc_now
from tallyrail.operators.frames import cached, union_all
from tallyrail.operators.journal import as_messages
from tallyrail.outputs import FlowOutputs
from tallyrail.plans import recovery, replay, strict
from tallyrail.session import build_session
from tallyrail.settings import ServiceSettings, SettingsError
from tallyrail.sources.broker import BrokerTopics
from tallyrail.sources.files import Folder
from tallyrail.sources.tables import SCHEMAS
from tallyrail.sources.topics import FolderTopics
from tallyrail.streaming import archive, monitoring, service, subscriber
from tallyrail.streaming.runner import Run, await_queries

EXIT_NEEDS_ATTENTION = 1
EXIT_INVALID_SETTINGS = 2

# Number of result rows to show when a job is run without --save.
PREVIEW_ROWS = 100


def serve(args: argparse.Namespace) -> None:
    """Run the flows as streaming queries, resuming from the service id's checkpoints."""
    settings = _load_settings(args).without(*args.off)
    run_config = Run(args.output, args.progress, args.interval)
    app = service.Service(build_session(), settings, _open_topics(args), run_config)
    with _handle_stop_signals() as stop_event:
        app.serve(stop_event)


def describe(args: argparse.Namespace) -> None:
    """Print the topology of each flow."""
    print("\n".join(map(service.describe, _load_settings(args).flows())))


def summary(args: argparse.Namespace) -> None:
    """Show record counts and totals for every topic, quarantine and store."""
    _show_report(union_all(map(service.summarise, _get_all_outputs(args))))


def lag(args: argparse.Namespace) -> None:
    """Record and show the current consumer lag for each partition."""
    settings = _load_settings(args)
    monitor = monitoring.LagMonitor(
        build_session(), settings, _open_topics(args), args.output
    )
    monitor.record(now := utc_now())
    current_lag = monitor.report().filter(col("observed_at") == timestamp_literal(now))
    _show_report(current_lag.orderBy("flow", "partition_id"))


def lookup(args: argparse.Namespace) -> int | None:
    """Print an account's balance or a sales type's total. Exits with 1 if the key is not found."""
    if args.store:
        flow = next(flow for flow in FLOWS if flow.name == args.flow)
        total = FlowOutputs(build_session(), args.store, flow).total_of(args.key)
    elif args.settings:
        total = _outputs(args).total_of(args.key)
    else:
        raise SettingsError("--output needs the service's --settings")
    print("not found" if total is None else total)
    return EXIT_NEEDS_ATTENTION if total is None else None


def publish(args: argparse.Namespace) -> None:
    """Append events from Parquet to a flow's input topic."""
    flow = _get_flow(args)
    events = (
        build_session().read.schema(SCHEMAS[flow.events_table]).parquet(args.events)
    )
    _open_topics(args).publish(as_messages(events, flow), flow.inbound_topic)


def rebuild(args: argparse.Namespace) -> None:
    """Reprocess a flow's entire input topic in one batch, overwriting its outputs."""
    replay.replay(_read_messages(args), _outputs(args))


def run_strictly(args: argparse.Namespace) -> int | None:
    """Process a topic without skipping invalid messages. Exits with 1 if any partition stops."""
    outputs = _outputs(args)
    is_complete = strict.run_strict(_read_messages(args), outputs)
    _show_report(strict.build_strict_report(outputs).orderBy("partition_id"))
    return None if is_complete else EXIT_NEEDS_ATTENTION


def reconcile(args: argparse.Namespace) -> int | None:
    """Reconcile a flow's input topic with its outputs. Exits with 1 on a mismatch."""
    metrics = replay.reconcile(_read_messages(args), _outputs(args)).first()
    for name, value in metrics.asDict().items():
        print(f"{name:<14}{value}")
    return None if metrics["balanced"] else EXIT_NEEDS_ATTENTION


def redrive(args: argparse.Namespace) -> None:
    """Redrive payments that were dropped only because of incorrect case or padding."""
    recovery.redrive_repairable(_outputs(args))


def backfill_rails(args: argparse.Namespace) -> None:
    """Backfill payments that were dropped before their rails were added to the settings."""
    recovery.backfill_new_rails(_outputs(args))


def correct(args: argparse.Namespace) -> None:
    """Redrive quarantined payments using corrected payloads."""
    corrections = (
        build_session()
        .read.schema(SCHEMAS["payment_corrections"])
        .parquet(args.corrections)
    )
    recovery.redrive_corrected(corrections, _outputs(args))


def subscribe(args: argparse.Namespace) -> None:
    """Consume new messages from the output topics and show cumulative counts and totals."""
    run_config = Run(f"{args.state}/figures", f"{args.state}/progress")
    streams = {
        outputs.flow: subscriber.subscribe(outputs)
        for outputs in _get_all_outputs(args)
    }
    await_queries(subscriber.start_subscriber(streams, run_config))
    topics = [topic for flow in streams for topic in flow.output_topics]
    _show_report(subscriber.read_topic_stats(build_session(), run_config, topics))


def carry_forward(args: argparse.Namespace) -> None:
    """Roll up archive partitions before a date into totals and list those safe to delete."""
    spark = build_session()
    folder = Folder(spark, args.archive)
    for partition in archive.carry_forward(spark, folder, args.before):
        print(folder.resolve(partition))


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on input tables."""
    for name, job_fn in all_jobs().items():
        print(f"{name}\n    {job_fn.__doc__.splitlines()[0]}")


def run_job(args: argparse.Namespace) -> None:
    """Run a job on a directory of input tables."""
    job_fn = all_jobs()[args.job]
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(job_fn).parameters:
        raise SettingsError(
            f"{args.job} writes nothing but its result, so it takes no --output"
        )
    result = job_fn(build_session(), args.tables, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(PREVIEW_ROWS, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    settings, source, output, flow = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    settings.add_argument(
        "--settings", required=True, help="TOML file of service id and topics"
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder that holds a folder per input topic"
    )
    source_group.add_argument("--broker", help="Kafka bootstrap servers")
    output.add_argument(
        "--output", required=True, help="folder for topics, stores and quarantines"
    )
    flow.add_argument("flow", choices=[flow_config.name for flow_config in FLOWS])

    recovery_options = argparse.ArgumentParser(add_help=False)
    recovery_options.add_argument(
        "--broker", help="send to Kafka now, rather than when serve next starts"
    )
    recovery_options.set_defaults(flow="payments")

    parser = argparse.ArgumentParser(prog="tallyrail", description=__doc__)
    parser.set_defaults(broker=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    serve_parser = add_command("serve", serve, settings, source, output)
    serve_parser.add_argument(
        "--progress", required=True, help="folder for the streams' checkpoints"
    )
    serve_parser.add_argument(
        "--interval", help='keep running, with a batch every e.g. "10 seconds"'
    )
    for flow_config in FLOWS:
        serve_parser.add_argument(
            f"--no-{flow_config.name}",
            dest="off",
            action="append_const",
            const=flow_config.name,
            default=[],
        )
    add_command("describe", describe, settings)
    add_command("summary", summary, settings, output)
    add_command("lag", lag, settings, source, output)
    lookup_parser = add_command("lookup", lookup, flow)
    lookup_parser.add_argument("key")
    lookup_parser.add_argument(
        "--settings", help="TOML file of the service behind --output"
    )
    location_group = lookup_parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--output", help="the service's output folder")
    location_group.add_argument(
        "--store", help="the output folder of a job that keeps the flow's store"
    )
    add_command("publish", publish, flow, settings, source).add_argument(
        "events", help="Parquet path"
    )
    add_command("replay", rebuild, flow, settings, source, output)
    add_command("strict", run_strictly, flow, settings, source, output)
    add_command("reconcile", reconcile, flow, settings, source, output)
    add_command("redrive", redrive, settings, output, recovery_options)
    add_command("backfill-rails", backfill_rails, settings, output, recovery_options)
    correct_parser = add_command("correct", correct, settings, output, recovery_options)
    correct_parser.add_argument("corrections", help="Parquet path")
    subscribe_parser = add_command("subscribe", subscribe, settings, output)
    subscribe_parser.add_argument(
        "--state", required=True, help="folder for figures and progress"
    )
    carry_forward_parser = add_command("carry-forward", carry_forward)
    carry_forward_parser.add_argument("archive", help="folder of archived messages")
    carry_forward_parser.add_argument(
        "--before", required=True, type=date.fromisoformat, help="cut-off date"
    )
    add_command("jobs", jobs)
    run_parser = add_command("run", run_job)
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )
    run_parser.add_argument(
        "--output", help="folder for the topics, tables or model that it writes"
    )
    run_parser.add_argument(
        "--save", help="new folder for the result; otherwise its start is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        return args.action(args) or 0
    except SettingsError as error:
        error_message = str(error)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        error_message = f"no input at {error.getMessageParameters()['path']}"
    print(f"refusing to start: {error_message}", file=sys.stderr)
    return EXIT_INVALID_SETTINGS


@contextmanager
def _handle_stop_signals() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so Spark calls are not interrupted."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _load_settings(args: argparse.Namespace) -> ServiceSettings:
    return ServiceSettings.from_file(args.settings)


def _get_flow(args: argparse.Namespace) -> Flow:
    return _load_settings(args).flow(args.flow)


def _open_topics(args: argparse.Namespace) -> FolderTopics | BrokerTopics:
    if args.broker:
        return BrokerTopics(args.broker, _load_settings(args).broker_options)
    return FolderTopics(args.input)


def _read_messages(args: argparse.Namespace) -> DataFrame:
    topic = _get_flow(args).inbound_topic
    return _open_topics(args).read(build_session(), topic)


def _outputs(args: argparse.Namespace) -> FlowOutputs:
    settings = _load_settings(args)
    flow = _get_flow(args)
    publisher = _open_topics(args).publish if args.broker else None
    return service.get_flow_outputs(
        build_session(), settings, args.output, flow, publisher
    )


def _get_all_outputs(args: argparse.Namespace) -> list[FlowOutputs]:
    settings = _load_settings(args)
    spark = build_session()
    return [
        service.get_flow_outputs(spark, settings, args.output, flow)
        for flow in settings.flows()
    ]


def _show_report(report: DataFrame) -> None:
    """Print a small report (one row per topic or partition) without truncation."""
    with cached(report):
        report.show(report.count(), truncate=False)
