"""Integration tests for the service: settings, CLI, broker and lag monitor.

The payload "{cut" is deliberately malformed, and the broker address is a test placeholder.
"""

import json
import tomllib
from collections import Counter
from dataclasses import dataclass, field, replace
from pathlib import Path
from threading import Event
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyrail import FLOWS, cli
from tallyrail.settings import REQUIRED_SETTINGS, ServiceSettings, SettingsError
from tallyrail.sources.broker import BrokerTopics
from tallyrail.sources.topics import FolderTopics
from tallyrail.sources.warehouse import FOLD_SIZE
from tallyrail.streaming.monitoring import LagMonitor
from tallyrail.streaming.service import Service, summarise
from tests.support import (
    BAR,
    XXX,
    StreamInput,
    as_dict,
    at,
    as_multiset,
    make_messages,
    numbered,
    payment,
    sale,
    to_json,
    write_tables,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "service.example.toml"
EXAMPLE_CONFIG = tomllib.loads(EXAMPLE_CONFIG_PATH.read_text())
SETTINGS = ServiceSettings.from_mapping(EXAMPLE_CONFIG)


@pytest.fixture
def topics(spark, tmp_path):
    input_dir = tmp_path / "in"
    return [
        StreamInput(spark, input_dir / flow.inbound_topic, flow.messages_table)
        for flow in FLOWS
    ]


@pytest.fixture
def command(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that fills in bare path options and returns (exit code, stdout)."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    option_paths = {
        "--settings": EXAMPLE_CONFIG_PATH,
        "--input": tmp_path / "in",
        "--output": tmp_path / "out",
        "--progress": tmp_path / "progress",
    }

    def run_cli(command_line):
        argv = [
            f"{arg}={option_paths[arg]}" if arg in option_paths else arg
            for arg in command_line.split()
        ]
        return cli.main(argv), capsys.readouterr().out

    return run_cli


def test_example_settings_match_defaults():
    assert SETTINGS == ServiceSettings.with_default_topics("tallyrail")
    assert SETTINGS.flows() == list(FLOWS)


@pytest.mark.parametrize("key", REQUIRED_SETTINGS)
def test_service_id_and_all_topics_are_required(key):
    with pytest.raises(SettingsError, match=key):
        ServiceSettings.from_mapping(
            {name: EXAMPLE_CONFIG[name] for name in EXAMPLE_CONFIG if name != key}
        )


@pytest.mark.parametrize(
    "change",
    [
        {"service_id": "../elsewhere"},
        {"sales_topic": ""},
        {"rails_foo_topic": "payment-topic"},
        {"db_store_topic": "sales-quarantine"},
        {"payments_enabled": False, "sales_enabled": False},
        {"sales_enabled": "no"},
        {"card_fee_rate": -1},
        {"extra_rails": {"BANK_RAILS_FOO": "second-foo-topic"}},
        {"extra_rails": {"BANK_RAILS_XXX": "rails-foo-topic"}},
        {"salse_topic": "typo"},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(SettingsError):
        ServiceSettings.from_mapping({**EXAMPLE_CONFIG, **change})


def test_cli_rejects_incomplete_settings(command, tmp_path):
    config_path = tmp_path / "partial.toml"
    config_path.write_text('service_id = "only"')
    assert (
        command(f"serve --settings={config_path} --input --output --progress")[0]
        == cli.EXIT_INVALID_SETTINGS
    )
    assert not (tmp_path / "progress").exists()


def test_cli_rejects_missing_input_topic(spark, command):
    assert (
        command("serve --settings --input --output --progress")[0]
        == cli.EXIT_INVALID_SETTINGS
    )
    assert not spark.streams.active


def test_graceful_shutdown_completes_running_batch(spark, tmp_path, topics, run):
    stop_event = Event()

    def request_stop_and_sleep(_batch):
        stop_event.set()
        sleep(3)

    topics[0].add(make_messages([payment()]))
    live_run = replace(run, interval="1 second", on_commit=request_stop_and_sleep)
    Service(spark, SETTINGS, FolderTopics(str(tmp_path / "in")), live_run).serve(
        stop_event
    )
    assert not spark.streams.active
    assert Path(run.progress, SETTINGS.service_id, "payments", "commits", "0").exists()


def test_serve_resumes_from_checkpoint_and_supports_disabling_a_flow(
    command, topics, tmp_path
):
    payments_topic, sales_topic = topics
    payments_topic.add(make_messages([payment(100), "{cut"]))
    sales_topic.add(make_messages([sale(1000, "CARD")]))
    assert command("serve --settings --input --output --progress --no-sales")[0] == 0
    assert command("lookup sales CARD --settings --output") == (1, "not found\n")

    payments_topic.add(
        make_messages([payment(10), payment(5, currency="usd")], first=2)
    )
    assert command("serve --settings --input --output --progress")[0] == 0
    assert command("lookup payments A --settings --output") == (0, "110\n")
    assert command("lookup sales CARD --settings --output") == (0, "997\n")

    assert command("redrive --settings --output")[0] == 0
    assert command("lookup payments A --settings --output") == (0, "114\n")
    assert command("reconcile payments --settings --input --output")[0] == 0
    assert "payments-quarantine" in command("summary --settings --output")[1]
    assert (
        "|3       |114  |"
        in command(f"subscribe --settings --output --state={tmp_path}/own")[1]
    )
    assert "lag_messages" in command("lag --settings --input --output")[1]


def test_newly_configured_rails_can_be_backfilled(command, topics, tmp_path):
    topics[0].add(make_messages([payment(1), payment(10, rails=XXX)]))
    assert command("replay payments --settings --input --output")[0] == 0
    extra_rails_config = tmp_path / "widened.toml"
    extra_rails_config.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace(
            "[extra_rails]", f'extra_rails.{XXX} = "third"'
        )
    )
    assert command(f"backfill-rails --settings={extra_rails_config} --output")[0] == 0
    assert command("lookup payments A --settings --output") == (0, "11\n")
    assert (
        command(f"reconcile payments --settings={extra_rails_config} --input --output")[
            0
        ]
        == 0
    )


def test_batch_commands(command, tmp_path):
    events = numbered([sale(10), sale(kind=None), sale(5)])
    tables_dir = write_tables(tmp_path / "tables", sale_events=events)
    assert (
        command(f"publish sales {tables_dir}/sale_events.parquet --settings --input")[0]
        == 0
    )
    assert (
        command("strict sales --settings --input --output")[0]
        == cli.EXIT_NEEDS_ATTENTION
    )
    assert command("lookup sales CASH --settings --output") == (0, "10\n")
    assert command("replay sales --settings --input --output")[0] == 0
    assert command("lookup sales CASH --settings --output") == (0, "15\n")
    assert "CASH" in command(f"run sales_totals --tables {tables_dir}")[1]
    assert "sales_totals" in command("jobs")[1]


def test_later_publish_with_lower_seq_is_appended_and_consumed(command, tmp_path):
    for seq, amount, subcommand in [
        (100, 1, "replay payments"),
        (50, 10, "serve --progress --no-sales"),
    ]:
        tables_dir = write_tables(
            tmp_path / str(seq), payment_events=[payment(amount, seq=seq)]
        )
        assert (
            command(
                f"publish payments {tables_dir}/payment_events.parquet --settings --input"
            )[0]
            == 0
        )
        assert command(f"{subcommand} --settings --input --output")[0] == 0
    assert command("lookup payments A --settings --output") == (0, "11\n")
    messages = pq.read_table(tmp_path / "in" / "payment-topic").sort_by("msg_offset")
    assert (messages["msg_offset"].to_pylist(), messages["seq"].to_pylist()) == (
        [0, 1],
        [100, 50],
    )


def test_reports_show_every_partition(command, topics):
    topics[0].add(
        [make_messages([None], partition)[0] for partition in range(1000, 1150)]
    )
    for subcommand in ("strict payments", "lag"):
        _, stdout = command(f"{subcommand} --settings --input --output")
        assert all(f"|{partition} " in stdout for partition in range(1000, 1150))


def test_job_writes_queryable_store_to_output_path(command, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", payment_messages=make_messages([payment(5)])
    )
    assert (
        command(f"run payments_stream_balances --tables {tables_dir} --output")[0] == 0
    )
    assert command(f"lookup payments A --store={tmp_path}/out") == (0, "5\n")
    assert (
        command(f"run sales_totals --tables {tables_dir} --output")[0]
        == cli.EXIT_INVALID_SETTINGS
    )


def test_describe_lists_every_topic_and_store(command):
    _, stdout = command("describe --settings")
    for flow in FLOWS:
        assert all(
            name in stdout
            for name in (flow.inbound_topic, *flow.output_topics, flow.store)
        )


def test_outputs_are_readable_while_service_runs(spark, tmp_path, topics, run):
    settings = replace(SETTINGS, db_store_topic="db-topic", card_fee_rate=0.1)
    live_run = replace(run, interval="100 milliseconds")
    service = Service(spark, settings, FolderTopics(str(tmp_path / "in")), live_run)
    queries = service.start()
    try:
        topics[1].add(make_messages([sale(100, "CARD"), None]))
        queries[1].processAllAvailable()
        assert all(query.isActive for query in queries)
        assert as_dict(summarise(service.outputs()[1])) == {
            "db-topic": (1, 90),
            "es-store-topic": (0, 0),
            "sales-quarantine": (1, None),
            "totalAmount": (1, 90),
        }
    finally:
        for query in queries:
            query.stop()


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, topics, run):
    for n in range(FOLD_SIZE + 1):
        topics[0].add(
            make_messages([payment(10**n), payment(1, f"only{n}")], first=2 * n)
        )
    rate_limited_source = FolderTopics(str(tmp_path / "in"), batch_bytes=1)
    service = Service(spark, SETTINGS.without("sales"), rate_limited_source, run)
    service.serve()
    (outputs,) = service.outputs()
    assert outputs.warehouse.notes()["batch"] == FOLD_SIZE
    assert outputs.total_of("A") == int("1" * (FOLD_SIZE + 1))
    assert outputs.totals().count() == FOLD_SIZE + 2


def test_lag_and_catch_up_rate(spark, tmp_path, topics, run):
    settings = SETTINGS.without("sales")
    source = FolderTopics(str(tmp_path / "in"))
    monitor = LagMonitor(spark, settings, source, run.output)
    topics[0].add(make_messages([payment()] * 30) + make_messages([None], partition=1))
    monitor.record(at(seconds=0))
    Service(spark, settings, source, run).serve()
    topics[0].add(
        make_messages(
            [payment(event_time=at(hours=n)) for n in range(10, 0, -1)], first=100
        )
    )
    monitor.record(at(seconds=10))
    assert as_multiset(monitor.report().drop("flow")) == Counter(
        [
            (0, at(), 29, None, 0, 30, at(), None, None, None),
            (1, at(), 0, None, 0, 1, at(), None, None, None),
            (0, at(seconds=10), 109, 29, 30, 10, at(hours=10), 3.0, 2.0, 5.0),
            (1, at(seconds=10), 0, 0, 1, 0, None, 0.1, 0.1, 0.0),
        ]
    )


def test_lag_counts_lower_offsets_and_new_partitions(spark, tmp_path, topics, run):
    settings = SETTINGS.without("sales")
    source = FolderTopics(str(tmp_path / "in"))
    topics[0].add(make_messages([payment()], first=100))
    Service(spark, settings, source, run).serve()
    topics[0].add(
        make_messages([payment()] * 2, first=50)
        + make_messages([payment()], partition=1)
    )
    monitor = LagMonitor(spark, settings, source, run.output)
    monitor.record()
    lag_by_partition = as_dict(
        monitor.report(), "partition_id", "end_offset", "lag_messages"
    )
    assert lag_by_partition == {0: (100, 2), 1: (0, 1)}


@dataclass(frozen=True)
class FakeBroker(BrokerTopics):
    """Fake broker that reads records from Parquet and fails one write per topic in ``outages``."""

    records: str = ""
    outages: list = field(default_factory=list)
    sent: list = field(default_factory=list)
    starts: list = field(default_factory=list)

    def _load(self, reader, options):
        schema = (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, headers array<struct<key: string, value: binary>>"
        )
        self.starts.append(options["startingOffsets"])
        return reader.schema(schema).parquet(self.records)

    def _save(self, records_df, options):
        if options["topic"] in self.outages:
            self.outages.remove(options["topic"])
            raise ConnectionError("broker away")
        self.sent.extend((options["topic"], *record) for record in records_df.collect())


def make_fake_broker(spark, records_dir, events) -> FakeBroker:
    spark.sql(
        "select binary('k') as key, binary(text) as value, 'payment-topic' as topic,"
        " 3 as partition, bigint(n) as offset, timestamp '2024-03-10 02:30:00.001Z' as timestamp,"
        " array(named_struct('key', 'trace', 'value', x'00ff')) as headers"
        " from posexplode(:texts) as t (n, text)",
        {"texts": [to_json(event) for event in events]},
    ).write.parquet(str(records_dir))
    return FakeBroker("broker.invalid:9092", records=str(records_dir))


@pytest.mark.parametrize("first", ["replay", "strict"])
def test_every_payment_in_balance_is_published_to_broker(
    spark, tmp_path, command, monkeypatch, first
):
    events = [
        payment(1),
        payment(10, currency="gbp"),
        payment(100, rails=XXX),
        payment(rails=None),
    ]
    broker = make_fake_broker(spark, tmp_path / "records", events)
    monkeypatch.setattr(cli, "BrokerTopics", lambda *_: broker)
    extra_rails_config = tmp_path / "widened.toml"
    extra_rails_config.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace(
            "[extra_rails]", f'extra_rails.{XXX} = "third"'
        )
    )
    correction = {
        **make_messages([payment(1000)], partition=3, first=3)[0],
        "correction_id": 1,
    }
    corrections_path = f"{write_tables(tmp_path / 'tables', payment_corrections=[correction])}/payment_corrections"

    def run_and_get_sent_amounts(command_line):
        command(command_line)
        return [json.loads(value)["amount"] for _, _, value, _ in broker.sent]

    serve_command = f"serve --settings={extra_rails_config} --broker=b --output --progress --no-sales"
    assert run_and_get_sent_amounts(
        f"{first} payments --settings --broker=b --output"
    ) == [1]
    assert run_and_get_sent_amounts("redrive --settings --broker=b --output") == [1, 10]
    assert run_and_get_sent_amounts(
        f"backfill-rails --settings={extra_rails_config} --output"
    ) == [1, 10]
    assert run_and_get_sent_amounts(serve_command) == [1, 10, 100]
    command(f"correct {corrections_path}.parquet --settings --broker=b --output")
    assert run_and_get_sent_amounts(serve_command) == [1, 10, 100, 1000]
    assert command("lookup payments A --settings --output") == (0, "1111\n")


def test_relay_delivers_at_least_once_and_aggregates_exactly_once(spark, tmp_path, run):
    events = [payment(1), payment(2, rails=BAR)]
    broker = make_fake_broker(spark, tmp_path / "records", events)
    broker.outages.append("rails-bar-topic")
    service = Service(spark, SETTINGS.without("sales"), broker, run)

    with pytest.raises(StreamingQueryException, match="broker away"):
        service.serve()
    service.serve()
    service.serve()

    foo_record, bar_record = (
        (b"k", to_json(event).encode(), [("trace", b"\x00\xff")]) for event in events
    )
    assert broker.sent == [("rails-foo-topic", *foo_record)] * 2 + [
        ("rails-bar-topic", *bar_record)
    ]
    (outputs,) = service.outputs()
    assert as_dict(outputs.totals()) == {"A": 3}
    sent_at = at(hours=2.5, milliseconds=1)
    assert as_multiset(outputs.routed(), "partition_id", "sent_at") == Counter(
        {(3, sent_at): 2}
    )

    monitor = LagMonitor(spark, service.settings, broker, run.output)
    monitor.record()
    assert json.loads(broker.starts[-1]) == {"payment-topic": {"3": 2}}
    assert as_dict(monitor.report(), "partition_id", "consumed", "lag_messages") == {
        3: (2, 0)
    }


def test_broker_options():
    options = BrokerTopics(
        "broker.invalid:9092", {"security.protocol": "SSL"}
    ).source_options("t")
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert options["kafka.security.protocol"] == "SSL"
    assert (options["subscribe"], options["startingOffsets"]) == ("t", "earliest")
