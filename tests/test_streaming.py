"""Tests for streaming jobs under restarts, crashes, late data and arbitrary batch boundaries."""

import os
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyrail import PAYMENTS
from tallyrail.flows import SALES
from tallyrail.outputs import FlowOutputs
from tallyrail.plans.replay import replay
from tallyrail.sources.files import Folder, RunScopedFolder
from tallyrail.sources.warehouse import Warehouse
from tallyrail.streaming import (
    activity,
    archive,
    limits,
    monitoring,
    once,
    pass_through,
    sales_tables,
    stores,
    subscriber,
)
from tallyrail.streaming.flow import start_flow
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import await_queries
from tests.awkward import generate_edge_case_tables
from tests.support import (
    BAR,
    START,
    StreamInput,
    as_dict,
    at,
    as_multiset,
    make_messages,
    make_messages_df,
    numbered,
    payment,
    run_sql,
    sale,
    write_tables,
)

# Deliberately corrupted for the tests.
TRUNCATED_PAYLOAD = b'{"paymentId":\xff'


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: StreamInput(spark, tmp_path / table, table)


@pytest.fixture
def read(spark, run):
    return lambda table: Warehouse(spark, run.output).read(table)


def crash(_batch):
    raise RuntimeError("power cut")


def run_batch_with_crash(start, source, run, rows):
    """Run a micro-batch that fails after writing its output but before committing its checkpoint."""
    with pytest.raises(StreamingQueryException, match="power cut"):
        source.feed(partial(start, run=replace(run, on_commit=crash)), rows)


@pytest.mark.parametrize(
    ("job", "source", "start", "table"),
    [
        (
            "payments_stream_dedup",
            "payment_events",
            once.start_deduplicated_balances,
            once.DEDUPLICATED_BALANCES,
        ),
        (
            "payments_stream_burst_alerts",
            "payment_events",
            activity.start_burst_alerts,
            activity.BURSTS,
        ),
        (
            "payments_stream_sessions",
            "payment_events",
            activity.start_sessions,
            activity.make_sessions_table(),
        ),
        (
            "payments_stream_pass_through",
            "payment_events",
            pass_through.start_pass_throughs,
            pass_through.PASS_THROUGHS,
        ),
        (
            "sales_db_table_upsert",
            "sale_messages",
            sales_tables.start_db_table,
            sales_tables.DB_SALES,
        ),
        (
            "sales_stream_hourly_totals",
            "sale_messages",
            sales_tables.start_hourly_totals,
            sales_tables.HOURLY_TOTALS,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_output_matches_sql_despite_out_of_order_rows_and_crash(
    tmp_path, inbox, run, read, job, source, start, table
):
    rows = generate_edge_case_tables(seed=1)[source]
    Random(0).shuffle(rows)
    stream = inbox(source)
    stream.feed(partial(start, run=run), rows[:300])
    run_batch_with_crash(start, stream, run, rows[300:450])
    stream.feed(partial(start, run=run), rows[450:])

    expected = run_sql(write_tables(tmp_path / "tables", **{source: rows}), job)
    assert as_multiset(read(table), *expected.columns) == Counter(expected.fetchall())


def test_flow_processes_messages_exactly_once_across_crash(spark, inbox, run):
    late_payment = payment(
        1000, "B", currency="USD", rails=BAR, event_time=at(days=-900), payment_id=None
    )
    messages = make_messages(
        [
            payment(1),
            TRUNCATED_PAYLOAD,
            payment(10),
            payment(currency="EUR"),
            late_payment,
        ]
    )
    stream = inbox("payment_messages")
    start = partial(start_flow, flow=PAYMENTS)
    run_batch_with_crash(start, stream, run, messages[:2])
    stream.feed(partial(start, run=run), messages[2:])

    outputs = FlowOutputs(spark, run.output, PAYMENTS)
    preserved_cols = ["msg_offset", "msg_key", "sent_at", "to_json(headers)"]
    assert as_multiset(outputs.routed(), *preserved_cols) == as_multiset(
        make_messages_df(spark, messages[::2]), *preserved_cols
    )
    assert as_dict(outputs.totals()) == {"A": 11, "B": 800}
    assert as_dict(outputs.quarantine(), "payload", "reason") == {
        TRUNCATED_PAYLOAD: "malformed"
    }
    assert as_dict(outputs.positions()) == {0: (4, 5)}


def test_new_topic_file_with_old_mtime_is_consumed(spark, inbox, run):
    stream = inbox("payment_messages")
    start = partial(start_flow, run=run, flow=PAYMENTS)
    stream.feed(start, make_messages([payment(1)]))
    os.utime(stream.add(make_messages([payment(10)], partition=1)), (1, 1))
    await_queries(start(stream.stream))
    assert FlowOutputs(spark, run.output, PAYMENTS).total_of("A") == 11


def test_flow_fails_instead_of_reprocessing_after_checkpoint_loss(inbox, run):
    stream = inbox("payment_messages")
    stream.feed(partial(start_flow, run=run, flow=PAYMENTS), make_messages([payment()]))
    new_checkpoint_run = replace(run, progress=f"{run.progress}-new")
    with pytest.raises(StreamingQueryException, match="ProgressMismatchError"):
        stream.feed(partial(start_flow, run=new_checkpoint_run, flow=PAYMENTS), [])


def test_stream_resumes_after_replay_without_double_counting(spark, inbox, run):
    messages = make_messages([payment(10**n) for n in range(5)])
    stream = inbox("payment_messages")
    start = partial(start_flow, run=run, flow=PAYMENTS)
    outputs = FlowOutputs(spark, run.output, PAYMENTS)
    stream.feed(start, messages[:1])
    replay(make_messages_df(spark, messages[:3]), outputs)
    stream.feed(start, [messages[1], messages[4]], messages[2:4])
    assert as_dict(outputs.totals()) == {"A": 11111}


def test_stream_processes_offsets_missing_from_replay(spark, inbox, run):
    outputs = FlowOutputs(spark, run.output, PAYMENTS)
    replayed = make_messages([payment(1)], first=100)
    missed = make_messages([payment(10)], first=50)
    replay(make_messages_df(spark, replayed), outputs)
    inbox("payment_messages").feed(
        partial(start_flow, run=run, flow=PAYMENTS), replayed + missed
    )
    assert outputs.total_of("A") == 11


@pytest.mark.parametrize("cuts", [[], [1], [1, 2]])
def test_stop_on_invalid_delivers_all_preceding_messages(spark, inbox, run, cuts):
    messages = make_messages([payment(1), payment(10), None, payment(100)])
    stream = inbox("payment_messages")
    outputs = FlowOutputs(spark, run.output, PAYMENTS)
    start = partial(start_flow, run=run, flow=PAYMENTS)
    batches = [messages[begin:end] for begin, end in zip([0, *cuts], [*cuts, None])]
    for attempt_batches in (batches, [[]]):
        with pytest.raises(
            StreamingQueryException, match="no_event at offset 2 of partition 0"
        ):
            stream.feed(partial(start, stop_on_invalid=True), *attempt_batches)
        assert outputs.total_of("A") == 11

    await_queries(start(stream.stream))
    assert (outputs.total_of("A"), outputs.quarantine().count()) == (111, 1)


@pytest.mark.parametrize(("flow", "event"), [(PAYMENTS, payment), (SALES, sale)])
def test_crash_before_commit_leaves_no_uncommitted_rows_in_topics(
    spark, inbox, run, flow, event
):
    stream = inbox(flow.messages_table)
    start = partial(start_flow, run=run, flow=flow)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "create_text", Mock(side_effect=OSError("power cut")))
        stream.feed(start, make_messages([event()]))
    stream.feed(start, make_messages([event()], first=1))
    folder = FlowOutputs(spark, run.output, flow).topic_folder(flow.output_topics[0])
    assert as_multiset(spark.read.parquet(folder), "msg_offset") == {(0,): 1, (1,): 1}


def test_subscriber_counts_each_message_once_across_restarts_and_replays(
    spark, inbox, run
):
    messages = make_messages(
        [payment(1), payment(None), payment(100, event_time=at(days=1)), payment(1000)]
    )
    outputs = FlowOutputs(spark, run.output, PAYMENTS)
    subscriber_run = run.part("subscriber")

    def consume_and_read_stats():
        await_queries(
            subscriber.start_subscriber(
                {PAYMENTS: subscriber.subscribe(outputs)}, subscriber_run
            )
        )
        return as_dict(
            subscriber.read_topic_stats(spark, subscriber_run, PAYMENTS.output_topics)
        )

    assert consume_and_read_stats() == dict.fromkeys(
        PAYMENTS.output_topics, (0, 0, None)
    )
    inbox("payment_messages").feed(
        partial(start_flow, run=run, flow=PAYMENTS), messages[:2]
    )
    assert consume_and_read_stats()["rails-foo-topic"] == (2, 1, START)
    for message_count in (3, 4):
        replay(make_messages_df(spark, messages[:message_count]), outputs)
    assert consume_and_read_stats() == {
        "rails-foo-topic": (4, 1101, at(days=1)),
        "rails-bar-topic": (0, 0, None),
    }


def test_playback_reads_multi_file_table_in_place(spark, tmp_path):
    table = StreamInput(
        spark, tmp_path / "payment_messages.parquet", "payment_messages"
    )
    files = {
        table.add(make_messages([payment(10**n)], first=n)).as_uri() for n in range(5)
    }
    playback = Playback(spark, str(tmp_path), "payment_messages")
    observed_totals = []
    outputs = FlowOutputs(spark, playback.run.output, PAYMENTS)
    for _ in playback.deliveries():
        messages_df = playback.stream(spark, PAYMENTS.inbound_topic)
        await_queries(stores.start_totals(messages_df, playback.run, PAYMENTS))
        observed_totals.append(str(outputs.total_of("A")).replace("0", ""))
    assert observed_totals == ["11", "11111"]
    assert set(playback.read(spark, PAYMENTS.inbound_topic).inputFiles()) == files


def test_flow_reports_stage_counts(inbox, run):
    stream = inbox("payment_messages")
    stream.add(
        make_messages(
            [None, payment(rails="?"), payment(currency="?"), payment(rails=BAR)]
        )
    )
    stream.add(make_messages([payment(rails="NEW_FOO")], partition=1))
    query = start_flow(
        stream.stream, run, PAYMENTS.with_route("NEW_FOO", "new"), count_stages=True
    )
    await_queries(query)
    counts = query.lastProgress.observedMetrics["stages"]
    assert [counts[name] for name in ("received", "inbound", "filtered", "merged")] == [
        5,
        4,
        3,
        2,
    ]
    assert (counts.foo_routed, counts.bar_routed, counts.foo_3_routed) == (0, 1, 1)


def test_pass_through_emits_only_valid_pairs_with_many_duplicates(inbox, run, read):
    duplicates = [payment(5, "A", "A", event_time=at(minutes=10))] * 60_000
    events = numbered([payment(5, "Z", "A"), *duplicates])
    inbox("payment_events").feed(
        partial(pass_through.start_pass_throughs, run=run), events
    )
    assert as_multiset(read(pass_through.PASS_THROUGHS), "in_seq") == {
        (1,): len(duplicates)
    }


def test_totals_recover_after_crash_and_restart(spark, inbox, run):
    messages = make_messages(
        [
            payment(5),
            TRUNCATED_PAYLOAD,
            payment(-5, event_time=at(days=-900)),
            payment(1, ""),
        ]
    )
    stream = inbox("payment_messages")
    start = partial(stores.start_totals, flow=PAYMENTS)
    run_batch_with_crash(start, stream, run, messages[:2])
    stream.feed(partial(start, run=run), messages[2:])
    outputs = FlowOutputs(spark, run.output, PAYMENTS)
    assert as_dict(outputs.totals()) == {"A": 0, "": 1}
    assert as_dict(outputs.quarantine(), "payload", "reason") == {
        TRUNCATED_PAYLOAD: "malformed"
    }
    responses = [
        stores.look_up_account(outputs, account).first() for account in ("A", "", "Z")
    ]
    assert responses == [("A", 200, 0), ("", 200, 1), ("Z", 404, None)]


def test_totals_are_readable_while_query_is_running(spark, inbox, run):
    stream = inbox("sale_messages")
    live_run = replace(run, interval="100 milliseconds")
    outputs = FlowOutputs(spark, run.output, SALES)
    query = stores.start_totals(stream.stream, live_run, SALES)
    try:
        assert outputs.totals().isEmpty()
        stream.add(make_messages([sale(1000, "card"), sale(None, "CARD")]))
        query.processAllAvailable()
        assert as_dict(outputs.totals()) == {"card": 997}
    finally:
        query.stop()


def test_change_feed_has_one_row_per_changed_account_and_batch(inbox, run, read):
    messages = make_messages(
        [payment(1), payment(2), payment(5, "B"), payment(10), payment(20)]
    )
    stream = inbox("payment_messages")
    run_batch_with_crash(stores.start_change_feed, stream, run, messages[:3])
    stream.feed(partial(stores.start_change_feed, run=run), messages[3:])
    changes = as_multiset(
        read(stores.BALANCE_CHANGES), "change_id", "account_id", "balance"
    )
    assert changes == Counter([(1, "A", 3), (1, "B", 5), (2, "A", 33)])


def test_requests_are_deduplicated_and_use_balance_at_processing_time(
    spark, folder, inbox, run, read
):
    def make_request(request_id, account_id):
        return {
            "request_id": request_id,
            "requested_at": START,
            "account_id": account_id,
        }

    store = replay(
        make_messages_df(spark, make_messages([payment(0)])),
        FlowOutputs(spark, folder, PAYMENTS),
    )
    stream = inbox("balance_requests")
    start = partial(once.start_answering, run=run, store=store)
    stream.feed(
        start, [make_request(1, "A"), make_request(1, "A"), make_request(2, None)]
    )
    replay(make_messages_df(spark, make_messages([payment(9)])), store)
    stream.feed(
        start,
        [
            make_request(1, "A"),
            make_request(2, None),
            make_request(3, "A"),
            make_request(4, "Z"),
        ],
    )
    assert as_dict(read(once.LOOKUP_RESPONSES), "request_id", "status", "balance") == {
        1: (200, 0),
        2: (404, None),
        3: (200, 9),
        4: (404, None),
    }


def test_limit_alerts_fire_once_per_account_and_enforce_seq_order(inbox, run, read):
    transfers = [
        ("A", 60),
        ("B", 100),
        ("B", -100),
        ("A", 39),
        ("A", 1),
        ("B", 500),
        ("A", 5),
    ]
    events = numbered(payment(amount, sender) for sender, amount in transfers)
    stream = inbox("payment_events")
    start = partial(limits.start_limit_alerts, limit=100)
    run_batch_with_crash(start, stream, run, events[:3])
    stream.feed(partial(start, run=run), events[:2:-1])
    alerts = as_dict(read(limits.LIMIT_ALERTS), "account_id", "seq", "balance")
    assert alerts == {"B": (2, 100), "A": (5, 100)}

    with pytest.raises(StreamingQueryException, match="out of seq order"):
        stream.feed(partial(start, run=run), [payment(seq=0)])


def test_late_payment_merges_two_sessions(inbox, run, read):
    gap = timedelta(minutes=10)
    times = [at(), at(minutes=20), at(minutes=30, microseconds=1), at(minutes=10)]
    events = numbered(payment(1, event_time=time) for time in times)
    start = partial(activity.start_sessions, run=run, gap=gap)
    inbox("payment_events").feed(start, events[:3], events[3:])
    sessions = as_dict(
        read(activity.make_sessions_table(gap)), "first_time", "last_time", "payments"
    )
    assert sessions == {times[0]: (times[1], 3), times[2]: (times[2], 1)}


def test_sales_without_id_are_written_to_separate_table(inbox, run, read):
    sales = [
        sale(1, event_time=at(hours=1)),
        sale(2, event_id=None),
        sale(3, event_id=""),
        sale(4),
    ]
    messages = make_messages(sales)
    start = partial(sales_tables.start_db_table, run=run)
    inbox("sale_messages").feed(start, messages[:2], messages[2:])
    latest_sales = as_dict(
        read(sales_tables.DB_SALES), "event_id", "net_amount", "versions"
    )
    assert latest_sales == {"s": (1, 2)}
    sales_without_id = as_dict(
        read(sales_tables.DB_SALES_WITHOUT_ID), "event_id", "net_amount"
    )
    assert sales_without_id == {None: 2, "": 3}


def test_late_message_can_clear_reject_rate_alert(inbox, run, read):
    payments = inbox("payment_messages")
    sales = inbox("sale_messages")
    start = partial(monitoring.start_reject_rates, sales=sales.stream, run=run)
    messages = make_messages([TRUNCATED_PAYLOAD] + [payment()] * 9)
    payments.feed(start, messages[:9])
    assert as_dict(read(monitoring.REJECT_RATES), "messages", "alert") == {9: True}
    payments.feed(start, messages[9:])
    assert as_dict(read(monitoring.REJECT_RATES), "messages", "alert") == {10: False}


def test_archive_stores_messages_unchanged(spark, inbox, run):
    payments = inbox("payment_messages")
    sales = inbox("sale_messages")
    messages = make_messages(
        [TRUNCATED_PAYLOAD, None, payment(event_time=at(days=-40))]
    )
    start = partial(archive.start_archive, sales=sales.stream, run=run)
    payments.feed(start, messages[:1], messages[1:])
    sent_df = make_messages_df(spark, messages)
    archived_df = (
        archive.read_archive(spark, run.output)
        .select(*sent_df.columns)
        .orderBy("msg_offset")
    )
    assert archived_df.collect() == sent_df.collect()


def test_partition_expiry_recovers_from_crash_and_includes_late_messages(
    spark, tmp_path, inbox, run
):
    folder = RunScopedFolder(spark, str(tmp_path), "archive")
    payments = inbox("payment_messages")
    sales = inbox("sale_messages")
    start = partial(
        archive.start_archive, sales=sales.stream, run=replace(run, output=folder.root)
    )
    days = [0, 1, 2, 0]
    messages = make_messages(
        [payment(10**n, event_time=at(days=day)) for n, day in enumerate(days)]
    )
    cutoff_date = at(days=2).date()

    def rebuild_totals():
        return archive.rebuild_stores(spark, folder).first()[2:]

    payments.feed(start, messages[:3])
    assert len(archive.carry_forward(spark, folder, cutoff_date)) == 2
    assert rebuild_totals() == (11, 100, 111)
    archive.expire_partitions(spark, folder, cutoff_date)
    payments.feed(start, messages[3:])
    assert rebuild_totals() == (11, 1100, 1111)
    archive.expire_partitions(spark, folder, START.date())
    assert rebuild_totals() == (1011, 100, 1111)
    retained_partitions = Path(folder.root.removeprefix("file:")).glob("flow=*/*")
    assert [partition.name for partition in retained_partitions] == [
        f"sent_date={cutoff_date}"
    ]
