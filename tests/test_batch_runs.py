"""Tests for batch job outputs, reruns and failure recovery.

The payload "{cut" is deliberately corrupted for the tests.
"""

import json
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyrail import PAYMENTS, SALES
from tallyrail.operators.offsets import split_into_ranges
from tallyrail.outputs import FlowOutputs, get_store_table
from tallyrail.plans import balance_table, recovery, replay, strict
from tallyrail.plans.messages import payments_topic_append, write_rejected_messages
from tallyrail.plans.search_export import DOCUMENTS, export_sales
from tallyrail.sources.files import Folder
from tallyrail.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    BAR,
    FOO,
    LONG_MAX,
    START,
    XXX,
    as_dict,
    at,
    as_multiset,
    make_df,
    make_messages,
    make_messages_df,
    payment,
    run_sql,
    sale,
    to_json,
    write_tables,
)

MIXED_PAYMENTS = [
    payment(100, "A"),
    payment(1000, "B", currency="USD", rails=BAR),
    payment(5, None),
    payment(10, "A", currency=" usd"),
    payment(20, "A", rails=XXX),
    payment(30, "C", rails=XXX),
    payment(40, "C", currency="EUR", rails=XXX),
    b"\xff{cut",
]


@pytest.fixture
def outputs(spark, folder):
    return FlowOutputs(spark, folder, PAYMENTS)


@pytest.fixture
def mixed(spark):
    return make_messages_df(spark, make_messages(MIXED_PAYMENTS))


def test_second_replay_overwrites_outputs(spark, mixed, outputs, folder):
    replay.replay(
        make_messages_df(spark, make_messages([payment(1, "stale"), "{cut"], 5)),
        outputs,
    )
    replay.replay(mixed, outputs)
    assert as_dict(outputs.routed(), "msg_offset", "topic", "string(payload)") == {
        0: ("rails-foo-topic", to_json(MIXED_PAYMENTS[0])),
        1: ("rails-bar-topic", to_json(payment(800, "B", rails=BAR))),
        2: ("rails-foo-topic", to_json(MIXED_PAYMENTS[2])),
    }
    assert as_dict(outputs.totals()) == {"A": 100, "B": 800}
    assert as_dict(outputs.quarantine(), "payload", "reason") == {
        MIXED_PAYMENTS[7]: "malformed"
    }
    assert as_dict(outputs.positions()) == {0: (7, 8)}
    assert Path(folder, "topics", "topic=rails-bar-topic").is_dir()


@pytest.mark.parametrize(("flow", "event"), [(PAYMENTS, payment), (SALES, sale)])
def test_outputs_contain_each_row_once_after_crash_and_rerun(
    spark, folder, flow, event
):
    messages_df = make_messages_df(spark, make_messages([event(1), event(2)]))
    outputs = FlowOutputs(spark, folder, flow)
    replay.replay(messages_df, outputs)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Folder, "create_text", Mock(side_effect=OSError("power cut")))
        replay.replay(messages_df, outputs)
    for _ in range(2):
        topic_df = spark.read.parquet(outputs.topic_folder(flow.output_topics[0]))
        assert as_multiset(topic_df, "msg_offset") == {(0,): 1, (1,): 1}
        assert as_multiset(
            spark.read.parquet(f"{folder}/{flow.store}"), flow.store_value
        ) == {(3,): 1}
        replay.replay(messages_df, outputs)


def test_appended_payments_have_contiguous_offsets_per_partition(
    spark, tmp_path, folder
):
    edge_cases = generate_edge_case_tables()
    tables_dir = write_tables(tmp_path / "tables", **edge_cases)
    appended_df = payments_topic_append(spark, tables_dir, folder)
    published = run_sql(tables_dir, "payments_publish").select(
        "seq, sent_at, msg_key, payload"
    )
    assert as_multiset(appended_df, *published.columns) == Counter(published.fetchall())

    last_offsets = dict(
        sorted(
            (row["partition_id"], row["msg_offset"])
            for row in edge_cases["payment_messages"]
        )
    )
    in_second_batch = {
        row["seq"]: row["rails"] != FOO for row in edge_cases["payment_events"]
    }
    partition_by_key = {}
    for row in sorted(
        appended_df.collect(), key=lambda row: (in_second_batch[row.seq], row.seq)
    ):
        last_offsets[row.partition_id] += 1
        assert row.msg_offset == last_offsets[row.partition_id]
        if row.msg_key is not None:
            assert (
                partition_by_key.setdefault(row.msg_key, row.partition_id)
                == row.partition_id
            )
    assert max(Counter(partition_by_key.values()).values()) < 2 * len(
        partition_by_key
    ) / len(last_offsets)
    topic_df = spark.read.parquet(f"{folder}/{PAYMENTS.inbound_topic}")
    assert topic_df.count() == len(edge_cases["payment_messages"]) + len(
        in_second_batch
    )


def test_first_valid_correction_redrives_message_exactly_once(spark, outputs):
    def make_corrections_df(*rows):
        corrections = [
            {**make_messages([event], first=offset)[0], "correction_id": n}
            for n, offset, event in rows
        ]
        return make_df(spark, "payment_corrections", corrections)

    messages = make_messages(
        [payment(1), "{cut", None, payment(rails=None), "", payment(currency="EUR")]
    )
    messages[1] |= {"msg_key": "kept", "sent_at": at(days=-1)}
    replay.replay(make_messages_df(spark, messages), outputs)
    first_batch = [
        (1, 1, "{cut"),
        (2, 2, payment(currency="EUR")),
        (3, 0, payment()),
        (4, 5, payment()),
    ]
    second_batch = [
        (5, 1, payment(25, currency="USD", rails=BAR)),
        (6, 1, payment(7)),
    ] * 2
    third_batch = [(7, 1, payment(9)), (8, 4, payment(3, None)), (9, 99, payment())]
    for batch in (first_batch, second_batch, second_batch, third_batch):
        recovery.redrive_corrected(make_corrections_df(*batch), outputs)

    outcomes_df = recovery.quarantine_outcomes(outputs).drop("partition_id", "msg_key")
    assert as_dict(outcomes_df) == {
        1: (
            "malformed",
            "delivered",
            5,
            "rails-bar-topic",
            to_json(payment(20, rails=BAR)),
            21,
        ),
        2: ("no_event", "refused", None, None, None, None),
        3: ("null_rails", "waiting", None, None, None, None),
        4: (
            "malformed",
            "delivered",
            8,
            "rails-foo-topic",
            to_json(payment(3, None)),
            None,
        ),
    }
    delivered_df = outputs.routed().filter("msg_offset = 1")
    assert as_multiset(delivered_df, "msg_key", "sent_at", "size(headers)") == {
        ("kept", at(days=-1), 1): 1
    }
    assert as_multiset(outputs.quarantine(), "msg_offset") == {(2,): 1, (3,): 1}
    assert replay.reconcile(make_messages_df(spark, messages), outputs).first().balanced


def test_quarantine_redrive_matches_routing_corrections_directly(
    spark, tmp_path, no_broadcast
):
    edge_cases = generate_edge_case_tables()
    tables_dir = write_tables(tmp_path / "tables", **edge_cases)
    corrections = {
        row["correction_id"]: row for row in edge_cases["payment_corrections"]
    }
    correction_messages = [
        {**row, "partition_id": 0, "msg_offset": n} for n, row in corrections.items()
    ]
    routed = run_sql(
        write_tables(tmp_path / "offers", payment_messages=correction_messages),
        "payments_stream_job",
    )

    invalid = run_sql(tables_dir, "payments_rejects").filter("verdict = 'invalid'")
    expected = {row[:2]: ("waiting", None, None, None) for row in invalid.fetchall()}
    delivered_outcomes = {
        row[1]: ("delivered", row[1], row[2], row[5]) for row in routed.fetchall()
    }
    for n, correction in sorted(corrections.items()):
        position = correction["partition_id"], correction["msg_offset"]
        if position in expected and expected[position][0] != "delivered":
            expected[position] = delivered_outcomes.get(
                n, ("refused", None, None, None)
            )
    actual = recovery.payments_quarantine_redrive(spark, tables_dir).collect()
    assert Counter((row[:2], row[4:8]) for row in actual) == Counter(expected.items())
    assert {row.outcome for row in actual} == {"delivered", "refused", "waiting"}


def test_rejected_messages_preserve_raw_payload_and_headers(mixed, folder):
    invalid_df = write_rejected_messages(mixed, PAYMENTS, folder).filter(
        "verdict = 'invalid'"
    )
    assert (
        invalid_df.select(*mixed.columns).collect()
        == mixed.filter("msg_offset = 7").collect()
    )


def test_reconciliation_detects_missing_messages_and_amounts(spark, mixed, outputs):
    replay.replay(mixed, outputs)
    assert tuple(replay.reconcile(mixed, outputs).first()) == (
        8,
        4,
        1,
        3,
        905,
        5,
        900,
        True,
    )

    extended_df = make_messages_df(spark, make_messages([*MIXED_PAYMENTS, payment()]))
    assert not replay.reconcile(extended_df, outputs).first().balanced

    with outputs.warehouse.commit() as commit:
        commit.replace(
            get_store_table(PAYMENTS), outputs.totals().filter("account_id = 'A'")
        )
    assert not replay.reconcile(mixed, outputs).first().balanced


def test_recovery_jobs_are_idempotent_and_outputs_reconcile(mixed, outputs):
    new_route_outputs = replay.replay(mixed, outputs).under(
        PAYMENTS.with_route(XXX, "third")
    )
    for _ in range(2):
        recovery.redrive_repairable(outputs)
        recovery.backfill_new_rails(new_route_outputs)

    recovered_df = new_route_outputs.routed().filter("msg_offset > 2")
    assert as_dict(recovered_df, "msg_offset", "topic", "string(payload)") == {
        3: ("rails-foo-topic", to_json(payment(8, "A"))),
        4: ("third", to_json(MIXED_PAYMENTS[4])),
        5: ("third", to_json(MIXED_PAYMENTS[5])),
    }
    assert as_dict(outputs.totals()) == {"A": 128, "B": 800, "C": 30}
    corrections = as_dict(recovery.corrections(outputs))
    assert corrections == {"A": (1, 20, 108, 128), "C": (1, 30, None, 30)}
    assert replay.reconcile(mixed, new_route_outputs).first().balanced


def test_offset_reset_replays_late_messages_after_restart_offset(spark, folder):
    events = [
        payment(10**n, event_time=at(hours=hour)) for n, hour in enumerate([1, 5, 2, 6])
    ]
    messages_df = make_messages_df(
        spark, make_messages(events) + make_messages([payment(7, "B")], partition=1)
    )
    assert as_dict(replay.replay_balances_from(messages_df, at(hours=5), folder)) == {
        "A": (3, 1110)
    }
    assert as_dict(Warehouse(spark, folder).read(replay.RESTART_OFFSETS)) == {0: 1}


def test_strict_run_blocks_partition_until_invalid_message_is_fixed(spark, outputs):
    def run_job(blocking_event, other_events):
        messages = make_messages(
            [payment(1), payment(currency="EUR"), blocking_event, payment(10)]
        )
        return strict.run_strict(
            make_messages_df(spark, messages + make_messages(other_events, 1)), outputs
        )

    assert not run_job(payment(rails=None), [payment(100)])
    assert not run_job(payment(rails=None), [payment(100), payment(200)])
    assert outputs.warehouse.notes()["complete"] is False
    assert as_dict(strict.build_strict_report(outputs)) == {
        0: (2, "null_rails", 2, 1, 1),
        1: (None, None, 2, 2, 300),
    }
    assert as_dict(outputs.totals()) == {"A": 301}

    assert run_job(payment(1000), [payment(100), payment(200)])
    assert as_dict(outputs.totals()) == {"A": 1311}
    assert outputs.routed().count() == 5


def test_balance_table_handles_overlapping_repeated_failed_and_out_of_order_loads(
    spark, folder
):
    changes = [
        ("A", 50),
        ("gone", 1),
        ("A", None),
        ("A", 7),
        ("gone", None),
        ("kept", 0),
    ]
    change_log = [
        {
            "change_id": n,
            "saved_at": START,
            "account_id": account,
            "carried_amount": amount,
        }
        for n, (account, amount) in enumerate(changes)
    ]
    warehouse = Warehouse(spark, folder)
    balance_table.initialize_balance_table(
        make_df(spark, "opening_balances", change_log), warehouse
    )

    messages = make_messages([payment(1, "A"), payment(1, "new")] * 70, first=-5)
    for batch in (messages[100:], messages[::3], messages[::3], messages[:110]):
        balance_table.load(make_messages_df(spark, batch), warehouse)
    expected = {"A": (7, 70, 77), "new": (None, 70, 70), "kept": (0, 0, 0)}
    assert as_dict(warehouse.read(balance_table.BALANCES)) == expected

    next_batch_df = make_messages_df(
        spark, make_messages([payment(1000, "kept")], first=500)
    )
    failing_payload = raise_error(lit("unreadable file")).cast("binary")
    with pytest.raises(Exception, match="unreadable file"):
        balance_table.load(
            next_batch_df.withColumn("payload", failing_payload), warehouse
        )
    assert as_dict(warehouse.read(balance_table.BALANCES)) == expected

    balance_table.load(next_batch_df, warehouse)
    assert as_dict(warehouse.read(balance_table.BALANCES)) == {
        **expected,
        "kept": (0, 1000, 1000),
    }


def test_reexport_overwrites_only_the_requested_date(spark, folder):
    def make_sale_messages_df(amount):
        timestamps = [at(hours=2, microseconds=1), at(days=1)]
        events = [
            sale(amount, store="ES", event_time=ts, event_id=None) for ts in timestamps
        ]
        return make_messages_df(spark, make_messages(events))

    warehouse = Warehouse(spark, folder)
    export_sales(make_sale_messages_df(LONG_MAX), warehouse)
    export_sales(make_sale_messages_df(2), warehouse, only=at(days=1).date())
    assert as_dict(warehouse.read(DOCUMENTS), "sent_at", "net_amount") == {
        at(hours=2, microseconds=1): LONG_MAX,
        at(days=1): 2,
    }
    first_file, _ = sorted(Path(folder, "documents").rglob("*.json"))
    assert json.loads(first_file.read_text()) == {
        "partition_id": 0,
        "msg_offset": 0,
        "sent_at": "2024-03-10T02:00:00.000001",
        "event_id": None,
        "sales_type": "CASH",
        "net_amount": LONG_MAX,
    }
    export_sales(make_messages_df(spark, []), warehouse, only=START.date())
    assert as_multiset(spark.read.json(f"{folder}/documents"), "net_amount") == {
        (2,): 1
    }


@pytest.mark.parametrize(
    "offsets", [[], [3], [-LONG_MAX - 1, 0, 0, 5, LONG_MAX, LONG_MAX]]
)
def test_split_into_ranges_covers_every_row_once_in_order(spark, offsets):
    messages = [
        make_messages([None], partition, offset)[0]
        for partition, offset in enumerate(offsets)
    ]
    range_dfs = split_into_ranges(make_messages_df(spark, messages), "msg_offset", 3)
    ordered_rows = [
        row
        for df in range_dfs
        for row in sorted(as_multiset(df, "msg_offset").elements())
    ]
    assert ordered_rows == [(offset,) for offset in offsets]
    assert len(range_dfs) == 3
