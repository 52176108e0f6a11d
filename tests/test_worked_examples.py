"""Edge-case tests for reports, using small tables with hand-computed expected results.

The payload "{cut" is deliberately corrupted for the tests.
"""

from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest

from tallyrail.catalog import all_jobs
from tests.support import (
    BAR,
    FOO,
    LONG_MAX,
    START,
    at,
    make_messages,
    numbered,
    payment,
    sale,
    write_tables,
)

SUNDAY = date(2024, 3, 10)
MONDAY = date(2024, 3, 11)


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, payments=(), sales=(), **extra_tables):
        tables = {
            "payment_events": numbered(payments),
            "sale_events": numbered(sales),
            **extra_tables,
        }
        rows = all_jobs()[job](spark, write_tables(tmp_path, **tables)).collect()
        assert len(rows) == len(set(rows))
        return set(map(tuple, rows))

    return run_job


def test_sum_within_bigint_range_does_not_overflow_in_any_order(result):
    extremes = [
        (LONG_MAX, 1, -1),
        (-LONG_MAX - 1, -1, 1),
        (LONG_MAX, LONG_MAX, -LONG_MAX),
    ]
    orderings = [ordering for amounts in extremes for ordering in permutations(amounts)]
    payments = [
        payment(amount, str(n))
        for n, ordering in enumerate(orderings)
        for amount in ordering
    ]
    expected = {(str(n), 3, sum(ordering)) for n, ordering in enumerate(orderings)}
    assert result("account_balances", payments) == expected


@pytest.mark.parametrize(
    "job",
    [
        "account_daily_statements",
        "account_net_positions",
        "rails_settlement_report",
        "account_pair_netting",
        "top_senders_per_rail",
        "flows_hourly_volume",
    ],
)
def test_intermediate_sums_may_exceed_64_bits_if_total_fits(result, job):
    payments = [payment(amount, "A", "B") for amount in (LONG_MAX, 1, -2)]
    assert any(LONG_MAX - 1 in row for row in result(job, payments))


def test_statements_assign_late_payment_to_its_event_date(result):
    payments = [
        payment(100, event_time=at(days=1)),
        payment(5, currency="USD"),
        payment(-1),
    ]
    assert result("account_daily_statements", payments) == {
        ("A", SUNDAY, 2, 0, 3, 3),
        ("A", MONDAY, 1, 3, 100, 103),
    }


def test_net_positions_include_sent_and_received_amounts(result):
    payments = [payment(10, "A", "B"), payment(3, "B", "B"), payment(4, None, "A")]
    assert result("account_net_positions", payments) == {
        ("A", 10, 4, -6),
        ("B", 3, 13, 10),
    }


def test_settlement_subtotals_count_distinct_senders(result):
    payments = [payment(10), payment(10, currency="USD"), payment(1, None, rails=BAR)]
    assert result("rails_settlement_report", payments) == {
        ("2024-03-10", FOO, "GBP", 1, 10, 1),
        ("2024-03-10", FOO, "USD", 1, 8, 1),
        ("2024-03-10", FOO, "ALL", 2, 18, 1),
        ("2024-03-10", BAR, "GBP", 1, 1, 0),
        ("2024-03-10", BAR, "ALL", 1, 1, 0),
        ("2024-03-10", "ALL", "ALL", 3, 19, 1),
        ("ALL", "ALL", "ALL", 3, 19, 1),
    }


def test_netting_retains_pairs_that_net_to_zero(result):
    payments = [
        payment(8, "b", "Z"),
        payment(10, "Z", "b", "USD"),
        payment(1, "b", "Z", rails=BAR),
    ]
    assert result("account_pair_netting", [*payments, payment(5, "Z", "Z")]) == {
        (FOO, "Z", "b", 2, 8, 8, 0),
        (BAR, "Z", "b", 1, 0, 1, -1),
    }


def test_tie_at_rank_ten_is_broken_by_lowest_account_id(result):
    top_payments = [payment(100 - rank, f"top{rank}") for rank in range(1, 10)]
    payments = [
        *top_payments,
        payment(5, "a"),
        payment(5, "B"),
        payment(1, "a", event_time=at(days=1)),
    ]
    week = date(2024, 3, 4)
    assert result("top_senders_per_rail", payments) == {
        *((week, FOO, rank, f"top{rank}", 1, 100 - rank) for rank in range(1, 10)),
        (week, FOO, 10, "B", 1, 5),
        (MONDAY, FOO, 1, "a", 1, 1),
    }


def test_takings_report_uses_lower_median(result):
    sales = [sale(200, "card"), sale(-600, "CARD"), sale(7), sale(9)]
    assert result("sales_takings_report", sales=sales) == {
        (SUNDAY, sales_type, store, *metrics)
        for store in ("DB", "ALL")
        for sales_type, *metrics in [
            ("CARD", 2, 1, -400, 0, -400, -600),
            ("CASH", 2, 0, 16, 0, 16, 7),
            ("ALL", 4, 1, -384, 0, -384, 7),
        ]
    }


def test_hourly_volume_zero_fills_empty_hours(result):
    payments = [
        payment(5, event_time=at(hours=2, microseconds=-1)),
        payment(currency="EUR"),
    ]
    metrics_by_hour = {1: (1, 5, 0, 0), 2: (0, 0, 1, 997)}
    assert result(
        "flows_hourly_volume", payments, [sale(1000, "CARD", event_time=at(hours=2))]
    ) == {
        (at(hours=hour), *metrics_by_hour.get(hour, (0, 0, 0, 0))) for hour in range(24)
    }


def test_reversal_before_original_payment_is_unmatched(result):
    payments = [payment(amount) for amount in (-5, 5, 5, -5, -5, -5)]
    matches = {
        (row[0], row[-1]) for row in result("payments_reversal_matching", payments)
    }
    assert matches == {(1, None), (4, 2), (5, 3), (6, None)}


def test_velocity_window_excludes_payment_exactly_24_hours_old(result):
    times = [at(), at(microseconds=1), at(days=1), at(days=1)]
    payments = [payment(10**n, event_time=time) for n, time in enumerate(times)]
    metrics = {(row[0], *row[3:]) for row in result("payments_velocity", payments)}
    assert metrics == {(1, 1, 1), (2, 2, 11), (3, 3, 1110), (4, 3, 1110)}


def test_amount_exactly_ten_times_median_is_not_an_outlier(result):
    enough_samples = [payment(amount) for amount in [10] * 5 + [20] * 3 + [100, 101]]
    too_few_samples = [payment(amount, "B") for amount in [1] * 8 + [1000, 0]]
    assert result("payments_amount_outliers", enough_samples + too_few_samples) == {
        (10, "p", "A", 101, 10)
    }


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("balance_lookup_as_of", "balance_requests", {"account_id": "A"}),
        ("sales_total_lookup_as_of", "total_requests", {"sales_type": "CASH"}),
    ],
)
def test_as_of_lookup_includes_events_at_request_time(result, job, table, key):
    transactions = [(-7, at(hours=1)), (3, START), (4, START)]
    events = (
        [make_event(amount, event_time=time) for amount, time in transactions]
        for make_event in (payment, sale)
    )
    times = [at(microseconds=-1), START, at(hours=1), at(hours=1)]
    requests = [
        {"request_id": min(n, 2), "requested_at": t, **key} for n, t in enumerate(times)
    ]
    responses = {
        (row[0], *row[3:]) for row in result(job, *events, **{table: requests})
    }
    assert responses == {(0, False, None), (1, True, 7), (2, True, 0)}


def test_duplicate_id_report_distinguishes_resends_from_conflicts(result):
    records = [
        ("r", 5),
        ("c", 1),
        ("r", 5),
        ("c", 30),
        ("c", 1),
        ("", 9),
        ("", 9),
        ("once", 9),
    ]
    payments = [
        payment(amount, None, payment_id=payment_id) for payment_id, amount in records
    ]
    expected = {("r", 2, 1, 1, 3, 5), ("c", 3, 2, 2, 5, 31)}
    assert result("payments_duplicate_ids", payments) == expected


def test_rounding_drift(result):
    sales = [sale(200, "CARD"), sale(-200, "card"), sale(200)]
    assert result("rounding_drift_daily", [payment(2, currency="USD")] * 2, sales) == {
        ("fx", SUNDAY, 2, 4, 4, Decimal("0.8")),
        ("card_fee", SUNDAY, 2, 0, 1, Decimal(1)),
    }


def test_last_producer_header_takes_precedence(result):
    messages = make_messages([payment(), payment(currency="EUR"), "{cut", payment()])
    messages[1]["msg_key"] = "P"
    messages[3]["headers"].append({"header_key": "producer"})
    assert result("producer_quality_report", payment_messages=messages) == {
        ("payments", "till", 3, 1, 1, 1, 1),
        ("payments", "unknown", 1, 0, 0, 0, 0),
    }


def test_offset_gaps_are_reported_only_between_messages(result):
    messages = make_messages([None, None], first=5) + make_messages(
        [sale(event_time=at(days=-1))], first=10
    )
    expected = {("sales", 0, 7, 9, 3, START, at(days=-1))}
    assert (
        result(
            "topic_offset_gaps", sale_messages=messages + make_messages([None], 1, 99)
        )
        == expected
    )


def test_lateness_thresholds_are_exclusive(result):
    times = [at(), at(), at(hours=-1), at(days=-1), at(days=-1, microseconds=-1)]
    messages = make_messages(payment(event_time=time) for time in times)
    expected = {("payments", 0, 5, 3, 2, 1, 86_400_000_001)}
    assert result("topic_lateness_profile", payment_messages=messages) == expected


def test_backfill_skips_ids_on_topic_even_if_filtered_out(result):
    topic_payments = [
        payment(1, payment_id=""),
        payment(2, currency="EUR", payment_id="x"),
    ]
    backfill_payments = [
        payment(10**n, payment_id=payment_id)
        for n, payment_id in enumerate(["", "x", "y"], 1)
    ]
    actual = result(
        "payments_backfill_balances",
        backfill_payments,
        payment_messages=make_messages(topic_payments),
    )
    assert actual == {("A", 1, 2, 1011)}


def test_only_resends_with_id_are_deduplicated(result):
    originals = [payment(1), payment(10), payment(100, payment_id="")]
    resends = [{**event, "event_time": at(days=99)} for event in originals]
    assert result("payments_stream_dedup", originals + resends) == {("A", 4, 211)}


def test_burst_window_includes_start_and_excludes_end(result):
    times = [at(hours=1), at(minutes=59), at(minutes=20), at(), at(), at(minutes=14)]
    payments = [payment(10**n, event_time=time) for n, time in enumerate(times)]
    assert result("payments_stream_burst_alerts", payments) == {("A", START, 5, 111110)}


def test_late_sale_updates_total_for_its_event_hour(result):
    times = [at(minutes=59), at(hours=1), at(hours=1), at()]
    messages = make_messages(sale(200, "card", event_time=time) for time in times)
    assert result("sales_stream_hourly_totals", sale_messages=messages) == {
        (at(), "card", 2, 398),
        (at(hours=1), "card", 2, 398),
    }
