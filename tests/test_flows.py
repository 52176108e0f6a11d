"""Tests for payment and sales flow rules, using both events and JSON messages."""

import math
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from tallyrail import PAYMENTS, SALES
from tallyrail.functions.money import apply_rate
from tallyrail.operators.routing import route, triage_messages
from tallyrail.operators.totals import look_up, message_totals, topic_totals
from tests.support import (
    BAR,
    LONG_MAX,
    XXX,
    as_dict,
    as_multiset,
    make_messages,
    make_messages_df,
    payment,
    make_payments_df,
    sale,
    make_sales_df,
)

FIVE_PAYMENTS = [
    payment(100, "ABC", "DEF"),
    payment(50, "ABC", "DEF"),
    payment(60, "ABC", "DEF"),
    payment(1200, "ABC", "DEF", rails=XXX),
    payment(1000, "XYZ", "DEF", "USD", BAR),
]
FIVE_SALES = [
    sale(10000, "CASH", "DB"),
    sale(20000, "CASH", "ES"),
    sale(30000, "CARD", "DB"),
    sale(40000, "CARD", "ES"),
    sale(10000, "CARD", "REDIS"),
]

ROUTED = ("routed", None)
EDGE_CASE_PAYMENTS = [
    (payment(rails=None), ("invalid", "null_rails")),
    (payment(None, currency=None, rails=XXX), ("dropped", "unsupported_rails")),
    (payment(rails=""), ("dropped", "unsupported_rails")),
    (payment(currency=None), ("invalid", "null_currency")),
    (payment(currency="EUR"), ("dropped", "unsupported_currency")),
    (payment(currency="usd"), ("dropped", "unsupported_currency")),
    (payment(None, currency="USD"), ("invalid", "null_amount")),
    (payment(None, "B"), ROUTED),
    (payment(10, None), ROUTED),
    (payment(2, "C", currency="USD"), ROUTED),
    (payment(2, "C", currency="USD"), ROUTED),
    (payment(8, "D"), ROUTED),
    (payment(-10, "D", currency="USD"), ROUTED),
    (payment(7, ""), ROUTED),
    ("{bad", ("invalid", "malformed")),
    (None, ("invalid", "no_event")),
]
EDGE_CASE_SALES = [
    (sale(store=None), ("dropped", "unsupported_store")),
    (sale(kind=None, store="db"), ("dropped", "unsupported_store")),
    (sale(kind=None), ("invalid", "null_type")),
    (sale(kind="VOUCHER"), ("dropped", "unsupported_type")),
    (sale(kind="CASH "), ("dropped", "unsupported_type")),
    (sale(None, "CARD"), ("invalid", "null_amount")),
    (sale(None, "CASH"), ROUTED),
    (sale(1000, "card", "ES"), ROUTED),
    (sale(5, "caſh"), ROUTED),
    *((sale(amount, "CARD"), ROUTED) for amount in (199, 200, -200, -600)),
]


def totals(spark, payloads, flow):
    return message_totals(make_messages_df(spark, make_messages(payloads)), flow)


def test_payments_are_converted_and_routed_by_rails(spark):
    routed_df = route(make_payments_df(spark, FIVE_PAYMENTS), PAYMENTS)
    assert as_dict(routed_df, "seq", "topic", "amount", "currency") == {
        1: ("rails-foo-topic", 100, "GBP"),
        2: ("rails-foo-topic", 50, "GBP"),
        3: ("rails-foo-topic", 60, "GBP"),
        5: ("rails-bar-topic", 800, "GBP"),
    }


def test_sales_are_routed_by_store_net_of_card_fee(spark):
    routed_df = route(make_sales_df(spark, FIVE_SALES), SALES)
    assert as_dict(routed_df, "seq", "topic", "sales_amount") == {
        1: ("db-store-topic", 10000),
        2: ("es-store-topic", 20000),
        3: ("db-store-topic", 29925),
        4: ("es-store-topic", 39900),
    }


@pytest.mark.parametrize(
    ("flow", "contents", "expected"),
    [
        (PAYMENTS, FIVE_PAYMENTS, {"ABC": 210, "XYZ": 800}),
        (SALES, FIVE_SALES, {"CASH": 30000, "CARD": 69825}),
        (
            PAYMENTS,
            [payload for payload, _ in EDGE_CASE_PAYMENTS],
            {"C": 4, "D": 0, "": 7},
        ),
        (
            SALES,
            [payload for payload, _ in EDGE_CASE_SALES],
            {"CARD": -401, "card": 997, "caſh": 5},
        ),
    ],
)
def test_totals(spark, flow, contents, expected):
    assert as_dict(totals(spark, contents, flow)) == expected


@pytest.mark.parametrize(
    ("flow", "cases"), [(PAYMENTS, EDGE_CASE_PAYMENTS), (SALES, EDGE_CASE_SALES)]
)
def test_triage_uses_first_matching_rule(spark, flow, cases):
    payloads, verdicts = zip(*cases)
    triaged_df = triage_messages(make_messages_df(spark, make_messages(payloads)), flow)
    assert as_dict(triaged_df, "msg_offset", "verdict", "reason") == dict(
        enumerate(verdicts)
    )


def test_lookup_finds_zero_balance_but_not_receiver_only_account(spark):
    balances_df = totals(spark, [*FIVE_PAYMENTS, payment(0, "nil")], PAYMENTS)
    request_rows = list(enumerate(["ABC", "DEF", "XYZ", "abc", "nil", None]))
    requests_df = spark.createDataFrame(
        request_rows, "request_id bigint, account_id string"
    )
    assert as_dict(
        look_up(requests_df, balances_df, PAYMENTS), "account_id", "found", "balance"
    ) == {
        "ABC": (True, 210),
        "DEF": (False, None),
        "XYZ": (True, 800),
        "abc": (False, None),
        "nil": (True, 0),
        None: (False, None),
    }


def test_empty_topic_has_zero_totals(spark):
    routed_df = route(
        make_payments_df(spark, [*FIVE_PAYMENTS[:4], payment(None)]), PAYMENTS
    )
    assert as_dict(topic_totals(routed_df, PAYMENTS.output_topics)) == {
        "rails-foo-topic": (4, 210),
        "rails-bar-topic": (0, 0),
    }


def test_rates_and_topics_are_configurable(spark):
    flow = replace(PAYMENTS, rate=0.5).with_route(XXX, "third")
    routed_df = route(make_payments_df(spark, FIVE_PAYMENTS[3:]), flow)
    assert as_multiset(routed_df, "topic", "amount") == Counter(
        [("third", 1200), ("rails-bar-topic", 500)]
    )


def test_totals_raise_on_bigint_overflow(spark):
    with pytest.raises(ArithmeticException):
        totals(spark, [payment(LONG_MAX), payment(1)], PAYMENTS).collect()


@pytest.mark.parametrize("rate", [PAYMENTS.rate, SALES.rate])
def test_apply_rate_rounds_half_toward_positive_infinity_across_bigint_range(
    spark, rate
):
    rng = Random(0)
    amounts = {*range(-1000, 1001), LONG_MAX, -LONG_MAX - 1}
    amounts |= {
        rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(50)
    }
    payments_df = make_payments_df(spark, map(payment, amounts))
    booked_df = payments_df.select(
        "amount", apply_rate(col("amount"), rate).alias("booked")
    )
    half = Fraction(1, 2)
    assert as_dict(booked_df) == {
        n: math.floor(Fraction(n * rate) + half) for n in amounts
    }
