"""Tests that estimates and samples stay within their error bounds of the exact results."""

import math
from datetime import timedelta

import numpy as np
import pytest

from tallyrail.operators.routing import accepted_payments
from tallyrail.operators.sampling import stratified_sample
from tallyrail.plans import sketches
from tallyrail.plans.audits import payments_audit_sample
from tallyrail.plans.inputs import read_payments
from tallyrail.sources.warehouse import Warehouse
from tallyrail.streaming.sales_tables import sales_stream_distinct_approx
from tests.awkward import generate_edge_case_tables
from tests.support import (
    FOO,
    as_dict,
    as_multiset,
    payment,
    make_payments_df,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def tables(request, spark, recorded, tmp_path_factory):
    if request.param == "recorded":
        return recorded
    rows_by_table = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture(scope="module")
def exact(tables):
    return run_sql(tables, "accepted_payments").df()


@pytest.fixture(scope="module")
def crowd(spark):
    """Build payments from enough synthetic senders to saturate the sketches.

    Senders n = 1..20 make 200 * n payments each; every other sender makes one.
    """
    one_time_df = spark.range(300_000, numPartitions=16).selectExpr(
        "id", "concat('once', id) as name"
    )
    frequent_df = spark.range(21).selectExpr(
        "explode(array_repeat(id, int(200 * id)))", "string(id)"
    )
    return one_time_df.union(frequent_df).selectExpr(
        "name as from_account",
        "id as gbp_amount",
        f"'{FOO}' as rails",
        "'GBP' as currency",
        "timestamp_ntz '2024-03-10' as event_time",
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_senders(spark, tables, exact):
    payments = exact.dropna(subset="from_account").assign(day=exact.event_time.dt.date)
    expected = {}
    for (day, rails), day_rows in payments.groupby(["day", "rails"]):
        week_rows = payments[
            (payments.rails == rails)
            & payments.day.between(day - timedelta(days=6), day)
        ]
        sender_counts = (
            approx_count(rows.from_account.nunique()) for rows in (day_rows, week_rows)
        )
        expected[day, rails] = (len(day_rows), *sender_counts)
    estimates = sketches.active_senders_approx(spark, tables).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_distinct_sales(spark, tables):
    sales = run_sql(tables, "accepted_sales").df()
    expected = {
        key: (len(rows), approx_count(len(set(rows.event_id.dropna()) - {""})))
        for key, rows in sales.groupby([sales.event_time.dt.date, "data_store"])
    }
    estimates = sales_stream_distinct_approx(spark, tables).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def check_quantiles(estimates_df, exact):
    groups = {
        key: np.sort(rows.gbp_amount)
        for key, rows in exact.groupby(["rails", "currency"])
    }
    rows = estimates_df.collect()
    assert {row[:3] for row in rows} == {
        (*key, pct) for key in groups for pct in (50, 90, 95, 99)
    }
    for rails, currency, pct, group_size, value in rows:
        ranks = np.flatnonzero(groups[rails, currency] == value) + 1
        assert group_size == len(groups[rails, currency])
        assert np.abs(ranks - group_size * pct / 100).min() <= 0.001 * group_size + 1


def check_heavy_hitters(estimates_df, exact):
    counts = exact.from_account.value_counts()
    total = counts.sum()
    heavy_hitters = as_dict(estimates_df)
    assert set(counts[counts >= 0.005 * total].index) <= set(heavy_hitters)
    for account, reported_counts in heavy_hitters.items():
        assert counts[account] >= 0.004 * total
        assert reported_counts == (
            pytest.approx(counts[account], abs=0.001 * total),
            total,
        )


def test_quantiles(spark, tables, exact):
    check_quantiles(sketches.payment_amount_quantiles_approx(spark, tables), exact)


def test_quantiles_preserve_integer_precision(spark):
    payments_df = accepted_payments(make_payments_df(spark, [payment(2**53 + 1)]))
    assert set(
        as_multiset(sketches.estimate_amount_quantiles(payments_df), "gbp_amount")
    ) == {(2**53 + 1,)}


def test_heavy_senders(spark, tables, exact):
    check_heavy_hitters(sketches.heavy_senders_approx(spark, tables), exact)


def test_error_bounds_hold_for_saturated_sketches(spark, crowd, folder):
    exact = crowd.toArrow().to_pandas()
    check_quantiles(sketches.estimate_amount_quantiles(crowd), exact)
    check_heavy_hitters(sketches.find_heavy_hitters(crowd), exact)

    warehouse = Warehouse(spark, folder)
    sketches.save_sender_sketches(crowd, warehouse)
    assert sketches.estimate_active_senders(
        warehouse
    ).first().senders_week == approx_count(300_020)
    assert len(warehouse.read(sketches.SENDER_SKETCHES).first().senders) < 17_000

    sketches.save_known_accounts(crowd, warehouse)
    requests_df = spark.range(250_000, 350_000).selectExpr(
        "id as request_id", "concat('once', id) as account_id"
    )
    screened_df = sketches.screen_requests(requests_df, warehouse)
    confusion_matrix = as_multiset(
        screened_df, "account_id < 'once300000'", "maybe_known"
    )
    assert confusion_matrix[True, True] == 50_000
    assert confusion_matrix[False, True] < 0.005 * 50_000


def test_request_screen_has_no_false_negatives_and_few_false_positives(
    spark, tables, exact
):
    request_counts = (
        run_sql(tables, "balance_stream_requests").df().account_id.value_counts()
    )
    known_accounts = set(exact.from_account.dropna())
    screened = as_dict(sketches.balance_request_screen_approx(spark, tables))
    assert {
        account: count for account, (count, _) in screened.items()
    } == request_counts.to_dict()
    positives = {
        account for account, (_, maybe_known) in screened.items() if maybe_known
    }
    assert known_accounts & set(screened) <= positives
    assert (
        len(positives - known_accounts)
        <= 0.02 * len(set(screened) - known_accounts) + 3
    )


def test_audit_sample_has_exact_size_and_matches_distribution_per_stratum(
    spark, tables, exact
):
    sample = payments_audit_sample(spark, tables).toArrow().to_pandas()
    assert sample.seq.is_unique
    assert len(
        sample.merge(exact, on=["seq", "rails", "currency", "gbp_amount"])
    ) == len(sample)
    for (rails, currency), stratum in exact.groupby(["rails", "currency"]):
        stratum_sample = sample[(sample.rails == rails) & (sample.currency == currency)]
        assert list(stratum_sample.group_size) == [len(stratum)] * math.ceil(
            len(stratum) / 100
        )
        for column in ("seq", "amount"):
            ecdfs = [
                np.searchsorted(np.sort(rows[column]), stratum[column], "right")
                / len(rows)
                for rows in (stratum_sample, stratum)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 2.5 / math.sqrt(
                len(stratum_sample)
            )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, recorded):
    def collect_sample(df, seed):
        return as_multiset(stratified_sample(df, ["rails"], "seq", 10, seed), "seq")

    payments_df = read_payments(spark, recorded)
    assert (
        collect_sample(payments_df, 0)
        == collect_sample(payments_df.repartition(7, "amount"), 0)
        != collect_sample(payments_df, 1)
    )
