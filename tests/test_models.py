"""Tests for model holdout accuracy, data leakage and scoring with saved models."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tallyrail.models import anomalies, forecast, rails, segments
from tallyrail.operators.routing import accepted_payments
from tallyrail.sources.warehouse import Warehouse
from tests.support import (
    BAR,
    FOO,
    as_dict,
    at,
    as_multiset,
    numbered,
    payment,
    make_payments_df,
    run_sql,
    sale,
    write_tables,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_accepted_payments_df(spark, events):
    return accepted_payments(make_payments_df(spark, events))


def test_segment_features_match_reference_and_clusters_converge(spark, recorded):
    result = (
        to_pandas(segments.account_segments(spark, recorded))
        .set_index("account_id")
        .sort_index()
    )
    by_sender = run_sql(recorded, "accepted_payments").df().groupby("from_account")
    features = np.column_stack(
        [
            np.log(by_sender.size()),
            np.log1p(by_sender.gbp_amount.agg(lambda amounts: amounts.abs().mean())),
            np.log1p(by_sender.to_account.nunique()),
            by_sender.currency.agg(lambda codes: (codes == "USD").mean()),
        ]
    )
    np.testing.assert_allclose(result[segments.FEATURES], features, rtol=1e-12)
    assert set(result.segment) == set(range(5))

    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_segment == result.segment).mean() >= 0.95


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, folder, kinds):
    amounts = [10] * 300 + [11, 12, 1000, 10**15][: kinds - 1]
    events = [payment(amount, f"sender{n}") for n, amount in enumerate(amounts)]
    features_df = segments.sender_features(make_accepted_payments_df(spark, events))
    segments.train(features_df).save(folder)
    model = PipelineModel.load(folder)
    assignments = set(
        as_multiset(segments.assign(features_df, model), "log_size", "segment")
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


@pytest.mark.parametrize("senders", [1, 2, 4, 6])
def test_senders_differing_in_every_feature_get_up_to_k_segments(spark, senders):
    events = [
        payment(10**n, f"sender{n}", f"payee{k}", "USD" if k else "GBP")
        for n in range(senders)
        for k in range(n + 1)
    ]
    features_df = segments.sender_features(make_accepted_payments_df(spark, events))
    assignments_df = segments.assign(features_df, segments.train(features_df))
    assert set(as_multiset(assignments_df, "segment")) == {
        (n,) for n in range(min(senders, 5))
    }


def test_rails_accuracy_is_comparable_to_sender_majority_baseline(spark, recorded):
    events = pd.read_parquet(f"{recorded}/payment_events.parquet").set_index("seq")
    labelled = events[events.rails.isin([FOO, BAR])]
    is_holdout = labelled.event_time >= events.event_time.max().normalize() - timedelta(
        days=6
    )
    train = labelled[~is_holdout]
    test = labelled[is_holdout]
    bar_share = (train.rails == BAR).groupby(train.from_account).mean()
    baseline = np.where(test.from_account.map(bar_share) > 0.5, BAR, FOO)

    result = to_pandas(rails.payments_rails_prediction(spark, recorded))
    test_rows, unlabelled_rows = (
        result[result.row_kind == kind] for kind in ("test", "missing")
    )
    assert sorted(test_rows.seq) == sorted(test.index)
    assert sorted(unlabelled_rows.seq) == sorted(events[events.rails.isna()].index)
    assert result.bar_probability.between(0, 1).all()
    assert (test_rows.predicted_rails == test_rows.rails).mean() >= (
        baseline == test.rails
    ).mean() - 0.03


def test_holdout_labels_do_not_leak_into_rails_predictions(spark, tmp_path):
    def predict_with_holdout_label(label):
        history = [payment(sender="A", rails=BAR)] * 3 + [
            payment(sender=s) for s in ("", "B")
        ]
        holdout = [
            payment(sender=sender, rails=label, event_time=at(days=day))
            for sender, day in [("A", 1), ("", 7), ("new", 7), (None, 7)]
        ]
        tables_dir = write_tables(
            tmp_path / label, payment_events=numbered(history + holdout)
        )
        predictions_df = rails.payments_rails_prediction(spark, tables_dir)
        return as_dict(predictions_df, "seq", "predicted_rails", "bar_probability")

    predictions = predict_with_holdout_label(FOO)
    assert predictions == predict_with_holdout_label(BAR)
    assert [predictions[seq][0] for seq in sorted(predictions)] == [BAR, FOO, FOO, FOO]


def test_forecast_is_no_worse_than_hour_of_week_mean_baseline(spark, recorded):
    sales = run_sql(recorded, "accepted_sales").df()
    counts = pd.crosstab(sales.event_time.dt.floor("h"), sales.sales_class)
    first_day = counts.index.min().normalize()
    last_day = counts.index.max().normalize()
    hours = pd.date_range(first_day, last_day + timedelta(hours=23), freq="h")
    counts = counts.reindex(hours, fill_value=0)
    train, test = counts[:-168], counts[-168:]
    means = train.groupby([train.index.weekday, train.index.hour]).mean()
    baseline = means.loc[list(zip(test.index.weekday, test.index.hour))].to_numpy()

    result = to_pandas(forecast.sales_hourly_forecast(spark, recorded))
    result = result.pivot(index="hour_start", columns="sales_class")
    np.testing.assert_array_equal(result.index, test.index)
    np.testing.assert_array_equal(result.actual, test)
    predictions = (result.predicted.to_numpy(), baseline)
    squared_errors = [
        ((prediction - test.to_numpy()) ** 2).sum() for prediction in predictions
    ]
    assert (result.predicted >= 0).all(axis=None)
    assert squared_errors[0] <= squared_errors[1]


@pytest.mark.parametrize(("weeks", "expected"), [(1, 0), (2, 2), (4, 2)])
def test_constant_weekly_pattern_is_forecast_exactly(spark, tmp_path, weeks, expected):
    sales = [sale(event_time=at(weeks=week, hours=2)) for week in range(weeks)] * 2
    sales.append(sale(kind="card", event_time=at(weeks=weeks - 1, hours=9)))
    tables_dir = write_tables(tmp_path, sale_events=numbered(sales))
    result = as_multiset(
        forecast.sales_hourly_forecast(spark, tables_dir), "actual", "predicted"
    )
    assert result == {(0, 0): 334, (1, 0): 1, (2, expected): 1}


@pytest.mark.parametrize("seen_in_training", [True, False])
def test_anomalous_payments_score_highest_with_correct_cause(
    spark, folder, seen_in_training
):
    rng = Random(0)

    def make_normal_payment(n):
        event_time = at(days=rng.randrange(30), hours=4 * (n // 4) + 1)
        amount = int(1000 * (n + 1) * rng.uniform(0.8, 1.25))
        return payment(
            amount,
            f"s{n}",
            f"shop{n}",
            rails=(FOO, BAR)[n // 10],
            event_time=event_time,
        )

    inliers = [make_normal_payment(n) for n in range(20) for _ in range(60)]
    overrides_by_cause = {
        "size": {"amount": 5_000_000},
        "timing": {"event_time": at(hours=23)},
        "payee": {"to_account": None},
        "rails": {"rails": BAR},
    }
    outliers = [
        {**make_normal_payment(3), **overrides, "payment_id": cause}
        for cause, overrides in overrides_by_cause.items()
    ]
    payments_df = make_accepted_payments_df(spark, inliers + outliers)

    model_store = Warehouse(spark, folder)
    anomalies.train(
        payments_df if seen_in_training else make_accepted_payments_df(spark, inliers),
        model_store,
    )
    scores_df = anomalies.score(
        payments_df, model_store, seen_in_training=seen_in_training
    )
    top_anomalies = to_pandas(scores_df).nlargest(len(outliers), "anomaly_score")
    assert sorted(top_anomalies.payment_id) == sorted(overrides_by_cause)
    assert list(top_anomalies.main_cause) == list(top_anomalies.payment_id)


def test_sender_without_history_gets_finite_score(spark, folder):
    model_store = Warehouse(spark, folder)
    train_df = make_accepted_payments_df(spark, [payment(0, "", None)])
    anomalies.train(train_df, model_store)
    for payments_df, seen in (
        (train_df, True),
        (make_accepted_payments_df(spark, [payment(-(2**63), "new")]), False),
    ):
        scores_df = anomalies.score(payments_df, model_store, seen_in_training=seen)
        assert math.isfinite(scores_df.first().anomaly_score)


@pytest.mark.parametrize(
    "job",
    [
        segments.account_segments,
        rails.payments_rails_prediction,
        forecast.sales_hourly_forecast,
        anomalies.payments_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


def test_segment_training_continues_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(segments, "FIRST_ITERATIONS", 1)
    events = [payment(int(1.2**n), f"sender{n}") for n in range(100)]
    kmeans_model = segments.train(
        segments.sender_features(make_accepted_payments_df(spark, events))
    ).stages[-1]
    assert 1 <= kmeans_model.summary.numIter < kmeans_model.getMaxIter()


def test_models_saved_by_jobs_can_score_new_rows(spark, tmp_path):
    history = [payment(10**n, f"sender{n}", rails=BAR) for n in range(5)] * 3
    events = numbered([*history, payment(1, None, event_time=at(days=30))])
    tables_dir = write_tables(tmp_path / "tables", payment_events=events)
    segment_by_account = as_dict(
        segments.account_segments(spark, tables_dir, f"{tmp_path}/a"),
        "account_id",
        "segment",
    )
    rails.payments_rails_prediction(spark, tables_dir, f"{tmp_path}/b")

    new_features_df = segments.sender_features(
        make_accepted_payments_df(spark, [payment(90, "new")] * 3)
    )
    assignments_df = segments.assign(
        new_features_df, PipelineModel.load(f"{tmp_path}/a")
    )
    assert assignments_df.first().segment == segment_by_account["sender2"]
    unlabelled_df = make_payments_df(spark, [payment(1, "sender0", rails=None)])
    assert (
        rails.predict(unlabelled_df, Warehouse(spark, f"{tmp_path}/b"))
        .first()
        .predicted_rails
        == BAR
    )
