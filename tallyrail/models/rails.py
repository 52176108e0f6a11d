"""Predict missing payment rails from each sender's history.

The model is beta-binomial: each sender's counts are smoothed with one pseudo-observation based on
the average sender. A long history dominates the prior, a short one is shrunk toward it, and a new
sender gets the prior itself. FOO is the default, so the prior probability of BAR is capped at 0.5:
BAR is predicted only when the sender's own history supports it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when, zeroifnull

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS
from tallyrail.functions.times import date_of
from tallyrail.operators.routing import filter_supported
from tallyrail.operators.skew import join_keyed
from tallyrail.plans.inputs import read_events
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.warehouse import Warehouse

FOO, BAR = PAYMENTS.routes

RAILS_USAGE = Table("habits", "from_account string, labelled bigint, on_bar bigint")


def train(events: DataFrame, model: Warehouse) -> None:
    """Compute and save per-sender rails usage and the prior from payments on supported rails."""
    labelled = filter_supported(events, PAYMENTS).filter("from_account is not null")
    counts = labelled.groupBy("from_account").agg(
        count("*").alias("labelled"), count_if(col("rails") == BAR).alias("on_bar")
    )
    with model.commit() as commit:
        usage = commit.replace(RAILS_USAGE, counts)
        prior = usage.agg(expr("least(avg(on_bar / labelled), 0.5D)"))
        commit.notes["prior_bar_share"] = prior.first()[0]


def predict(events: DataFrame, model: Warehouse) -> DataFrame:
    """Add ``bar_probability`` and ``predicted_rails``, ignoring the payment's own ``rails``."""
    enriched = join_keyed(
        events, model.read(RAILS_USAGE), ["from_account"], "left", row_id=["seq"]
    )
    smoothed_bar_count = zeroifnull("on_bar") + model.notes()["prior_bar_share"]
    probability = smoothed_bar_count / (zeroifnull("labelled") + 1)
    return enriched.select(
        *events.columns,
        when(probability > 0.5, BAR).otherwise(FOO).alias("predicted_rails"),
        probability.alias("bar_probability"),
    )


@job
def payments_rails_prediction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict rails where they are missing and for the last week, held out as a test set."""
    events = read_events(spark, tables, PAYMENTS)
    event_date = date_of("event_time")
    end_date = events.agg(F.max(event_date)).first()[0] or date.max
    is_held_out = event_date > end_date - timedelta(days=7)

    model = Warehouse(spark, output or make_scratch_path(spark, "rails-model"))
    train(events.filter(~is_held_out), model)
    row_kind = when(isnull("rails"), "missing").when(
        is_held_out & PAYMENTS.is_supported(), "test"
    )
    events_to_score = events.withColumn("row_kind", row_kind).filter(
        "row_kind is not null"
    )
    return predict(events_to_score, model).select(
        "seq", "row_kind", "rails", "predicted_rails", "bar_probability"
    )
