"""Anomaly scoring of payments against their sender's historical profile.

Each profile covers four features: log payment size, time of day, rails, and the rate of new payees.
A payment's surprisal for a feature is its negative log-likelihood under the profile, and its score
is the sum of the four. Profiles are smoothed with a few pseudo-observations from the population, so
senders with little history are scored mostly against the population prior.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    when,
)

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS
from tallyrail.operators.routing import key_by_sender
from tallyrail.operators.skew import join_keyed
from tallyrail.plans.inputs import read_payments
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.warehouse import Warehouse

PRIOR_PAYMENTS = 3
# Degrees of freedom and variance floor of the Student's t-distribution that models payment size.
SIZE_DEGREES_OF_FREEDOM = 4
MIN_SIZE_VARIANCE = 0.01

# Categorical features and their possible values. A day is split into six four-hour buckets.
CATEGORICAL_FEATURES = {"day_part": list(range(6)), "rails": list(PAYMENTS.routes)}

_CATEGORY_COUNT_COLUMNS = {
    f"{feature}_{index}": (feature, value)
    for feature, values in CATEGORICAL_FEATURES.items()
    for index, value in enumerate(values)
}
PROFILES = Table(
    "profiles",
    "account_id string, payments bigint, size_sum double, size_squares double, payees bigint, "
    + ", ".join(f"{name} bigint" for name in _CATEGORY_COUNT_COLUMNS),
)
PAYEES = Table("payees", "account_id string, payee bigint, paid bigint")


def train(payments: DataFrame, model: Warehouse) -> None:
    """Compute and save per-sender profiles and population totals."""
    features = _extract_features(payments)
    category_counts = (
        count_if(col(feature) == value).alias(name)
        for name, (feature, value) in _CATEGORY_COUNT_COLUMNS.items()
    )
    profiles = features.groupBy("account_id").agg(
        count("*").alias("payments"),
        F.sum("size").alias("size_sum"),
        expr("sum(size * size) as size_squares"),
        *category_counts,
    )
    pair_counts = features.groupBy("account_id", "payee").agg(count("*").alias("paid"))
    with model.commit() as commit:
        payees = commit.replace(PAYEES, pair_counts).groupBy("account_id")
        profiles = profiles.join(payees.agg(count("*").alias("payees")), "account_id")
        saved = commit.replace(PROFILES, profiles).drop("account_id")
        sums = saved.selectExpr(
            *(f"coalesce(sum({name}), 0) as {name}" for name in saved.columns)
        )
        commit.notes["population"] = sums.first().asDict()


def score(
    payments: DataFrame, model: Warehouse, *, seen_in_training: bool
) -> DataFrame:
    """Return each payment's four surprisals, its ``anomaly_score`` and the ``main_cause``.

    If ``seen_in_training`` is set, each payment is first excluded from its sender's profile
    (leave-one-out), so that an outlier cannot lower its own score.
    """
    population = model.notes()["population"]
    population_count = max(population["payments"], 1)
    self_count = int(seen_in_training)

    enriched = features = _extract_features(payments)
    for table, keys in ((PROFILES, ["account_id"]), (PAYEES, ["account_id", "payee"])):
        enriched = join_keyed(
            enriched, model.read(table), keys, "left", row_id=["seq"], probe=features
        )
    enriched = enriched.fillna(0, [*population, "paid"])
    history_count = col("payments") - self_count

    def smooth_mean(total: Column, prior_mean: Column | float) -> Column:
        return (total + PRIOR_PAYMENTS * prior_mean) / (history_count + PRIOR_PAYMENTS)

    def score_categorical(feature: str) -> Column:
        count_columns = [
            name
            for name in _CATEGORY_COUNT_COLUMNS
            if _CATEGORY_COUNT_COLUMNS[name][0] == feature
        ]
        priors = [
            (population[name] + 1) / (population_count + len(count_columns))
            for name in count_columns
        ]
        category_index = array_position(
            lit(CATEGORICAL_FEATURES[feature]), col(feature)
        ).cast("int")
        category_count = element_at(array(*count_columns), category_index) - self_count
        return -ln(smooth_mean(category_count, element_at(lit(priors), category_index)))

    size = col("size")
    mean, mean_square = (
        smooth_mean(
            col(sum_column) - self_count * term,
            population[sum_column] / population_count,
        )
        for sum_column, term in (("size_sum", size), ("size_squares", size * size))
    )
    squared_z_score = (size - mean) ** 2 / greatest(
        mean_square - mean * mean, lit(MIN_SIZE_VARIANCE)
    )

    is_new_payee = col("paid") == self_count
    payee_count = col("payees") - self_count * is_new_payee.cast("int")
    new_payee_prob = (payee_count + 1) / (history_count + 2)

    surprisals = {
        "size": (SIZE_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(squared_z_score / SIZE_DEGREES_OF_FREEDOM),
        "timing": score_categorical("day_part"),
        "payee": -ln(when(is_new_payee, new_payee_prob).otherwise(1 - new_payee_prob)),
        "rails": score_categorical("rails"),
    }
    scored = enriched.select(
        *("seq", "payment_id", "account_id", "event_time", "gbp_amount"),
        *(
            surprisal.alias(f"{cause}_surprise")
            for cause, surprisal in surprisals.items()
        ),
    )
    cause_structs_sql = ", ".join(
        f"({cause}_surprise as surprise, '{cause}' as cause)" for cause in surprisals
    )
    return scored.selectExpr(
        "*",
        " + ".join(f"{cause}_surprise" for cause in surprisals) + " as anomaly_score",
        f"greatest({cause_structs_sql}).cause as main_cause",
    )


@job
def payments_anomaly_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build sender profiles and compute an anomaly score for every accepted payment."""
    payments = read_payments(spark, tables)
    model = Warehouse(spark, output or make_scratch_path(spark, "anomaly-model"))
    train(payments, model)
    return score(payments, model, seen_in_training=True)


def _extract_features(payments: DataFrame) -> DataFrame:
    """Add the feature columns. The payee is hashed so that null is treated as a regular value."""
    return key_by_sender(payments).selectExpr(
        "*",
        "log1p(abs(double(gbp_amount))) as size",
        "int(hour(event_time) div 4) as day_part",
        "xxhash64(to_account) as payee",
    )
