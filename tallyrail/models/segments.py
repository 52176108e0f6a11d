"""Segment senders by payment behaviour using k-means on standardised features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyrail.catalog import job
from tallyrail.operators.routing import key_by_sender
from tallyrail.plans.inputs import read_payments
from tallyrail.sources.scratch import materialize, make_scratch_path

FEATURES = ["log_payments", "log_size", "log_payees", "usd_share"]
SEEDS = range(10)

# Initial iteration limit. A run that does not converge is retried with double the limit.
FIRST_ITERATIONS = 200


def sender_features(payments: DataFrame) -> DataFrame:
    """Compute each sender's USD share and log-scaled payment count, mean size and payee count."""
    senders = key_by_sender(payments).groupBy("account_id")
    totals = senders.agg(
        expr("count(*) as payments"),
        expr("sum(abs(double(gbp_amount))) as volume"),
        expr("count(distinct to_account) as payees"),
        expr("count_if(currency = 'USD') as in_usd"),
    )
    return totals.selectExpr(
        "account_id",
        "ln(payments) as log_payments",
        "ln(1 + volume / payments) as log_size",
        "ln(1 + payees) as log_payees",
        "in_usd / payments as usd_share",
    )


def train(features: DataFrame, num_segments: int = 5) -> PipelineModel:
    """Fit the feature scaler and the k-means model.

    K-means can produce an empty cluster. In that case it is retried with another seed, unless
    there are too few distinct feature vectors to fill every cluster.
    """
    scaler_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        ]
    ).fit(features)
    scaled = scaler_model.transform(features)
    # The block solver, which Spark may otherwise pick, fails with fewer points than clusters.
    kmeans = KMeans(
        featuresCol="_scaled",
        predictionCol="segment",
        k=num_segments,
        maxIter=FIRST_ITERATIONS,
        tol=0.001,
        solver="row",
    )
    for seed in SEEDS:
        kmeans_model = kmeans.setSeed(seed).fit(scaled)
        while kmeans_model.summary.numIter >= kmeans.getMaxIter():
            kmeans_model = kmeans.setMaxIter(2 * kmeans.getMaxIter()).fit(scaled)
        num_nonempty = sum(size > 0 for size in kmeans_model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == features.select(*FEATURES).distinct().count()
        ):
            return PipelineModel([*scaler_model.stages, kmeans_model])
        kmeans.setInitSteps(2 * num_segments)
    raise RuntimeError(f"no start filled all {num_segments} segments")


def assign(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign the nearest ``segment`` to each sender, including senders unseen in training."""
    return model.transform(features).select(*features.columns, "segment")


@job
def account_segments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster senders into five segments, save the model, and return each sender's segment."""
    features = materialize(
        sender_features(read_payments(spark, tables)), "sender-features"
    )
    if features.isEmpty():
        return features.withColumn("segment", lit(None).cast("int"))
    model = train(features)
    model.save(output or make_scratch_path(spark, "segment-model"))
    return assign(features, model)
