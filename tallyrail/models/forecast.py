"""Forecast hourly sale counts from weekly seasonality.

Each hour-of-week mean is based on only a few weeks of data and is noisy. It is therefore shrunk
toward a smoother baseline, the weekday level times the hourly share, in proportion to how much of
the residual is explained by noise (James-Stein shrinkage). If counts do not vary between weeks,
the raw mean is used.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    try_divide,
    var_samp,
    weekday,
    zeroifnull,
)

from tallyrail.catalog import job
from tallyrail.flows import SALES
from tallyrail.functions.times import at_hour, date_of
from tallyrail.plans.inputs import read_sales
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import materialize, make_scratch_path
from tallyrail.sources.warehouse import Warehouse

WEEK_PROFILE = Table(
    "week_profile", "sales_class string, weekday int, hour int, predicted double"
)

_HOUR_KEY = ["sales_class", "date", "hour"]
_HOUR_OF_WEEK_KEY = ["sales_class", "weekday", "hour"]


def hourly_counts(sales: DataFrame) -> DataFrame:
    """Count accepted sales per class, date and hour as ``actual``, omitting hours with no sales."""
    hours = sales.withColumns(
        {"date": date_of("event_time"), "hour": hour("event_time")}
    )
    return hours.groupBy(*_HOUR_KEY).agg(count("*").alias("actual"))


def fill_missing_hours(counts: DataFrame, start_date: date, num_days: int) -> DataFrame:
    """Return counts for both classes for every hour in the date range, filling gaps with 0."""
    classes = lit([SALES.plain_branch, SALES.adjusted_branch])
    calendar = counts.sparkSession.range(24 * max(num_days, 0)).select(
        explode(classes).alias("sales_class"),
        date_add(lit(start_date), expr("int(id div 24)")).alias("date"),
        expr("int(pmod(id, 24)) as hour"),
    )
    filled = calendar.join(counts, _HOUR_KEY, "left").fillna(0, ["actual"])
    return filled.withColumn("weekday", weekday("date"))


def train(counts: DataFrame, model: Warehouse) -> None:
    """Estimate and save the expected count for each class and hour of the week."""
    stats = counts.groupBy(*_HOUR_OF_WEEK_KEY).agg(
        avg("actual").alias("mean"), (var_samp("actual") / count("*")).alias("noise")
    )
    class_window = Window.partitionBy("sales_class")
    day_level = avg("mean").over(Window.partitionBy("sales_class", "weekday"))
    hour_level = avg("mean").over(Window.partitionBy("sales_class", "hour"))
    baseline = zeroifnull(
        try_divide(day_level * hour_level, avg("mean").over(class_window))
    )
    stats = stats.withColumn("excess", col("mean") - baseline)

    residual = col("excess")
    shrinkage = try_divide(
        F.sum("noise").over(class_window), F.sum(residual * residual).over(class_window)
    )
    shrunk_mean = col("mean") - least(zeroifnull(shrinkage), lit(1)) * residual
    with model.commit() as commit:
        commit.replace(
            WEEK_PROFILE, stats.withColumn("predicted", greatest(shrunk_mean, lit(0)))
        )


def predict(counts: DataFrame, model: Warehouse) -> DataFrame:
    """Return actual and predicted hourly counts, predicting 0 for weekdays unseen in training."""
    return counts.join(model.read(WEEK_PROFILE), _HOUR_OF_WEEK_KEY, "left").select(
        "sales_class",
        at_hour(col("date"), col("hour")).alias("hour_start"),
        "actual",
        zeroifnull("predicted").alias("predicted"),
    )


@job
def sales_hourly_forecast(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Forecast the last week's hourly sale counts from earlier weeks, alongside the actuals."""
    counts = materialize(hourly_counts(read_sales(spark, tables)), "hourly-sales")
    model = Warehouse(spark, output or make_scratch_path(spark, "forecast-model"))
    start_date, end_date = counts.agg(F.min("date"), F.max("date")).first()
    if start_date is None:
        return predict(fill_missing_hours(counts, date.today(), 0), model)
    test_start = end_date - timedelta(days=6)
    train(fill_missing_hours(counts, start_date, (test_start - start_date).days), model)
    return predict(fill_missing_hours(counts, test_start, 7), model)
