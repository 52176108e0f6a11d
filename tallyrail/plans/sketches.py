"""Sketch-based approximations for queries whose exact results would shuffle every account."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    unix_date,
)

from tallyrail.catalog import job
from tallyrail.functions.sketches import distinct_sketch
from tallyrail.functions.times import date_of
from tallyrail.operators import bloom
from tallyrail.operators.routing import key_by_sender
from tallyrail.plans.inputs import read_payments
from tallyrail.session import get_shuffle_parallelism
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.tables import read_table
from tallyrail.sources.warehouse import Warehouse

SENDER_SKETCHES = Table(
    "sender_sketches", "event_date date, rails string, payments bigint, senders binary"
)
KNOWN_ACCOUNTS = Table("known_accounts", bloom.FILTER_SCHEMA)

# A quantile sketch of this size has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384


def save_sender_sketches(payments: DataFrame, warehouse: Warehouse) -> None:
    """Write one fixed-size HyperLogLog sketch of senders per date and rail."""
    by_date_and_rail = key_by_sender(payments).groupBy(
        date_of("event_time").alias("event_date"), "rails"
    )
    sketches = by_date_and_rail.agg(
        count("*").alias("payments"),
        distinct_sketch(col("account_id")).alias("senders"),
    )
    with warehouse.commit() as commit:
        commit.replace(SENDER_SKETCHES, sketches)


def estimate_active_senders(warehouse: Warehouse) -> DataFrame:
    """Estimate daily and trailing 7-day distinct senders using only the saved sketches."""
    trailing_week = (
        Window.partitionBy("rails").orderBy(unix_date("event_date")).rangeBetween(-6, 0)
    )
    return warehouse.read(SENDER_SKETCHES).select(
        "event_date",
        "rails",
        "payments",
        hll_sketch_estimate("senders").alias("senders_day"),
        hll_sketch_estimate(hll_union_agg("senders").over(trailing_week)).alias(
            "senders_week"
        ),
    )


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate payment amount percentiles per rail and original currency.

    A KLL sketch preserves 64-bit values exactly, whereas ``percentile_approx`` casts them to
    doubles and could return an amount that is not in the data.
    """
    sketches = payments.groupBy("rails", "currency", _assign_merge_group(payments)).agg(
        kll_sketch_agg_bigint("gbp_amount", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    merged = sketches.groupBy("rails", "currency").agg(
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return merged.select(
        "rails",
        "currency",
        kll_sketch_get_n_bigint("sketch").alias("payments"),
        explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
            "pct", "gbp_amount"
        ),
    ).select("rails", "currency", "pct", "payments", "gbp_amount")


def find_heavy_hitters(
    payments: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every sender with at least ``share`` of payments, and none below ``share - error``.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count. It is
    sized for a quarter of the allowed error, with the threshold midway between the two bounds.
    """
    num_counters = math.ceil(14 / error)
    top_k = math.ceil(1 / (share - error))
    keyed_payments = key_by_sender(payments)
    sketches = keyed_payments.groupBy(_assign_merge_group(payments)).agg(
        count("*").alias("payments"),
        expr(f"approx_top_k_accumulate(account_id, {num_counters}) as sketch"),
    )
    # Group by a constant to exclude tasks with no input, which would make the combine fail.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("payments").alias("all_payments"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
    )
    candidates = merged.selectExpr(
        "all_payments", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    heavy_hitters = candidates.filter(
        col("count") >= col("all_payments") * (share - error / 2)
    )
    return heavy_hitters.selectExpr(
        "item as account_id", "count as payments_estimate", "all_payments"
    )


def save_known_accounts(payments: DataFrame, warehouse: Warehouse) -> None:
    """Write a Bloom filter of sender accounts, using under three bytes per account."""
    senders = key_by_sender(payments)
    num_words = bloom.estimate_word_count(
        senders.agg(approx_count_distinct("account_id")).first()[0]
    )
    with warehouse.commit() as commit:
        commit.replace(
            KNOWN_ACCOUNTS, bloom.build_filter(senders, "account_id", num_words)
        )
        commit.notes["words"] = num_words


def screen_requests(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count distinct requests per account and check each account against the saved Bloom filter."""
    by_account = requests.filter("account_id is not null").groupBy("account_id")
    request_counts = by_account.agg(count_distinct("request_id").alias("requests"))
    bloom_filter = warehouse.read(KNOWN_ACCOUNTS)
    return bloom.probe_filter(
        request_counts, "account_id", bloom_filter, warehouse.notes()["words"]
    )


@job
def active_senders_approx(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and weekly active senders per rail from mergeable daily sketches."""
    warehouse = Warehouse(spark, output or make_scratch_path(spark, "sender-sketches"))
    save_sender_sketches(read_payments(spark, tables), warehouse)
    return estimate_active_senders(warehouse)


@job
def payment_amount_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and upper-percentile payment amounts per rail and original currency."""
    return estimate_amount_quantiles(read_payments(spark, tables))


@job
def heavy_senders_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find the accounts that send at least 0.5% of all payments, using bounded memory."""
    return find_heavy_hitters(read_payments(spark, tables))


@job
def balance_request_screen_approx(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Screen balance requests with a Bloom filter to avoid store lookups for definite misses."""
    warehouse = Warehouse(spark, output or make_scratch_path(spark, "known-accounts"))
    save_known_accounts(read_payments(spark, tables), warehouse)
    return screen_requests(read_table(spark, tables, "balance_requests"), warehouse)


def _assign_merge_group(df: DataFrame) -> Column:
    """Assign each input partition to a merge group, so no single task merges all their sketches."""
    return pmod(
        spark_partition_id(), lit(get_shuffle_parallelism(df.sparkSession))
    ).alias("_group")
