"""A balance table initialized from opening balances and updated by scheduled incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS
from tallyrail.operators import offsets
from tallyrail.operators.totals import message_totals
from tallyrail.plans.inputs import read_messages
from tallyrail.sources.layout import SumByKey, Table
from tallyrail.sources.scratch import IterationState, make_scratch_path
from tallyrail.sources.tables import read_table
from tallyrail.sources.warehouse import Warehouse

RESTORED_BALANCES = Table(
    "balance",
    "account_id string, balance bigint, change_id bigint, saved_at timestamp_ntz",
)
BALANCES = Table(
    "balance",
    "account_id string, opening bigint, added bigint, balance bigint",
    SumByKey(["account_id"]),
)
APPLIED_OFFSETS = Table(
    "applied_offsets", offsets.APPLIED_SCHEMA, offsets.merge_applied
)


def get_latest_balances(changelog_df: DataFrame) -> DataFrame:
    """Return the latest record for each account by ``change_id``, excluding deleted accounts."""
    latest_df = changelog_df.groupBy("account_id").agg(
        max_by("carried_amount", "change_id").alias("balance"),
        F.max("change_id").alias("change_id"),
        max_by("saved_at", "change_id").alias("saved_at"),
    )
    return latest_df.filter("balance is not null")


def restore_balances(changelog_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the balance store from its changelog, overwriting any existing data."""
    with warehouse.commit() as commit:
        commit.replace(RESTORED_BALANCES, get_latest_balances(changelog_df))
    return warehouse.read(RESTORED_BALANCES)


def initialize_balance_table(changelog_df: DataFrame, warehouse: Warehouse) -> None:
    """Reset the table to the opening balances and clear the applied offsets."""
    opening_df = get_latest_balances(changelog_df).selectExpr(
        "*", "balance as opening", "0L as added"
    )
    with warehouse.commit() as commit:
        commit.clear(APPLIED_OFFSETS)
        commit.replace(BALANCES, opening_df)


def load(messages_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert balances from the payment messages that have not been applied yet.

    Balances and applied offsets are committed atomically, so loads are idempotent and may overlap
    or run out of order. A failed load leaves the table unchanged.
    """
    scratch = IterationState(messages_df.sparkSession, "load")
    with warehouse.commit() as commit:
        unapplied_df = offsets.filter_unapplied(
            messages_df, commit.read(APPLIED_OFFSETS), scratch
        )
        commit.upsert(
            APPLIED_OFFSETS, offsets.merge_applied(offsets.offset_bits(messages_df))
        )
        commit.upsert(
            BALANCES, _to_balance_deltas(message_totals(unapplied_df, PAYMENTS))
        )


@job
def balance_restore(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rebuild the balance store from its changelog, overwriting any store at ``output``."""
    warehouse = Warehouse(spark, output or make_scratch_path(spark, "restored"))
    return restore_balances(read_table(spark, tables, "opening_balances"), warehouse)


@job
def balance_incremental_upsert(
    spark: SparkSession, tables: str, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert the payment topic into the opening balances in batches, replaying the last batch."""
    warehouse = Warehouse(spark, output or make_scratch_path(spark, "balances"))
    initialize_balance_table(read_table(spark, tables, "opening_balances"), warehouse)
    batches = offsets.split_into_ranges(
        read_messages(spark, tables, PAYMENTS), "msg_offset", loads
    )
    for batch_df in [*batches, batches[-1]]:
        load(batch_df, warehouse)
    return warehouse.read(BALANCES)


def _to_balance_deltas(totals_df: DataFrame) -> DataFrame:
    return totals_df.selectExpr("*", "bigint(null) as opening", "balance as added")
