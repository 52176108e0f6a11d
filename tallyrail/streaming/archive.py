"""A date-partitioned archive of the raw input topics, with per-day replay and partition expiry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import FLOWS, PAYMENTS, SALES, Flow
from tallyrail.functions.money import exact_sum, sum_or_zero
from tallyrail.functions.times import date_of
from tallyrail.operators import offsets
from tallyrail.operators.frames import union_all, with_flow
from tallyrail.operators.totals import message_totals
from tallyrail.plans.inputs import read_messages
from tallyrail.sources.files import Folder, RunScopedFolder
from tallyrail.sources.layout import SumByKey, Table
from tallyrail.sources.scratch import IterationState, get_shared_folder
from tallyrail.sources.tables import MESSAGE_SCHEMA
from tallyrail.sources.warehouse import Warehouse
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start

_PARTITION_COLUMNS = ["flow", "sent_date"]
_SCHEMA = f"{MESSAGE_SCHEMA}, flow string, sent_date date"
_STORE_ENTRY_KEYS = ["store_name", "store_key"]

CARRIED_TOTALS = Table(
    "totals",
    "store_name string, store_key string, amount bigint",
    SumByKey(_STORE_ENTRY_KEYS),
)
CARRIED_OFFSETS = Table(
    "offsets",
    f"flow string, {offsets.APPLIED_SCHEMA}",
    lambda df: offsets.merge_applied(df, "flow"),
)


def start_archive(payments: DataFrame, sales: DataFrame, run: Run) -> StreamingQuery:
    """Archive each raw message exactly once, partitioned by flow and sent date.

    Spark's file sink logs the files of each completed batch, so ``read_archive`` never sees
    files from a failed batch.
    """
    writer = (
        _union_and_rebalance_by_date(payments, sales)
        .writeStream.format("parquet")
        .partitionBy(*_PARTITION_COLUMNS)
    )
    return start(
        payments.sparkSession, writer.option("path", run.output), run, "archive"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived messages. Filters on ``flow`` or ``sent_date`` prune partitions.

    The file sink's log still lists expired files, so missing files are ignored after an expiry.
    """
    has_expired = Folder(spark, folder).exists("_carried")
    return (
        spark.read.schema(_SCHEMA)
        .option("ignoreMissingFiles", has_expired)
        .parquet(folder)
    )


def build_manifest(archive: DataFrame) -> DataFrame:
    """Compute summary statistics for each archive partition."""
    return archive.groupBy("flow", "sent_date").agg(
        count("*").alias("messages"),
        count_if(isnull("payload")).alias("null_payloads"),
        sum_or_zero(octet_length("payload")).alias("payload_bytes"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def carry_forward(spark: SparkSession, archive: Folder, cut_off: date) -> list[str]:
    """Add messages before ``cut_off`` to the carried totals and return deletable partition paths.

    Totals are committed with the cut-off and the offsets they cover. Reruns are therefore
    idempotent whether or not the partitions were deleted, and late messages for an expired day are
    picked up by the next run. Keep the archive stream stopped from this call until deletion ends.
    """
    warehouse = Warehouse(spark, archive.resolve("_carried"))
    with warehouse.commit() as commit:
        max_cut_off = commit.notes["cut_off"] = max(
            str(cut_off), commit.notes.get("cut_off", "")
        )
        expiring = _find_messages_to_carry_forward(
            spark, archive, max_cut_off, commit.read(CARRIED_OFFSETS)
        )
        commit.upsert(CARRIED_TOTALS, _to_store_entries(expiring))
        commit.upsert(
            CARRIED_OFFSETS,
            CARRIED_OFFSETS.merge(offsets.offset_bits(expiring, "flow")),
        )
    return [
        path
        for path in archive.glob("flow=*/sent_date=*")
        if path.rpartition("=")[2] < max_cut_off
    ]


def expire_partitions(
    spark: SparkSession, archive: RunScopedFolder, cut_off: date
) -> None:
    """Carry forward and delete partitions before ``cut_off`` in an archive created by this run.

    The library deletes nothing else. For a long-lived archive, call ``carry_forward`` and delete
    the returned paths with your own storage tooling.
    """
    for path in carry_forward(spark, archive, cut_off):
        archive.remove(path)


def rebuild_stores(spark: SparkSession, archive: Folder) -> DataFrame:
    """Rebuild both all-time stores from the carried totals and the remaining archived messages."""
    warehouse = Warehouse(spark, archive.resolve("_carried"))
    cut_off = warehouse.notes().get("cut_off", str(date.min))
    recent = read_archive(spark, archive.root).filter(col("sent_date") >= cut_off)
    late = _find_messages_to_carry_forward(
        spark, archive, cut_off, warehouse.read(CARRIED_OFFSETS)
    )
    retained_totals = _to_store_entries(recent.union(late))
    sources = {
        "carried_amount": warehouse.read(CARRIED_TOTALS),
        "kept_amount": retained_totals,
    }
    entries = union_all(
        df.withColumn(name, col("amount")) for name, df in sources.items()
    )
    amounts = (F.max(name).alias(name) for name in sources)
    return entries.groupBy(*_STORE_ENTRY_KEYS).agg(
        *amounts, exact_sum("amount").alias("total")
    )


@job
def topics_archive_by_day(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Archive both input topics by day and return the archive's manifest."""
    playback = Playback(
        spark, tables, PAYMENTS.messages_table, SALES.messages_table, output=output
    )
    return build_manifest(read_archive(spark, playback.play(start_archive).run.output))


@job
def topics_archive_expire(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cut_offs: tuple[date, ...] = (date(2024, 3, 4), date(2024, 3, 18)),
) -> DataFrame:
    """Archive both input topics, expire partitions at each cut-off, and rebuild both stores.

    The archive is written to a new directory under ``output``.
    """
    archive = RunScopedFolder(spark, output or get_shared_folder(spark), "archive")
    messages = _union_and_rebalance_by_date(
        *(read_messages(spark, tables, flow) for flow in FLOWS)
    )
    messages.write.partitionBy(*_PARTITION_COLUMNS).parquet(archive.root)
    for cut_off in cut_offs:
        expire_partitions(spark, archive, cut_off)
    return rebuild_stores(spark, archive)


def _union_and_rebalance_by_date(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Union both topics, rebalancing to avoid small files for late data and split skewed dates."""
    messages = with_flow(payments, PAYMENTS).unionByName(with_flow(sales, SALES))
    return messages.withColumn("sent_date", date_of("sent_at")).hint(
        "rebalance", *_PARTITION_COLUMNS
    )


def _find_messages_to_carry_forward(
    spark: SparkSession, archive: Folder, cut_off: str, carried_offsets: DataFrame
) -> DataFrame:
    expired = read_archive(spark, archive.root).filter(col("sent_date") < cut_off)
    return offsets.filter_unapplied(
        expired, carried_offsets, IterationState(spark, "expiry"), "flow"
    )


def _to_store_entries(messages: DataFrame) -> DataFrame:
    def aggregate_flow(flow: Flow) -> DataFrame:
        totals = message_totals(messages.filter(col("flow") == flow.name), flow)
        return totals.select(lit(flow.store), "*").toDF(*_STORE_ENTRY_KEYS, "amount")

    return union_all(map(aggregate_flow, FLOWS))
