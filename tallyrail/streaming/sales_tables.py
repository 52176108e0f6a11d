"""Queryable tables maintained incrementally from the sales stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hll_sketch_estimate, lit, nullif, struct
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import SALES
from tallyrail.functions.money import exact_sum
from tallyrail.functions.sketches import distinct_sketch
from tallyrail.functions.text import has_text
from tallyrail.functions.times import date_of, hour_start
from tallyrail.operators.codec import decode
from tallyrail.operators.frames import cached
from tallyrail.operators.routing import filter_accepted, route
from tallyrail.operators.totals import keyed_amounts
from tallyrail.sources.layout import SumByKey, KeepLatest, Table
from tallyrail.sources.tables import POSITION_COLUMNS, read_table
from tallyrail.sources.warehouse import Commit, Warehouse
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start_commit_stream, start_upsert_stream

TOTALS = Table(
    "totals",
    "sales_type string, total bigint, messages bigint",
    SumByKey(["sales_type"]),
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    "hour_start timestamp_ntz, sales_type string, sale_count bigint, total bigint",
    KeepLatest(["hour_start", "sales_type"]),
)
DISTINCT_SALES = Table(
    "distinct_sales",
    "event_date date, data_store string, sale_count bigint, distinct_ids bigint",
    KeepLatest(["event_date", "data_store"]),
)


def current_versions(sales: DataFrame) -> DataFrame:
    """Return each sale's latest version by timestamp and position, with its ``versions`` count."""
    latest = F.max(
        struct("sent_at", *POSITION_COLUMNS, "sales_type", "net_amount")
    ).alias("newest")
    merged = sales.groupBy("event_id").agg(latest, F.sum("versions").alias("versions"))
    return merged.select("event_id", "newest.*", "versions")


_SALE_SCHEMA = (
    "event_id string, sales_type string, net_amount bigint, sent_at timestamp_ntz, "
    "partition_id bigint, msg_offset bigint"
)
DB_SALES = Table("sales", f"{_SALE_SCHEMA}, versions bigint", current_versions)
DB_SALES_WITHOUT_ID = Table("sales_without_id", _SALE_SCHEMA)


def initialize_totals(opening_totals: DataFrame, run: Run) -> None:
    """Seed the totals table with the opening totals. This is a no-op if it already exists."""
    warehouse = Warehouse(opening_totals.sparkSession, run.output)
    if not warehouse.notes():
        with warehouse.commit() as commit:
            commit.notes["opened"] = True
            commit.replace(
                TOTALS,
                opening_totals.selectExpr(
                    "*", "carried_amount as total", "0L as messages"
                ),
            )


def start_totals_table(messages: DataFrame, run: Run) -> StreamingQuery:
    """Add each batch to the totals table. The table is the only state, so it can be seeded."""

    def upsert_totals(commit: Commit, amounts: DataFrame) -> None:
        agg_exprs = [exact_sum("amount").alias("total"), count("*").alias("messages")]
        commit.upsert(TOTALS, amounts.groupBy("sales_type").agg(*agg_exprs))

    return start_commit_stream(
        keyed_amounts(decode(messages, SALES), SALES), run, TOTALS.name, upsert_totals
    )


def start_db_table(messages: DataFrame, run: Run) -> StreamingQuery:
    """Upsert the latest version of each DB store sale. Sales with no ID go to a separate table."""

    def upsert_sales(commit: Commit, batch: DataFrame) -> None:
        with cached(batch):
            sales_with_id = batch.filter(has_text("event_id")).withColumn(
                "versions", lit(1)
            )
            commit.upsert(DB_SALES, current_versions(sales_with_id))
            commit.append(DB_SALES_WITHOUT_ID, batch.filter(~has_text("event_id")))

    sales = route(decode(messages, SALES), SALES).filter("data_store = 'DB'")
    sales = sales.selectExpr(
        "event_id",
        "sales_type",
        "sales_amount as net_amount",
        "sent_at",
        *POSITION_COLUMNS,
    )
    return start_commit_stream(sales, run, "db-table", upsert_sales)


def start_hourly_totals(messages: DataFrame, run: Run) -> StreamingQuery:
    """Maintain net totals per hour and type. A late sale updates its hour, with no watermark."""
    amounts = keyed_amounts(decode(messages, SALES), SALES, "sent_at")
    by_hour = amounts.groupBy(hour_start("sent_at").alias("hour_start"), "sales_type")
    totals = by_hour.agg(
        count("*").alias("sale_count"), exact_sum("amount").alias("total")
    )
    return start_upsert_stream(totals, run, HOURLY_TOTALS)


def start_distinct_sales(events: DataFrame, run: Run) -> StreamingQuery:
    """Estimate distinct sales per day and store, using a fixed-size HyperLogLog sketch as state."""
    by_day = filter_accepted(events, SALES).groupBy(
        date_of("event_time").alias("event_date"), "data_store"
    )
    id_sketch = distinct_sketch(nullif("event_id", lit("")))
    counts = by_day.agg(
        count("*").alias("sale_count"),
        hll_sketch_estimate(id_sketch).alias("distinct_ids"),
    )
    return start_upsert_stream(counts, run, DISTINCT_SALES)


@job
def sales_totals_stream_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream sales into the opening totals, recovering from a crash without double-counting."""
    playback = Playback(spark, tables, SALES.messages_table, output=output)
    initialize_totals(read_table(spark, tables, "opening_totals"), playback.run)
    return playback.play(start_totals_table, crash_first=True).result(TOTALS)


@job
def sales_db_table_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the DB store's sales so that resends and corrections replace older versions."""
    playback = Playback(spark, tables, SALES.messages_table, output=output)
    return playback.play(start_db_table).result(DB_SALES).drop(*POSITION_COLUMNS)


@job
def sales_stream_hourly_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly net totals per sales type from the sales topic."""
    playback = Playback(spark, tables, SALES.messages_table, output=output)
    return playback.play(start_hourly_totals).result(HOURLY_TOTALS)


@job
def sales_stream_distinct_approx(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Approximate the distinct sale count per store and day without keeping IDs in state."""
    playback = Playback(spark, tables, SALES.events_table, output=output)
    return playback.play(start_distinct_sales).result(DISTINCT_SALES)
