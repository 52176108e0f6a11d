"""Builders for small test tables. All accounts, IDs and payloads in the tests are synthetic."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrail.check_sql import build_check_sql
from tallyrail.flows import PAYMENTS, SALES
from tallyrail.sources.tables import SCHEMAS
from tallyrail.sources.topics import stream_folder
from tallyrail.streaming.runner import await_queries

FOO = "BANK_RAILS_FOO"
BAR = "BANK_RAILS_BAR"
XXX = "BANK_RAILS_XXX"
LONG_MAX = 2**63 - 1

# DST starts on this date in the test time zone, so the hour from 02:00 to 03:00 is skipped.
START = datetime(2024, 3, 10)


def at(**delta: float) -> datetime:
    return START + timedelta(**delta)


def payment(
    amount=100, sender="A", receiver="Z", currency="GBP", rails=FOO, **others
) -> dict:
    return {
        "event_time": START,
        "payment_id": "p",
        "amount": amount,
        "currency": currency,
        "to_account": receiver,
        "from_account": sender,
        "rails": rails,
        **others,
    }


def sale(amount=100, kind="CASH", store="DB", **others) -> dict:
    return {
        "event_time": START,
        "event_id": "s",
        "sales_type": kind,
        "sales_amount": amount,
        "data_store": store,
        **others,
    }


def numbered(events: Iterable[dict], first: int = 1) -> list[dict]:
    """Assign a sequence number (``seq``) to each event that lacks one."""
    return [{"seq": seq, **event} for seq, event in enumerate(events, first)]


def to_json(event: dict) -> str:
    flow = PAYMENTS if "rails" in event else SALES
    fields = {name: event[column] for column, name in flow.fields.items()}
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def make_messages(
    contents: Iterable[dict | str | bytes | None], partition=0, first=0
) -> list[dict]:
    """Build messages at consecutive offsets from events or raw payloads."""
    messages = []
    for offset, content in enumerate(contents, first):
        event = content if isinstance(content, dict) else {}
        payload = to_json(event) if event else content
        messages.append(
            {
                "partition_id": partition,
                "msg_offset": offset,
                "topic": "input",
                "sent_at": event.get("event_time", START),
                "msg_key": event.get("payment_id", event.get("event_id")),
                "payload": payload.encode() if isinstance(payload, str) else payload,
                "headers": [{"header_key": "producer", "header_value": b"till"}],
            }
        )
    return messages


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_payments_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return make_df(spark, "payment_events", numbered(events))


def make_sales_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return make_df(spark, "sale_events", numbered(events))


def make_messages_df(spark: SparkSession, messages: Sequence[dict]) -> DataFrame:
    return make_df(spark, "payment_messages", messages)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def as_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.selectExpr(*(columns or ["*"])).collect()))


def as_dict(df: DataFrame, *columns: str) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = list(as_multiset(df, *columns).elements())
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(tables: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run one of the library's reference SQL queries in-process with DuckDB."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{tables}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(build_check_sql(query_name))


class StreamInput:
    """A file-based streaming source that tests populate one batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path, table_name: str):
        folder.mkdir(parents=True, exist_ok=True)
        self.folder, self.table = folder, table_name
        self.stream = stream_folder(spark, str(folder), SCHEMAS[table_name])

    def add(self, rows: Sequence[dict]) -> Path:
        staging_path = self.folder / f".{uuid4().hex}"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        return staging_path.rename(self.folder / f"{uuid4().hex}.parquet")

    def feed(self, start_job: Callable, *batches: Sequence[dict]) -> None:
        """Add each batch and run the job to completion, so the job restarts between batches."""
        for rows in batches:
            self.add(rows)
            queries = start_job(self.stream)
            await_queries(*(queries if isinstance(queries, list) else [queries]))
