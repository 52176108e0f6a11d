"""Builders for small test corpora. All texts in these tests are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrail.check_sql import build_check_sql


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, so results must be merged across tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(2)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def generate_text(
    rng: Random, num_words: int, syllables: str = "ba ko mi ru te sa lo ne di vu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_column_by_key(tables: str, table_name: str, column: str = "text") -> dict:
    """Read a column of a recorded table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{tables}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))
    )


def run_sql_sorted(tables: str, table_name: str, statement: str) -> list[tuple]:
    """Run one of the library's SQL statements in-process with DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/{table_name}.parquet").create_view(
            table_name
        )
        return sorted(connection.sql(build_check_sql(statement)).fetchall())
