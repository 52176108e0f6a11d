"""Shared Spark helpers for corpus operators: annotation, deduplication and intermediate tables."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrail.llm.text import CHUNK_BYTES, iter_chunks
from tallyrail.session import conf_defaults
from tallyrail.sources.scratch import IterationState

# Takes a chunk's texts and other inputs as keyword arguments; returns one array per output column.
Annotator = Callable[..., dict]

_WRITE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class WorkingTables(IterationState):
    """An operator's intermediate tables, materialised in the cluster's shared directory.

    A step's shuffle files are deleted as soon as its table is written. Joins between materialised
    tables have a plain shuffle on both sides, so adaptive query execution can split skewed keys
    across tasks.
    """

    def save(self, name: str, df: DataFrame) -> DataFrame:
        with conf_defaults(df.sparkSession, _WRITE_CONF):
            return super().save(name, df)


def read_corpus_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def annotate(
    df: DataFrame,
    output_ddl: str,
    annotator_factory: Callable[[], Annotator],
    inputs: dict[str, Column] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` without a shuffle, replacing any with the same names.

    Each task calls ``annotator_factory`` once and passes the annotator chunks holding about
    ``chunk_bytes`` of the first input. Only ``inputs``, by default the text, leave the JVM.
    """
    inputs = inputs or {"texts": whole_text()}
    schema = StructType.fromDDL(output_ddl)
    input_names = list(inputs)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = None
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), input_names[0], chunk_bytes
        ):
            annotator = annotator or annotator_factory()
            outputs = annotator(**{name: chunk[name] for name in input_names})
            yield pa.record_batch(outputs, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    annotate_udf = arrow_udf(annotate_batches, schema).asNondeterministic()
    result_col = f"result_{uuid4().hex}"
    input_struct = struct(*(column.alias(name) for name, column in inputs.items()))
    fields = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, annotate_udf(input_struct))
        .withColumns(fields)
        .drop(result_col)
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate (id, value) rows, dropping null ids and keeping the maximum value per id.

    Ids are nearly always unique, so checking for duplicates first avoids shuffling the values.
    """
    id_col, value_col = df.columns
    df = df.where(col(id_col).isNotNull())
    if df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    return df.groupBy(id_col).agg(F.max(value_col).alias(value_col))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_id``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return deduplicate_by_id(documents.select(doc_id, whole_text().alias("text")))


def literal_rows(
    spark: SparkSession, columns: list[str], rows: list[tuple]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so reading it runs no Python."""
    structs = (
        struct(*(lit(v).alias(name) for name, v in zip(columns, row))) for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
