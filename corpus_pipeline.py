"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last preserve the document schema, so stages can be skipped or reordered. Every stage
returns an empty DataFrame for empty input and processes long texts without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from tallyrail.llm import bpe
from tallyrail.llm.decontamination import mark_contamination
from tallyrail.llm.frames import deduplicate_by_id, read_corpus_table, whole_text
from tallyrail.llm.jaccard import near_duplicate_classes
from tallyrail.llm.language import identify_out_of_fold, train_language_models
from tallyrail.llm.pii import find_personal_data, train_span_model
from tallyrail.sources.scratch import make_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's language labels.

    Null texts, empty texts and texts with no letters are also dropped. Documents with a null
    ``lang`` are classified normally, but if every ``lang`` is null no document can match. Duplicate
    rows get the same result. Predictions are out-of-fold: each document is scored by models that
    were trained on neither it nor its exact duplicates.
    """
    predictions = identify_out_of_fold(
        _wrap_documents(docs), train_language_models(docs), "document.lang"
    )
    return predictions.filter("not rejected").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts never count as duplicates. Rows with a null id are dropped, and rows that
    share an id are deduplicated by keeping the one whose text sorts last.
    """
    clusters = near_duplicate_classes(docs)
    rows = _wrap_documents(docs).selectExpr(
        "document.doc_id", "struct(text, document) as row"
    )
    deduplicated = deduplicate_by_id(rows).select("doc_id", "row.document")
    duplicates = clusters.filter("doc_id != component_id")
    return deduplicated.join(duplicates, "doc_id", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Null and empty texts never match. Duplicate rows get the same result.
    """
    flagged = mark_contamination(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("not contaminated").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for masked texts.

    No rows are dropped. Rows with no PII or a null text are unchanged.
    """
    detections = find_personal_data(_wrap_documents(docs), train_span_model(docs))
    masked = col("document").withField("text", col("masked_text"))
    if "n_chars" in docs.columns:
        length = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withField("n_chars", length)
    document = when(size("spans") > 0, masked).otherwise(col("document"))
    return detections.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trips`` (whether the ids decode to the text).

    No rows are dropped, and null and empty texts have no tokens. Existing columns with these names
    are overwritten.
    """
    encoded = bpe.encode(
        _wrap_documents(docs), outputs=("n_tokens", "token_ids", "decoded")
    )
    round_trips = (col("decoded") == whole_text().cast("binary")).alias("round_trips")
    document = col("document").dropFields("n_tokens", "token_ids", "round_trips")
    return encoded.withColumn("document", document).select(
        "document.*", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to ``<output>/<stage>``.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))
