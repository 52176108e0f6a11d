"""Queries that run the corpus operators on a directory of tables, hashing text and list outputs.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallyrail.llm import bpe
from tallyrail.llm.decontamination import mark_contamination
from tallyrail.llm.frames import literal_rows, read_corpus_table
from tallyrail.llm.jaccard import near_duplicate_classes
from tallyrail.llm.language import identify_language, train_language_models
from tallyrail.llm.pii import PATTERNS, find_personal_data, train_span_model
from tallyrail.llm.search import quantise, top_k
from tallyrail.llm.substrings import remove_duplicate_substrings
from tallyrail.llm.toxicity import score_toxicity, train_toxicity_model
from tallyrail.llm.urls import filter_urls

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(
    spark: SparkSession, tables_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, based on ``URL_RULES`` and the page's aliases."""
    rules = literal_rows(spark, ["verdict", "host", "path"], URL_RULES)
    verdicts_df = filter_urls(
        read_corpus_table(spark, tables_dir, "pages"), rules, redirects
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by integer inner product."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, and all its spans as a string."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    pii_df = find_personal_data(documents, train_span_model(documents))

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fifth from training."""
    documents = read_corpus_table(spark, tables_dir, "documents").withColumn(
        "held_out", _fold(5) == 0
    )
    models = train_language_models(documents.filter("not held_out"))
    return identify_language(documents, models).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "surprise",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    contamination_df = mark_contamination(
        read_corpus_table(spark, tables_dir, "documents"),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) as n_items"),
        *("sha2(array_join(item_ids, ','), 256) as items_sha256", "contaminated"),
        "array_join(transform(hits, hit -> concat_ws(':', hit.start, hit.end)), ',') as spans",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word sequence, and hash the rest."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus_table(spark, tables_dir, "documents"), keep_spacing=False
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) as kept_sha256"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third's labels from training."""
    is_held_out = _fold(3) == 1
    documents = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out)
    scored_df = score_toxicity(
        documents, train_toxicity_model(documents, labels), threshold=0.7
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    return bpe.encode(
        documents, outputs=("n_tokens", "packed_ids", "decoded")
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
