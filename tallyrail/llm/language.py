"""Language identification using the cross-entropy of per-language character n-gram models."""

import math
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, pmod, xxhash64

from tallyrail.llm.frames import WorkingTables, annotate, whole_text
from tallyrail.llm.kneser_ney import BASE_BITS, KneserNey, suffix_keys
from tallyrail.llm.text import (
    SPACE,
    as_lists,
    lengths_to_bounds,
    iter_chunks,
    split_bytes,
    hash_ngrams,
    map_characters,
    concat_ranges,
)

UNDETERMINED = "und"

# More distinct labels than this are treated as an input error, such as passing an id column.
MAX_LANGUAGES = 2_000

# Texts are hashed into this many folds, each scored by models trained on the other folds.
CALIBRATION_FOLDS = 10

# At this text length, cross-entropy has about twice the variance it has for a very long text.
STABLE_TEXT_LENGTH = 200

# Lower bound on the surprise threshold in bits, however similar the calibration texts are.
MIN_SURPRISE_THRESHOLD = 1.0

# Model variants that each hold out one fold. The "whole" variant uses all of a language's texts.
_OUT_OF_FOLD_VARIANTS = [f"without_{fold}" for fold in range(CALIBRATION_FOLDS)]

_COLUMNS = "lang_pred string, score double, cross_entropy double, surprise double, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """Trained per-language models and their baseline bits per character (``usual_bits``)."""

    languages: list[str]
    models: KneserNey
    shards: int
    usual_bits: np.ndarray
    surprise_limit: float = math.inf
    sent: dict[tuple[str, ...], list[Broadcast]] = field(
        default_factory=dict, repr=False
    )

    def broadcasts(self, variants: list[str]) -> Iterable[Broadcast]:
        """Broadcast shards lazily. A single-shard model is cached so later scans can reuse it."""
        sc = self.models.terms.sparkSession.sparkContext
        shards = map(
            sc.broadcast, self.models.shards(self.shards, self.languages, variants)
        )
        if self.shards == 1 and tuple(variants) not in self.sent:
            self.sent[tuple(variants)] = list(shards)
        return self.sent.get(tuple(variants), shards)


def train_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    shard_ngrams: int = 1_000_000,
) -> LanguageModels:
    """Train a Kneser-Ney model on the ``text`` of each ``lang`` and calibrate rejection.

    Letters are lower-cased, and each run of non-letters collapses to one space. N-gram counts are
    pre-aggregated per task, so even a heavily skewed language shuffles only its distinct n-grams.
    No n-grams are pruned. Models are stored in the shared directory, then collected and broadcast
    in shards of about ``shard_ngrams`` n-grams. The number of shards does not affect the results.

    Every text is then scored out of fold to get each language's baseline cross-entropy. The
    ``surprise`` threshold is set to reject at most ``false_rejection_rate`` of the texts, excluding
    extreme outliers, which are assumed to be in another language. A language whose texts all fall
    in one fold cannot be calibrated and never rejects a text.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are counted every time.
    """
    train_df = labelled_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), whole_text().alias("text")
    )
    tables = WorkingTables(train_df.sparkSession, "language-counts")
    counts_df = tables.save(
        "counts", _count_ngrams(train_df.withColumn("fold", _text_fold()), order)
    )
    languages_df = counts_df.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in languages_df.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    fitted = KneserNey.fit(counts_df, order)
    num_shards = max(1, math.ceil(fitted.size / shard_ngrams))
    models = LanguageModels(
        languages, fitted, num_shards, _compute_baseline_bits(fitted, languages)
    )
    tables.discard("counts")

    scored_df = identify_out_of_fold(train_df, models)
    return replace(
        models,
        surprise_limit=_calibrate_surprise_threshold(scored_df, false_rejection_rate),
    )


def identify_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy``, ``surprise`` and ``rejected`` to documents.

    The prediction is the language with the lowest cross-entropy (bits per character) over the whole
    ``text``, with ties broken by name. ``score`` is its probability among the trained languages.
    ``surprise`` is the cross-entropy above that language's baseline, scaled down for short texts.
    A text above the calibrated threshold is ``rejected`` as matching no trained language.

    A text that is null or has no letters is rejected as ``und`` with score 0, as is every text if
    no language was trained. All rows are preserved, including duplicates, without a shuffle.
    Existing columns with the output names are overwritten. Documents are scanned once per shard.
    """
    return _identify(documents, models, ["whole"], lit(0))


def identify_out_of_fold(
    documents: DataFrame, models: LanguageModels, label_col: str = "lang"
) -> DataFrame:
    """Like ``identify_language``, but for the documents the models were trained on.

    Each text is scored with its fold held out, which prevents leakage from it or its duplicates.

    A language with too few texts to calibrate cannot validate its own texts or any others. A text
    whose ``label_col`` names such a language keeps that label, and any other labelled text can only
    be assigned a calibrated language.
    """
    return _identify(
        documents,
        models,
        _OUT_OF_FOLD_VARIANTS,
        _text_fold(),
        labels=col(label_col).cast("string"),
    )


def _identify(
    documents: DataFrame,
    models: LanguageModels,
    variants: list[str],
    variant_index: Column,
    **extra_inputs: Column,
) -> DataFrame:
    """Classify each text with the model variant at ``variant_index``, one shard at a time."""
    spark = documents.sparkSession
    partial_sums_col = f"bits_{uuid4().hex}"
    tables = WorkingTables(spark, "language-scores")
    inputs = {"texts": whole_text(), "choices": variant_index}
    for shard_index, shard in enumerate(models.broadcasts(variants)):
        scorer = _ShardScorer(models.models.order, len(variants), shard)
        if shard_index < models.shards - 1:
            accumulate = partial(scorer.carry, partial_sums_col)
            partial_sums_df = annotate(
                documents,
                f"{partial_sums_col} array<double>",
                lambda f=accumulate: f,
                inputs,
            )
            documents = tables.save("summed", partial_sums_df)
            inputs = inputs | {"earlier": col(partial_sums_col)}
    predict = partial(
        scorer.judge, models.languages, models.usual_bits, models.surprise_limit
    )
    return annotate(documents, _COLUMNS, lambda: predict, inputs | extra_inputs).drop(
        partial_sums_col
    )


@dataclass(frozen=True)
class _ShardScorer:
    """Adds one shard's terms to the running bit totals for each text and language."""

    order: int
    variants: int
    shard: Broadcast

    def carry(self, output_col: str, **inputs: pa.Array) -> dict:
        bits, _ = self._bits(**inputs)
        return {
            output_col: as_lists(
                len(bits) * np.arange(bits.shape[1] + 1), bits.T.ravel()
            )
        }

    def judge(
        self,
        languages: list[str],
        baseline_bits: np.ndarray,
        limit: float,
        labels: pa.Array | None = None,
        **inputs: pa.Array,
    ) -> dict:
        texts = inputs["texts"]
        is_undetermined = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits, lengths = self._bits(**inputs)
        if not languages:
            is_undetermined = np.ones(len(texts), bool)
            bits = np.zeros((1, len(texts)))
        elif labels is not None:
            bits = np.where(
                _build_candidate_mask(labels, languages, baseline_bits), bits, np.inf
            )

        best_indices = np.where(is_undetermined, -1, bits.argmin(0))
        lengths = lengths.clip(1)
        cross_entropy = BASE_BITS + bits.min(0) / lengths
        excess_bits = cross_entropy - np.append(baseline_bits, np.nan)[best_indices]
        surprise = excess_bits / np.sqrt(1 + STABLE_TEXT_LENGTH / lengths)
        return {
            "lang_pred": np.array([*languages, UNDETERMINED], object)[best_indices],
            "score": np.where(
                is_undetermined, 0, 1 / np.exp2(bits.min(0) - bits).sum(0)
            ),
            "cross_entropy": pa.array(cross_entropy, mask=is_undetermined),
            "surprise": pa.array(surprise, mask=np.isnan(surprise)),
            "rejected": is_undetermined | (surprise > limit),
        }

    def _bits(
        self, texts: pa.Array, choices: pa.Array, earlier: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the running bit totals per language and text, along with the text lengths."""
        ngrams = _NGrams.of(texts, self.order)
        keys = suffix_keys(ngrams.distinct)
        lengths = np.diff(ngrams.bounds)
        flat_indices = ngrams.numbers * self.variants + np.repeat(
            choices.to_numpy(), lengths
        )
        bits = np.zeros((len(self.shard.value), len(texts)))
        for lang_index, terms in enumerate(self.shard.value):
            bits[lang_index] = ngrams.sum_per_text(
                terms.bits(keys).ravel()[flat_indices]
            )
        if earlier is not None:
            bits += earlier.flatten().to_numpy().reshape(len(texts), -1).T
        return bits, lengths


@dataclass(frozen=True)
class _NGrams:
    """The n-grams ending at each character, dictionary-encoded as indices into ``distinct``."""

    distinct: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        padded_texts = [" " * (order - 1) + text + " " for text in texts.to_pylist()]
        symbols = map_characters(padded_texts, _fold, np.uint32)
        starts = lengths_to_bounds([len(text) for text in padded_texts])[:-1]
        keep_mask = symbols != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        # Keep the leading padding as context for each text's first characters.
        keep_mask[starts[:, None] + np.arange(order - 1)] = True
        symbols = symbols[keep_mask]

        offsets = concat_ranges(lengths_to_bounds(lengths + order - 1)[:-1], lengths)
        hashes = hash_ngrams(symbols.astype(np.uint64), range(order))[offsets]
        encoded = pa.array(hashes).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        offset_by_id = np.zeros(len(encoded.dictionary), np.intp)
        offset_by_id[ngram_ids] = offsets
        return cls(
            symbols[offset_by_id[:, None] + np.arange(order)],
            ngram_ids,
            lengths_to_bounds(lengths),
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.bounds) - 1)
        is_nonempty = np.diff(self.bounds) > 0
        sums[is_nonempty] = np.add.reduceat(values, self.bounds[:-1][is_nonempty])
        return sums


def _fold(character: str) -> int:
    is_letter_or_mark = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_letter_or_mark else SPACE


def _build_candidate_mask(
    labels: pa.Array, languages: list[str], baseline_bits: np.ndarray
) -> np.ndarray:
    """Return a (language, text) mask of the predictions ``identify_out_of_fold`` allows."""
    is_uncalibrated = np.isnan(baseline_bits)
    label_indices = (
        pc.index_in(labels, pa.array(languages, labels.type)).fill_null(-1).to_numpy()
    )
    matches_label = np.arange(len(languages))[:, None] == label_indices
    return (label_indices < 0) | np.where(
        is_uncalibrated[label_indices], matches_label, ~is_uncalibrated[:, None]
    )


def _text_fold() -> Column:
    return pmod(xxhash64(whole_text()), lit(CALIBRATION_FOLDS))


def _count_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Count each (lang, gram) over all texts, and with each fold held out."""
    fold_cols = [f"fold_{fold}" for fold in range(CALIBRATION_FOLDS)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                chunk_counts = pa.Table.from_batches(
                    _count_chunks(lang_batch, order, fold_cols)
                )
                sums = chunk_counts.group_by("gram", use_threads=False).aggregate(
                    [(fold_col, "sum") for fold_col in fold_cols]
                )
                yield from sums.append_column(
                    "lang", pa.repeat(language, len(sums))
                ).to_batches()

    fold_schema = ", ".join(f"{fold_col}_sum long" for fold_col in fold_cols)
    partial_counts_df = df.mapInArrow(
        count_partition, f"gram binary, {fold_schema}, lang string"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        *(F.sum(f"{c}_sum").alias(c) for c in fold_cols)
    )
    out_of_fold_exprs = (
        f"whole - {fold_col} as {name}"
        for name, fold_col in zip(_OUT_OF_FOLD_VARIANTS, fold_cols)
    )
    total_count = expr(" + ".join(fold_cols))
    return counts_df.withColumn("whole", total_count).selectExpr(
        "lang", "gram", "whole", *out_of_fold_exprs
    )


def _count_chunks(
    batch: pa.RecordBatch, order: int, fold_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks([batch], "text"):
        ngrams = _NGrams.of(chunk["text"], order)
        num_distinct = len(ngrams.distinct)
        flat_indices = (
            np.repeat(chunk["fold"].to_numpy() * num_distinct, np.diff(ngrams.bounds))
            + ngrams.numbers
        )
        counts = np.bincount(
            flat_indices, minlength=len(fold_cols) * num_distinct
        ).reshape(len(fold_cols), num_distinct)
        packed = ngrams.distinct.ravel().view(np.uint8)
        ngram_bytes = split_bytes(packed, 4 * order * np.arange(num_distinct + 1)).cast(
            pa.binary()
        )
        yield pa.record_batch({"gram": ngram_bytes, **dict(zip(fold_cols, counts))})


def _compute_baseline_bits(fitted: KneserNey, languages: list[str]) -> np.ndarray:
    """Compute each language's mean out-of-fold cross-entropy, in bits per character.

    This is NaN for a language whose texts all fall in one fold, as no model is left to score them.
    """
    held_out_counts = (
        f"transform(counts, n -> counts[{fitted.variants.index('whole')}] - n)"
    )
    folds_df = fitted.probabilities.selectExpr(
        "*", f"posexplode({held_out_counts}) as (v, aside)"
    )
    means_df = (
        folds_df.filter("aside > 0")
        .groupBy("lang")
        .agg(
            expr("sum(-aside * log2(probabilities[v])) / sum(aside)"),
            expr("min(v) < max(v) as spans_folds"),
        )
    )
    baselines = dict(means_df.filter("spans_folds").drop("spans_folds").collect())
    return np.array([baselines.get(language, np.nan) for language in languages])


def _calibrate_surprise_threshold(
    scored_df: DataFrame, false_rejection_rate: float
) -> float:
    """Return the lowest threshold, in 0.01-bit steps, that satisfies ``false_rejection_rate``.

    Texts in other languages would inflate the threshold, so outliers more than
    ``MIN_SURPRISE_THRESHOLD`` above Tukey's outer fence (Q3 + 3 * IQR) are excluded.
    """
    buckets_df = scored_df.select(ceil(100 * col("surprise")).alias("step")).dropna()
    histogram = sorted(buckets_df.groupBy("step").count().collect(), reverse=True)
    if not histogram:
        return math.inf
    values, weights = zip(*histogram)
    q1, q3 = np.quantile(values, [0.25, 0.75], weights=weights, method="inverted_cdf")
    outlier_cutoff = q3 + 3 * (q3 - q1) + 100 * MIN_SURPRISE_THRESHOLD
    histogram = [
        (bucket, count) for bucket, count in histogram if bucket <= outlier_cutoff
    ]
    rejection_budget = false_rejection_rate * sum(count for _, count in histogram)
    for bucket, count in histogram:
        rejection_budget -= count
        if rejection_budget < 0:
            return max(bucket / 100, MIN_SURPRISE_THRESHOLD)
    return math.inf
