"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated with Spark.

A model is stored as additive terms. A character costs ``BASE_BITS``, plus a backoff penalty for
each observed context, minus a reduction for each observed n-gram ending in it. The terms can
therefore be partitioned into any number of shards, and a text's cost summed across them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tallyrail.llm.frames import WorkingTables
from tallyrail.llm.text import flatten_bytes, mix64

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 65_536
BASE_BITS = math.log2(ALPHABET_SIZE)

# The standard discount estimate from n-grams seen once and twice, smoothed to lie inside (0, 1).
_DISCOUNT = "(1 + count_if(n = 1)) / (1 + count_if(n = 1) + 2 * (1 + count_if(n = 2)))"


@dataclass(frozen=True)
class HashTable:
    """Rows of values keyed by sorted 64-bit hashes and looked up by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def add_to(self, sums: np.ndarray, keys: np.ndarray) -> None:
        if len(self.keys):
            indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            sums += self.values.take(indices, 0) * (self.keys[indices] == keys)[:, None]


def suffix_keys(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hashes of the n-grams' suffixes and their contexts, for each length from 1 up."""
    context_hash = np.ones(len(ngrams), np.uint64)
    keys = []
    for length in range(1, ngrams.shape[1] + 1):
        if length > 1:
            context_hash = mix64(context_hash + ngrams[:, -length])
        keys.append((mix64(context_hash + ngrams[:, -1]), context_hash))
    return keys


@dataclass(frozen=True)
class ShardTerms:
    """One language's terms in one shard, as an n-gram table and a context table per length."""

    levels: list[tuple[HashTable, HashTable]]

    @classmethod
    def of(cls, terms: pa.Table, order: int, num_variants: int) -> Self:
        def build_table(length: int, is_context: bool) -> HashTable:
            has_length = pc.equal(pc.binary_length(terms["gram"]), 4 * length)
            selected = terms.filter(
                pc.and_(has_length, pc.equal(terms["is_context"], is_context))
            )
            ngrams = (
                flatten_bytes(selected["gram"].combine_chunks())[0]
                .view(np.uint32)
                .reshape(-1, length)
            )
            keys = suffix_keys(ngrams)[-1][is_context]
            values = (
                pc.list_flatten(selected["bits"]).to_numpy().reshape(-1, num_variants)
            )
            sort_indices = np.argsort(keys)
            return HashTable(keys[sort_indices], values[sort_indices])

        return cls(
            [(build_table(n, False), build_table(n, True)) for n in range(1, order + 1)]
        )

    def bits(self, keys: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return this shard's cost contribution per n-gram and variant, given ``suffix_keys``."""
        sums = np.zeros((len(keys[0][0]), self.levels[0][0].values.shape[1]))
        for (ngram_keys, context_keys), (ngram_table, context_table) in zip(
            keys, self.levels
        ):
            ngram_table.add_to(sums, ngram_keys)
            context_table.add_to(sums, context_keys)
        return sums


@dataclass(frozen=True)
class KneserNey:
    """Models for multiple languages and variants, stored as tables in the shared directory.

    ``terms`` has ``size`` rows (lang, gram, is_context, bits). ``probabilities`` has each counted
    (lang, gram), its ``counts`` and the conditional ``probabilities`` of its last character.

    These statistics are arrays with one element for each of the ``variants``, so query plans,
    generated code and compilation memory do not grow with the number of variants.
    """

    order: int
    variants: list[str]
    terms: DataFrame
    size: int
    probabilities: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, order: int) -> Self:
        """Fit models from distinct (lang, gram) rows, in UTF-32, with a count column per variant.

        Lower-order n-grams use continuation counts: the number of distinct preceding characters.
        In the collected lists and shuffle joins, rows per key are bounded by the alphabet size.
        """
        variants = [name for name in counts.columns if name not in ("lang", "gram")]

        def map_variants(name: str, expression: str) -> Column:
            return expr(
                f"transform(sequence(0, {len(variants) - 1}), v -> {expression}) {name}"
            )

        tables = WorkingTables(counts.sparkSession, "kneser-ney")
        suffix = expr("substring(gram, 5)")
        levels = [counts.select("lang", "gram", array(*variants).alias("counts"))]
        for _ in range(order - 1):
            suffixes = levels[-1].groupBy("lang", suffix.alias("gram"))
            suffixes = suffixes.agg(
                expr("collect_list(transform(counts, n -> n > 0)) as longer")
            )
            continuation_counts = map_variants(
                "counts", "bigint(size(filter(longer, is_seen -> is_seen[v])))"
            )
            levels.append(suffixes.select("lang", "gram", continuation_counts))
        ngrams = tables.save("grams", reduce(DataFrame.unionByName, levels)).selectExpr(
            "*",
            "length(gram) div 4 as length",
            "substring(gram, 1, length(gram) - 4) as context",
        )

        exploded = ngrams.selectExpr("lang", "length", "posexplode(counts) as (v, n)")
        discounts = exploded.groupBy("lang", "length", "v").agg(
            expr(f"{_DISCOUNT} as discount")
        )
        discounts = discounts.groupBy("lang", "length").agg(
            expr("sort_array(collect_list(struct(v, discount))).discount as discounts")
        )
        ngrams_by_context = ngrams.groupBy("lang", "length", "context").agg(
            collect_list(struct("gram", "counts")).alias("followers")
        )
        discount_mass = "discounts[v] * size(filter(followers, f -> f.counts[v] > 0))"
        contexts = (
            ngrams_by_context.join(broadcast(discounts), ["lang", "length"])
            .select(
                "*",
                map_variants(
                    "totals", "aggregate(followers, 0L, (sum, f) -> sum + f.counts[v])"
                ),
            )
            .select(
                "*",
                map_variants(
                    "left_over", f"if(totals[v] > 0, {discount_mass} / totals[v], 1)"
                ),
            )
            .select("*", map_variants("bits", "float(-log2(left_over[v]))"))
        )
        num_terms = "coalesce(sum(1 + size(followers)), 0)"
        contexts, num_terms = tables.save_counting("contexts", contexts, num_terms)
        tables.discard("grams")

        discounted_prob = map_variants(
            "kept", "if(counts[v] > 0, (counts[v] - discounts[v]) / totals[v], 0)"
        )
        backoff_prob = "left_over[v] * lower[v]"
        levels = []
        for length in range(1, order + 1):
            level = contexts.filter(col("length") == length).select(
                "*", inline("followers")
            )
            level = level.select("lang", "gram", "counts", "left_over", discounted_prob)
            if levels:
                lower_order = levels[-1].selectExpr(
                    "lang", "gram as shorter", "probabilities as lower"
                )
                level = level.withColumn("shorter", suffix).join(
                    lower_order, ["lang", "shorter"]
                )
            else:
                level = level.select("*", map_variants("lower", f"1 / {ALPHABET_SIZE}"))
            level = level.select(
                *(
                    "lang",
                    "gram",
                    "counts",
                    map_variants("probabilities", f"kept[v] + {backoff_prob}"),
                ),
                map_variants("bits", f"float(-log2(1 + kept[v] / ({backoff_prob})))"),
            )
            levels.append(tables.save(f"level-{length}", level))

        suffixes = reduce(DataFrame.unionByName, levels)
        ngram_terms = suffixes.selectExpr("lang", "gram", "false as is_context", "bits")
        # Encode each context as an n-gram by appending a placeholder character, which is ignored.
        padded_context = "concat(context, X'00000000') as gram"
        context_terms = contexts.selectExpr(
            "lang", padded_context, "true as is_context", "bits"
        )
        return cls(
            order,
            variants,
            ngram_terms.unionByName(context_terms),
            num_terms,
            levels[-1].drop("bits"),
        )

    def shards(
        self, num_shards: int, languages: list[str], variants: list[str]
    ) -> Iterator[list[ShardTerms]]:
        """Hash-partition the terms into ``num_shards`` shards and collect them one at a time."""
        indices = lit([self.variants.index(variant) for variant in variants])
        terms = self.terms.withColumn(
            "bits", transform(indices, lambda v: col("bits")[v])
        )

        def collect_shard(shard_id: int) -> list[ShardTerms]:
            table = terms.filter(
                pmod(xxhash64("gram"), lit(num_shards)) == shard_id
            ).toArrow()
            parts = (
                table.filter(pc.equal(table["lang"], language))
                for language in languages
            )
            return [ShardTerms.of(part, self.order, len(variants)) for part in parts]

        for shard in map(collect_shard, range(num_shards)):
            # Arrow's pool would otherwise retain the table's memory for the rest of the session.
            pa.default_memory_pool().release_unused()
            yield shard
