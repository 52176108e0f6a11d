"""Exact top-k inner-product search using score-at-a-time traversal of impact-ordered indexes.

Postings are ordered as in Anh and Moffat, "Pruned query evaluation using pre-computed impacts"
(2006), extended with signed impacts and an early termination rule that never drops a result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tallyrail.llm.frames import deduplicate_by_id
from tallyrail.llm.text import list_bounds, run_starts
from tallyrail.session import get_shuffle_parallelism

# Magnitudes are quantised into this many impact levels per dimension and sign.
IMPACT_LEVELS = 16

# Number of early termination checks per query, evenly spaced over its postings.
PROOF_ATTEMPTS = 8

# A query terminates early once at most this fraction of a shard can still reach the top k.
RESCORED_SHARE = 0.02

# Minimum number of queries needed to amortise the cost of indexing a shard.
LEAST_BLOCK_ROWS = 64

# Maximum tasks per shuffle partition. (block, shard) pairs are small but compute-heavy, so they
# are assigned to tasks round-robin rather than by size.
TASKS_PER_SLOT = 16


def quantise(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or return null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as (query_id, rank, vec_id, score).

    Both DataFrames need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by ascending id. If there are fewer than ``k`` candidates, all are returned. With
    ``exclude_self``, a query never matches the candidate with the same id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Short and empty vectors are zero-padded. If either input is empty, so is the
    result. The job fails if components are large enough that a score could overflow 64 bits.

    Shards of about ``shard_rows`` candidates are cogrouped with blocks of up to about
    ``block_rows`` queries. Each shard is shuffled and indexed once per block, so smaller blocks are
    only used when task slots would be idle. Both sides are hash-partitioned by id, so duplicate
    vectors do not cause skew. Nothing is broadcast or collected.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    parallelism = get_shuffle_parallelism(candidates.sparkSession)
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_queries = queries.count()
    num_blocks = max(
        1,
        math.ceil(num_queries / block_rows),
        min(parallelism // num_shards, num_queries // LEAST_BLOCK_ROWS),
    )
    num_tasks = min(num_blocks * num_shards, TASKS_PER_SLOT * parallelism)

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, pmod(F.hash("vec_id"), lit(num_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        task_id = expr(f"int((block * {num_shards}L + shard) % {num_tasks})")
        partitioned_df = replicated_df.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        return partitioned_df.groupBy("task", "block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    cogrouped = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(replicate_and_group(candidates, "shard", num_shards, "block", num_blocks))
    hits_df = cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = hits_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class ImpactIndex:
    """Inverted index of matrix rows, with a postings segment per dimension, sign and impact level."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions].astype(float)
        self._peak = np.abs(values).max(initial=1)
        levels = np.sign(values) * np.ceil(np.abs(values) * IMPACT_LEVELS / self._peak)
        segment_keys = dimensions * 4 * IMPACT_LEVELS + levels.astype(int)
        order = np.argsort(segment_keys, kind="stable")
        starts = np.flatnonzero(run_starts(segment_keys[order]))
        low, high = (
            ufunc.reduceat(values[order], starts) for ufunc in (np.minimum, np.maximum)
        )

        self._postings = np.split(rows[order], starts[1:])
        self._sizes = np.diff(starts, append=len(order))
        self._dimensions = dimensions[order][starts]
        self._impacts = (low + high) / 2
        self._errors = (high - low) / 2
        self.postings_read = 0

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and exact scores, breaking ties by lowest index."""
        if np.abs(query.astype(float)).sum() * self._peak >= 2.0**63:
            raise OverflowError(
                "the vectors' components are too large for 64-bit scores"
            )
        candidates = self._possible_members(query, min(k, len(self._vectors)))
        scores = self._vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_indices], scores[top_indices]

    def _possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Accumulate segments by descending impact until few top-``k`` candidates remain."""
        weights = query[self._dimensions]
        impacts = weights * self._impacts
        errors = np.abs(weights) * self._errors
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        check_offsets = (
            np.arange(1, PROOF_ATTEMPTS) * self._sizes[order].sum() / PROOF_ATTEMPTS
        )
        # Per-segment upper bound on the difference between a row's exact and partial scores.
        error_bounds = np.abs(impacts) + errors
        tolerance = 1e-9 * error_bounds.sum()
        partial_scores = np.zeros(len(self._vectors))
        candidates = np.arange(k)

        for segments in np.split(
            order, np.searchsorted(np.cumsum(self._sizes[order]), check_offsets)
        ):
            if not len(segments):
                continue
            rows = np.concatenate(
                [self._postings[segment] for segment in segments.tolist()]
            )
            np.add.at(
                partial_scores,
                rows,
                np.repeat(impacts[segments], self._sizes[segments]),
            )
            self.postings_read += len(rows)
            error_bounds[segments] = errors[segments]

            # A row belongs to at most one segment per dimension.
            max_errors = np.zeros(len(query))
            np.maximum.at(max_errors, self._dimensions, error_bounds)
            top_rows = np.argpartition(partial_scores, -k)[-k:]
            threshold = (self._vectors[top_rows] @ query).min()
            is_candidate = partial_scores >= threshold - max_errors.sum() - tolerance
            candidates = np.flatnonzero(is_candidate)
            if len(candidates) <= k + RESCORED_SHARE * len(partial_scores):
                break
        return candidates


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) as vec_id", "cast(vector as array<bigint>) as vector"
    )
    return deduplicate_by_id(typed_df.filter(forall("vector", lambda x: x.isNotNull())))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        combined = pa.concat_tables([shard, block], promote_options="permissive")
        vectors = _to_matrix(combined["vector"].combine_chunks())
        index = ImpactIndex(vectors[: len(ids)])
        for query_id, query in zip(block["vec_id"].to_numpy(), vectors[len(ids) :]):
            drop_self_match = exclude_self and query_id in ids
            rows, scores = index.search(query, k + drop_self_match)
            hits = np.stack([np.full(len(rows), query_id), ids[rows], scores])
            results.append(hits[:, ids[rows] != query_id] if drop_self_match else hits)
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = np.diff(list_bounds(vectors))
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
