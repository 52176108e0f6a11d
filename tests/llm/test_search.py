import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyrail.llm.queries import nearest_vectors
from tallyrail.llm.search import ImpactIndex, quantise, top_k
from tests.llm.support import run_sql_sorted, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize("spread", [0, 1, 3, 200, 10**8])
def test_index_search_matches_brute_force(spread):
    rng = np.random.default_rng(spread)
    for n_rows in (1, 7, 900):
        vectors = rng.integers(-spread, spread + 1, (n_rows, 12))
        vectors[::3] = vectors[0]
        index = ImpactIndex(vectors)
        for query in [
            *rng.integers(-spread, spread + 1, (20, 12)),
            np.zeros(12, np.int64),
        ]:
            expected_ids = np.argsort(-(vectors @ query), kind="stable")[:5]
            actual_ids, scores = index.search(query, 5)
            assert (actual_ids.tolist(), scores.tolist()) == (
                list(expected_ids),
                list(vectors[expected_ids] @ query),
            )


def test_search_terminates_early_once_top_k_is_guaranteed():
    vectors = (np.random.default_rng(0).standard_t(5, (5000, 32)) * 30).astype(np.int64)
    index = ImpactIndex(vectors)
    index.search(vectors[0] ** 3, 5)
    assert 0 < index.postings_read < 0.7 * np.count_nonzero(vectors)


def test_raises_when_scores_overflow_int64():
    with pytest.raises(OverflowError):
        ImpactIndex(np.array([[2**40]])).search(np.array([2**40]), 1)


def test_sharding_and_blocking_do_not_affect_results(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (120, 4))
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, 120, 10):
        candidates = sorted(
            (-vectors[n] @ vectors[query_id], n) for n in range(120) if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(candidates[:5], 1)
        ]
    neighbours_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, shard_rows=25, block_rows=5
    )
    assert sorted(neighbours_df.collect()) == expected


def test_handles_edge_case_rows(spark):
    embeddings = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark, "vec_id long, embedding array<float>, score int, shard int", embeddings
    )
    vectors_df = vectors_df.withColumn("vector", quantise(col("embedding")))
    assert vectors_df.first().vector == [256, -1]
    neighbours_df = top_k(vectors_df.filter("vec_id in (0, 3, 5)"), vectors_df)
    assert sorted(neighbours_df.collect()) == [(0, 1, 1, 256 * 128), (0, 2, 2, 0)]
    assert (
        top_k(vectors_df, vectors_df.limit(0)).collect()
        == top_k(vectors_df.limit(0), vectors_df).collect()
        == []
    )


def test_recorded_embedding_neighbours_match_reference_sql(spark, recorded):
    neighbours_df = nearest_vectors(spark, recorded)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(neighbours_df.collect()) == run_sql_sorted(
        recorded, "embeddings", "nearest_vectors"
    )
