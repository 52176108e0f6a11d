"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyrail.operators import ordered
from tallyrail.operators.ordered import OrderedGroups
from tallyrail.operators.skew import (
    SALT,
    SkewAwareJoiner,
    IterativeJoiner,
    SkewProfile,
    fits_broadcast,
    join_skewed,
    join_keyed,
)
from tests.support import LONG_MAX, as_dict, as_multiset


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


@pytest.fixture(scope="module")
def crowded():
    """Return skewed (id, key, time, value) rows: half share a key, and half of those a time."""
    rng = Random(0)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(200)}"]),
            rng.choice([500, rng.choice([rng.randrange(1000)] * 20 + [LONG_MAX - 1])]),
            rng.choice([None, *range(-9, 10)]),
        )
        for row_id in range(2400)
    ]


def test_running_aggregates_match_brute_force(spark, crowded):
    groups = OrderedGroups.of(
        table(spark, crowded, "id", "k", "t", "v"), ["k"], "t", "id"
    )
    aggregated = groups.measure(
        through=ordered.running_sum("v"),
        peak=ordered.running_max("v"),
        earlier=ordered.preceding_max("v"),
        whole=ordered.group_sum("v"),
    )
    expected = {}
    for row_id, key, time, _ in crowded:
        group = [(t, v) for _, k, t, v in crowded if k == key and v is not None]
        frame_values = [v for t, v in group if t <= time]
        expected[row_id] = (
            sum(frame_values) if frame_values else None,
            max(frame_values, default=None),
            max((v for t, v in group if t < time), default=None),
            sum(v for _, v in group) if group else None,
        )
    assert (
        as_dict(aggregated.rows, "id", "through", "peak", "earlier", "whole")
        == expected
    )


@pytest.mark.parametrize("first_id", [-1000, 2**60, -LONG_MAX])
def test_previous_value_crosses_slices_for_any_id_range(spark, crowded, first_id):
    rows = [(first_id + row_id, key, time) for row_id, key, time, _ in crowded]
    groups = OrderedGroups.of(table(spark, rows, "id", "k", "t"), ["k"], "id")
    expected, last_time_by_key = {}, {}
    for row_id, key, time in rows:
        expected[row_id], last_time_by_key[key] = last_time_by_key.get(key), time
    assert (
        as_dict(groups.measure(before=ordered.previous_value("t")).rows, "id", "before")
        == expected
    )


def test_medians_are_exact(spark, crowded):
    df = table(spark, crowded, "id", "k", "t").withColumn("weight", lit(1))
    expected = {}
    for key in {row[1] for row in crowded}:
        values = sorted(t for _, k, t, _ in crowded if k == key)
        expected[key] = (len(values), values[(len(values) - 1) // 2])
    assert as_dict(ordered.lower_medians(df, ["k"], "t", "weight", "id")) == expected


def test_hot_key_window_partitions_stay_small_despite_ties(spark, crowded):
    groups = OrderedGroups.of(table(spark, crowded, "id", "k", "t"), ["k"], "t", "id")
    partition_sizes = as_multiset(groups.sliced.drop("id", "t"))
    assert max(partition_sizes.values()) < len(crowded) / 16


def test_only_hot_keys_are_salted(spark, crowded):
    df = table(spark, crowded, "id", "k")
    bucket_sizes = as_multiset(SkewProfile.of(df, ["k"]).spread(df, ["id"]), "k", SALT)
    assert {key for key, salt in bucket_sizes if salt} == {"hot", "warm"}
    assert max(bucket_sizes.values()) < len(crowded) / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, crowded, how):
    df = table(spark, crowded + [(-n, None) for n in range(1, 500)], "id", "k")
    labels_df = table(spark, [("hot", 1), ("cold7", 2), ("unused", 3)], "k", "label")
    assert not fits_broadcast(labels_df)
    joined_df = join_keyed(df, labels_df, ["k"], how, row_id=["id"])
    assert as_multiset(joined_df) == as_multiset(df.join(labels_df, "k", how))


def test_join_with_both_sides_skewed_matches_unsalted_join(
    spark, no_broadcast, crowded
):
    left_df = table(
        spark, crowded[:150] + [(-n, "left") for n in range(1, 99)], "a", "k"
    )
    right_df = table(spark, crowded[150:300] + [(-1, "left")], "b", "k")
    joined_df = join_skewed(
        SkewAwareJoiner(left_df, ["k"], ["a"]), SkewAwareJoiner(right_df, ["k"], ["b"])
    )
    assert as_multiset(joined_df) == as_multiset(left_df.join(right_df, "k"))


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**10))


def test_empty_input(spark):
    df = spark.range(0).selectExpr("id", "'k' as k")
    groups = OrderedGroups.of(df, ["k"], "id").measure(total=ordered.running_sum("id"))
    assert as_multiset(groups.rows) == Counter()


def test_iterative_joiner_shuffles_only_lookup_and_unpersists_on_exit(
    spark, crowded, no_broadcast, capsys
):
    df = table(spark, crowded, "id", "key", "time", "value")
    labels = {"hot": 1, "cold7": 2}
    with IterativeJoiner(df, ["key"], ["id"]) as joiner:
        first_df = joiner.join(table(spark, labels.items(), "key", "label"), "left")
        assert as_dict(first_df, "id", "label") == {
            row[0]: labels.get(row[1]) for row in crowded
        }
        second_df = joiner.join(table(spark, [("warm", 3), ("hot", 4)], "key", "label"))
        second_df.explain()
        plan = capsys.readouterr().out
        assert "InMemoryTableScan" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
    second_df.select("label").explain()
    assert "InMemoryTableScan" not in capsys.readouterr().out
