"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers take 16 KiB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch ignores empty strings, which must be counted here.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)
