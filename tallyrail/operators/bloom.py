"""A blocked Bloom filter stored as a table (Putze, Sanders and Singler, 2007).

Each key sets a few bits within one 64-bit word, and the filter has one row per word. It is built
with an aggregation and probed with a join, so it never has to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

FILTER_SCHEMA = "word bigint, bits bigint"

# Three keys per word and six bits per key give a false positive rate of about 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6


def estimate_word_count(num_keys: int) -> int:
    """Return the number of 64-bit words needed for about ``num_keys`` distinct keys."""
    return num_keys // KEYS_PER_WORD + 1


def build_filter(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a Bloom filter on the ``key`` column in ``FILTER_SCHEMA``, omitting all-zero words."""
    grouped = df.groupBy(_word_index(key, num_words).alias("word"))
    return grouped.agg(bit_or(_bit_mask(key)).alias("bits"))


def probe_filter(
    df: DataFrame, key: str, bloom: DataFrame, num_words: int
) -> DataFrame:
    """Add ``maybe_known`` to rows with distinct keys (rare false positives, no false negatives)."""
    joined = df.withColumn("word", _word_index(key, num_words)).join(
        bloom, "word", "left"
    )
    mask = _bit_mask(key)
    all_bits_set = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.select(*df.columns, all_bits_set.alias("maybe_known"))


def _word_index(key: str, num_words: int) -> Column:
    return expr(f"pmod(xxhash64('word', {key}), {num_words}L)")


def _bit_mask(key: str) -> Column:
    """Build a key's bit mask, taking each bit position from a six-bit slice of one hash."""
    positions = (
        f"int(xxhash64('mask', {key}) >> {6 * n} & 63)" for n in range(BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
