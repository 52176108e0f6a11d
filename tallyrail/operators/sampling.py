"""Deterministic random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from tallyrail.operators.skew import SPLITS_PER_TASK
from tallyrail.session import get_shuffle_parallelism
from tallyrail.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, adding n as ``group_size``.

    Rows with the lowest hashes of their unique IDs are selected, so the sample does not depend on
    row order or file layout. To avoid sorting a whole stratum, hashes are first counted in bins.
    Only the bins that contribute to the sample are then ranked, each independently.
    """
    bin_bits = (
        one_in * SPLITS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    ).bit_length()
    row_hash = xxhash64(lit(seed), row_id)
    binned = df.withColumns(
        {"_ticket": row_hash, "_bin": shiftright(row_hash, 64 - bin_bits)}
    )

    stratum_window = Window.partitionBy(*strata)
    bins = binned.groupBy(*strata, "_bin").count()
    bins = bins.withColumns(
        {
            "group_size": F.sum("count").over(stratum_window),
            "_before": F.sum("count").over(stratum_window.orderBy("_bin"))
            - col("count"),
        }
    )
    quota_expr = f"(group_size + {one_in - 1}) div {one_in} - _before as _wanted"
    selected_bins = bins.selectExpr(*strata, "_bin", "group_size", quota_expr).filter(
        "_wanted > 0"
    )

    rank = row_number().over(
        Window.partitionBy(*strata, "_bin").orderBy("_ticket", row_id)
    )
    candidates = binned.join(materialize(selected_bins, "bins"), [*strata, "_bin"])
    sampled = candidates.withColumn("_place", rank).filter("_place <= _wanted")
    return sampled.select(*df.columns, "group_size")
