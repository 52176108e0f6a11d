"""Build word shingle sets for documents, keeping only what a similarity join needs.

A shingle that occurs in only one document can never match, so it only contributes to that
document's set size. Shared shingles are kept, ordered by their document frequency in the corpus.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallyrail.llm.frames import WorkingTables
from tallyrail.llm.text import (
    Words,
    lengths_to_bounds,
    iter_chunks,
    hash_ngrams,
    run_starts,
    mix64,
)
from tallyrail.session import get_shuffle_parallelism

# Number of most frequent shingles to count up front, so that hot keys do not skew any one task.
HOT_SHINGLES = 100_000

# Target number of shingles per bucket when counting the remaining shingles.
BUCKET_SHINGLES = 1_000_000

# Maximum number of buckets a task writes to, which keeps its packed blocks large. More buckets
# require extra shuffle rounds; two rounds are enough for a few hundred terabytes.
FAN_OUT = 10_000

# Bytes of text to shingle per batch before counting or partitioning into buckets.
BATCH_BYTES = 8 << 20

# Each row holds either document stats (doc_id, size, digest) or a shingle count (shingle, count).
_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "size": "int64",
        "digest": "binary",
        "shingle": "int64",
        "count": "int64",
    }
)


def build_shingle_sets(
    texts: DataFrame, length: int, tables: WorkingTables
) -> tuple[DataFrame, DataFrame]:
    """Return the ``members`` and ``sets`` DataFrames for ``texts`` (doc_id, text).

    ``members`` maps each ``doc_id`` to its set ``size`` and its ``representative``, the smallest id
    with the same non-empty set. ``sets`` has one row per representative that shares a shingle with
    another document, with its ``size`` and its ``shared`` (count, shingle) structs, rarest first.
    """
    stats = texts.mapInArrow(
        partial(_compute_shingle_stats, length=length),
        from_arrow_schema(_SHINGLE_STATS_SCHEMA),
    )
    stats, total_shingles = tables.save_counting(
        "census", stats, "coalesce(sum(size), 0)"
    )
    doc_stats = stats.where("doc_id is not null")
    by_digest = doc_stats.groupBy("digest")
    groups = by_digest.agg(F.min("doc_id").alias("least"), count("*").alias("copies"))
    members = doc_stats.join(
        tables.save("copies", groups.where("copies > 1")), "digest", "left"
    )
    representative_expr = (
        "if(size > 0 and least is not null, least, doc_id) as representative"
    )
    members = tables.save(
        "members", members.selectExpr("doc_id", "size", representative_expr)
    )

    frequent = (
        stats.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("count").alias("n"))
    )
    hot = frequent.orderBy(desc("n"), "shingle").limit(HOT_SHINGLES).toArrow()
    num_buckets = max(
        4 * get_shuffle_parallelism(texts.sparkSession),
        math.ceil(total_shingles / BUCKET_SHINGLES),
    )
    counts = tables.save(
        "counted",
        _ShingleCounter.among(num_buckets, hot).shared_shingles(texts, length),
    )
    tables.discard("census", "copies")

    representatives = members.where("doc_id = representative").select("doc_id", "size")
    rarest_first = sort_array(collect_list(struct("count", "shingle"))).alias("shared")
    sets = (
        counts.join(representatives, "doc_id")
        .groupBy("doc_id", "size")
        .agg(rarest_first)
    )
    return members, sets


def hash_shingles(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``length`` is treated as a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, range(length)).view(np.int64)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if 0 < end - start < length:
            sets.append(
                hash_ngrams(hashes[start:end], range(end - start)).view(np.int64)
            )
        else:
            sorted_ngrams = np.sort(ngrams[start : max(end - length + 1, start)])
            sets.append(sorted_ngrams[run_starts(sorted_ngrams)])
    return sets


def _iter_shingle_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in iter_chunks(batches, "text", BATCH_BYTES):
        parts = (
            hash_shingles(chunk["text"], length)
            for chunk in iter_chunks([batch], "text")
        )
        yield batch["doc_id"].to_numpy(), [
            shingles for part in parts for shingles in part
        ]


def _compute_shingle_stats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size and digest, and counts of each batch's frequent shingles."""
    for doc_ids, sets in _iter_shingle_batches(batches, length):
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        for columns in (
            {"doc_id": doc_ids, "size": sizes, "digest": digests},
            {"shingle": shingles[counts > 2], "count": counts[counts > 2]},
        ):
            nulls = dict.fromkeys(
                _SHINGLE_STATS_SCHEMA.names, pa.nulls(len(next(iter(columns.values()))))
            )
            yield pa.record_batch(nulls | columns, _SHINGLE_STATS_SCHEMA)


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by hash partitioning their occurrences into ``fan_out ** deals`` buckets.

    Occurrences are packed into binary blocks, which shuffle far fewer bytes than one row each. Each
    of the ``deals`` shuffle rounds appends one digit of the shingle's hash to the bucket id and
    drops the oldest. ``hot`` shingles are already counted, so they are salted across all buckets.
    """

    fan_out: int
    deals: int
    hot: pa.Table

    @classmethod
    def among(cls, num_buckets: int, hot: pa.Table) -> Self:
        num_rounds = math.ceil(math.log(num_buckets, FAN_OUT))
        return cls(math.ceil(num_buckets ** (1 / num_rounds)), num_rounds, hot)

    def shared_shingles(self, texts: DataFrame, length: int) -> DataFrame:
        """Return occurrences of shingles found in multiple documents, with document frequencies."""

        def partition_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for batch_doc_ids, sets in _iter_shingle_batches(batches, length):
                doc_ids = np.repeat(batch_doc_ids, list(map(len, sets)))
                yield from self._pack(
                    np.concatenate(sets), doc_ids, partition_id, 0
                ).to_batches()

        def make_repartitioner(round_idx: int) -> Callable[[pa.Table], pa.Table]:
            return lambda rows: self._pack(
                *_unpack(rows), rows["bucket"][0].as_py(), round_idx
            )

        schema = "bucket long, shingles binary, doc_ids binary"
        blocks = texts.mapInArrow(partition_shingles, schema)
        for round_idx in range(1, self.deals):
            blocks = blocks.groupBy("bucket").applyInArrow(
                make_repartitioner(round_idx), schema
            )
        return blocks.groupBy("bucket").applyInArrow(
            lambda rows: self._count(*_unpack(rows)),
            "doc_id long, count long, shingle long",
        )

    def _pack(
        self, shingles: np.ndarray, doc_ids: np.ndarray, source_id: int, round_idx: int
    ) -> pa.Table:
        is_hot = pc.is_in(shingles, self.hot["shingle"]).to_numpy(zero_copy_only=False)
        digits = mix64(shingles + doc_ids * is_hot + round_idx) % np.uint64(
            self.fan_out
        )
        digits = digits.astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        starts = np.flatnonzero(run_starts(digits[order]))
        bucket_ids = source_id * self.fan_out + digits[order[starts]].astype(np.int64)
        blocks = np.split(order, starts)[1:]
        deltas = (np.diff(doc_ids[block], prepend=0) for block in blocks)
        return pa.table(
            {
                "bucket": bucket_ids % self.fan_out**self.deals,
                "shingles": pa.array(
                    (shingles[block].tobytes() for block in blocks), "binary"
                ),
                "doc_ids": pa.array(
                    (pa.compress(delta, "zstd", True) for delta in deltas), "binary"
                ),
            }
        )

    def _count(self, shingles: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        hot_counts = self.hot["n"].take(pc.index_in(shingles, self.hot["shingle"]))
        counts = pc.coalesce(
            hot_counts, np.bincount(shingle_ids)[shingle_ids]
        ).to_numpy()
        occurrences = pa.table(
            {"doc_id": doc_ids, "count": counts, "shingle": shingles}
        )
        return occurrences.filter(counts > 1)


def _unpack(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed = blocks["shingles"].to_pylist()
    bounds = lengths_to_bounds([len(block) // 8 for block in packed])
    shingles = np.frombuffer(b"".join(packed), np.int64)
    doc_ids = np.empty(bounds[-1], np.int64)
    for (start, end), deltas in zip(pairwise(bounds), blocks["doc_ids"].to_pylist()):
        deltas = pa.decompress(deltas, 8 * (end - start), "zstd")
        np.cumsum(np.frombuffer(deltas, np.int64), out=doc_ids[start:end])
    return shingles, doc_ids
