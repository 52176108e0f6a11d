"""Deduplicate repeated passages, using one FM-index per shard of the corpus.

Querying every shard with every document would be quadratic in the corpus size, so shards are
partitioned by content. A window's *anchor* is its minimizer: the short word n-gram in it with the
smallest hash. A *passage* is a run of consecutive windows with the same anchor. Equal windows have
equal anchors, so a passage is only sent to its anchor's shard, and is skipped if that anchor occurs
once. Hashes are only used for partitioning. Duplicates are detected by comparing the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyrail.llm.fm_index import FMIndex, take_passages
from tallyrail.llm.frames import WorkingTables, annotate, select_document_texts
from tallyrail.llm.text import (
    Words,
    as_lists,
    as_structs,
    iter_chunks,
    split_bytes,
    hash_ngrams,
    list_bounds,
    merge_intervals,
    segment_ids,
    run_starts,
    mix64,
)

# An anchor is a hot key above this many passages per batch or in the whole corpus, respectively.
# Its windows are then partitioned individually by their own hashes to avoid skewing one shard.
HOT_KEY_BATCH_THRESHOLD = 8
CROWD = 10_000

# Target bytes of passage text per shard.
SHARD_BYTES = 4 << 20

# Number of hot-key windows a task caches, so that it only shuffles the text of each first copy.
REMEMBERED_WINDOWS = 100_000

_PASSAGE_SCHEMA = pa.schema(
    {
        "route": "int64",
        "doc_id": "int64",
        "start": "int32",
        "end": "int32",
        "words": "string",
    }
)
_SPAN_COLUMNS = ["doc_id", "start", "end"]


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    anchor_words: int = 7,
    keep_spacing: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` per document.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it
    is part of ``window`` consecutive words that also start earlier in the input: in a document with
    a smaller id, or earlier in the same one. ``removed`` lists those spans as half-open intervals
    of word indices. Remaining words keep their trailing whitespace, or are joined by single spaces
    if ``keep_spacing`` is false. ``anchor_words`` only affects performance.

    Null and empty texts have no words, and long texts are not truncated. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the maximum text. Empty input
    produces empty output. Other columns are ignored.
    """
    texts = select_document_texts(documents)
    duplicates = find_duplicate_intervals(texts, window, anchor_words)
    spans = duplicates.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    schema = (
        "n_words long, n_removed long, removed array<struct<start: bigint, end: bigint>>, "
        "kept_text string"
    )
    inputs = {"texts": col("text"), "cuts": col("cuts")}
    remove_spans = partial(_remove_intervals, keep_spacing=keep_spacing)
    texts_with_spans = texts.join(spans, "doc_id", "left")
    return annotate(texts_with_spans, schema, lambda: remove_spans, inputs).drop(
        "text", "cuts"
    )


def find_duplicate_intervals(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return possibly overlapping word intervals (doc_id, start, end) covering duplicate windows.

    Hot-key handling depends on row order, so partitions are sorted to keep the output
    deterministic when a task is retried after an executor is lost.
    """
    tables = WorkingTables(texts.sparkSession, "repeats")
    anchored = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(
            _anchor_passages, window=window, anchor_words=min(anchor_words, window)
        ),
        "anchor long, doc_id long, start int, end int, weight int",
    )
    anchor_weight = F.sum("weight").over(Window.partitionBy("anchor"))
    shared = anchored.withColumn("load", anchor_weight).where("load > 1")
    shard_key = when(col("load") <= CROWD, col("anchor")).alias("route")
    candidates = shared.groupBy("doc_id").agg(
        collect_list(struct("start", "end", shard_key))
    )
    candidates = tables.save("wanted", candidates.toDF("doc_id", "passages"))

    candidate_docs = texts.join(candidates, "doc_id").sortWithinPartitions("doc_id")
    passages = candidate_docs.mapInArrow(
        partial(_attach_passage_words, window=window),
        from_arrow_schema(_PASSAGE_SCHEMA),
    )
    partitioned = passages.repartition("route").sortWithinPartitions(
        "route", "doc_id", "start"
    )
    duplicates = partitioned.mapInArrow(
        partial(_search_shards, window=window), "doc_id long, start int, end int"
    )
    duplicates = tables.save("found", duplicates)
    tables.discard("wanted")
    return duplicates


def _anchor_passages(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield every passage with its anchor, salting hot anchors to avoid skew.

    In each batch, one passage per hot anchor stays unsalted so its weight marks the anchor as hot.
    """
    for batch in filter(len, batches):
        parts = (
            _extract_passages(chunk, window, anchor_words)
            for chunk in iter_chunks([batch], "text")
        )
        anchors, doc_ids, starts, ends = map(np.concatenate, zip(*parts))
        _, first_indices, inverse, counts = np.unique(anchors, True, True, True)
        is_hot = counts[inverse] > HOT_KEY_BATCH_THRESHOLD
        salts = mix64(mix64(doc_ids) + starts.astype(np.uint64)) * is_hot
        salts[first_indices] = 0
        yield pa.record_batch(
            {
                "anchor": (anchors ^ salts).view(np.int64),
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
                "weight": np.where(is_hot, CROWD + 1, 1).astype(np.int32),
            }
        )


def _extract_passages(
    chunk: pa.RecordBatch, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    words = Words.of(chunk["text"])
    ngrams = hash_ngrams(words.hashes(), range(anchor_words))
    # Store the position in each hash's low 32 bits, so the sliding minimum picks the leftmost tie.
    position_mask = np.uint64(2**32 - 1)
    minima = ngrams & ~position_mask | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    window_starts = words.gram_starts(window)
    anchor_positions = (minima[window_starts] & position_mask).view(np.int64)
    is_start = run_starts(anchor_positions)
    first = window_starts[is_start]
    last = window_starts[np.roll(is_start, -1)]
    rows = words.text_of(first)
    offsets = words.bounds[rows]
    doc_ids = chunk["doc_id"].to_numpy()[rows]
    return (
        ngrams[anchor_positions[is_start]],
        doc_ids,
        first - offsets,
        last + window - offsets,
    )


def _attach_passage_words(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate passages with their words, or null for known copies of a hot-key window."""
    first_seen = {}
    for chunk in iter_chunks(batches, "text"):
        words, rows = Words.of(chunk["text"]), []
        data, offsets = words.single_spaced()
        offsets = offsets.tolist()
        passages, doc_rows = chunk["passages"].flatten(), segment_ids(
            list_bounds(chunk["passages"])
        )
        doc_ids = chunk["doc_id"].to_numpy()[doc_rows]
        doc_starts = words.bounds[doc_rows]
        fields = (
            passages.field(name).to_pylist() for name in ("start", "end", "route")
        )

        for doc_id, doc_start, start, end, shard_key in zip(
            doc_ids.tolist(), doc_starts.tolist(), *fields
        ):
            if shard_key is not None:
                text = data[offsets[doc_start + start] : offsets[doc_start + end]]
                rows.append((shard_key, doc_id, start, end, text))
                continue
            duplicate_row = None
            for pos in range(start, end - window + 1):
                text = data[
                    offsets[doc_start + pos] : offsets[doc_start + pos + window]
                ]
                location = (doc_id, pos)
                if first_seen.get(text, location) >= location:
                    if len(first_seen) >= REMEMBERED_WINDOWS:
                        first_seen.clear()
                    first_seen[text], duplicate_row = location, None
                    window_key = xxhash.xxh3_64_intdigest(text) - 2**63
                    rows.append((window_key, doc_id, pos, pos + window, text))
                elif duplicate_row:
                    duplicate_row[3] += 1
                else:
                    rows.append(
                        duplicate_row := [
                            hash(location),
                            doc_id,
                            pos,
                            pos + window,
                            None,
                        ]
                    )
        if rows:
            yield pa.record_batch(list(zip(*rows)), _PASSAGE_SCHEMA)


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted passages into shards and yield the duplicate intervals in each.

    If a ``route`` key crosses a shard boundary, its distinct passages carry over to the next shard.
    """
    carryover = []
    for chunk in iter_chunks(batches, "words", SHARD_BYTES):
        yield chunk.filter(chunk["words"].is_null()).select(_SPAN_COLUMNS)
        shard = pa.concat_batches([*carryover, chunk.drop_null()])
        if len(shard):
            encoded_texts = shard["words"].dictionary_encode()
            is_new = np.zeros(len(shard), bool)
            is_new[np.unique(encoded_texts.indices, return_index=True)[1]] = True
            yield _search_shard(shard, encoded_texts, is_new, window)

            last_key_rows = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
            distinct_indices = pc.index_in(
                last_key_rows["words"].unique(), last_key_rows["words"]
            )
            carryover = [last_key_rows.take(distinct_indices)]


def _search_shard(
    shard: pa.RecordBatch,
    encoded_texts: pa.DictionaryArray,
    is_new: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Index the potential source passages and query the index with the potential duplicates."""
    words = Words.of(encoded_texts.dictionary)
    text_ids = encoded_texts.indices.to_numpy()
    word_ids, vocabulary = words.numbered()
    is_key_start = run_starts(shard["route"].to_numpy())
    has_successor = np.bincount(text_ids, ~np.roll(is_key_start, -1)) > 0
    index_rows = np.flatnonzero(is_new & has_successor[text_ids])
    query_rows = np.flatnonzero(~is_key_start)

    take = partial(take_passages, word_ids, words.bounds)
    index = FMIndex(*take(text_ids[index_rows]), len(vocabulary), window)
    queries, bounds = take(text_ids[query_rows])
    lengths, sources = index.matching_statistics(queries, bounds)

    passage_ids = segment_ids(bounds)
    matches = np.flatnonzero(lengths >= window)
    matches = matches[index_rows[sources[matches]] < query_rows[passage_ids[matches]]]
    starts, ends = merge_intervals(matches, matches + window)
    matched = shard.select(_SPAN_COLUMNS).take(query_rows[passage_ids[starts]])
    shift = matched["start"].to_numpy() - bounds[passage_ids[starts]]
    positions = [(edge + shift).astype(np.int32) for edge in (starts, ends)]
    return pa.record_batch([matched["doc_id"], *positions], matched.schema)


def _remove_intervals(texts: pa.Array, cuts: pa.ListArray, keep_spacing: bool) -> dict:
    words = Words.of(texts)
    doc_starts = words.bounds[segment_ids(list_bounds(cuts))]
    intervals = cuts.flatten()
    starts, ends = merge_intervals(
        *(doc_starts + intervals.field(i).to_numpy() for i in range(2))
    )
    rows = words.text_of(starts)

    if keep_spacing:
        data, text_bounds = words.data, words.text_bounds
        next_word_starts = np.append(words.starts, len(data))[ends]
        gaps = words.starts[starts], np.minimum(
            next_word_starts, text_bounds[rows + 1] - 1
        )
    else:
        single_spaced, offsets = words.single_spaced()
        data = np.frombuffer(single_spaced, np.uint8)
        text_bounds = offsets[words.bounds]
        gaps = offsets[starts], offsets[ends]
    run_lengths = np.diff(np.column_stack(gaps).ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    bytes_removed = np.cumsum(
        np.bincount(rows + 1, gaps[1] - gaps[0], len(texts) + 1)
    ).astype(np.int64)
    with_trailing_space = split_bytes(data[keep_mask], text_bounds - bytes_removed)

    removed = as_structs(
        start=starts - words.bounds[rows], end=ends - words.bounds[rows]
    )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        "removed": as_lists(np.searchsorted(starts, words.bounds), removed),
        "kept_text": pc.binary_replace_slice(with_trailing_space, -1, 2**62, b""),
    }
