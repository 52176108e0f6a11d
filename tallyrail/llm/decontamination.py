"""Detect benchmark contamination in documents with an Aho-Corasick automaton."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, octet_length, pmod, xxhash64

from tallyrail.llm.automaton import WordAutomaton
from tallyrail.llm.frames import WorkingTables, annotate, whole_text
from tallyrail.llm.text import (
    NOT_ALPHANUMERIC,
    Words,
    as_lists,
    as_structs,
    byte_to_char_offsets,
    split_bytes,
    list_bounds,
    merge_intervals,
    segment_ids,
    concat_ranges,
    run_starts,
)

_HITS = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_COLUMNS = f"n_words long, n_hit long, hits {_HITS}, item_ids array<string>, contaminated boolean"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hits``, ``item_ids`` and ``contaminated`` to documents.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and its
    answer. Both inputs are tokenised by lower-casing A-Z and splitting on non-alphanumeric ASCII
    characters. Every n-gram of ``window`` words in a field is a search pattern, and a shorter field
    is a single pattern. ``hits`` holds the merged match spans as end-exclusive word and character
    offsets into the original text. ``item_ids`` holds the matched item ids as sorted strings.

    Null and empty texts have no words, and long texts are not truncated. Every document row is
    returned, including duplicates. Duplicate benchmark items count once, and an item with a null id
    produces hits but is omitted from ``item_ids``. An empty benchmark produces no hits. Existing
    columns with the same names as the output columns are replaced.

    The corpus is scanned once, without a shuffle. The automaton is built once and broadcast. It
    needs about 30 times the memory of its source text, so a benchmark larger than
    ``automaton_bytes`` is hash-partitioned into shards of about that size, and each additional
    shard requires another scan.
    """
    field_text = explode(array(*map(whole_text, fields)))
    items = benchmark.select(
        col("item_id").cast("string"), field_text.alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / automaton_bytes)

    tables = WorkingTables(documents.sparkSession, "decontamination")
    empty_results = {
        "hits": array().cast(_HITS),
        "item_ids": array().cast("array<string>"),
    }
    inputs = {"texts": whole_text(), "hits": col("hits"), "item_ids": col("item_ids")}
    marked = documents.withColumns(empty_results)
    for shard_id in range(num_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        marked = tables.save("marked", marked) if shard_id else marked
        scanner = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkScanner(shard.toArrow(), window)
        )
        marked = annotate(
            marked, _COLUMNS, lambda broadcast=scanner: broadcast.value, inputs
        )
    return marked


class _BenchmarkScanner:
    """Matches texts against benchmark items using an automaton and a pattern-to-item index."""

    def __init__(self, items: pa.Table, window: int):
        words, tokens = _normalise(items["text"].combine_chunks())
        self._vocabulary = tokens.unique()
        self._item_ids = items["item_id"].combine_chunks()
        lengths = words.counts.clip(1, window)
        starts = concat_ranges(words.bounds[:-1], words.counts - lengths + 1)
        item_indices = words.text_of(starts)
        self._automaton = WordAutomaton(
            self._symbols(tokens), starts, lengths[item_indices]
        )
        self._sources = np.unique(self._automaton.final_states << 32 | item_indices)

    def __call__(self, texts: pa.Array, hits: pa.Array, item_ids: pa.Array) -> dict:
        """Scan ``texts`` and merge new matches into their existing ``hits`` and ``item_ids``."""
        words, tokens = _normalise(texts)
        matches = self._automaton.matches(self._symbols(tokens), words.bounds)
        match_starts, match_ends, states = np.hstack(
            [np.empty((3, 0), np.int64), *matches]
        )
        item_ids = self._with_items(
            item_ids.to_pylist(), words.text_of(match_starts), states
        )

        offsets = words.bounds[segment_ids(list_bounds(hits))]
        existing_hits = hits.flatten()
        starts, ends = merge_intervals(
            np.append(
                match_starts, offsets + existing_hits.field("first_word").to_numpy()
            ),
            np.append(match_ends, offsets + existing_hits.field("end_word").to_numpy()),
        )
        rows = words.text_of(starts)
        char_offsets = byte_to_char_offsets(words.data)
        text_starts = char_offsets[words.text_bounds[rows]].astype(np.int64)
        spans = as_structs(
            first_word=starts - words.bounds[rows],
            end_word=ends - words.bounds[rows],
            start=char_offsets[words.starts[starts]] - text_starts,
            end=char_offsets[words.ends[ends - 1]] - text_starts,
        )
        n_hit = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "hits": as_lists(np.searchsorted(starts, words.bounds), spans),
            "item_ids": item_ids,
            "contaminated": n_hit > 0,
        }

    def _symbols(self, tokens: pa.Array) -> np.ndarray:
        """Map token bytes to vocabulary ids. Out-of-vocabulary tokens share one extra id."""
        return (
            pc.index_in(tokens, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )

    def _with_items(
        self, item_ids: list, rows: np.ndarray, states: np.ndarray
    ) -> list[list[str]]:
        """Extend each row's ``item_ids`` with the items whose patterns end in its matched states."""
        rows, states = np.divmod(np.unique(rows << 32 | states), 1 << 32)
        row_starts = np.flatnonzero(run_starts(rows))
        for row, row_states in zip(rows[row_starts], np.split(states, row_starts[1:])):
            starts, ends = np.searchsorted(
                self._sources, [row_states << 32, row_states + 1 << 32]
            )
            item_indices = np.unique(
                self._sources[concat_ranges(starts, ends - starts)] % (1 << 32)
            )
            matched_ids = self._item_ids.take(item_indices).drop_null().to_pylist()
            item_ids[row] = sorted({*item_ids[row], *matched_ids})
        return item_ids


def _normalise(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenise ``texts`` and return the word offsets and each word's lower-cased bytes."""
    words = Words.of(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
    normalised, offsets = words.single_spaced()
    return words, split_bytes(np.frombuffer(normalised, np.uint8), offsets)
