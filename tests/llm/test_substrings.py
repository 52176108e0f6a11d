from random import Random

import numpy as np
import pytest

from tallyrail.llm import substrings
from tallyrail.llm.fm_index import FMIndex
from tallyrail.llm.queries import repeated_passages
from tallyrail.llm.substrings import remove_duplicate_substrings
from tallyrail.llm.text import lengths_to_bounds
from tests.llm.support import (
    corpus,
    collect_sorted,
    generate_text,
    split_words,
    run_sql_sorted,
    table,
)


def brute_force_deduplicate(texts, window):
    seen_ngrams = set()
    for words in map(split_words, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words = (
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield len(words), len(removed_positions), " ".join(kept_words)


def assert_equals_brute_force(spark, texts, window, anchor_words):
    shuffled_rows = Random(0).sample(list(enumerate(texts)), len(texts))
    documents_df = table(spark, "doc_id long, text string", shuffled_rows)
    deduplicated_rows = collect_sorted(
        remove_duplicate_substrings(
            documents_df, window, anchor_words, keep_spacing=False
        )
    )
    actual = [(row.n_words, row.n_removed, row.kept_text) for row in deduplicated_rows]
    assert actual == list(brute_force_deduplicate(texts, window))


@pytest.mark.parametrize(
    "vocabulary, depth", [(1, 3), (2, 1), (2, 6), (3, 4), (40, 2), (2, 20)]
)
def test_matching_statistics_match_brute_force(vocabulary, depth):
    rng = Random(depth)

    def generate_passages(count):
        passages = [
            rng.choices(range(vocabulary), k=rng.randint(0, 30)) for _ in range(count)
        ]
        return (
            passages,
            np.array(sum(passages, []), np.int32),
            lengths_to_bounds(list(map(len, passages))),
        )

    for count in (0, 1, 25):
        (indexed_passages, *index_args), (query_passages, *query_args) = (
            generate_passages(count),
            generate_passages(20),
        )
        first_passage_by_ngram = {(): -1}
        for passage_id, words in enumerate(indexed_passages):
            for start in range(len(words)):
                for length in range(1, depth + 1):
                    first_passage_by_ngram.setdefault(
                        tuple(words[start : start + length]), passage_id
                    )
        expected = []
        for words in query_passages:
            for start in range(len(words)):
                ngrams = (
                    tuple(words[start : start + length])
                    for length in range(depth, -1, -1)
                )
                longest = next(
                    ngram for ngram in ngrams if ngram in first_passage_by_ngram
                )
                expected.append(
                    (
                        len(longest),
                        (
                            first_passage_by_ngram[longest]
                            if len(longest) == depth
                            else -1
                        ),
                    )
                )
        actual = FMIndex(*index_args, vocabulary, depth).matching_statistics(
            *query_args
        )
        assert list(zip(*actual)) == expected


@pytest.mark.parametrize("window, anchor_words", [(1, 7), (8, 3)])
def test_small_vocabulary_texts_match_brute_force(spark, window, anchor_words):
    rng = Random(window)
    words = ["a ", "b\n", "é\t ", "A "]
    texts = ["".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(150)]
    assert_equals_brute_force(spark, texts, window, anchor_words)


def test_frequent_passages_long_texts_and_small_shards_match_brute_force(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(substrings, "REMEMBERED_WINDOWS", 30)
    monkeypatch.setattr(substrings, "CROWD", 10)
    rng = Random(0)
    passages = [generate_text(rng, length) for length in (19, 20, 21, 60, 60, 200)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))} {passage} {generate_text(rng, rng.randint(0, 30))}"
        for passage, n_copies in zip(passages, (5, 5, 5, 300, 12, 9))
        for _ in range(n_copies)
    ]
    long_text = generate_text(rng, 250_000)
    texts += [
        long_text + " " + long_text[5000:25_000],
        "echo " * 3000,
        "tick tock " * 50,
        passages[-1],
    ]
    assert_equals_brute_force(spark, rng.sample(texts, len(texts)), 20, 7)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    rows = [
        (1, "one two three", "x"),
        (1, "one two three", "x"),
        (1, None, "x"),
        (2, " first\n\none  two three\tlast\n", "x"),
        (3, "é one two three", "x"),
        (4, None, "x"),
        (5, "", "x"),
        (None, "one two three", "x"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        table(spark, "doc_id long, text string, cuts string", rows), window=3
    )
    assert [tuple(row) for row in collect_sorted(deduplicated_df)] == [
        (1, 3, 0, [], "one two three"),
        (2, 5, 3, [(1, 4)], " first\n\nlast\n"),
        (3, 4, 3, [(1, 4)], "é "),
        (4, 0, 0, [], ""),
        (5, 0, 0, [], ""),
    ]
    assert remove_duplicate_substrings(corpus(spark, [])).collect() == []
    assert remove_duplicate_substrings(
        corpus(spark, [None]), keep_spacing=False
    ).collect() == [(0, 0, 0, [], "")]


def test_recorded_documents_match_reference_sql(spark, recorded):
    expected = run_sql_sorted(recorded, "documents", "repeated_passages")
    assert collect_sorted(repeated_passages(spark, recorded)) == expected
