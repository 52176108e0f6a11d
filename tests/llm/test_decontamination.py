import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tallyrail.llm.decontamination import mark_contamination
from tallyrail.llm.queries import benchmark_overlap
from tests.llm.support import (
    corpus,
    collect_sorted,
    lower_ascii,
    read_column_by_key,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(texts, items, window=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + window]].add(str(item_id))
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("automaton_bytes", [100, 1 << 20])
def test_matches_brute_force_with_one_or_multiple_automata(spark, automaton_bytes):
    rng = Random(0)

    def make_random_text(length):
        return "".join(
            rng.choices(["a ", "A,", "b\n", "é ", "É-", "ab ", "_", "😀 "], k=length)
        )

    items = [(item_id, make_random_text(rng.randint(3, 9))) for item_id in range(5, 20)]
    texts = [make_random_text(rng.randint(0, 60)) for _ in range(80)] + [
        make_random_text(200_000)
    ]
    marked_df = mark_contamination(
        corpus(spark, texts),
        table(spark, ITEMS_SCHEMA, items),
        window=4,
        automaton_bytes=automaton_bytes,
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids) for row in collect_sorted(marked_df)
    ]
    assert actual == list(brute_force_contamination(texts, items, 4))


def test_hit_offsets_refer_to_original_text(spark):
    text = "Ünï 😀: WHAT is\tthe  Answer? Nothing. It's forty-two!"
    schema = "item_id string, question string, answer string"
    items_df = table(spark, schema, [("q", "what is the answer", "Forty two")])
    (row,) = mark_contamination(
        corpus(spark, [text]), items_df, ("question", "answer")
    ).collect()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHAT is\tthe  Answer",
        "forty-two",
    ]
    assert (row.n_hit, row.item_ids, row.contaminated) == (6, ["q"], True)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "one two", "x"),
        (3, "one two", "x"),
        (None, "six", "x"),
    ]
    documents_df = table(spark, "doc_id long, text string, hits string", rows)
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        [(7, "two"), (7, "two"), (7, "one"), (8, None), (9, "?"), (None, "six")],
    )
    actual = [
        (r.n_words, r.n_hit, r.item_ids)
        for r in collect_sorted(mark_contamination(documents_df, items_df))
    ]
    assert actual == [(0, 0, []), (0, 0, []), (2, 2, ["7"]), (2, 2, ["7"]), (1, 1, [])]
    assert (
        mark_contamination(documents_df, items_df.limit(0))
        .filter("contaminated")
        .collect()
        == []
    )
    assert mark_contamination(corpus(spark, []), items_df).collect() == []


def test_recorded_documents_match_brute_force(spark, recorded):
    texts = read_column_by_key(recorded, "documents")
    items = read_column_by_key(recorded, "benchmark")
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in brute_force_contamination(
            texts.values(), items.items()
        )
    ]
    assert [
        row[1:6] for row in collect_sorted(benchmark_overlap(spark, recorded))
    ] == expected
    assert any(row[-1] for row in expected)
