"""Tests for PII detection. All addresses, phone numbers and card numbers are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from tallyrail.llm import tagger
from tallyrail.llm.pii import SpanModel, find_personal_data, train_span_model
from tallyrail.llm.queries import personal_data
from tallyrail.llm.tagger import WINDOW_CORE, WINDOW_MARGIN, Tagger, viterbi
from tests.llm.support import (
    corpus,
    collect_sorted,
    generate_text,
    read_column_by_key,
    table,
)

CARD = "4111111111111111"
PII_VALUES = [
    "ann.lee@mail.example.com",
    "b7@example.org",
    "192.0.2.17",
    CARD,
    "+1 (202) 555-0143",
]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    ) % 10 == 0


def plain_matches(text: str | None) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_random_tagger(seed: int, dtype=np.float64) -> Tagger:
    rng = np.random.default_rng(seed)
    shapes = [(128, 3), (2, 16, 8), (2, 3, 4), (3, 1), (3, 3)]
    return Tagger(*(rng.normal(0.1, 0.6, shape).astype(dtype) for shape in shapes))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        f"{generate_text(rng, 9)}, {value} {generate_text(rng, 9)}."
        for value in PII_VALUES * 10
    ]
    return train_span_model(corpus(spark, [*texts, None, ""]))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = make_random_tagger(0)
    batch = rng.integers(0, 4, (6, 5)), rng.integers(0, 3, (6, 5))
    gradient = model.loss_and_gradient(*batch)[1]
    for name, weights in vars(model).items():
        perturbation = rng.normal(size=weights.shape) * 1e-6
        losses = []
        for step in (1, -2):
            weights += step * perturbation
            losses.append(model.loss_and_gradient(*batch)[0])
        weights += perturbation
        expected = (vars(gradient)[name] * perturbation).sum()
        assert (losses[0] - losses[1]) / 2 == pytest.approx(expected, rel=1e-4)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = [0, 1, 7, 9, 13]
    emissions = rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for start, end in zip(bounds, bounds[1:]):
        paths = list(product(range(3), repeat=end - start))
        path_scores = [
            emissions[range(start, end), p].sum() + transitions[(0, *p), (*p, 0)].sum()
            for p in paths
        ]
        expected += paths[np.argmax(path_scores)]
    assert viterbi(emissions, np.array(bounds), transitions).tolist() == expected


@pytest.mark.parametrize("seed", range(6))
def test_pruning_preserves_viterbi_path(seed):
    model = make_random_tagger(seed, np.float32)
    model.output *= 8
    model.bias[0] += seed / 2
    text = "".join(Random(seed).choices("a0 .@+-", k=3 * WINDOW_CORE + 17))
    windows = tagger._Windows.of([text])
    core_emissions = model.emissions(windows.read(np.arange(4)))[
        WINDOW_MARGIN:-WINDOW_MARGIN
    ]
    emissions = core_emissions.transpose(2, 0, 1).reshape(-1, 3)[: len(text)]
    unpruned_path = viterbi(emissions, np.array([0, len(text)]), model.transitions)
    spans = [span for span in model.find_spans(["other", "", text]) if span[0] == 2]
    assert [
        position for *_, start, end in spans for position in range(start, end)
    ] == list(np.flatnonzero(unpruned_path))


def test_patterns_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"a1.@+- _é(",
        "25",
        "256",
        "007",
        "b.c",
        "1.2.",
        "+44 20",
        "7946 0958",
        CARD,
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = collect_sorted(
        find_personal_data(corpus(spark, texts), SpanModel([], None))
    )
    assert [row.spans for row in actual] == list(map(plain_matches, texts))
    assert {span.kind for row in actual for span in row.spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_model_masks_pii_missed_by_patterns_and_ignores_other_numbers(spark, model):
    expected = {
        "call (202) 555-0188 today": "call [PHONE] today",
        f"both {CARD} {CARD} and 4111.1111.1111.1111": "both [CARD] [CARD] and [CARD]",
        "order 4111111111111112 from 192.0.2.999": None,
        "on 2024-03-10 at 12:30, version 3.11.2 cost $25": None,
        "é😀 b7@example.org": "é😀 [EMAIL]",
    }
    actual = collect_sorted(find_personal_data(corpus(spark, expected), model))
    assert [row.masked_text for row in actual] == [
        masked or original for original, masked in expected.items()
    ]
    assert [row.pattern_spans for row in actual] == [[], [], [], [], [("email", 3, 17)]]


def test_detects_full_span_across_window_boundaries(model):
    starts = range(WINDOW_CORE - 20, WINDOW_CORE + 4)
    texts = [("word " * 99)[: start - 1] + " 202-555-0188 and more" for start in starts]
    assert model(texts) == [[("phone", start, start + 12)] for start in starts]


def test_learns_new_entity_type_from_manual_labels(spark):
    rng, rows = Random(0), [(None, None)]
    invalid_spans = [None, (None, 0, 1), ("name", 5, 2), ("name", 0, 999)]
    for _ in range(200):
        prefix = f"{generate_text(rng, 2).title()} {generate_text(rng, 2)} Mrs "
        name = generate_text(rng, 1).title()
        span = ("name", len(prefix), len(prefix + name))
        rows.append((f"{prefix}{name} {generate_text(rng, 3)}", [span, *invalid_spans]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = train_span_model(
        table(spark, schema, rows), "spans", steps=150, spelled=True
    )
    assert model(["Lone Kosa te Mrs Dibavu ruko"]) == [[("name", 17, 23)]]


def test_handles_edge_case_rows(spark, model):
    long_text = "x" * 300_000 + " " + "word " * 100_000 + "b7@example.org"
    rows = [
        (1, None),
        (2, ""),
        (3, f"+{CARD}@example.org"),
        (3, f"+{CARD}@example.org"),
        (None, long_text),
    ]
    actual = collect_sorted(
        find_personal_data(
            table(spark, "doc_id long, text string, spans int", rows), model
        )
    )
    assert [row.masked_text for row in actual] == [
        None,
        "",
        "[EMAIL]",
        "[EMAIL]",
        long_text[:-14] + "[EMAIL]",
    ]
    assert [span.kind for span in actual[2].spans] == ["email", "card"]
    empty_model = train_span_model(corpus(spark, []))
    assert empty_model == SpanModel([], None)
    assert find_personal_data(corpus(spark, []), empty_model).collect() == []


def test_model_alone_detects_spans_in_held_out_documents(spark, recorded):
    texts = [text or "" for text in read_column_by_key(recorded, "documents").values()]
    model = train_span_model(corpus(spark, texts[::2]))
    # The model cannot distinguish digit values, so zero them out for the reference regexes too.
    held_out = [
        re.sub("[0-9]", "0", text) for text in sorted(set(texts) - set(texts[::2]))
    ]
    actual = {(i, span) for i, spans in enumerate(model(held_out)) for span in spans}
    expected = {
        (i, span) for i, text in enumerate(held_out) for span in plain_matches(text)
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected), 1)


def test_recorded_documents_match_reference_regexes(spark, recorded):
    texts = read_column_by_key(recorded, "documents")
    for row in personal_data(spark, recorded).collect():
        spans = plain_matches(text := texts.pop(row.doc_id))
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:6]) == [
            *counts,
            sha256(",".join(formatted_spans).encode()).hexdigest(),
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", text)
    assert not texts
