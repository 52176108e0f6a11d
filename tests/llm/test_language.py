from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyrail.llm.frames import WorkingTables
from tallyrail.llm.kneser_ney import ALPHABET_SIZE, BASE_BITS, KneserNey, suffix_keys
from tallyrail.llm.language import (
    CALIBRATION_FOLDS,
    MIN_SURPRISE_THRESHOLD,
    identify_language,
    identify_out_of_fold,
    train_language_models,
)
from tallyrail.llm.queries import document_languages
from tests.llm.support import (
    corpus,
    collect_sorted,
    generate_text,
    read_column_by_key,
    table,
)

LABELLED_SCHEMA = "lang string, text string"

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "north": "kå sk ri øn tu va",
    "south": "la mi ço né pa ri",
    "east": "ша ни ко ть ра",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    rows = [
        (lang, generate_text(rng, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(90)
    ]
    return table(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "zzz"), ("north", None), ("mute", "123"), rows[0]],
    )


@pytest.fixture(scope="module")
def models(labelled):
    return train_language_models(labelled)


def compute_reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = compute_reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one(spark):
    code_points = list(map(ord, generate_text(Random(0), 150)))
    counts = Counter(zip(code_points, code_points[1:], code_points[2:]))
    rows = [
        ("xx", np.array(ngram, np.uint32).tobytes(), count)
        for ngram, count in counts.items()
    ]
    model = KneserNey.fit(
        table(spark, "lang string, gram binary, seen long", rows), order=3
    )
    shards = list(model.shards(2, ["xx"], ["seen"]))

    def compute_bits(ngrams: np.ndarray) -> np.ndarray:
        return BASE_BITS + sum(
            terms.bits(suffix_keys(ngrams))[:, 0] for (terms,) in shards
        )

    query_ngrams = [
        *list(counts)[:40],
        *(tuple(map(ord, ngram)) for ngram in ("zba", "baz", "zzz", "aab")),
    ]
    actual = np.exp2(-compute_bits(np.array(query_ngrams, np.uint32)))
    assert actual == pytest.approx(
        [compute_reference_probability(counts, ngram) for ngram in query_ngrams],
        rel=1e-5,
    )
    continuations = np.array(
        [(*b"ba", code_point) for code_point in range(ALPHABET_SIZE)], np.uint32
    )
    assert np.exp2(-compute_bits(continuations)).sum() == pytest.approx(1)


def test_each_variant_is_fitted_on_its_own_counts(spark):
    texts = [
        generate_text(Random(0), 60).encode(),
        generate_text(Random(1), 9, "ba zu ki").encode(),
        b"",
    ]
    variant_counts = [Counter(zip(text, text[1:], text[2:])) for text in texts]
    ngrams = list(variant_counts[0] + variant_counts[1])
    rows = [
        (
            "xx",
            np.array(g, np.uint32).tobytes(),
            *(counts[g] for counts in variant_counts),
        )
        for g in ngrams
    ]
    model = KneserNey.fit(
        table(spark, "lang string, gram binary, a long, b long, c long", rows), 3
    )
    ((terms,),) = model.shards(1, ["xx"], ["c", "b", "a"])
    actual = np.exp2(-BASE_BITS - terms.bits(suffix_keys(np.array(ngrams, np.uint32))))
    expected = [
        [
            compute_reference_probability(counts, ngram)
            for counts in variant_counts[::-1]
        ]
        for ngram in ngrams
    ]
    assert actual == pytest.approx(np.array(expected), rel=1e-5)
    assert model.size == model.terms.count()


def test_fit_plan_size_is_nearly_independent_of_variant_count(
    spark, monkeypatch, capsys
):
    original_save = WorkingTables.save

    def explain_and_save(tables, name, df):
        df.explain("formatted")
        return original_save(tables, name, df)

    def measure_plan_size(n_variants: int) -> int:
        counts_df = table(
            spark, "lang string, gram binary", [("xx", "abc".encode("utf-32-le"))]
        )
        KneserNey.fit(
            counts_df.selectExpr("*", *(f"1L as seen_{n}" for n in range(n_variants))),
            3,
        )
        return len(capsys.readouterr().out)

    monkeypatch.setattr(WorkingTables, "save", explain_and_save)
    assert measure_plan_size(1 + CALIBRATION_FOLDS) < 1.2 * measure_plan_size(1)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    rng = Random(1)
    langs = list(SYLLABLES) * 30
    texts = [
        generate_text(rng, rng.randint(4, 200), SYLLABLES[lang]).upper()
        for lang in langs
    ]
    unknown_lang_texts = [
        generate_text(rng, 50, syllables)
        for syllables in ("語 本 日", "ul ip ka ars mt")
    ]
    rows = collect_sorted(
        identify_language(corpus(spark, texts + unknown_lang_texts), models)
    )
    assert [(row.lang_pred, row.rejected) for row in rows[:-2]] == [
        (lang, False) for lang in langs
    ]
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows[-2:])
    assert all(0 <= row.score <= 1 for row in rows)


def test_baseline_cross_entropy_is_length_weighted_mean(labelled, models):
    rows = identify_out_of_fold(labelled.dropna(), models).collect()
    for language, baseline_bits in zip(
        models.languages, models.usual_bits, strict=True
    ):
        samples = [
            (row.cross_entropy, len(row.text) + 1)
            for row in rows
            if row.lang == language
        ]
        cross_entropies, lengths = zip(*samples)
        assert baseline_bits == pytest.approx(
            np.average(cross_entropies, weights=lengths), rel=1e-5
        )


def test_surprise_threshold_covers_outliers_in_any_fold(spark):
    # Each text ends in a random synthetic key generated for this test.
    rng = Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    keys = [
        "".join(rng.choices(letters, k=length)) for length in [*range(200), *[900] * 4]
    ]
    rows = [("xx", f"{generate_text(rng, 150)} {key}") for key in keys]
    outliers_df = table(spark, LABELLED_SCHEMA, rows[200:])
    outliers_df = outliers_df.filter(f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) > 0")
    labelled_df = table(spark, LABELLED_SCHEMA, rows[:200]).union(outliers_df)
    models = train_language_models(labelled_df)
    max_surprise = max(
        row.surprise for row in identify_out_of_fold(labelled_df, models).collect()
    )
    assert (
        MIN_SURPRISE_THRESHOLD
        < max_surprise
        <= models.surprise_limit
        < max_surprise + 0.01
    )


def test_handles_edge_case_rows(spark, models):
    long_text = generate_text(Random(0), 400_000, SYLLABLES["east"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "lami"),
        (4, "lami"),
        (None, long_text),
    ]
    documents_df = table(spark, "doc_id long, text string, score string", rows)
    actual = collect_sorted(identify_language(documents_df, models).drop("text"))
    assert [row.lang_pred for row in actual] == ["und"] * 3 + ["south"] * 2 + ["east"]
    assert [(row.score, row.rejected) for row in actual[:3]] == [(0, True)] * 3
    assert identify_language(corpus(spark, []), models).collect() == []


def test_shards_are_size_bounded_and_preserve_all_ngrams(spark, labelled, models):
    sharded_models = train_language_models(labelled, shard_ngrams=300)
    shards = sharded_models.models.shards(
        sharded_models.shards, sharded_models.languages, ["whole"]
    )
    sizes = np.array(
        [
            [[len(t.keys) for level in terms.levels for t in level] for terms in s]
            for s in shards
        ]
    )
    assert len(sizes) > 2 and sizes.sum((1, 2)).max() <= 1.2 * 300
    rows = labelled.collect()
    padded_texts = [
        (lang, f"   {text} ") for lang, text in rows if lang in SYLLABLES and text
    ]
    ngrams = {
        (lang, text[i : i + 4])
        for lang, text in padded_texts
        for i in range(len(text) - 3)
    }
    assert sizes[:, :, -2].sum() == len(ngrams)

    query_texts = [
        generate_text(Random(2), 50, syllables)
        for syllables in (*SYLLABLES.values(), "ul ip ka")
    ]
    documents_df = corpus(spark, [*query_texts, None])
    actual, expected = (
        collect_sorted(identify_language(documents_df, m))
        for m in (sharded_models, models)
    )
    assert [row.lang_pred for row in actual[:3]] == list(SYLLABLES)
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0, True)), ([("b", "same"), ("a", "same")], ("a", 0.5, False))],
)
def test_handles_empty_training_set_and_tied_scores(spark, rows, expected):
    models = train_language_models(table(spark, LABELLED_SCHEMA, rows))
    row = identify_language(corpus(spark, ["same"]), models).first()
    assert (row.lang_pred, row.score, row.rejected) == expected


def test_held_out_accuracy_on_recorded_documents(spark, recorded):
    true_labels = read_column_by_key(recorded, "documents", "lang")
    held_out = document_languages(spark, recorded).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02
