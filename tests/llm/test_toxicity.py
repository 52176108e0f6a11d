"""Tests for the toxicity classifier. Made-up words stand in for real insults."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyrail.llm.queries import toxicity_scores
from tallyrail.llm.toxicity import (
    BIAS_INDEX,
    FtrlSettings,
    extract_features,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    corpus,
    collect_sorted,
    generate_text,
    read_column_by_key,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and labels. A text is toxic if it contains ``grelk`` or the skip-gram ``you <word> zorb``."""
    rng = Random(seed)
    label_by_template = {
        "Grelk!": 1,
        "you {} zorb": 1,
        "zorb {} you": 0,
        "you {}": 0,
        "{} zorb": 0,
        "": 0,
    }
    templates = rng.choices(list(label_by_template), k=count)
    texts = [
        f"{generate_text(rng, 15)} {x.format(generate_text(rng, 1))} {generate_text(rng, 15)}"
        for x in templates
    ]
    return texts, [label_by_template[template] for template in templates]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = examples(0, 900)
    rows = [*enumerate(labels), (0, None), (None, 1), (1, 7), (2, labels[2]), (5000, 1)]
    return train_toxicity_model(corpus(spark, texts), table(spark, LABELS_SCHEMA, rows))


def test_two_ftrl_updates_match_manual_calculation():
    first_weight = (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25)
    gradient = 1 / (1 + np.exp(-first_weight)) - 1
    gradient_norm = np.hypot(0.5, gradient)
    z = -0.5 + gradient - (gradient_norm - 0.5) / 2 * first_weight
    weights = FtrlSettings(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=2).fit(
        [np.array([7])], np.array([1])
    )
    assert weights[7] == pytest.approx((-z - 0.1) / ((1 + gradient_norm) / 2 + 0.25))
    assert np.count_nonzero(weights) == 1


def test_features_do_not_cross_document_boundaries():
    features = extract_features(pa.array(["One two three four", "", "one"]))
    assert list(map(len, features)) == [4 + 3 + 2 + 1 + 1, 1, 2]
    assert set(features[2]) < set(features[0]) and features[1] == [BIAS_INDEX]


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = examples(1, 200)
    scored_rows = collect_sorted(score_toxicity(corpus(spark, texts), model))
    assert [row.predicted for row in scored_rows] == labels
    assert len(model.features) < 100


@pytest.mark.parametrize("count", [4_000, 4_001, 12_001])
def test_detects_rare_toxic_words_regardless_of_training_set_size(spark, count):
    rng = Random(3)
    insults = [f"grelk{i}" for i in range(20)]
    texts = [f"{generate_text(rng, 8)} {insult}" for insult in insults * 6]
    labels = [1] * len(texts) + [0] * (count - len(texts))
    texts += [generate_text(rng, 9) for _ in range(count - len(texts))]
    model = train_toxicity_model(
        corpus(spark, texts), table(spark, LABELS_SCHEMA, enumerate(labels))
    )
    scored_df = score_toxicity(corpus(spark, insults), model, threshold=0.7)
    assert [row.predicted for row in scored_df.collect()] == [1] * len(insults)

    local_weights = FtrlSettings().fit(
        extract_features(pa.array(texts)), np.array(labels)
    )
    assert np.array_equal(model.features, np.flatnonzero(local_weights))
    assert model.weights == pytest.approx(local_weights[model.features])


def test_training_ignores_duplicate_rows(spark):
    texts, labels = examples(2, 120)
    documents_df, labels = corpus(spark, texts), table(
        spark, LABELS_SCHEMA, enumerate(labels)
    )
    duplicated_df = documents_df.union(
        table(spark, "doc_id long, text string", [(0, texts[0])] * 60)
    )
    expected, actual = (
        train_toxicity_model(df, labels) for df in (documents_df, duplicated_df)
    )
    assert len(expected.features) > 0
    assert np.array_equal(expected.features, actual.features)
    assert np.array_equal(expected.weights, actual.weights)


def test_scoring_handles_edge_case_rows(spark, model):
    long_text = "ba " * 900_000 + "grelk"
    rows = [(1, None), (2, ""), (3, "grelk"), (3, "grelk"), (None, long_text)]
    documents_df = table(spark, "doc_id long, text string, score string", rows)
    scored_rows = collect_sorted(score_toxicity(documents_df, model).drop("text"))
    assert [row.predicted for row in scored_rows] == [0, 0, 1, 1, 1]
    assert 0 < scored_rows[0].score == scored_rows[1].score
    assert score_toxicity(corpus(spark, []), model).collect() == []


def test_untrained_model_scores_one_half_and_meets_default_threshold(spark):
    model = train_toxicity_model(corpus(spark, []), table(spark, LABELS_SCHEMA, []))
    assert score_toxicity(corpus(spark, ["any"]), model).first()[2:] == (0.5, 1)


def test_held_out_quality_on_recorded_documents(spark, recorded):
    large_dataset_dir = recorded.replace("sf0.01", "sf0.1")
    labels = read_column_by_key(large_dataset_dir, "labels", "toxic")
    rows = [
        r
        for r in toxicity_scores(spark, large_dataset_dir).collect()
        if r.held_out and r.doc_id in labels
    ]
    toxic_scores, clean_scores = (
        np.array([r.score for r in rows if labels[r.doc_id] == label])
        for label in (1, 0)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.95
    assert np.mean(toxic_scores >= 0.7) > 0.7 and np.mean(clean_scores >= 0.7) < 0.01
