"""Tests for the corpus pipeline. The email address used here is synthetic."""

from random import Random
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tallyrail.llm.language import CALIBRATION_FOLDS
from tests.llm.support import collect_sorted, generate_text, read_column_by_key, table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, rejected string, spans string"
)
QUESTION = generate_text(Random(1), 12)


def write_tables(spark, data_dir, texts) -> str:
    rows = [(doc_id, text, lang, -1, "own", "own") for doc_id, text, lang in texts]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    items_df = table(spark, "item_id long, text string", [(1, QUESTION)])
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_rows = [(doc_id, generate_text(rng, 150), "xx") for doc_id in range(100)]
    clean_rows += [
        (100, generate_text(rng, 100_000), "xx"),
        (101, generate_text(rng, 150), None),
    ]
    text_before_email = generate_text(rng, 150)
    dirty_rows = [
        (200, None, "xx"),
        (201, "", "xx"),
        (202, generate_text(rng, 80, "語 本 日"), None),
        (300, clean_rows[0][1], "xx"),
        (301, clean_rows[1][1] + " ba", "xx"),
        clean_rows[2],
        (None, generate_text(rng, 150), "xx"),
        (400, f"{generate_text(rng, 100)} {QUESTION.upper()}", "xx"),
        (500, f"{text_before_email} ko@example.org", "xx"),
    ]
    data_dir = write_tables(spark, tmp_path, clean_rows + dirty_rows)
    *retained_rows, masked_row = collect_sorted(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() - len(clean_rows) for df in stage_dfs] == [6, 2, 1, 1, 1]
    assert all(
        df.schema == table(spark, DOCUMENTS_SCHEMA, []).schema for df in stage_dfs[:-1]
    )
    assert [row[:6] for row in retained_rows] == [
        (*row, -1, "own", "own") for row in clean_rows
    ]
    assert (masked_row.text, masked_row.n_chars) == (
        f"{text_before_email} [EMAIL]",
        len(text_before_email) + 8,
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in retained_rows
    )


def test_drops_texts_mislabelled_as_known_language(spark, tmp_path):
    rng = Random(0)
    clean_rows = [(generate_text(rng, 150), "xx") for _ in range(400)]
    clean_rows.append((generate_text(rng, 150, "ul ip ka ars mt"), "rare"))
    # Synthetic gibberish drawn from 40 disjoint CJK character sets and from Latin letters.
    alphabets = [
        " ".join(chr(0x4E00 + 20 * n + offset) for offset in range(20))
        for n in range(40)
    ]
    gibberish_texts = [generate_text(rng, 150, alphabet) for alphabet in alphabets]
    gibberish_texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2_000)))
    rows = clean_rows + [
        (text, "xx") for text in gibberish_texts + gibberish_texts[:1] * 3
    ]
    data_dir = write_tables(
        spark, tmp_path, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    calibration_df = documents_df.filter(
        f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0"
    )
    assert not calibration_df.filter(documents_df.doc_id >= len(clean_rows)).isEmpty()

    filtered_df = corpus_pipeline.keep_known_languages(spark, documents_df, data_dir)
    assert [row.doc_id for row in collect_sorted(filtered_df)] == list(
        range(len(clean_rows))
    )


def test_calibration_and_scoring_share_one_model_broadcast(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    data_dir = write_tables(
        spark, tmp_path, [(n, generate_text(rng, 150), "xx") for n in range(30)]
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    broadcast_spy = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    assert (
        corpus_pipeline.keep_known_languages(spark, documents_df, data_dir).count()
        == 30
    )
    assert broadcast_spy.call_count == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, tmp_path, name, stage):
    data_dir = write_tables(
        spark, tmp_path, [(1, None, None), (2, "", None), (3, None, None)]
    )
    output_df = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert [row.text for row in collect_sorted(output_df)] == [None, "", None]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_processes_recorded_documents_end_to_end(spark, recorded):
    texts = read_column_by_key(recorded, "documents")
    retained_rows = corpus_pipeline.run(spark, recorded).drop("token_ids").collect()
    assert (
        0.7 * len(texts)
        < len(retained_rows)
        == len({texts[row.doc_id] for row in retained_rows})
    )
    assert all(row.round_trips and "@" not in row.text for row in retained_rows)
