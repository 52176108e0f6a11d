import base64
import os
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyrail.llm import bpe
from tallyrail.llm.queries import token_digests
from tests.llm.support import corpus, collect_sorted, read_column_by_key, table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u2028\u3000éß😀語.1",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(max_codepoint=0x7FF),
    max_size=30,
)


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split,
        get_vocabulary_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = get_vocabulary_path(bpe.DEFAULT_VOCABULARY).read_text()
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    return bpe.ByteBpe(tokenizer_json), reference_tokenizer


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS.map("".join), min_size=1, max_size=4))
def test_ids_offsets_and_round_trip(encoders, by_ranks, texts):
    encoder, reference_tokenizer = encoders
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [by_ranks.encode_ordinary(text) for text in texts]
    assert encoder.decode(ids).to_pylist() == [text.encode() for text in texts]
    starts, ends = (
        offsets.to_pylist() for offsets in encoder.offsets(pa.array(texts), ids)
    )
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).offsets
        for text in texts
    ]
    assert [list(zip(*bounds)) for bounds in zip(starts, ends)] == expected


def test_full_cache_does_not_affect_encoding(encoders, by_ranks, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 100)
    for text in ("the quick brown fox " * 3, "the lazy dog", "quick quick dog"):
        assert encoders[0].encode(pa.array([text])).to_pylist() == [
            by_ranks.encode_ordinary(text)
        ]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "né"),
        (3, "né"),
        (4, "long 語 " * 300_000),
        (None, "x"),
    ]
    documents_df = table(spark, "doc_id long, text string, token_ids string", rows)
    decoded_df = bpe.decode(bpe.encode(documents_df)).select(
        "doc_id", "decoded_text", "n_tokens"
    )
    assert [row[:2] for row in collect_sorted(decoded_df)] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.decode(bpe.encode(corpus(spark, []))).collect() == []


def test_decodes_split_characters_and_unknown_ids(spark, by_ranks):
    head, *tail = by_ranks.encode_ordinary("😀")
    token_id_lists = [[64, head], [*tail, 64], [None, -1, 10**9], [50256], None]
    decoded = collect_sorted(
        bpe.decode(
            table(spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists))
        )
    )
    assert [row.decoded_text for row in decoded] == [
        "a",
        "�a",
        "���",
        "<|endoftext|>",
        "",
    ]
    assert (decoded[0].pending + decoded[1].decoded).decode() == "😀a"


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(corpus(spark, []), str(get_vocabulary_path("word_bpe_49k.json")))


def test_recorded_documents_match_tiktoken(spark, recorded, by_ranks):
    expected = []
    for doc_id, text in read_column_by_key(recorded, "documents").items():
        ids = by_ranks.encode_ordinary(text or "")
        digests = (
            sha256(data)
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert collect_sorted(token_digests(spark, recorded)) == expected
