"""Tests for the trie and Viterbi segmentation against brute force and SentencePiece, and for lossless round trips."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import unigram
from feedlake.llm.double_array import DoubleArrayTrie
from feedlake.llm.queries import MODEL_FILE
from feedlake.llm.unigram import Piece, UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import final_plan, make_df, to_tuples

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", 0.0, "byte") for byte in range(256)]
HYPOTHESIS_SETTINGS = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def pieces() -> list[Piece]:
    return unigram.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


@pytest.fixture(scope="module")
def model(pieces) -> UnigramModel:
    return UnigramModel(pieces)


def serialize_unigram_model(pieces: list[Piece]) -> bytes:
    """Serialize the pieces as a SentencePiece unigram model that uses byte fallback and preserves whitespace."""
    piece_types = {"normal": 1, "unknown": 2, "control": 3, "byte": 6}

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(1, p.text.encode())
        + struct.pack("<BfBB", 0x15, p.score, 0x18, piece_types[p.kind])
        for p in pieces
    )
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@HYPOTHESIS_SETTINGS
@given(
    st.sets(st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=5).map(bytes)),
    st.randoms(),
)
def test_trie_finds_all_matches_at_every_offset(keys, rng):
    key_ids = {key: i for i, key in enumerate(keys)}
    data = bytes(rng.choices([0, 1, 255], k=40))
    matches = DoubleArrayTrie(key_ids).matches(
        np.frombuffer(data, np.uint8), np.repeat([25, 40], [25, 15])
    )
    assert {
        pair
        for offsets, matched_ids in matches
        for pair in zip(offsets.tolist(), matched_ids.tolist())
    } == {
        (i, key_ids[key])
        for i in range(40)
        for key in keys
        if data.startswith(key, i, 25 if i < 25 else 40)
    }


@HYPOTHESIS_SETTINGS
@given(
    st.sets(st.text("aé▁", min_size=2, max_size=4)),
    st.lists(st.text("aé ", max_size=9)),
    st.randoms(),
)
def test_encode_finds_highest_scoring_segmentation(subwords, texts, rng):
    scores = {subword: -rng.uniform(1, 9) for subword in [*"aé▁", *sorted(subwords)]}
    vocabulary = [*BYTE_PIECES, *(Piece(*entry) for entry in scores.items())]

    def best_score(suffix: str) -> float:
        return max(
            (
                s + best_score(suffix[len(p) :])
                for p, s in scores.items()
                if suffix.startswith(p)
            ),
            default=0,
        )

    for text, ids in zip(
        texts, UnigramModel(vocabulary).encode(pa.array(texts, pa.string())).to_pylist()
    ):
        normalized = text and f" {text}".replace(" ", "▁")
        assert "".join(vocabulary[i].text for i in ids) == normalized
        assert sum(vocabulary[i].score for i in ids) == pytest.approx(
            best_score(normalized)
        )


def test_long_and_short_span_code_paths_produce_same_tokens(model, monkeypatch):
    texts = pa.array([prose(1), "-" * 300, "ab" * 500 + " " * 400, "😀日本語"])
    monkeypatch.setattr(unigram, "LONG_STRETCH", 0)
    long_span_ids = model.encode(texts)
    monkeypatch.setattr(unigram, "LONG_STRETCH", 10**6)
    assert model.encode(texts) == long_span_ids


def test_tie_break_prefers_shorter_first_piece():
    vocabulary = [*BYTE_PIECES, Piece("▁", -1.0), Piece("a", -2.0), Piece("aa", -3.0)]
    assert UnigramModel(vocabulary).encode(pa.array(["aaa"])).to_pylist() == [
        [256, 257, 258]
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        UnigramModel(vocabulary[1:])


def test_encoding_matches_sentencepiece(pieces, tmp_path):
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(pieces))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    loaded_pieces = unigram.read_pieces(str(tmp_path / "unigram.model"))
    assert [piece.score for piece in loaded_pieces] == pytest.approx(
        [piece.score for piece in pieces]
    )

    texts = [
        *(prose(seed, 30) for seed in range(50)),
        "The quick brown fox,\tin Köln: 😀 𝒵 日本語!\r\n",
        "",
        " x ",
    ]
    assert UnigramModel(loaded_pieces).encode(
        pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts)


def test_encode_decode_round_trip_is_lossless(spark, model):
    rng = random.Random(4)
    codepoint_ranges = [
        (0, 0x80),
        (0x80, 0xD800),
        (0xE000, 0x110000),
        (0x20, 0x21),
        (0x2581, 0x2582),
    ]
    random_texts = [
        "".join(chr(rng.randrange(*rng.choice(codepoint_ranges))) for _ in range(50))
        for _ in range(100)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    encoded = unigram.encode(
        add_conflicting_columns(make_documents(spark, texts), "ids", "record"),
        model,
        verify=True,
    )
    assert final_plan(encoded.drop("ids", "text")).count("ArrowEvalPython") == 1
    decoded = index_by_id(unigram.decode(encoded.drop("text"), model))
    assert [decoded[i]["text"] for i in range(len(texts))] == texts
    assert all(
        row["round_trip"] and row["record"] == "record" for row in decoded.values()
    )
    assert [(decoded[i]["ids"], decoded[i]["n_tokens"]) for i in (0, 2)] == [
        (None, None),
        ([], 0),
    ]
    assert unigram.encode(make_documents(spark, []), model).count() == 0


def test_decode_handles_special_and_invalid_token_ids(spark, model):
    df = make_df(
        spark, "ids array<int>", [([1, 2],), ([0, None, -5, 10**6],), ([3 + 0xFF],)]
    )
    assert to_tuples(unigram.decode(df, model).select("text")) == [
        ("",),
        ("⁇  ⁇  ⁇  ⁇ ",),
        ("\ufffd",),
    ]
