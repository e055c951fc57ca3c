"""Tests for byte-pair encoding parity with the reference tokenizer and for sequence packing."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanecast.llm import bpe, queries
from lanecast.llm.packing import assemble_sequences, split_into_pieces
from tests.builders import LARGE_TABLE_CONF, create_df, session_settings
from tests.comparison import assert_rows_equal
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000\u1680'sdé9٣!<中🚧",
    "  ",
    "the",
    "'re",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(
    "".join
)


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(codec, tokenizer, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    for text, ids in zip(texts, encoded.to_pylist(), strict=True):
        assert ids == serialize_token_ids(encode_text(tokenizer, text)), ascii(
            text[:80]
        )
    assert codec.decode(encoded) == texts


@settings(max_examples=300)
@given(st.lists(edge_case_text_strategy | st.text(), max_size=8))
def test_encoding_matches_reference_and_round_trips(codec, tokenizer, texts):
    assert_same_ids(codec, tokenizer, texts)


def test_unicode_splitting_matches_reference(codec, tokenizer):
    codepoints = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in codepoints[n : n + 64])
        for n in range(0, len(codepoints), 64)
    ]
    assert_same_ids(codec, tokenizer, texts)


def test_invalid_utf8_is_encoded_as_replacement_characters(codec):
    # The invalid bytes are synthetic.
    assert codec.decode(codec.encode(pa.array([b"a\xff b\xc3"]))) == ["a\ufffd b\ufffd"]


def test_encoding_matches_reference_around_short_word_threshold(codec, tokenizer):
    rng = random.Random(4)
    lengths = [1, 2, 3, 63, 64, 65, 66, 5000]
    texts = [
        "".join(rng.choices(chars, k=n))
        for n in lengths
        for chars in ("a", " ", "the", "=-é")
    ]
    assert_same_ids(codec, tokenizer, texts)


@settings(max_examples=200)
@given(st.lists(st.integers(0, 255) | st.integers(50_000, 50_300)))
def test_decoding_matches_reference(codec, tokenizer, ids):
    expected = tokenizer.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([serialize_token_ids(ids)])) == [expected]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_documents_round_trip(spark, codec):
    docs_df = corpus.add_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_TEXTS * 2), "token_ids"
    )
    result_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    corpus.assert_conflicting_columns_unchanged(result_df)
    assert_rows_equal(
        result_df.select("text", "decoded"),
        [(x, x or "") for x in corpus.EDGE_CASE_TEXTS * 2],
    )
    assert_rows_equal(
        bpe.decode(create_df(spark, [(None,)], "token_ids binary"), codec), [(None, "")]
    )


def test_token_digests_match_reference_on_sample(
    spark, sample_dir, sample_texts, tokenizer
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = encode_text(tokenizer, text)
        digests = [
            sha256(data).hexdigest()
            for data in (serialize_token_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.token_digests(spark, sample_dir), expected)


def test_packed_pieces_match_reference_on_sample(
    spark, sample_dir, sample_texts, tokenizer
):
    expected, position = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids, start = [*encode_text(tokenizer, text), 0], 0
        while piece := ids[start : start + 1024 - position % 1024]:
            checksum = zlib.crc32(serialize_token_ids(piece))
            expected.append(
                (doc_id, start, len(piece), checksum, len(ids), *divmod(position, 1024))
            )
            start = start + len(piece)
            position = position + len(piece)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_rows_equal(queries.packed_pieces(spark, sample_dir), expected)


def test_packing_preserves_token_stream_for_edge_case_documents(
    spark, codec, tokenizer
):
    texts = ["no id", *corpus.EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = corpus.documents(
        spark, texts, [None, *range(len(corpus.EDGE_CASE_TEXTS)), 99, 99]
    )
    pieces_df = split_into_pieces(
        corpus.add_conflicting_columns(docs_df, "partition", "offset"),
        codec,
        100,
        50256,
    )
    sequences = (
        assemble_sequences(pieces_df, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    expected_ids = [
        token_id
        for text in texts
        for token_id in (*encode_text(tokenizer, text), 50256)
    ]
    assert b"".join(
        row.token_ids[: 4 * row.n_tokens] for row in sequences
    ) == serialize_token_ids(expected_ids)
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    for row in sequences:
        offsets = np.cumsum([0, *(piece.length for piece in row.boundaries)])
        assert [*(piece.offset for piece in row.boundaries), row.n_tokens] == list(
            offsets
        )


def test_keep_order_packs_documents_in_input_order(spark, codec):
    docs_df = spark.range(9, numPartitions=4).selectExpr(
        "id * 4 % 9 doc_id", "'a a' text"
    )
    first_pieces_df = split_into_pieces(docs_df, codec, 4, keep_order=True).filter(
        "start = 0"
    )
    expected = [(n * 4 % 9, *divmod(3 * n, 4)) for n in range(9)]
    assert_rows_equal(
        first_pieces_df.select("doc_id", "sequence_id", "offset"), expected
    )


@pytest.mark.parametrize(
    ("texts", "ids"), [(3, [0, 0, 0, 7, 7, 7, 7, 7]), (4, [0, 0, 0, 0])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, codec, texts, ids
):
    pieces_df = split_into_pieces(corpus.documents(spark, [""] * texts), codec, 8)
    assert assemble_sequences(
        pieces_df, 8, pad_id=7
    ).first().token_ids == serialize_token_ids(ids)
