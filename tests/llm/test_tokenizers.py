from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from floatframe.llm import arrays
from floatframe.llm.byte_bpe import ByteBpe
from floatframe.llm.token_counts import count_tokens
from tests.llm.conftest import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, edge_case_texts

# IDs of control and unknown tokens, spaces, words, and byte pieces that form valid and invalid UTF-8.
EDGE_CASE_TOKEN_IDS = (
    0,
    1,
    2,
    35,
    259,
    28705,
    264,
    500,
    200,
    170,
    230,
    140,
    229,
    153,
    132,
)


@settings(deadline=None, max_examples=150)
@given(strategies.lists(edge_case_texts))
def test_byte_bpe_encoding_matches_reference(byte_bpe, library_ids, texts):
    pre_tokens = byte_bpe.pre_tokens(pa.array(texts, pa.string()))
    assert pre_tokens.concatenated(
        byte_bpe.ids(pre_tokens.distinct)
    ).to_pylist() == list(map(library_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        ByteBpe(tokenizer_path("word_bpe_49k.json"))


def test_full_cache_returns_correct_results(byte_bpe, monkeypatch):
    monkeypatch.setattr(arrays, "MEMO_BYTES", 2000)
    cache = arrays.BoundedCache(byte_bpe.ids)
    for seed in range(6):
        distinct_pre_tokens = byte_bpe.pre_tokens(
            pa.array([generate_text(seed, 40)])
        ).distinct
        assert (
            cache(distinct_pre_tokens).to_pylist()
            == byte_bpe.ids(distinct_pre_tokens).to_pylist()
        )


@pytest.mark.parametrize(
    ("rows", "broadcast_bytes"),
    [(EDGE_CASE_ROWS, 0), (EDGE_CASE_ROWS, 3000), ([], 3000)],
)
def test_token_counts_match_reference(
    spark, byte_bpe, library_ids, rows, broadcast_bytes
):
    actual = count_tokens(documents(spark, rows), byte_bpe, broadcast_bytes).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@settings(deadline=None, max_examples=150)
@given(strategies.lists(edge_case_texts))
def test_sentencepiece_encoding_matches_reference(
    sentence_pieces, piece_library, texts
):
    assert sentence_pieces.encode_array(pa.array(texts, pa.string())).to_pylist() == [
        *map(piece_library.encode, texts)
    ]


@settings(deadline=None, max_examples=150)
@given(strategies.lists(strategies.lists(strategies.sampled_from(EDGE_CASE_TOKEN_IDS))))
def test_sentencepiece_decoding_matches_reference(
    sentence_pieces, piece_library, id_lists
):
    decoded = sentence_pieces.decode_array(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [piece_library.decode(ids) or "" for ids in id_lists]


def test_null_and_out_of_range_ids_decode_as_unknown(sentence_pieces, piece_library):
    decoded = sentence_pieces.decode_array(
        pa.array([None, [None], [-1], [10**6]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", *[piece_library.decode([0])] * 3]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sentencepiece_columns_round_trip(spark, sentence_pieces, piece_library, rows):
    encoded_df = documents(spark, rows).withColumn(
        "ids", sentence_pieces.encode("text", add_begin=True, add_end=True)
    )
    result = encoded_df.withColumn("decoded", sentence_pieces.decode("ids")).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == piece_library.encode(
            row.text or "", add_bos=True, add_eos=True
        )
        assert row.decoded == (row.text or "")
