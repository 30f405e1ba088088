"""Test BPE encoding and decoding against the reference tokenizer libraries."""

import hashlib
import os
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import queries
from fundloom.llm.bpe import SHORT_WORD_BYTES, Encoder, Tokenizer
from fundloom.llm.vocabulary import read_rank_file, read_tokenizer_json
from fundloom.sources.parquet import literal_table
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import assert_rows_equal, sample_dir


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_json(tokenizer_file()))


def expected_digests(reference_tokenizer, rows):
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        yield doc_id, len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )


def test_round_trip_matches_reference_on_sample_corpus(spark, library):
    expected = expected_digests(
        library, read_sample_rows("documents", "doc_id", "text")
    )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir("sf0.01")), expected)


def test_round_trip_handles_special_tokens_long_words_and_edge_cases(spark, library):
    letters = "".join(random.Random(5).choices("theandé", k=5000))
    texts = [
        "a <|endoftext|><|endoftext|> b<|endoftext",
        "it's  they'll 'S\r\n\n  x",
        letters,
        "=" * 9001,
        " " * 700,
    ]
    texts += [
        letters.replace("é", "")[:size]
        for size in range(SHORT_WORD_BYTES - 1, SHORT_WORD_BYTES + 3)
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    assert_rows_equal(
        queries.round_trip(make_documents_df(spark, rows)).drop("token_ids"),
        expected_digests(library, rows),
    )
    assert queries.round_trip(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(" \n\t\x1c\x85 　'stheaA01²é漢😀-\x00"), min_size=1, max_size=4
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def unicode_contraction_texts():
    """Append a contraction to each character to reveal its class: the apostrophe only joins a preceding symbol."""
    characters = regex.findall(
        r"[\p{L}\p{N}\p{Z}\p{Cc}\p{Cf}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return [
        " ".join(f"{char}'s" for char in characters[start : start + 100])
        for start in range(0, len(characters), 100)
    ]


def test_unicode_character_classes_match_reference(encoder, library):
    texts = unicode_contraction_texts()
    results = zip(texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True)
    assert [
        hex(ord(text[0])) for text, ids in results if ids != library.encode(text).ids
    ] == []


def test_decode_matches_reference_for_partial_characters_and_unknown_ids(
    spark, library
):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [
        partial_char_ids,
        [64, *partial_char_ids, 64],
        [50256],
        [64, 99999, 65],
        [],
    ]
    ids_df = literal_table(
        spark, [(ids,) for ids in [*id_lists, None, [64, None]]], "ids array<int>"
    )
    decoded_df = ids_df.select(
        Tokenizer(read_tokenizer_json(tokenizer_file())).decode("ids")
    )
    assert_rows_equal(
        decoded_df,
        [(library.decode(ids, skip_special_tokens=False),) for ids in id_lists]
        + [("",), ("a",)],
    )


def test_decode_inverts_encode(spark):
    tokenizer = Tokenizer(read_tokenizer_json(tokenizer_file()))
    decoded_df = make_documents_df(spark, EDGE_CASE_ROWS).select(
        "doc_id", tokenizer.decode(tokenizer.encode("text"))
    )
    assert_rows_equal(
        decoded_df, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_rank_file_encoding_matches_tiktoken():
    vocabulary = read_rank_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ids,
        special_tokens={},
    )
    texts = [
        text for (text,) in read_sample_rows("documents", "text", scale="sf0.001")
    ] + ["Привет, 世界!"]
    texts += unicode_contraction_texts()
    results = zip(
        texts, Encoder(vocabulary).encode(pa.array(texts)).to_pylist(), strict=True
    )
    assert [
        text for text, ids in results if ids != reference.encode_ordinary(text)
    ] == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tokenizer_file("word_bpe_49k.json"))
