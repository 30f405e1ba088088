"""Tests for long repeated substring removal and the run index against brute-force substring counts."""

import hashlib
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import queries
from fundloom.llm.repeat_dedup import remove_repeats
from fundloom.llm.run_index import RunIndex
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir


def brute_force(rows, min_length):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(content[i : i + min_length])
        for content in contents
        for i in range(len(content) - min_length + 1)
    )
    for (doc_id, _), content in zip(rows, contents, strict=True):
        repeat_mask = bytearray(len(content))
        for i in range(len(content) - min_length + 1):
            if counts[hash(content[i : i + min_length])] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte
            for byte, is_repeat in zip(content, repeat_mask, strict=True)
            if not is_repeat
        )
        yield doc_id, content, [
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ], kept_bytes


def assert_equals_brute_force(result, rows, min_length):
    actual = [
        (row.doc_id, list(map(tuple, row.repeats)), bytes(row.kept))
        for row in result.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, spans, kept_bytes)
            for doc_id, _, spans, kept_bytes in brute_force(rows, min_length)
        ],
    )


def test_sample_corpus_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            len(content),
            len(content) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, content, spans, kept_bytes in brute_force(
            read_sample_rows("documents", "doc_id", "text"), 400
        )
    ]
    assert_rows_equal(queries.long_repeat_dedup(spark, sample_dir("sf0.01")), expected)


def test_boundary_lengths_overlaps_and_edge_cases(spark):
    rng = random.Random(3)
    exact, short, inner = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (400, 399, 450)
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        f"{inner}-{inner}",
        "x" * 400,
        "y" * 401,
    ]
    # A repeat ending inside a multibyte character, periodic text, and halves that would only match across documents.
    texts += [
        f"{generate_text(1, 9)}é",
        f"{generate_text(1, 9)}è",
        "abc" * 5000,
        exact[:200],
        exact[200:],
        short,
        short,
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    result = remove_repeats(make_documents_df(spark, rows))
    assert_equals_brute_force(result, rows, 400)
    assert_keeps_columns(result, "kept")


def test_frequent_passage_is_split_to_fit_shard_size(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 1)}{generate_text(999, 3)[n % 7 :]}{generate_text(n + 300, 1)}",
        )
        for n in range(200)
    ]
    assert_equals_brute_force(
        remove_repeats(make_documents_df(spark, rows), min_length=50, shard_bytes=150),
        rows,
        50,
    )


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=25).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_repeat_at_each_offset(chunks):
    counts = Counter(
        chunk[i:j]
        for chunk in chunks
        for i in range(len(chunk))
        for j in range(i + 1, len(chunk) + 1)
    )
    expected = [
        [
            sum(counts[chunk[i:j]] > 1 for j in range(i + 1, len(chunk) + 1))
            for i in range(len(chunk))
        ]
        for chunk in chunks
    ]
    assert [
        lengths.tolist() for lengths in RunIndex(chunks).matching_statistics()
    ] == expected


def test_repetitive_text_compresses_to_few_runs():
    chunks = [f"{generate_text(1, 10)} {n}".encode() for n in range(100)]
    assert len(RunIndex(chunks).symbols) < sum(map(len, chunks)) / 50
