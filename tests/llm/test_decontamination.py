"""Test benchmark contamination detection using a dynamic programming reference and injected copies."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundloom.llm import queries
from fundloom.llm.cgk import Walk
from fundloom.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    substring_edit_distance,
    find_leaks,
)
from fundloom.sources.parquet import literal_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_rows_equal, sample_dir


def brute_force_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_benchmark(spark, rows):
    return literal_table(spark, rows, "item_id long, text string")


def apply_random_edits(item, num_edits, rng):
    segments = [[word] for word in item]
    for index in rng.sample(range(len(item)), num_edits):
        segments[index] = rng.choice(
            [[], ["new"], [*segments[index], rng.choice(item)]]
        )
    return [word for segment in segments for word in segment]


def test_finds_exact_matches_in_sample_corpus(spark):
    def normalise(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [normalise(text) for (text,) in read_sample_rows("benchmark", "text")]
    texts = [
        (doc_id, normalise(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    expected_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    result = queries.benchmark_leaks(spark, sample_dir("sf0.01")).collect()
    assert len(result) == len(texts)
    assert (
        expected_ids
        and {row.doc_id for row in result if row.edits == 0} == expected_ids
    )


def test_meets_recall_target_at_edit_limit_without_false_positives(spark):
    rng = random.Random(4)
    items = [words(n, rng.choice([5, 9, 14, 22, 30, 41, 60, 150])) for n in range(60)]
    rows, expected = [], set()
    for doc_id in range(400):
        item = items[doc_id % len(items)]
        edited_item = apply_random_edits(item, len(item) // 5 + (doc_id % 4 == 0), rng)
        text = (
            words(1000 + doc_id, rng.choice([0, 15]))
            + edited_item
            + words(2000 + doc_id, rng.choice([0, 15]))
        )
        rows.append((doc_id, " ".join(text)))
        if (edits := brute_force_edit_distance(item, text)) <= len(item) // 5:
            expected.add((doc_id, doc_id % len(items), edits))
    benchmark_df = make_benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    result = find_leaks(
        make_documents_df(spark, rows), benchmark_df, block_bytes=12_000
    ).collect()
    actual = {
        (row.doc_id, leak.item_id, leak.edits) for row in result for leak in row.leaks
    }
    assert actual <= expected
    assert len(actual) >= MatchRule().recall * len(expected) > 250


def test_handles_text_normalisation_short_items_and_edge_cases(spark):
    question = "What is the “largest” planet, in our solar system?"
    items = [
        (1, question),
        (1, question),
        (None, generate_text(902, 2)),
        (2, None),
        (3, "?!"),
        (4, "is the"),
        (5, "天地玄黄宇宙洪荒"),
    ]
    rows = [
        (1, "Quiz: WHAT is\nthe largest planet in our solar-system"),
        (2, "他说天地玄黄，宇宙洪荒了"),
        *EDGE_CASE_ROWS,
    ]
    expected_leaks = {1: [(0, 1)], 2: [(0, 5)], 9004: [(0, None)]}
    result_df = find_leaks(make_documents_df(spark, rows), make_benchmark(spark, items))
    actual = [(row.doc_id, list(map(tuple, row.leaks))) for row in result_df.collect()]
    assert_rows_equal(
        actual, [(doc_id, expected_leaks.get(doc_id, [])) for doc_id, _ in rows]
    )
    assert_keeps_columns(result_df, "leaks")
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark(spark, items)
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[0] not in expected_leaks],
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, generate_text(1, 2))]),
        ([(1, "")], [(1, generate_text(1, 2))]),
        (EDGE_CASE_ROWS, []),
    ],
)
def test_drops_no_rows_when_corpus_or_benchmark_is_empty(spark, rows, items):
    assert drop_contaminated(
        make_documents_df(spark, rows), make_benchmark(spark, items)
    ).count() == len(rows)


def test_cgk_walks_resynchronise_after_deletion():
    symbols = np.concatenate([np.arange(2, 62), np.arange(3, 62)])
    rng = np.random.default_rng(0)
    embeddings = [
        Walk.draw(60, rng).embed(symbols, np.array([0, 60]), np.array([60, 119]))
        for _ in range(50)
    ]
    assert np.median([(pair[:, 0] != pair[:, 1]).mean() for pair in embeddings]) < 0.1


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_vector_edit_distance(item, text):
    assert substring_edit_distance(item, text) == brute_force_edit_distance(item, text)
