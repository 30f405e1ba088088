"""Tests for the toxicity classifier, including precision and recall on held-out labels."""

import zlib

import pytest

from fundloom.llm import queries
from fundloom.llm.toxicity import drop_toxic, score_documents, train
from fundloom.sources.parquet import literal_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    # "Vrox" is an insult made up for this test.
    rows = [
        (
            n,
            f"{generate_text(n, 3)} {'vrox you vrox' * (n % 4 == 0)} {generate_text(n + 500, 2)}",
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (5, 1),
        (777, 1),
    ]
    return train(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    result = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95


def test_detects_toxic_word_variants_at_any_position(spark, model):
    rows = [
        (1, f"{generate_text(1000, 4)} VROX\nyou  Vroxing"),
        (2, f"{generate_text(1001, 300)}{' vrox you vrox' * 40}"),
    ]
    assert drop_toxic(make_documents_df(spark, rows), model).isEmpty()


def test_edge_case_rows_are_scored_and_kept(spark, model):
    scored_df = score_documents(make_documents_df(spark, EDGE_CASE_ROWS), model)
    assert [row.predicted for row in scored_df.collect()] == [0] * len(EDGE_CASE_ROWS)
    assert_keeps_columns(scored_df, "score")
    assert_rows_equal(
        drop_toxic(make_documents_df(spark, EDGE_CASE_ROWS), model).select(
            "doc_id", "text"
        ),
        EDGE_CASE_ROWS,
    )
    assert score_documents(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0), ([(1, 1), (1, 0)], 0.5)],
)
def test_score_falls_back_to_class_prior_with_uninformative_labels(spark, known, score):
    df = make_documents_df(spark, [(1, "some text"), (2, None)])
    assert_rows_equal(
        score_documents(df, train(df, make_labels_df(spark, known))).select("score"),
        [(score,)] * 2,
    )
