"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from fundloom.llm import fingerprints
from fundloom.llm.fingerprints import (
    downsample_sketch,
    containment,
    merge,
    jaccard_similarity,
    sketch,
)
from fundloom.sources.parquet import literal_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import assert_rows_equal

LONG_DOCUMENT = words(1, 20_000)


def evaluate(spark, left, right, *expressions):
    pair_df = literal_table(
        spark, [(" ".join(left), " ".join(right))], "left string, right string"
    )
    return tuple(pair_df.select(*expressions).first())


def test_metrics_are_exact_at_scale_one(spark):
    left = sketch("left", 1)
    right = sketch("right", 1)
    actual = evaluate(
        spark,
        LONG_DOCUMENT[:104],
        LONG_DOCUMENT[60:304],
        F.size(left),
        containment(left, right),
        jaccard_similarity(left, right),
    )
    assert actual == (100, 0.4, pytest.approx(40 / 300))


def test_containment_detects_passage_in_long_document(spark):
    left, right = sketch("left"), sketch("right")
    full_containment, similarity = evaluate(
        spark,
        LONG_DOCUMENT[-200:],
        LONG_DOCUMENT,
        containment(left, right),
        jaccard_similarity(left, right),
    )
    assert full_containment == 1 and similarity < 0.02
    partial_containment, sketch_size = evaluate(
        spark,
        LONG_DOCUMENT[:1500] + words(2, 1500),
        LONG_DOCUMENT,
        containment(left, right),
        F.size(right),
    )
    assert partial_containment == pytest.approx(
        0.5, abs=0.08
    ) and sketch_size == pytest.approx(len(LONG_DOCUMENT) / 8, rel=0.08)


def test_merge_and_downsample_match_directly_computed_sketches(spark):
    merged = merge(sketch("left"), sketch("right"))
    actual = evaluate(
        spark,
        LONG_DOCUMENT[:504],
        LONG_DOCUMENT[500:1000],
        merged,
        downsample_sketch(merged, 32),
    )
    assert actual == evaluate(
        spark, LONG_DOCUMENT[:1000], [], sketch("left"), sketch("left", 32)
    )


def test_serialisation_round_trips_edge_cases_without_python_udfs(spark):
    original = sketch("text", 1)
    restored = fingerprints.from_text(fingerprints.to_text(original))
    result_df = make_documents_df(spark, EDGE_CASE_ROWS).select(
        "doc_id",
        F.size(original) == 0,
        restored == original,
        jaccard_similarity(original, original),
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, not (text or "").strip(), True, 1.0)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_sketch_ignores_case_and_whitespace(spark):
    assert evaluate(
        spark,
        ["Só", "\nshort "],
        ["sÓ", "short"],
        sketch("left", 1) == sketch("right", 1),
    ) == (True,)


def test_containment_against_corpus_sketch(spark):
    corpus_sketch = fingerprints.corpus_sketch(
        make_documents_df(
            spark,
            [(1, generate_text(902, 30)), (2, generate_text(905, 3000)), (3, None)],
        ),
        2,
    )
    rows = [row for row in EDGE_CASE_ROWS if row[0] != -7]
    result_df = fingerprints.with_containment(
        make_documents_df(spark, rows), corpus_sketch, 2
    )
    expected = [
        (doc_id, float(doc_id in (9004, 9007)) if text and text.strip() else None)
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "containment"), expected)
    assert_keeps_columns(result_df, "containment")
    assert fingerprints.with_containment(
        make_documents_df(spark, []), corpus_sketch, 2
    ).isEmpty()
