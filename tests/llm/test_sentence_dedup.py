"""Tests for sentence-span deduplication against a sequential, single-pass reference implementation."""

from hypothesis import given
from hypothesis import strategies as st

from fundloom.llm import queries
from fundloom.llm.sentence_dedup import remove_repeated_spans, split_sentences
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir


def find_shortest_span(sentences, start, min_sentences, min_words, max_sentences=1000):
    for end in range(
        start + min_sentences, min(start + max_sentences, len(sentences)) + 1
    ):
        if (
            len(span := tuple("".join(sentences[start:end]).lower().split()))
            >= min_words
        ):
            return end, span
    return None


def brute_force_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed_indices = split_sentences(text), set()
        for start in range(len(sentences)):
            for end, span in {
                find_shortest_span(sentences, start, 3, 20),
                find_shortest_span(sentences, start, 1, 25, 2),
            } - {None}:
                removed_indices.update(range(start, end) if span in seen else ())
                seen.add(span)
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        yield doc_id, len(removed_indices), len(text) - len(deduped_text), deduped_text


def test_sample_corpus_matches_brute_force(spark):
    result = queries.sentence_span_dedup(spark, sample_dir("sf0.01"))
    assert_rows_equal(
        result, brute_force_dedup(read_sample_rows("documents", "doc_id", "text"))
    )


def test_removes_only_later_occurrences_of_complete_spans(spark):
    passage = generate_text(1, 4)
    prefix = generate_text(2, 2)
    suffix = generate_text(3, 2)
    repeated = generate_text(4, 3)
    cases = [
        (1, passage, passage),
        (
            2,
            f"{prefix} {passage.upper().replace(' ', '  ')}\n{suffix}",
            f"{prefix} {suffix}",
        ),
        (3, f"{suffix} {generate_text(1, 2)}", f"{suffix} {generate_text(1, 2)}"),
        (4, f"{repeated}\n{repeated}", f"{repeated}\n"),
        (5, "Yes. No. Why?", "Yes. No. Why?"),
        (6, "Yes. No. Why?", "Yes. No. Why?"),
        (7, generate_text(5, 1, 25), generate_text(5, 1, 25)),
        (8, f"{prefix} {generate_text(5, 1, 25)}", f"{prefix} "),
        (None, passage, ""),
    ]
    result = remove_repeated_spans(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )


def test_edge_case_rows_are_unchanged_except_duplicate_with_higher_id(spark):
    result = remove_repeated_spans(make_documents_df(spark, EDGE_CASE_ROWS))
    expected = [
        (doc_id, "", 12) if doc_id == 9006 else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(result.select("doc_id", "text", "n_removed_sentences"), expected)
    assert_keeps_columns(result)


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()


def test_split_sentences_detects_boundaries():
    sentences = ['\n He said "no." ', "Is 3.5 much?! ", "A line\n\n", "好。", "End"]
    assert split_sentences("".join(sentences)) == sentences


@given(st.text('ab .!"\n。'))
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text
