"""Tests for PII handling against reference regexes and hand-computed disclosure scores. All PII is synthetic."""

import hashlib
import math
import re
from collections import Counter
from itertools import product

import pytest

from fundloom.llm import queries
from fundloom.llm.identifiers import Detector
from fundloom.llm.pii import Policy, find_personal_data, redact_personal_data
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_disclosing_terms(rows):
    """Yield (doc_id, start, end) for each term that discloses an entity, checking all entity-term pairs per text."""
    parsed = []
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for doc_id, text in rows:
        entities, masked = set(), text
        for kind, start, end in brute_force(text):
            value = text[start:end]
            entities.add(
                (
                    kind,
                    (
                        tuple(extract_digits(value))
                        if kind in ("card", "phone")
                        else value.lower()
                    ),
                )
            )
            masked = masked[:start] + " " * (end - start) + masked[end:]
        terms = set(re.findall(r"[^\W_]+", f"{text} {masked}".lower()))
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update(product(entities, terms))
        parsed.append((doc_id, entities, masked))

    def compute_disclosure(entity, term):
        inverse_freq = len(rows) / entity_counts[entity]
        return round(
            math.log(
                inverse_freq * pair_counts[entity, term] / term_counts[term],
                inverse_freq,
            ),
            9,
        )

    for doc_id, entities, masked in parsed:
        for term in re.finditer(r"[^\W_]+", masked):
            if any(
                compute_disclosure(entity, term[0].lower()) >= 0.8
                for entity in entities
            ):
                yield doc_id, *term.span()


@pytest.fixture
def crowd():
    """Return PII-free background documents that give their words a high document frequency."""
    return [
        (100 + n, "please write to or visit the station at with") for n in range(60)
    ]


def test_sample_corpus_matches_brute_force(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    result = queries.personal_data(spark, sample_dir("sf0.01"))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    for row in result.collect():
        spans = brute_force(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert not texts


def test_adjacent_overlapping_and_invalid_matches(spark):
    texts = [
        "😀é a@b.c_d@e.f x@y@z.org. @no.no a@b",
        "1.2.3.4.5.6.7.8 256.1.1.1.1 000000000001.02.3.255 99999999999.1.1.1 12.3",
        "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1234, +4111111111111111",
        "+1 (555) 010-9999. +1234567 +10.20.30.40 ++49 30 1234567890123456",
        " ".join(f"u{n}@example.org 10.0.0.{n % 300}," for n in range(1500)),
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    result = find_personal_data(make_documents_df(spark, rows))
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "term"])
        for row in result.collect()
    ]
    assert_rows_equal(actual, [(doc_id, brute_force(text)) for doc_id, text in rows])
    assert_keeps_columns(result, "spans")


def test_very_long_matches_do_not_overflow_or_hang(spark):
    rows = [
        (1, "7" * 300_000 + " a@b.c"),
        (2, "x@y" + ".z" * 100_000),
        (3, "+" + "1 " * 100_000),
    ]
    result = find_personal_data(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: [span[:3] for span in row.spans] for row in result} == {
        1: [("email", 300_001, 300_006), ("term", 0, 300_000)],
        2: [("email", 0, 200_003)],
        3: [],
    }


def test_sample_corpus_disclosing_terms_match_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    spans_df = find_personal_data(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(
        spans_df.filter("kind = 'term'").select("doc_id", "start", "end"),
        find_disclosing_terms(rows),
    )


def test_redacts_rare_term_at_any_distance_from_single_mention(spark, crowd):
    text = f"Faraway{' to' * 10} Hermit at lone@example.org"
    result = redact_personal_data(make_documents_df(spark, [(1, text), *crowd])).filter(
        "doc_id = 1"
    )
    assert result.first().text == f"[REDACTED]{' to' * 10} [REDACTED] at [EMAIL]"


def test_cooccurrence_ignores_term_position(spark, crowd):
    # Synthetic letters. The names are mostly far from the address, past another entity, inside one, or adjacent to one.
    body = " to" * 500
    cases = [
        (
            n,
            f"Quillon{body}{' or' * n} q@example.org",
            f"[REDACTED]{body}{' or' * n} [EMAIL]",
        )
        for n in range(5)
    ]
    cases += [(5, "Quillon q@example.org", "[REDACTED] [EMAIL]")]
    cases += [
        (6, "Oddment 10.0.0.1 o@example.org", "[REDACTED] [IP] [EMAIL]"),
        *[(7, "10.0.0.1", "[IP]")] * 9,
    ]
    cases += [(8, "Oddment", "Oddment")]
    cases += [
        (9, "Hermit hermit@example.org", "[REDACTED] [EMAIL]"),
        *[(10, "hermit@example.org", "[EMAIL]")] * 5,
    ]
    cases += [(11, "Zed10.9.8.7 at10.9.8.6", "[REDACTED][IP] at[IP]")]
    result = redact_personal_data(
        make_documents_df(spark, [case[:2] for case in cases] + crowd)
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text in cases] + crowd,
    )


def test_generalises_or_redacts_disclosing_terms_meeting_min_texts(spark, crowd):
    # "sta*" is common enough to mask "Stanwick". "qui*" and the short "Zed" disclose the address as much as the names.
    cases = [
        (
            1,
            "Please write to Zed Quillfeather at zq@example.org or visit Stanwick. Quillfeather!",
        ),
        (2, "zed QUILLFEATHER, Stanwick: ZQ@example.org, with Oddment"),
        (3, "Stanwick"),
        (4, "Hermit at lone@example.org"),
        (4, "Hermit at lone@example.org"),
    ]
    expected = [
        (
            1,
            "Please write to [REDACTED] [REDACTED] at [EMAIL] or visit sta*. [REDACTED]!",
        ),
        (2, "[REDACTED] [REDACTED], sta*: [EMAIL], with Oddment"),
        (3, "Stanwick"),
        (4, "Hermit at [EMAIL]"),
        (4, "Hermit at [EMAIL]"),
    ]
    result = redact_personal_data(
        make_documents_df(spark, cases + crowd), Policy(min_texts=2)
    )
    assert_rows_equal(result.select("doc_id", "text"), expected + crowd)


@pytest.mark.parametrize(
    ("threshold", "text"), [(0.8, "[PATIENT] cli*"), (0.81, "[PATIENT] clinic")]
)
def test_disclosure_is_fraction_of_information_content(spark, threshold, text):
    # Of 64 documents, 2 mention the patient and 4 the clinic, so the clinic reveals 4 of the patient's 5 bits.
    rows = [(1, "P-17 clinic"), (2, "clinic P-17"), (3, "clinic"), (4, "clinic")]
    rows += [(n, "climate") for n in range(5, 65)]
    policy = Policy([Detector("patient", r"P-\d+")], max_disclosure=threshold)
    assert (
        redact_personal_data(make_documents_df(spark, rows), policy)
        .filter("doc_id = 1")
        .first()
        .text
        == text
    )


def test_redacts_overlapping_spans_once_and_preserves_other_rows(spark, crowd):
    result = redact_personal_data(
        make_documents_df(
            spark,
            [(1, "😀 +10.20.30.40 or 1.2.3.4@example.org"), *EDGE_CASE_ROWS, *crowd],
        )
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(1, "😀 [PHONE] or [EMAIL]"), *EDGE_CASE_ROWS, *crowd],
    )
    assert_keeps_columns(result)
    assert redact_personal_data(make_documents_df(spark, [])).isEmpty()
