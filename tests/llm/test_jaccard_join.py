"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from fundloom.llm import queries
from fundloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from fundloom.llm.prefixes import Similarity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    read_sample_rows,
    words,
)
from tests.support import assert_rows_equal, sample_dir

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, threshold=Fraction(4, 5), shingle_size=5):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_idx, (_, text) in enumerate(rows):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
                if tokens
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_idx)
    neighbors = []
    for a, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            b for shingle in shingles for b in inverted_index[shingle] if b != a
        )
        neighbors.append(
            {
                b
                for b, n in overlaps.items()
                if n >= threshold * (len(shingles) + len(shingle_sets[b]) - n)
            }
        )
    for row_idx, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_idx}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[row_idx]), component_id, len(neighbors[row_idx])


def make_edge_case_rows():
    rng = random.Random(1)
    base = words(1, 90)
    chain = words(2, 200)
    token_lists = [chain[start : start + 60] for start in range(0, 140, 5)]
    for _ in range(120):
        variant = base[: rng.randint(75, 90)]
        for _ in range(rng.randint(0, 2)):
            variant[rng.randrange(len(variant))] = rng.choice(
                ["x", "y", f"z{rng.random()}"]
            )
        token_lists.append(variant)
    # Texts that differ only in unique shingles: the first group matches, the second has slightly too many to match.
    token_lists += [[*words(3, 60), f"stamp{n}"] for n in range(30)]
    token_lists += [words(4, 44) + words(100 + n, 8) for n in range(4)]
    # Sets of 8 and 10 shingles are exactly at the threshold; sets of 7 and 9 fall below it.
    token_lists += [
        words(5, 12),
        words(5, 14),
        words(6, 11),
        words(6, 13),
        ["a"] * 9,
        ["a"] * 30,
    ]
    texts = [" ".join(tokens) for tokens in token_lists] + [
        "Two words",
        "two\tWORDS\r\n",
        "two words too",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def test_sample_corpus_matches_brute_force(spark):
    result = queries.near_duplicate_groups(spark, sample_dir("sf0.01"))
    assert_rows_equal(
        result, brute_force(read_sample_rows("documents", "doc_id", "text"))
    )


def test_edge_cases_match_brute_force_with_small_blocks(spark):
    result = near_duplicate_groups(
        make_documents_df(spark, make_edge_case_rows()), block_shingles=700
    )
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), brute_force(make_edge_case_rows())
    )
    assert_keeps_columns(result, "component_id")


def test_custom_threshold_and_shingle_size(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9))))
        for n in range(150)
    ]
    result = near_duplicate_groups(
        make_documents_df(spark, rows), Similarity(0.6, 1, 3), block_shingles=100
    )
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), brute_force(rows, Fraction(3, 5), 1)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, " ".join(words(1, 80))),
        (2, " ".join(words(1, 78))),
        (None, " ".join(words(1, 79))),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    expected = [2, 9001, 9002, 9003, None, None, 9004, 9005, 9005, -7, 9007]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected)
    assert_keeps_columns(deduped_df)


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_prefix_extends_over_rare_shingles_but_not_frequent_ones():
    similarity = Similarity()
    assert similarity.cheapest_matches(100, np.full(100, 2)) == similarity.max_matches
    assert similarity.cheapest_matches(100, np.array([2] * 23 + [10**6] * 77)) == 3
    assert similarity.cheapest_matches(100, np.array([2] * 21 + [10**6] * 79)) == 1
    assert similarity.cheapest_matches(1, np.array([5])) == 1


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(0)
