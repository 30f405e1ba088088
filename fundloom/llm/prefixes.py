"""Executor-side logic for adaptive prefix filtering in set similarity joins (Wang, Li and Feng, 2012).

All sets are sorted in one global order, rarest shingle first. If two sets share at least ``o`` shingles, the first
``m`` of those lie within the first ``size - o + m`` of each set. The classic prefix filter uses m = 1. A larger m scans
more postings, but keeps only the candidate pairs whose prefixes match at least m times. m is chosen per set.

Shingles that occur in only one text sort first and cannot match, so only their count is stored. The rest are the set's
*shared* shingles, and the prefix is measured from the end of that list: it excludes the last ``o - m``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fundloom.llm.arrays import (
    find,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    unique_counts,
    window_hashes,
)


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``max_matches`` caps the number of required prefix matches. It affects performance but not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    max_matches: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other settings positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold))

    def overlap_needed(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the minimum overlap that sets of these sizes need to reach the threshold."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a matching set, which is also its minimum overlap with a set of this size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-size * numerator // denominator)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order. Only ASCII letters are lowercased."""
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded_words = words.cast(pa.binary()).dictionary_encode()
        vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded_words.indices.to_numpy()
        ]
        for start, end in pairwise(offsets):
            yield unique_counts(
                window_hashes(hashes[start:end], min(self.shingle_words, end - start))
            )[0]

    def cheapest_matches(self, size: int, frequencies: np.ndarray) -> int:
        """Choose the prefix match count with the lowest estimated cost, given ascending shared-shingle frequencies.

        Filtering costs one step per prefix posting. Each candidate accounts for one posting per required match,
        which bounds the number of candidates, and verifying a candidate costs one step per shared shingle.
        """
        min_overlap = self.smallest_partner(size)
        match_counts = np.arange(1, min(self.max_matches, min_overlap) + 1)
        posting_counts = np.cumsum(frequencies - 1)[
            len(frequencies) - min_overlap + match_counts - 1
        ]
        return int(
            match_counts[
                np.argmin(
                    posting_counts + posting_counts / match_counts * len(frequencies)
                )
            ]
        )


class BlockIndex:
    """An inverted index over the prefixes of a block of sets, used to find matches no larger than a query set."""

    def __init__(self, block: pa.Table, similarity: Similarity) -> None:
        self.similarity = similarity
        self.nodes = block["node"].to_numpy()
        self.sizes = block["size"].to_numpy()
        shared_shingles = block["shared"].combine_chunks()
        self.lengths = shared_shingles.value_lengths().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.vocabulary, self.shingles = np.unique(
            shared_shingles.flatten().to_numpy(), return_inverse=True
        )
        self.marked = np.zeros(len(self.vocabulary), np.int32)

        # A posting's level is the lowest required match count at which its shingle is in the set's prefix.
        set_indices = np.repeat(np.arange(len(shared_shingles)), self.lengths)
        suffix_lengths = self.offsets[set_indices + 1] - np.arange(len(set_indices)) - 1
        levels = (
            similarity.overlap_needed(self.sizes, self.sizes)[set_indices]
            - suffix_lengths
        )
        prefix_positions = np.flatnonzero(levels <= similarity.max_matches)
        prefix_positions = prefix_positions[np.argsort(self.shingles[prefix_positions])]
        self.posted_member = set_indices[prefix_positions]
        self.posted_level = levels[prefix_positions]
        self.postings = lengths_to_offsets(
            np.bincount(self.shingles[prefix_positions], minlength=len(self.vocabulary))
        )

    def partners(
        self, node: int, size: int, shared_shingles: np.ndarray, required_matches: int
    ) -> np.ndarray:
        """Return the indices of matching sets that are smaller than the query, or equal-sized with a lower node ID."""
        in_vocabulary, shingle_ids = find(self.vocabulary, shared_shingles)
        prefix = shingle_ids[
            : in_vocabulary[
                : len(shared_shingles)
                - self.similarity.smallest_partner(size)
                + required_matches
            ].sum()
        ]
        postings = concat_ranges(
            self.postings[prefix], self.postings[prefix + 1] - self.postings[prefix]
        )
        postings = postings[self.posted_level[postings] <= required_matches]
        candidates = np.flatnonzero(
            np.bincount(self.posted_member[postings]) >= required_matches
        )

        sizes = self.sizes[candidates]
        min_overlaps = self.similarity.overlap_needed(size, self.sizes[candidates])
        precedes_query = (sizes < size) | (sizes == size) & (
            self.nodes[candidates] < node
        )
        is_eligible = precedes_query & (
            np.minimum(self.lengths[candidates], len(shingle_ids)) >= min_overlaps
        )
        return candidates[is_eligible][
            self._overlaps(shingle_ids, candidates[is_eligible])
            >= min_overlaps[is_eligible]
        ]

    def _overlaps(self, shingle_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        self.marked[shingle_ids] = 1
        in_query = self.marked[
            self.shingles[
                concat_ranges(self.offsets[candidates], self.lengths[candidates])
            ]
        ]
        self.marked[shingle_ids] = 0
        return np.add.reduceat(
            in_query, lengths_to_offsets(self.lengths[candidates])[:-1]
        )
