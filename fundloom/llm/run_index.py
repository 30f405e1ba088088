"""A run-length index, or r-index (Gagie, Navarro and Prezza, 2020), over one shard of text pieces.

The Burrows-Wheeler transform (BWT) lists the symbol preceding each suffix, in suffix array order. Repetitive text
produces long runs of the same symbol. The index stores only these runs and the suffix array samples at their
boundaries, which is enough to compute the longest repeated substring starting at every position.
"""

from collections.abc import Sequence

import numpy as np

from fundloom.llm.arrays import lengths_to_offsets, run_starts

# Sentinels placed after the last piece and before each piece. They never match, and byte values are shifted above them.
END, SEPARATOR = 0, 1
SYMBOL_BITS = 9


class RunIndex:
    """A run-length encoded BWT of text pieces, with the suffix array sampled at run boundaries."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.lengths = np.array([len(piece) for piece in pieces])
        offsets = lengths_to_offsets(self.lengths)
        content = np.frombuffer(b"".join(pieces), np.uint8) + np.int16(SEPARATOR + 1)
        self.text = np.append(
            np.insert(content, offsets[:-1], SEPARATOR), np.int16(END)
        )

        suffix_array, ranks = _sort_suffixes(self.text)
        bwt = self.text[suffix_array - 1]
        self.first_rows = run_starts(bwt)
        self.last_rows = np.append(self.first_rows[1:], len(bwt)) - 1
        self.symbols = bwt[self.first_rows]
        self.first_samples, self.last_samples = (
            suffix_array[self.first_rows],
            suffix_array[self.last_rows],
        )
        self.rows_after_pieces = ranks[lengths_to_offsets(self.lengths + 1)[1:]]

    def matching_statistics(self) -> list[np.ndarray]:
        """Return the length of the longest repeated substring starting at each position of each piece.

        All pieces are traversed in lockstep via LF mapping, from last byte to first. A suffix's longest match is its
        longest common prefix (LCP) with its predecessor or successor in the suffix array. Within a run, that neighbor
        is preceded by the same symbol, so the LCP grows by one; at a run boundary it is computed from the samples.
        """
        runs_by_symbol = np.argsort(self.symbols, kind="stable")
        lf_starts, boundary_lcp_prev, boundary_lcp_next = np.zeros(
            (3, len(runs_by_symbol)), np.int64
        )
        lf_starts[runs_by_symbol] = lengths_to_offsets(
            (self.last_rows - self.first_rows + 1)[runs_by_symbol]
        )[:-1]
        prev_runs = runs_by_symbol[:-1]
        next_runs = runs_by_symbol[1:]
        boundary_lcp = self._common_lengths(
            self.last_samples[prev_runs] - 1, self.first_samples[next_runs] - 1
        )
        boundary_lcp_next[prev_runs], boundary_lcp_prev[next_runs] = (
            boundary_lcp,
            boundary_lcp,
        )

        ends = lengths_to_offsets(self.lengths)[1:]
        match_lengths = np.zeros(ends[-1], np.int32)
        order = np.argsort(self.lengths)
        sorted_lengths = self.lengths[order]
        sorted_ends = ends[order]
        rows = self.rows_after_pieces[order]
        lcp_prev, lcp_next = np.zeros((2, len(order)), np.int64)
        for step in range(1, sorted_lengths[-1] + 1):
            active = slice(np.searchsorted(sorted_lengths, step), None)
            run = np.searchsorted(self.last_rows, rows[active])
            run_offset = rows[active] - self.first_rows[run]
            lcp_prev[active] = np.where(
                run_offset == 0, boundary_lcp_prev[run], lcp_prev[active] + 1
            )
            lcp_next[active] = np.where(
                rows[active] == self.last_rows[run],
                boundary_lcp_next[run],
                lcp_next[active] + 1,
            )
            rows[active] = lf_starts[run] + run_offset
            match_lengths[sorted_ends[active] - step] = np.maximum(
                lcp_prev[active], lcp_next[active]
            )
        return np.split(match_lengths, ends[:-1])

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of text positions, stopping at piece boundaries."""
        lengths = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        matched_length = 0
        while len(active_pairs):
            symbols = self.text[left]
            is_match = (symbols == self.text[right]) & (symbols > SEPARATOR)
            lengths[active_pairs[~is_match]] = matched_length
            active_pairs = active_pairs[is_match]
            left = left[is_match] + 1
            right = right[is_match] + 1
            matched_length = matched_length + 1
        return lengths


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_length = len(text), 63 // SYMBOL_BITS
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << SYMBOL_BITS | padded[offset : offset + size]
    suffix_array, ranks = np.empty((2, size), np.int32)
    rows = tied_suffixes = np.arange(size, dtype=np.int32)
    while len(rows):
        order = np.argsort(keys, kind="stable")
        suffix_array[rows] = tied_suffixes = tied_suffixes[order]
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(rows))
        ranks[tied_suffixes] = group_ranks = np.repeat(rows[group_starts], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        rows = rows[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = (
            group_ranks[is_tied].astype(np.int64) << 32
            | ranks[tied_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array, ranks
