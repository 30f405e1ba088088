"""Locality-sensitive hashing (LSH) to find word windows within a small edit distance of any indexed item.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits the
current word, and a random bit determined by the step and word decides whether to advance. An edit misaligns the walks
of two sequences, but they soon realign, so a small edit distance becomes a small Hamming distance. Hashing a few
sampled coordinates of the embedding makes similar sequences collide, and repetition makes that nearly certain.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fundloom.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# Reserved symbols for positions past the end of a window and for out-of-vocabulary words.
PADDING, FOREIGN = 0, 1

STEPS_PER_WORD = 2
TABLES_PER_WALK = 8
COORDINATES_PER_TABLE = 4

CALIBRATION_COPIES = 1000
MAX_WALKS = 2000
EMBEDDING_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding and the coordinates sampled by each of its hash tables."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> "Walk":
        """Sample a random walk for windows of ``width`` words."""
        num_steps = STEPS_PER_WORD * width
        multipliers = rng.integers(
            1 << 64, size=num_steps, dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            multipliers,
            rng.integers(num_steps, size=(TABLES_PER_WALK, COORDINATES_PER_TABLE)),
        )

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the window embeddings, with one row per step and one column per window."""
        embeddings = np.empty((len(self.coins), len(starts)), np.uint64)
        pos = starts.copy()
        for step, multiplier in enumerate(self.coins):
            embeddings[step] = mix64(
                np.where(pos < stops, symbols.take(pos, mode="clip"), PADDING).astype(
                    np.uint64
                )
            )
            pos += embeddings[step] * multiplier >= 1 << 63
        return embeddings

    def signatures(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the windows' hash keys as a flat array, ordered by table and then by window."""
        embeddings = self.embed(symbols, starts, stops)
        keys = np.arange(TABLES_PER_WALK, dtype=np.uint64)[:, None]
        for coordinates in self.samples.T:
            keys = mix64(keys + embeddings[coordinates])
        return keys.ravel()


class PerturbedItem(NamedTuple):
    """A randomly edited copy of an item, with the original window start positions mapped into the copy."""

    item: int
    words: np.ndarray
    starts: np.ndarray


class WindowIndex:
    """LSH index over windows of ``width`` words. Longer items are indexed with enough windows to cover them.

    Walks are added until the target ``recall`` is reached on a calibration set of item copies, each with its
    ``allowed`` number of random edits. A search probes more windows than calibration does, so its recall is higher.
    """

    def __init__(
        self,
        width: int,
        items: Mapping[int, np.ndarray],
        allowed: np.ndarray,
        recall: float,
        seed: int,
    ) -> None:
        self.width = width
        # By the pigeonhole principle, some window of a match has at most the average number of edits per window.
        self.max_edits = max(
            allowed[idx] // (len(words) // width) for idx, words in items.items()
        )
        shifts = {
            idx: [*range(0, len(words) - width, width), len(words) - width]
            for idx, words in items.items()
        }
        counts = [len(item_shifts) for item_shifts in shifts.values()]
        self.item_of = np.repeat(list(items), counts)
        self.shift_of = np.concatenate(list(shifts.values()))
        symbols = np.concatenate(list(items.values()))
        starts = (
            np.repeat(
                lengths_to_offsets([len(words) for words in items.values()])[:-1],
                counts,
            )
            + self.shift_of
        )

        rng = np.random.default_rng([seed, width])
        missed = []
        for idx in rng.choice(list(items), CALIBRATION_COPIES):
            words, position_map = apply_random_edits(items[idx], allowed[idx], rng)
            missed.append(PerturbedItem(idx, words, position_map[shifts[idx]]))
        self.tables: list[tuple[Walk, np.ndarray, np.ndarray]] = []
        while len(missed) > (1 - recall) * CALIBRATION_COPIES:
            if len(self.tables) == MAX_WALKS:
                raise ValueError(
                    f"a recall of {recall} is out of reach for {self.max_edits} edits in {width} words"
                )
            walk = Walk.draw(width, rng)
            keys = walk.signatures(symbols, starts, starts + width)
            order = np.argsort(keys)
            self.tables.append((walk, keys[order], order % len(starts)))
            missed = self._missed_by_last_walk(missed)

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate matches for the windows at ``starts``, clipped to the ``ends`` of their texts.

        Each row contains the text's end offset, the item index and the item's estimated start position.
        """
        batch_size = 1 + EMBEDDING_BATCH_SIZE // (
            STEPS_PER_WORD * self.width + TABLES_PER_WALK * len(self.tables)
        )
        for i in range(0, len(starts), batch_size):
            yield self._collisions(
                self.tables,
                symbols,
                starts[i : i + batch_size],
                ends[i : i + batch_size],
            )

    def _collisions(
        self, tables: list, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        pairs = []
        for walk, keys, entries in tables:
            query_keys = walk.signatures(
                symbols, starts, np.minimum(starts + self.width, ends)
            )
            bucket_starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, side="right") - bucket_starts
            windows = np.repeat(np.arange(len(query_keys)) % len(starts), counts)
            pairs.append(
                windows * len(self.item_of)
                + entries[concat_ranges(bucket_starts, counts)]
            )
        window, entry = np.divmod(np.unique(np.concatenate(pairs)), len(self.item_of))
        return np.column_stack(
            [ends[window], self.item_of[entry], starts[window] - self.shift_of[entry]]
        )

    def _missed_by_last_walk(self, copies: list[PerturbedItem]) -> list[PerturbedItem]:
        offsets = lengths_to_offsets([len(copy.words) for copy in copies])
        counts = [len(copy.starts) for copy in copies]
        starts = np.repeat(offsets[:-1], counts) + np.concatenate(
            [copy.starts for copy in copies]
        )
        symbols = np.concatenate([copy.words for copy in copies])
        collisions = self._collisions(
            self.tables[-1:], symbols, starts, np.repeat(offsets[1:], counts)
        )
        found = {(end, item) for end, item, _ in collisions.tolist()}
        return [
            copy
            for copy, end in zip(copies, offsets[1:], strict=True)
            if (end, copy.item) not in found
        ]


def apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a copy with ``num_edits`` random deletions, substitutions or insertions, and each word's new position."""
    edit_positions = rng.choice(len(words), num_edits, replace=False)
    repeats = np.ones(len(words), np.int64)
    repeats[edit_positions] = rng.integers(3, size=num_edits)
    edited = np.repeat(words, repeats)
    position_map = lengths_to_offsets(repeats)
    fill_indices = position_map[edit_positions[repeats[edit_positions] > 0]]
    edited[fill_indices] = np.where(
        rng.integers(2, size=len(fill_indices)),
        FOREIGN,
        rng.choice(words, len(fill_indices)),
    )
    return edited, position_map
