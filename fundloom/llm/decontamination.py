"""Benchmark decontamination: find documents that contain an exact or near-duplicate copy of a benchmark item.

A document matches an item if some span of its words is within the allowed word-level edit distance (insertions,
deletions and substitutions), ignoring case, punctuation and whitespace. Item-sized windows of each text are embedded
and looked up in an LSH index (see ``cgk``), and every candidate is verified with an exact edit distance. There are no
false positives, exact copies are always found, and edited copies are found with the configured recall.

A prefilter skips windows that have more bigrams missing from the benchmark than the allowed edits could introduce.
It causes no false negatives and avoids embedding most windows of uncontaminated text.

The search does not shuffle the corpus: benchmark items are sent to the executors in blocks of bounded size.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import mix64, lengths_to_offsets, iter_slices, split_words
from fundloom.llm.cgk import FOREIGN, WindowIndex
from fundloom.llm.corpus import (
    materialize,
    null_to_empty,
    unique_column_name,
    text_key,
    workspace,
)
from fundloom.operators.grouping import union_all
from fundloom.sources.parquet import stage

# Items whose lengths are within this ratio share a window size.
MAX_LENGTH_RATIO = 1.25
# Embedding distortion is quadratic in the number of edits, so longer items are split across several windows.
MAX_WINDOW_WORDS = 64
WORD_PAIR_BITS = 24

NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
# These scripts are written without spaces, so each character is treated as a word.
UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: up to ``max_edit_share`` of an item's words may differ, with target ``recall`` at that limit.

    Items shorter than ``min_words`` words are ignored, since any text may contain them by chance.
    """

    max_edit_share: float = 0.2
    recall: float = 0.98
    min_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.recall < 1
            and self.min_words > 0
        ):
            raise ValueError(
                "the edit share must be under 0.5, the recall between 0 and 1, and min_words positive"
            )

    def allowed_edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``num_words`` words."""
        return math.floor(Fraction(str(self.max_edit_share)) * num_words)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add a ``leaks`` column with the ``edits`` and ``item_id`` of each matched item, fewest edits first.

    ``benchmark`` has an integer ``item_id``, which may be null or duplicated, and a ``text``. Documents without words
    have no leaks, and identical texts get identical results. Any existing ``leaks`` column is replaced. The corpus is
    scanned once per ``block_bytes`` of distinct items.
    """
    join_key = unique_column_name(documents, "key")
    leaks = _find_leaks_by_text(documents, benchmark, rule, block_bytes).toDF(
        join_key, "leaks"
    )
    joined = (
        documents.drop("leaks")
        .withColumn(join_key, text_key())
        .join(leaks, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag, leaving the remaining rows unchanged."""
    join_key = unique_column_name(documents, "key")
    contaminated = _find_leaks_by_text(documents, benchmark, rule, block_bytes).select(
        F.col("key").alias(join_key)
    )
    return documents.join(contaminated, text_key() == F.col(join_key), "left_anti")


def _find_leaks_by_text(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> DataFrame:
    texts = documents.select(
        text_key().alias("key"), null_to_empty("text").alias("text")
    )
    with workspace(documents.sparkSession, "decontamination") as folder:
        items = benchmark.select(
            F.col("item_id").cast("long"), null_to_empty("text").alias("text")
        ).distinct()
        items = stage(items, f"{folder}/items")
        num_blocks = (
            1
            + (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
            // block_bytes
        )
        matches = []
        for i in range(num_blocks):
            block_items = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == i
            ).toArrow()
            matches.append(
                stage(
                    _search(texts, ItemMatcher(block_items.sort_by("text"), rule)),
                    f"{folder}/block-{i}",
                )
            )
        best_matches = (
            union_all(matches)
            .groupBy("key", "item_id")
            .agg(F.min("edits").alias("edits"))
        )
        leaks = F.sort_array(F.collect_list(F.struct("edits", "item_id")))
        return materialize(
            best_matches.groupBy("key").agg(leaks.alias("leaks")), "leaks"
        )


def _search(texts: DataFrame, matcher: "ItemMatcher") -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                row_idx, item_idx, edits = (
                    np.array(list(matcher.matches(text_slice)), np.int64)
                    .reshape(-1, 3)
                    .T
                )
                keys = batch["key"].take(
                    row_idx + text_slice.offset - batch["text"].offset
                )
                yield pa.record_batch(
                    {
                        "key": keys,
                        "item_id": matcher.item_ids.take(item_idx),
                        "edits": edits,
                    }
                )

    return texts.mapInArrow(search_batches, "key binary, item_id long, edits long")


class ItemMatcher:
    """Matcher for a block of benchmark items, with one ``WindowIndex`` per range of item lengths."""

    def __init__(self, items: pa.Table, rule: MatchRule) -> None:
        words, offsets = _words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.unique()
        symbols = self._symbols(words)
        self.items = np.split(symbols, offsets[1:])[:-1]
        self.allowed = np.array([rule.allowed_edits(len(item)) for item in self.items])
        known_bigrams = np.zeros(1 << WORD_PAIR_BITS, bool)
        known_bigrams[_hash_bigrams(symbols)] = True
        self.known_pairs = np.packbits(known_bigrams, bitorder="little")

        by_width, width = defaultdict(dict), 0
        for item_idx, item in sorted(
            enumerate(self.items), key=lambda entry: len(entry[1])
        ):
            if len(item) >= rule.min_words:
                width = (
                    width
                    if len(item) <= MAX_LENGTH_RATIO * width
                    else min(len(item), MAX_WINDOW_WORDS)
                )
                by_width[width][item_idx] = item
        self.indexes = [
            WindowIndex(*group, self.allowed, rule.recall, rule.seed)
            for group in by_width.items()
        ]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each verified match."""
        words, offsets = _words(texts)
        symbols = self._symbols(words)
        for (end, item), starts in self._collisions(symbols, offsets).items():
            row, max_edits = np.searchsorted(offsets, end) - 1, self.allowed[item]
            length, margin = len(self.items[item]), 3 * max_edits
            regions = _merge_regions(
                (max(pos - margin, offsets[row]), min(pos + length + margin, end))
                for pos in starts
            )
            edits = min(
                substring_edit_distance(
                    self.items[item].tolist(), symbols[low:high].tolist()
                )
                for low, high in regions
            )
            if edits <= max_edits:
                yield row, item, edits

    def _collisions(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start positions, keyed by (text end offset, item index)."""
        bigrams = _hash_bigrams(symbols)
        is_unknown = (
            self.known_pairs[bigrams >> 3] >> (bigrams & 7).astype(np.uint8) & 1 == 0
        )
        unknown_cumsum = lengths_to_offsets(np.pad(is_unknown, (0, MAX_WINDOW_WORDS)))
        candidate_starts = defaultdict(set)
        for index in self.indexes:
            # Each edit introduces at most two unknown bigrams, so windows over that limit cannot match.
            unknown_counts = (
                unknown_cumsum[index.width - 1 :][: len(symbols)]
                - unknown_cumsum[: len(symbols)]
            )
            starts = np.flatnonzero(unknown_counts <= 2 * index.max_edits)
            ends = offsets[np.searchsorted(offsets, starts, side="right")]
            stops = np.minimum(starts + index.width, ends)
            pad_lengths = starts + index.width - stops
            can_match = (
                unknown_cumsum[stops - 1] - unknown_cumsum[starts] + pad_lengths
                <= 2 * index.max_edits
            )
            for collisions in index.candidates(
                symbols, starts[can_match], ends[can_match]
            ):
                for end, item, pos in collisions.tolist():
                    candidate_starts[end, item].add(pos)
        return candidate_starts

    def _symbols(self, words: pa.Array) -> np.ndarray:
        return (
            pc.add(pc.index_in(words, self.vocabulary), FOREIGN + 1)
            .fill_null(FOREIGN)
            .to_numpy()
        )


def substring_edit_distance(item: list[int], words: list[int]) -> int:
    """Return the minimum edit distance from ``item`` to any span of ``words`` (Myers' bit-vector algorithm, 1999)."""
    match_masks = defaultdict(int)
    for pos, word in enumerate(item):
        match_masks[word] |= 1 << pos
    last_bit = len(item) - 1
    full_mask = (1 << len(item)) - 1
    v_plus = full_mask
    v_minus = 0
    distance = len(item)
    min_distance = distance
    for word in words:
        match_mask = match_masks.get(word, 0)
        diag_zero = ((match_mask & v_plus) + v_plus ^ v_plus) | match_mask | v_minus
        h_plus = v_minus | ~(diag_zero | v_plus)
        h_minus = v_plus & diag_zero
        distance += (h_plus >> last_bit & 1) - (h_minus >> last_bit & 1)
        v_plus = (h_minus << 1 | ~(diag_zero | h_plus << 1)) & full_mask
        v_minus = h_plus << 1 & diag_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric words. Return a flat array of words and per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATOR, " "
    )
    _, offsets, content = pc.replace_substring_regex(
        normalized, UNSPACED_CHARACTER, r" \0 "
    ).buffers()
    cleaned = pa.py_buffer(content.to_pybytes().translate(ASCII_SEPARATORS_TO_SPACES))
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, cleaned])
    )


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    bigrams = (symbols[:-1] << 32 | symbols[1:]).view(np.uint64)
    return (mix64(bigrams) >> np.uint64(64 - WORD_PAIR_BITS)).view(np.int64)


def _merge_regions(regions: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for low, high in sorted(regions):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
