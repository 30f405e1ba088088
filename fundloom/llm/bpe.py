"""Byte-pair encoding and decoding as column expressions. Neither shuffles anything.

A word is held as two contiguous arrays: its parts, and the rank of the merge across each boundary between them. Each
step scans for the lowest rank, deletes that boundary and refreshes the two ranks beside it. A task merges each distinct
word of a slice once, and takes all words with the same number of parts through a step together.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.llm.arrays import list_array, lengths_to_offsets, iter_slices
from fundloom.llm.corpus import null_to_empty
from fundloom.llm.vocabulary import RECENT_CODE_POINTS, Vocabulary, character_class

# Scanning takes quadratic time, so the boundaries of a longer word are kept in a heap. The result is the same.
SHORT_WORD_BYTES = 128

MAX_VOCABULARY = 1 << 21
NO_PART = -1
NO_MERGE = np.iinfo(np.int32).max

RECENT_CHARACTER = character_class(RECENT_CODE_POINTS)


class Tokenizer:
    """Encodes and decodes columns with one vocabulary, which goes to every task and may have 2^21 ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if len(tokens := vocabulary.tokens()) > MAX_VOCABULARY:
            raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY} ids")
        self._encoder = Encoder(vocabulary)
        self._tokens = pa.array(tokens, pa.binary())

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text; none for a null or empty one. A special string in the text becomes its own id."""
        encoder = self._encoder

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from map(encoder.encode, iter_slices(texts))

        # The mark keeps the planner from encoding a text once more for every use of its ids.
        return bpe_encode.asNondeterministic()(null_to_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """The text of an id array. Null and unknown ids are skipped, and broken UTF-8 becomes U+FFFD."""
        tokens = self._tokens

        @F.arrow_udf("string")
        def bpe_decode(lists: pa.Array) -> pa.Array:
            return _decode(tokens, lists)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A text's ``ids`` and what they are ``decoded`` to, with one Python worker where the two steps take two."""
        encoder, tokens = self._encoder, self._tokens

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for ids in map(encoder.encode, iter_slices(texts)):
                    yield pa.StructArray.from_arrays(
                        [ids, _decode(tokens, ids)], ["ids", "decoded"]
                    )

        return bpe_round_trip.asNondeterministic()(null_to_empty(text))


class Encoder:
    """The merges of a vocabulary, in the form that a task looks them up in."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        merges = [
            (ids[left], ids[right], rank, ids[left + right])
            for (left, right), rank in vocabulary.ranks.items()
        ]
        left, right, rank, merged = np.array(merges, np.int32).reshape(-1, 4).T
        self.pairs = pd.Index(_pair_key(left, right))
        self.pair_ranks = np.append(rank, np.int32(NO_MERGE))
        self.rank_of_pair = dict(zip(self.pairs.tolist(), rank.tolist(), strict=True))
        self.merged_by_rank = np.zeros(rank.max(initial=0) + 1, np.int32)
        self.merged_by_rank[rank] = merged
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.word = regex.compile(vocabulary.pattern)
        self.special = dict(vocabulary.special)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.any_special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        has_recent = pc.match_substring_regex(texts, RECENT_CHARACTER).to_pylist()
        words = pa.array(
            map(self._words, texts.to_pylist(), has_recent),
            pa.list_(pa.string()),
            size=len(texts),
        )
        distinct = words.flatten().dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        return list_array(
            encoded.values, encoded.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _words(self, text: str, has_recent: bool) -> list[str]:
        split = self._split_at_recent if has_recent else self.word.findall
        if not any(token in text for token in self.special):
            return split(text)
        pieces = self.any_special.split(text)
        return [
            word
            for piece in pieces
            for word in ([piece] if piece in self.special else split(piece))
        ]

    def _split_at_recent(self, text: str) -> list[str]:
        as_symbols = regex.sub(RECENT_CHARACTER, "#", text)
        return [
            text[word.start() : word.end()] for word in self.word.finditer(as_symbols)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        # One slot per byte. Merging leaves each word's ids in its own slots, and NO_PART in the spare ones.
        slots = self.byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        special = pc.is_in(words, pa.array(self.special.keys(), pa.string())).to_numpy(
            zero_copy_only=False
        )
        short = (lengths <= SHORT_WORD_BYTES) & ~special
        self._merge_by_scanning(slots, offsets[:-1][short], lengths[short])
        for word in np.flatnonzero(~short):
            own = slots[offsets[word] : offsets[word + 1]]
            if special[word]:
                own[0], own[1:] = self.special[words[word].as_py()], NO_PART
            else:
                own[:] = self._merge_by_heap(own.tolist())
        used = slots != NO_PART
        return list_array(slots[used], lengths_to_offsets(used)[offsets])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            self.pairs.get_indexer(_pair_key(left, right).ravel())
        ].reshape(left.shape)

    def _merge_by_scanning(
        self, slots: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place. Each row of ``parts`` is an unfinished word, between two NO_PART."""
        longest = lengths.max(initial=0)
        homes = np.empty(0, np.int64)
        parts = np.empty((0, longest + 2), np.int32)
        ranks = np.empty((0, longest + 1), np.int32)
        for width in range(longest, 0, -1):
            arriving = starts[lengths == width]
            own_slots = arriving[:, None] + np.arange(width)
            fresh = np.pad(slots[own_slots], ((0, 0), (1, 1)), constant_values=NO_PART)
            slots[own_slots] = NO_PART
            homes = np.concatenate([homes, arriving])
            parts = np.concatenate([parts, fresh])
            ranks = np.concatenate([ranks, self._rank(fresh[:, :-1], fresh[:, 1:])])

            boundary = ranks.argmin(axis=1)
            finished = ranks[np.arange(len(ranks)), boundary] == NO_MERGE
            slots[homes[finished, None] + np.arange(width)] = parts[finished, 1:-1]
            homes = homes[~finished]
            parts, ranks = self._delete_boundary(
                parts[~finished], ranks[~finished], boundary[~finished]
            )

    def _delete_boundary(
        self, parts: np.ndarray, ranks: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        count, boundaries = ranks.shape
        word = np.arange(count)
        merged = self.merged_by_rank[ranks[word, at]]
        parts = parts[np.arange(boundaries + 1) != at[:, None]].reshape(
            count, boundaries
        )
        ranks = ranks[np.arange(boundaries) != at[:, None]].reshape(
            count, boundaries - 1
        )
        parts[word, at] = merged
        ranks[word, at - 1] = self._rank(parts[word, at - 1], merged)
        ranks[word, at] = self._rank(merged, parts[word, at + 1])
        return parts, ranks

    def _merge_by_heap(self, parts: list[int]) -> list[int]:
        """Merge one long word, leaving NO_PART in the spare places. Stale entries of the heap are passed over."""
        parts = [NO_PART, *parts, NO_PART]
        before = list(range(-1, len(parts) - 1))
        after = list(range(1, len(parts) + 1))

        def rank_after(at: int) -> int | None:
            return self.rank_of_pair.get(parts[at] << 32 | parts[after[at]])

        heap = [
            (rank, at)
            for at in range(len(parts) - 1)
            if (rank := rank_after(at)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if rank_after(at) != rank:
                continue
            gone = after[at]
            parts[at], parts[gone] = int(self.merged_by_rank[rank]), NO_PART
            after[at], before[after[gone]] = after[gone], at
            for left in (before[at], at):
                if (rank := rank_after(left)) is not None:
                    heapq.heappush(heap, (rank, left))
        return parts[1:-1]


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _decode(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    def text_of(ids: pa.Array) -> str:
        numbers = (
            ids.fill_null(NO_PART).to_numpy() if ids.null_count else ids.to_numpy()
        )
        pieces = tokens.take(numbers[(numbers >= 0) & (numbers < len(tokens))])
        return (
            pc.binary_join(list_array(pieces, [0, len(pieces)]), b"")[0]
            .as_py()
            .decode(errors="replace")
        )

    return pa.array(
        [text_of(row.values) if row.is_valid else "" for row in lists], pa.string()
    )
