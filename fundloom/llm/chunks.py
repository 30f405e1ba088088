"""Compute corpus-wide counts for each text's hashes, shuffling four bytes per hash.

Shuffling one row per (hash, document) and joining the counts back would move many times the corpus size. Instead,
distinct texts are hash-partitioned into chunks of a few megabytes. Each chunk sends its partial counts to the buckets
that own the hashes, and each bucket returns totals only for hashes that occur more than once. A hot hash is therefore
sent once per chunk, and a heavily duplicated text is hashed once.

Within a bucket, hashes are identified by their low 32 bits. Collisions inflate the count for about one hash in a
thousand at any corpus size, but counts are never too low, and equal hashes always get the same count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import find, run_starts, unique_counts
from fundloom.llm.corpus import null_to_empty, shuffle_partitions, text_key

CHUNK_BYTES = 4 << 20
MESSAGE_COLUMNS = "sender long, receiver long, hashes binary, counts binary"


@dataclass(frozen=True)
class HashCounts:
    """Lookup table of corpus-wide counts for the hashes in one chunk."""

    buckets: int
    codes: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count of each of this chunk's hashes across all distinct texts in the corpus."""
        found, positions = find(
            self.codes, _encode_bucketed_hashes(hashes, self.buckets)
        )
        counts = np.ones(len(hashes), np.int64)
        counts[found] = self.counts[positions]
        return counts


def map_with_counts(
    documents: DataFrame,
    hash_texts: Callable[[pa.Array], np.ndarray],
    process_chunk: Callable[[pa.Table, HashCounts], pa.Table],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Count the uint64 hashes of all distinct texts, then apply ``process_chunk`` to each chunk and its counts.

    A chunk has one row per distinct text: ``key``, ``text``, ``copies`` (row count) and ``first_id`` (lowest id).
    """
    corpus_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_chunks = max(
        shuffle_partitions(documents.sparkSession), corpus_bytes // chunk_bytes
    )

    def count_hashes(chunk: pa.Table) -> pa.Table:
        codes, counts = unique_counts(
            _encode_bucketed_hashes(
                hash_texts(chunk["text"].combine_chunks()), num_chunks
            )
        )
        return _pack_messages(
            chunk["chunk"][0].as_py(),
            (codes >> np.uint64(32)).astype(np.int64),
            codes,
            counts,
        )

    def sum_counts(partials: pa.Table) -> pa.Table:
        chunk_ids, hashes, counts = _unpack_messages(partials)
        _, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, counts)[inverse]
        repeated = totals > 1
        return _pack_messages(
            partials["receiver"][0].as_py(),
            chunk_ids[repeated],
            hashes[repeated],
            totals[repeated],
        )

    def finalize_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        buckets, hashes, counts = _unpack_messages(totals.sort_by("sender"))
        return process_chunk(
            chunk,
            HashCounts(
                num_chunks, buckets.astype(np.uint64) << np.uint64(32) | hashes, counts
            ),
        )

    # Both consumers of the chunks reuse the same shuffle output.
    chunks = _deduplicate_texts(documents, num_chunks).groupBy("chunk")
    totals = (
        chunks.applyInArrow(count_hashes, MESSAGE_COLUMNS)
        .groupBy("receiver")
        .applyInArrow(sum_counts, MESSAGE_COLUMNS)
    )
    return chunks.cogroup(totals.groupBy("receiver")).applyInArrow(
        finalize_chunk, schema
    )


def _deduplicate_texts(documents: DataFrame, num_chunks: int) -> DataFrame:
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate each batch before the shuffle. Spark's partial aggregation would shuffle the texts twice."""
        for batch in batches:
            rows = pa.table(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "row": np.arange(len(batch)),
                }
            )
            by_text = rows.group_by("key", use_threads=False)
            stats = by_text.aggregate(
                [("row", "min"), ("doc_id", "min"), ("row", "count")]
            )
            columns = {
                "key": stats["key"],
                "first_id": stats["doc_id_min"],
                "copies": stats["row_count"],
            }
            yield from pa.table(
                columns | {"text": batch["text"].take(stats["row_min"])}
            ).to_batches()

    df = documents.select(
        text_key().alias("key"),
        F.col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
    )
    combined_df = df.mapInArrow(
        deduplicate_batches, "key binary, first_id long, copies long, text string"
    )
    partitioned_df = combined_df.withColumn(
        "chunk", F.pmod(F.xxhash64("key"), num_chunks)
    ).repartition("chunk")
    return partitioned_df.groupBy("chunk", "key").agg(
        F.min("first_id").alias("first_id"),
        F.sum("copies").alias("copies"),
        F.first("text").alias("text"),
    )


def _encode_bucketed_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its bucket id, keeping the low 32 bits."""
    shift = np.uint64(32)
    return (hashes >> shift) * np.uint64(
        num_buckets
    ) >> shift << shift | hashes & np.uint64(0xFFFFFFFF)


def _pack_messages(
    sender: int, receivers: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Serialize one row per run of equal receivers. Counts are nearly all 1, so they compress well in the shuffle."""
    starts = run_starts(receivers)

    def pack_runs(values: np.ndarray) -> pa.Array:
        return pa.array(
            [run.tobytes() for run in np.split(values.astype(np.uint32), starts)[1:]],
            pa.binary(),
        )

    routing_cols = {
        "sender": np.full(len(starts), sender),
        "receiver": receivers[starts],
    }
    return pa.table(
        routing_cols
        | {
            "hashes": pack_runs(hashes),
            "counts": pack_runs(np.minimum(counts, 0xFFFFFFFF)),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize messages into the sender, low 32 bits and count of each hash."""
    hashes = messages["hashes"].to_pylist()
    counts = messages["counts"].to_pylist()
    senders = np.repeat(
        messages["sender"].to_numpy(), [len(packed) // 4 for packed in hashes]
    )
    return (
        senders,
        np.frombuffer(b"".join(hashes), np.uint32),
        np.frombuffer(b"".join(counts), np.uint32),
    )
