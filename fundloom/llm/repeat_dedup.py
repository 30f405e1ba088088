"""Exact substring deduplication (Lee et al., 2022) using run-length indexes.

A corpus does not fit in a single index, so the text is sharded such that identical substrings land in the same shard.
A *window* is any ``min_length`` consecutive bytes.

1. *Anchors* are short substrings sampled by hash. A window containing an anchor that occurs only once cannot be a
   duplicate, which prunes most of the corpus.
2. The remaining text is split into overlapping pieces whose windows all have the same routing key (``route``): their
   minimizer, the lowest hash among their substrings of a given length. Identical windows have the same routing key,
   and identical pieces are indexed once.
3. The pieces of a skewed key, such as those around a passage shared by many documents, are re-split using longer
   substrings, up to whole windows. This keeps each shard small enough for one task without dropping any window.
4. Each shard is indexed with a ``RunIndex``, whose matching statistics identify the duplicate windows.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    arrow_schema,
    mix64,
    reduce_windows,
    run_starts,
    window_hashes,
)
from fundloom.llm.chunks import HashCounts, map_with_counts
from fundloom.llm.corpus import (
    digest,
    materialize,
    null_to_empty,
    shuffle_partitions,
    unique_column_name,
    text_key,
    workspace,
)
from fundloom.llm.run_index import RunIndex
from fundloom.operators.grouping import union_all
from fundloom.sources.parquet import stage

# On average, one in this many substrings is sampled as an anchor.
ANCHOR_SPACING = 32

# Substring lengths used to compute the routing key in the first split and each re-split, as fractions of a window.
ROUTING_WINDOW_FRACTIONS = (0.08, 0.8, 0.96, 1.0)

PIECES_PER_BATCH = 10_000
PIECE_COLUMNS = "key binary, start long, end long, route long, piece binary"
MARK_COLUMNS = "piece_key binary, low long, high long"


def remove_repeats(
    documents: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Add each row's duplicate spans (``repeats``) and remaining bytes (``kept``), overwriting same-named columns.

    Text is encoded as UTF-8, with null treated as empty. A byte is removed if it is in a ``min_length``-byte substring
    that also occurs at another position in any document, including overlapping positions. *Every* occurrence is
    removed, and a duplicate row counts as another occurrence. ``repeats`` lists the maximal removed spans by ``start``
    and exclusive ``end``. A span may end inside a multibyte character, so ``kept`` is binary. ``shard_bytes`` is the
    approximate amount of text per index.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    with workspace(documents.sparkSession, "repeats") as staging_dir:
        pieces = stage(
            _find_candidate_pieces(documents, min_length), f"{staging_dir}/pieces"
        )
        duplicate_text_spans = pieces.filter(F.col("route").isNull()).select(
            "key", "start", "end"
        )
        balanced_pieces, total_bytes, duplicate_piece_spans = _rebalance_pieces(
            pieces.filter(F.col("route").isNotNull()),
            min_length,
            shard_bytes,
            staging_dir,
        )
        num_shards = max(
            shuffle_partitions(documents.sparkSession), total_bytes // shard_bytes
        )
        spans = union_all(
            [
                duplicate_text_spans,
                *duplicate_piece_spans,
                _find_repeated_spans(balanced_pieces, min_length, num_shards),
            ]
        )
        spans_by_text = materialize(
            spans.groupBy("key").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            ),
            "repeats",
        )

    key_col, spans_col, result_col = (
        unique_column_name(documents, name) for name in ("key", "found", "rest")
    )
    content = null_to_empty("text").cast("binary")
    with_spans = documents.withColumn(key_col, text_key()).join(
        spans_by_text.toDF(key_col, spans_col), key_col, "left"
    )
    deduplicated = with_spans.withColumn(
        result_col,
        _remove_spans(
            F.when(F.col(spans_col).isNotNull(), content), F.sort_array(spans_col)
        ),
    )
    output_columns = {
        "repeats": F.col(result_col).repeats,
        "kept": F.coalesce(F.col(result_col).kept, content),
    }
    return deduplicated.withColumns(output_columns).drop(key_col, spans_col, result_col)


def _find_candidate_pieces(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the pieces that may contain duplicates, plus a full-text span with a null ``route`` per duplicate text."""
    anchor_length = max(1, min_length // 4)
    schema = arrow_schema(PIECE_COLUMNS)

    def find_anchors(content: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(
            np.frombuffer(content if len(content) >= min_length else b"", np.uint8),
            anchor_length,
        )
        positions = np.flatnonzero(hashes.astype(np.uint8) % ANCHOR_SPACING == 0)
        return positions, mix64(hashes[positions])

    def extract_anchor_hashes(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                find_anchors(content)[1]
                for content in texts.cast(pa.binary()).to_pylist()
            ]
        )

    def extract_candidates(chunk: pa.Table, anchor_counts: HashCounts) -> pa.Table:
        rows = []
        for record in chunk.to_pylist():
            content = record["text"].encode()
            if record["copies"] > 1 and len(content) >= min_length:
                rows.append({"key": record["key"], "start": 0, "end": len(content)})
            positions, hashes = find_anchors(content)
            unique_anchor_positions = positions[anchor_counts.of(hashes) == 1]
            starts = np.append(0, unique_anchor_positions + 1)
            ends = np.append(unique_anchor_positions + anchor_length - 1, len(content))
            for start, end in np.column_stack([starts, ends])[
                ends - starts >= min_length
            ].tolist():
                rows += _split_into_pieces(
                    record["key"],
                    start,
                    content[start:end],
                    min_length,
                    ROUTING_WINDOW_FRACTIONS[0],
                )
        return pa.Table.from_pylist(rows, schema)

    return map_with_counts(
        documents, extract_anchor_hashes, extract_candidates, PIECE_COLUMNS
    )


def _split_into_pieces(
    key: bytes, start: int, content: bytes, min_length: int, window_fraction: float
) -> Iterator[dict]:
    """Yield pieces of at most ``min_length`` windows that share a routing key, covering each window exactly once."""
    substring_length = max(1, int(window_fraction * min_length))
    hashes = window_hashes(np.frombuffer(content, np.uint8), substring_length).view(
        np.int64
    )
    routing_keys = reduce_windows(hashes, min_length - substring_length + 1, np.minimum)
    for run_start, run_end in pairwise(
        [*run_starts(routing_keys).tolist(), len(routing_keys)]
    ):
        for offset in range(run_start, run_end, min_length):
            piece = content[offset : min(offset + min_length, run_end) + min_length - 1]
            yield {
                "key": key,
                "start": start + offset,
                "route": routing_keys[offset],
                "piece": piece,
            }


def _rebalance_pieces(
    pieces: DataFrame, min_length: int, shard_bytes: int, staging_dir: str
) -> tuple[DataFrame, int, list[DataFrame]]:
    """Re-split the pieces of skewed routing keys so that each key fits in a shard.

    Return the rebalanced pieces, their distinct byte count summed over rounds, and the spans of dropped duplicates.
    Identical pieces are duplicates in full, so only one copy is re-split, for other pieces to match against.
    """
    balanced_pieces = []
    total_bytes = 0
    duplicate_spans = []
    for window_fraction in ROUTING_WINDOW_FRACTIONS[1:]:
        distinct_pieces = pieces.select(
            "route", digest("piece"), F.length("piece").alias("bytes")
        ).distinct()
        bytes_per_key = stage(
            distinct_pieces.groupBy("route").agg(F.sum("bytes").alias("bytes")),
            f"{staging_dir}/loads-{window_fraction}",
        )
        is_skewed = F.col("bytes") > shard_bytes
        round_bytes, num_skewed_keys = bytes_per_key.agg(
            F.coalesce(F.sum("bytes"), F.lit(0)), F.count_if(is_skewed)
        ).first()
        total_bytes += round_bytes
        if not num_skewed_keys:
            break
        skewed_keys = stage(
            bytes_per_key.filter(is_skewed).select("route"),
            f"{staging_dir}/heavy-{window_fraction}",
        )
        balanced_pieces.append(pieces.join(skewed_keys, "route", "anti"))
        skewed_pieces = pieces.join(skewed_keys, "route", "semi")
        deduplicated = skewed_pieces.groupBy("piece").agg(
            F.count("*").alias("count"), F.min(F.struct("key", "start")).alias("first")
        )
        deduplicated = stage(
            deduplicated.select("piece", "count", "first.*"),
            f"{staging_dir}/once-{window_fraction}",
        )
        duplicate_pieces = skewed_pieces.join(
            deduplicated.filter(F.col("count") > 1), "piece", "semi"
        )
        duplicate_spans.append(
            duplicate_pieces.select(
                "key", "start", (F.col("start") + F.length("piece")).alias("end")
            )
        )
        pieces = stage(
            _resplit_pieces(deduplicated, min_length, window_fraction),
            f"{staging_dir}/pieces-{window_fraction}",
        )
    return union_all([*balanced_pieces, pieces]), total_bytes, duplicate_spans


def _resplit_pieces(
    pieces: DataFrame, min_length: int, window_fraction: float
) -> DataFrame:
    schema = arrow_schema(PIECE_COLUMNS)

    def resplit_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        split_pieces = (
            piece
            for row in rows
            for piece in _split_into_pieces(
                row["key"], row["start"], row["piece"], min_length, window_fraction
            )
        )
        while batch_rows := list(islice(split_pieces, PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return pieces.mapInArrow(resplit_partition, PIECE_COLUMNS)


def _find_repeated_spans(
    pieces: DataFrame, min_length: int, num_shards: int
) -> DataFrame:
    """Return duplicate spans (``key``, ``start``, ``end``), at most one per piece because its windows all overlap."""
    schema = arrow_schema(MARK_COLUMNS)

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        rows, spans = shard.to_pylist(), []
        for row, match_lengths in zip(
            rows,
            RunIndex([row["piece"] for row in rows]).matching_statistics(),
            strict=True,
        ):
            if row["count"] > 1:
                spans.append(
                    {
                        "piece_key": row["piece_key"],
                        "low": 0,
                        "high": len(match_lengths),
                    }
                )
            elif len(starts := np.flatnonzero(match_lengths >= min_length)):
                spans.append(
                    {
                        "piece_key": row["piece_key"],
                        "low": starts[0],
                        "high": starts[-1] + min_length,
                    }
                )
        return pa.Table.from_pylist(spans, schema)

    keyed_pieces = pieces.withColumn("piece_key", digest("piece"))
    distinct_pieces = keyed_pieces.groupBy(
        F.pmod("route", num_shards).alias("shard"), "piece_key", "piece"
    ).count()
    # Indexing is expensive per byte, so repartition explicitly to stop AQE from coalescing partitions by size.
    spans = (
        distinct_pieces.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, MARK_COLUMNS)
    )
    start, end = (F.col("start") + F.col(offset_col) for offset_col in ("low", "high"))
    return keyed_pieces.join(spans, "piece_key").select(
        "key", start.alias("start"), end.alias("end")
    )


def _remove_spans(content: Column, sorted_spans: Column) -> Column:
    return_type = "struct<kept: binary, repeats: array<struct<start: long, end: long>>>"
    arrow_type = arrow_schema(f"rest {return_type}").field("rest").type

    def merge_and_remove_spans(
        text_bytes: bytes, spans: list[dict]
    ) -> tuple[bytes, list[dict]]:
        merged_spans = spans[:1]
        for span in spans[1:]:
            if span["start"] > merged_spans[-1]["end"]:
                merged_spans.append(span)
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        gaps = zip(
            [0, *(s["end"] for s in merged_spans)],
            [*(s["start"] for s in merged_spans), len(text_bytes)],
            strict=True,
        )
        return b"".join(text_bytes[start:end] for start, end in gaps), merged_spans

    @F.arrow_udf(return_type)
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(contents, spans, strict=True)
        return pa.array(
            [
                (
                    merge_and_remove_spans(row_text.as_py(), row_spans.as_py())
                    if row_spans.is_valid
                    else (None, [])
                )
                for row_text, row_spans in pairs
            ],
            arrow_type,
        )

    return remove_spans_udf(content, sorted_spans)
