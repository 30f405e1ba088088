"""Passage deduplication using a sliding window of sentences, as in the C4 corpus (Raffel et al., 2020).

A span starts at every sentence. The first occurrence of each span in the corpus is kept, and the sentences covered by
any later occurrence are removed. Duplicate detection shuffles span hashes rather than text.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import iter_slices
from fundloom.llm.corpus import (
    materialize,
    null_to_empty,
    row_key,
    unique_column_name,
    text_key,
    workspace,
)
from fundloom.operators.joins import join_summary
from fundloom.sources.parquet import stage

# Matches terminal punctuation with any closing quotes or brackets plus whitespace, a CJK terminator, or a newline.
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*+\s+|[。！？]\s*|\n\s*""")


@dataclass(frozen=True)
class SpanRule:
    """Span size settings: ``sentences`` sentences, extended as needed to reach ``min_words`` words.

    The minimum prevents false positives on runs of short sentences such as "Yes. No. Why?". Fewer sentences also form
    a span if they contain at least ``long_words`` words, so that duplicates of a few long sentences are not missed.
    Matching ignores case and whitespace. No span starts at a sentence too close to the end of the text.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25

    def spans(self, sentences: list[str]) -> Iterator[tuple[bytes, int, int]]:
        """Yield the hash, start sentence index and exclusive end sentence index of each span."""
        words = [sentence.lower().split() for sentence in sentences]
        normalized = [" ".join(sentence) for sentence in words]
        word_offsets = list(accumulate(map(len, words), initial=0))
        for start, word_offset in enumerate(word_offsets[:-1]):
            default_end = max(
                start + self.sentences,
                bisect_left(word_offsets, word_offset + self.min_words),
            )
            for end in {
                default_end,
                min(
                    default_end,
                    bisect_left(word_offsets, word_offset + self.long_words),
                ),
            }:
                if end <= len(sentences):
                    yield xxhash.xxh3_128_digest(
                        " ".join(normalized[start:end]).encode()
                    ), start, end


def split_sentences(text: str) -> list[str]:
    """Split text into sentences losslessly. Whitespace is attached to the preceding sentence, if there is one."""
    ends = [
        match.end()
        for match in SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
    ]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate spans from each row's ``text``, and add ``n_removed_sentences`` and ``n_removed_chars``.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last, ties broken by text digest) and then by position
    in the text. Rows with the same ID and text are treated as one document and get the same result. Texts without
    duplicates, including nulls, are unchanged. The new columns overwrite any existing columns with the same names.
    """
    with workspace(documents.sparkSession, "sentence-spans") as staging_dir:
        all_spans = stage(_extract_spans(documents, rule), f"{staging_dir}/all")
        duplicate_spans = materialize(
            _find_duplicate_spans(
                stage(_filter_repeated_spans(all_spans), f"{staging_dir}/recurring")
            ),
            "repeated-spans",
        )

    key_col, spans_col, result_col = (
        unique_column_name(documents, name) for name in ("key", "spans", "rest")
    )
    with_spans = documents.withColumn(key_col, row_key(text_key())).join(
        duplicate_spans.toDF(key_col, spans_col), key_col, "left"
    )
    deduplicated = with_spans.withColumn(
        result_col,
        _remove_spans(
            F.when(F.col(spans_col).isNotNull(), F.col("text")), F.col(spans_col)
        ),
    )
    output_columns = {
        "text": F.coalesce(F.col(result_col).text, "text"),
        "n_removed_sentences": F.coalesce(F.col(result_col).removed, F.lit(0)),
        "n_removed_chars": F.coalesce(
            F.length("text") - F.length(F.col(result_col).text), F.lit(0)
        ).cast("long"),
    }
    return deduplicated.withColumns(output_columns).drop(key_col, spans_col, result_col)


def _extract_spans(documents: DataFrame, rule: SpanRule) -> DataFrame:
    arrow_type = pa.list_(
        pa.struct({"hash": pa.binary(), "start": pa.int32(), "end": pa.int32()})
    )

    @F.arrow_udf("array<struct<hash: binary, start: int, end: int>>")
    def extract_spans_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch):
                yield pa.array(
                    [
                        list(rule.spans(split_sentences(text)))
                        for text in texts.to_pylist()
                    ],
                    arrow_type,
                )

    spans = extract_spans_udf(null_to_empty("text")).alias("all")
    with_spans = documents.select("doc_id", row_key(text_key()).alias("key"), spans)
    # Use inline_outer so the optimizer does not infer a filter that would hash every text a second time.
    return with_spans.select("doc_id", "key", F.inline_outer("all")).filter(
        F.col("hash").isNotNull()
    )


def _filter_repeated_spans(spans: DataFrame) -> DataFrame:
    """Filter out spans that occur only once, which are the majority. A 64-bit hash is enough for this count."""
    keyed_spans = spans.withColumn("short", F.xxhash64("hash"))
    hash_counts = keyed_spans.groupBy("short").count()
    return join_summary(
        keyed_spans, hash_counts.filter(F.col("count") > 1), ["short"], "left_semi"
    ).drop("short")


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the duplicate spans for each document ``key``, excluding each span's first occurrence in the corpus."""
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "start"
    )
    first_occurrences = spans.groupBy("hash").agg(F.min(sort_key).alias("first"))
    duplicates = join_summary(spans, first_occurrences, ["hash"]).filter(
        sort_key > F.col("first")
    )
    return duplicates.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_sentences(
        full_text: str, duplicate_spans: list[dict]
    ) -> tuple[str, int]:
        removed_indices = {
            i for span in duplicate_spans for i in range(span["start"], span["end"])
        }
        return "".join(
            s
            for i, s in enumerate(split_sentences(full_text))
            if i not in removed_indices
        ), len(removed_indices)

    @F.arrow_udf("struct<text: string, removed: long>")
    def remove_sentences_udf(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        results = [
            (
                remove_sentences(row_text.as_py(), row_spans.as_py())
                if row_spans.is_valid
                else (None, None)
            )
            for row_text, row_spans in zip(texts, duplicate_spans, strict=True)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed": pa.int64()})
        )

    return remove_sentences_udf(text, spans)
