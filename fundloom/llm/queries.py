"""Queries that run the corpus operators with production settings on the full tables in a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Every query returns one row per input
row. Where an operator's output is as large as the corpus, the query returns digests that can be compared across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    pii,
    repeat_dedup,
    sentence_dedup,
    sharding,
    toxicity,
)
from fundloom.llm.corpus import null_to_empty, read_table
from fundloom.llm.identifiers import DETECTORS
from fundloom.llm.vocabulary import read_tokenizer_json

FOLDS = 5
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. False if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def toxicity_model(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_table(spark, corpus_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = toxicity.score_documents(
        read_table(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sentence_span_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate three-sentence spans and return each document's remaining text and removal counts."""
    deduplicated = sentence_dedup.remove_repeated_spans(
        read_table(spark, corpus_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_removed_sentences", "n_removed_chars", "text"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count, the closest item and its word edit distance."""
    with_leaks = decontamination.find_leaks(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    closest_match = F.get("leaks", 0)
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest_match.item_id.alias("closest_item"),
        closest_match.edits.alias("edits"),
    )


def hilbert_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of similar byte size, clustered by language, source and length."""
    text = null_to_empty("text")
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    metadata = read_table(spark, corpus_dir, "documents").select(
        "doc_id", size, checksum, *SHARD_DIMENSIONS
    )
    return sharding.assign_shards(
        metadata, SHARD_DIMENSIONS, SHARDS, "size", ["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def round_trip(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, their count and digest, and the digest of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = bpe.Tokenizer(read_tokenizer_json(path))
    token_ids = F.col("trip.ids")
    return documents.select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        token_ids.alias("token_ids"),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return round_trip(read_table(spark, corpus_dir, "documents")).drop("token_ids")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and the spans of its identifiers and the terms that disclose them."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span.kind != pii.TERM_KIND)),
            256,
        ).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        count_spans(pii.TERM_KIND),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (five-word shingles, Jaccard threshold 0.8)."""
    clustered = jaccard_join.near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def page_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and other boilerplate."""
    extracted = html_extraction.extract_main_text(
        read_table(spark, corpus_dir, "pages")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def long_repeat_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes."""
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return repeat_dedup.remove_repeats(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
