"""FracMinHash document sketches (Irber et al., 2022), implemented with built-in Spark functions.

A sketch is the sorted array of shingle hashes that fall in the lowest ``1 / scale`` of the hash range. Sampling is
consistent across texts, and sketch size grows with text length. Unlike with fixed-size sketches, the union of two
sketches is therefore exactly the sketch of the combined shingle sets, and containment can be estimated between texts
of very different lengths.

Sketches are comparable only at the same scale and shingle length; ``downsample_sketch`` converts to a larger scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.corpus import null_to_empty, unique_column_name, text_key
from fundloom.llm.expressions import let
from fundloom.operators.joins import join_summary

DEFAULT_SCALE = 8
SHINGLE_WORDS = 5

MAX_HASH = (1 << 63) - 1
HEX_DIGITS = 16


def sketch(
    text: Column | str, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text after normalizing case and whitespace.

    A text shorter than ``shingle_words`` is treated as one shingle. Null or blank text produces an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words))
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    hashes = let(
        F.array_remove(F.split(F.lower(null_to_empty(text)), r"\s+"), ""), hash_shingles
    )
    return F.sort_array(
        F.array_distinct(
            downsample_sketch(
                F.transform(hashes, lambda h: h.bitwiseAND(MAX_HASH)), scale
            )
        )
    )


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``, equivalent to sketching the original text at that scale."""
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return F.filter(hashes, lambda value: value <= MAX_HASH // scale)


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of their combined shingle sets."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles present in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts. Identical sketches return 1, even if both are empty."""

    def compute_similarity(intersection_size: Column) -> Column:
        union_size = F.size(left) + F.size(right) - intersection_size
        return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    return let(F.size(F.array_intersect(left, right)), compute_similarity)


def to_text(hashes: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), HEX_DIGITS, "0")), ""
    )


def from_text(fingerprint: Column | str) -> Column:
    """Deserialize a sketch produced by ``to_text``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def corpus_sketch(documents: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Merge the sketches of all documents. The result grows with the corpus, so it has one row per ``hash``."""
    return documents.select(F.explode(sketch("text", scale)).alias("hash")).distinct()


def with_containment(
    documents: DataFrame, corpus_hashes: DataFrame, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Add ``containment``, the fraction of each document's sketch found in a ``corpus_sketch`` of the same scale.

    An existing column with that name is overwritten. The value is null if the document's sketch is empty.
    """
    hashes = documents.select(
        text_key().alias("key"), F.explode(sketch("text", scale)).alias("hash")
    ).distinct()
    joined = join_summary(
        hashes, corpus_hashes.select("hash", F.lit(1).alias("known")), ["hash"], "left"
    )
    key_col = unique_column_name(documents, "key")
    scores = joined.groupBy(F.col("key").alias(key_col)).agg(
        (F.count("known") / F.count("*")).alias("containment")
    )
    return join_summary(
        documents.drop("containment").withColumn(key_col, text_key()),
        scores,
        [key_col],
        "left",
    ).drop(key_col)
