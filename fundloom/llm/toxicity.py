"""Toxicity scores from a linear model over character n-grams, scaled by naive Bayes log-count ratios.

The model follows Wang and Manning (2012), "Baselines and Bigrams". An n-gram's ratio measures how much more likely it
is in toxic than in clean texts. Scaling the features by it lets a regularised logistic regression learn discriminative
n-grams from a few examples, while requiring more evidence for the rest. Character n-grams need no tokenizer, so they
generalise to inflected, compound and misspelt words in any language.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundloom.llm.arrays import GOLDEN_RATIO_64, iter_small_batches, unique_counts
from fundloom.llm.corpus import null_to_empty, workspace
from fundloom.sources.parquet import stage

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
HASH_BITS = 22
BLOCK_CHARS = 1 << 16

# Pseudocount added to each n-gram's document frequency, split between the classes in proportion to their size.
SMOOTHING = 2.0
# Critical value of the G statistic at p = 0.001.
CHI_SQUARED_THRESHOLD = 10.83

# Counts are normalised per thousand characters so that length alone does not raise the score. The length is padded
# so that a single n-gram does not dominate a very short text.
RATE_CHARS, PADDING_CHARS = 1000, 500

EXAMPLES_PER_TASK = 8000


@dataclass(frozen=True)
class Features:
    """The hashed n-grams selected for a model, and their log-count ratios."""

    ngrams: np.ndarray
    ratios: np.ndarray

    def vectoriser(self) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
        """Build a function that maps a text to a sparse vector (sorted indices, values). Call once per task."""
        index_by_ngram = np.full(1 << HASH_BITS, -1, np.int32)
        index_by_ngram[self.ngrams] = np.arange(len(self.ngrams))

        def vectorise(text: str) -> tuple[np.ndarray, np.ndarray]:
            blocks = (index_by_ngram[ngrams] for ngrams in hashed_ngrams(text))
            indices, counts = unique_counts(
                np.concatenate([block[block >= 0] for block in blocks])
            )
            return indices, self.ratios[indices] * np.log1p(
                counts * RATE_CHARS / (len(text) + PADDING_CHARS)
            )

        return vectorise


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by the ``max_features`` it was trained with."""

    features: Features
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text gets the intercept-only score."""

        @F.arrow_udf("double")
        def margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorise = self.features.vectoriser()
            for texts in batches:
                vectors = (vectorise(text.as_py()) for text in texts)
                yield pa.array(
                    [
                        (self.weights[indices] * values).sum()
                        for indices, values in vectors
                    ],
                    pa.float64(),
                )

        return 1 / (1 + F.exp(-(margin(null_to_empty(text)) + self.intercept)))


def score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite the columns ``score`` and ``predicted`` (1 if the score is at least ``threshold``)."""
    scored_df = documents.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.where(model.score("text") < threshold)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 100_000,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model to the documents that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labels are sampled by a hash of their id, which keeps them small enough to broadcast.
    Labels without an id, a matching document or a valid value are ignored. Examples are deduplicated by text and
    label, so a text with conflicting labels counts once per class. The model keeps up to ``max_features`` n-grams that
    differ significantly between the classes. ``l2_penalty`` weights the L2 term relative to the summed loss.

    If no n-gram is significant, every text scores the fraction of toxic examples, or 0 if there are no examples.
    """
    valid_df = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    sample_df = valid_df.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).distinct()
    sample_df = sample_df.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    labelled_df = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )

    with workspace(documents.sparkSession, "toxicity") as staging_dir:
        examples = stage(
            labelled_df.select("text", "label").distinct(), f"{staging_dir}/examples"
        )
        num_examples, num_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        features = _select_features(
            stage(_count_texts_per_ngram(examples), f"{staging_dir}/counts"),
            max_features,
        )
        if not len(features.ngrams):
            return ToxicityModel(
                features, np.zeros(0), _log_odds(num_toxic, num_examples - num_toxic)
            )
        vectors = stage(
            _vectorise_examples(examples, features), f"{staging_dir}/vectors"
        )
        # Standardising the features would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=l2_penalty / num_examples, standardization=False, tol=1e-5
        )
        model = estimator.fit(vectors.coalesce(1 + num_examples // EXAMPLES_PER_TASK))
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hash buckets in blocks, after lowercasing it and surrounding words with single spaces."""
    normalised = f" {' '.join(text.lower().split())} "
    for start in range(0, len(normalised), BLOCK_CHARS):
        chars = np.frombuffer(
            normalised[start : start + BLOCK_CHARS + LONGEST_NGRAM].encode("utf-32-le"),
            np.uint32,
        )
        hashes, buckets = chars * GOLDEN_RATIO_64, []
        for n in range(2, LONGEST_NGRAM + 1):
            hashes = (hashes[:-1] ^ chars[n - 1 :]) * GOLDEN_RATIO_64
            if n >= SHORTEST_NGRAM:
                buckets.append(hashes[:BLOCK_CHARS] >> np.uint64(64 - HASH_BITS))
        yield np.concatenate(buckets).view(np.int64)


def _count_texts_per_ngram(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each ``ngram``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            for text, label in zip(
                batch["text"], batch["label"].to_numpy(), strict=True
            ):
                # NumPy increments a repeated index only once, so each n-gram counts once per text.
                counts[label][np.concatenate(list(hashed_ngrams(text.as_py())))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"ngram": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "ngram long, clean int, toxic int"
    )
    return partial_counts.groupBy("ngram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_features(counts: DataFrame, max_features: int) -> Features:
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return Features(np.zeros(0, np.int64), np.zeros(0))
    priors = {
        "clean": total_clean / (total_clean + total_toxic),
        "toxic": total_toxic / (total_clean + total_toxic),
    }
    doc_freq = F.col("clean") + F.col("toxic")

    def deviance(label: str) -> Column:
        return (
            2
            * F.col(label)
            * F.coalesce(F.log(F.col(label) / (doc_freq * priors[label])), F.lit(0.0))
        )

    def log_rate(label: str) -> Column:
        return F.log(F.col(label) / priors[label] + SMOOTHING)

    g_stat = deviance("clean") + deviance("toxic")
    top_ngrams = (
        counts.where(g_stat > CHI_SQUARED_THRESHOLD)
        .orderBy(g_stat.desc(), "ngram")
        .limit(max_features)
    )
    table = top_ngrams.select(
        "ngram", (log_rate("toxic") - log_rate("clean")).alias("ratio")
    ).toArrow()
    return Features(table["ngram"].to_numpy(), table["ratio"].to_numpy())


def _vectorise_examples(examples: DataFrame, features: Features) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())
    size = len(features.ngrams)

    def vectorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectorise = features.vectoriser()
        for batch in iter_small_batches(batches):
            vectors = map(vectorise, batch["text"].to_pylist())
            sparse = [
                {"type": 0, "size": size, "indices": indices, "values": values}
                for indices, values in vectors
            ]
            yield pa.record_batch(
                {"label": batch["label"], "features": pa.array(sparse, vector_type)}
            )

    return examples.mapInArrow(
        vectorise_partition,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )


def _log_odds(num_toxic: int, num_clean: int) -> float:
    if num_toxic and num_clean:
        return float(np.log(num_toxic / num_clean))
    return np.inf if num_toxic else -np.inf
