"""Investor segmentation by k-means on transaction volume and scheme diversification."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numbers import exact_sum, has_multiple_values
from fundloom.plans.flows import amount_for_types
from fundloom.session import map_concurrently
from fundloom.sources import scratch
from fundloom.warehouse.schema import TRANSACTION_TYPES

MEASURES = (*TRANSACTION_TYPES, "txn_count", "scheme_count")

# K-means can converge to a poor local optimum, so run it once per seed and keep the best fit.
SEEDS = (1, 2, 3)
INVESTORS_PER_PARTITION = 50_000


def segment_investors(transactions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each investor to a ``segment``, numbered from 0.

    The features are an investor's SIP, lump-sum and redemption totals, transaction count and scheme count, each
    log-transformed and standardised to zero mean and unit variance. The result is deterministic regardless of input
    order or partitioning.
    """
    investors = scratch.checkpoint(
        transactions.groupBy("investor_id").agg(
            *[
                exact_sum(amount_for_types(txn_type)).alias(txn_type)
                for txn_type in TRANSACTION_TYPES
            ],
            F.count("*").alias("txn_count"),
            F.count_distinct("amfi_code").alias("scheme_count"),
        )
    )
    output_cols = ["investor_id", "txn_count", "scheme_count"]
    log_cols = [F.log1p(name) for name in MEASURES]
    stats = [
        F.struct(F.avg(col), F.when(has_multiple_values(col), F.stddev_pop(col)))
        for col in log_cols
    ]
    num_investors, *stats = investors.agg(F.count("*"), *stats).first()
    if not num_investors:
        return investors.select(*output_cols, F.lit(0).alias("segment"))

    features = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]
    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    features_df = (
        investors.repartition(
            math.ceil(num_investors / INVESTORS_PER_PARTITION), "investor_id"
        )
        .sortWithinPartitions("investor_id")
        .select(*output_cols, array_to_vector(F.array(*features)).alias("features"))
    )
    features_df = scratch.checkpoint(features_df)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=2e-3
        ).fit(features_df)

    models = map_concurrently(transactions.sparkSession, fit, SEEDS)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_investors, 9)
    )
    return best_model.transform(features_df).select(
        *output_cols, F.col("prediction").alias("segment")
    )
