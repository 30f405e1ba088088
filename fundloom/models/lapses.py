"""Lapse (churn) prediction for active SIPs.

A plan has *lapsed* if a paid month is followed by three months without a payment. Every paid month whose outcome was
known by the cut-off is a training example, with features computed only from data available in that month.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import month_number
from fundloom.functions.text import strip_text
from fundloom.plans.flows import filter_sip_transactions
from fundloom.sources import scratch

PLAN_KEY = ("investor_id", "amfi_code")
LAPSE_MONTHS = 3
# Default month for which active plans are scored. Later data is not used for prediction.
CUTOFF_MONTH = date(2025, 9, 1)

CATEGORICAL_FEATURES = ("payment_mode", "age_group", "city_tier", "kyc_status")
FEATURES = ("tenure", "recent_misses", *CATEGORICAL_FEATURES)
RECENT_MONTHS = 6
# Feature hashing keeps the model size fixed regardless of feature cardinality.
FEATURE_HASH_BUCKETS = 1 << 14
PROFILES_PER_PARTITION = 100_000


@dataclass(frozen=True)
class LapseModel:
    """A regression on feature tokens such as ``payment_mode=upi``, or just the base rate if none could be fitted."""

    base_rate: float
    regression: LogisticRegressionModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``lapse_probability`` to rows from ``build_plan_month_features``. Unseen feature values are ignored."""
        if not self.regression:
            return df.withColumn("lapse_probability", F.lit(self.base_rate))
        scored_df = self.regression.transform(
            _with_features(df.withColumn("traits", F.array(*_feature_tokens())))
        )
        probability = F.round(vector_to_array(F.col("probability"))[1], 9)
        return scored_df.select(*df.columns, probability.alias("lapse_probability"))


def sip_lapse_prediction(
    transactions: DataFrame, cutoff_month: date = CUTOFF_MONTH
) -> DataFrame:
    """Return ``lapse_probability`` and the actual ``lapsed`` outcome for each plan that paid in the cut-off month.

    The model is a logistic regression on the plan's tenure, its recently missed instalments, the payment mode and
    the investor's age group, city tier and KYC status.
    """
    cutoff = month_number(F.lit(cutoff_month))
    is_training = F.col("month") <= cutoff - LAPSE_MONTHS
    is_active = F.col("month") == cutoff
    features_df = scratch.checkpoint(
        build_plan_month_features(transactions).filter(is_training | is_active)
    )
    model = fit_lapse_model(features_df.filter(is_training))
    return model.score(features_df.filter(is_active)).select(
        *PLAN_KEY, "lapsed", "lapse_probability"
    )


def build_plan_month_features(transactions: DataFrame) -> DataFrame:
    """Build one row per plan and paid month, with point-in-time features and a forward-looking ``lapsed`` label."""
    month = F.col("month")
    by_month = filter_sip_transactions(transactions).groupBy(
        *PLAN_KEY, month_number(F.col("transaction_date")).alias("month")
    )
    monthly_df = by_month.agg(
        *[F.max(name).alias(name) for name in CATEGORICAL_FEATURES]
    )
    plan_window = Window.partitionBy(*PLAN_KEY).orderBy("month")
    recently_due = F.least(
        month - F.first(month).over(plan_window) + 1, F.lit(RECENT_MONTHS)
    )
    recently_paid = F.count("*").over(plan_window.rangeBetween(1 - RECENT_MONTHS, 0))
    return monthly_df.select(
        *PLAN_KEY,
        "month",
        *CATEGORICAL_FEATURES,
        F.floor(2 * F.log2(F.row_number().over(plan_window))).alias("tenure"),
        (recently_due - recently_paid).alias("recent_misses"),
        F.coalesce(
            F.lead(month).over(plan_window) > month + LAPSE_MONTHS, F.lit(True)
        ).alias("lapsed"),
    )


def fit_lapse_model(examples: DataFrame) -> LapseModel:
    """Fit to rows from ``build_plan_month_features``, falling back to a smoothed base rate if a class is missing.

    All features are discrete, so examples are aggregated into profiles (distinct feature and label combinations)
    weighted by count. This makes the training cost nearly independent of the number of investors.
    """
    raw_counts = examples.groupBy(
        *FEATURES, F.col("lapsed").cast("double").alias("label")
    ).count()
    counts = raw_counts.groupBy(
        F.array(*_feature_tokens()).alias("traits"), "label"
    ).agg(F.sum("count").alias("examples"))
    with scratch.working_copy(counts) as profiles:
        totals = profiles.agg(
            F.count("*"), F.sum("examples"), F.sum(F.col("examples") * F.col("label"))
        )
        num_profiles, num_examples, num_lapses = totals.fillna(0).first()
        base_rate = (num_lapses + 1) / (num_examples + 2)
        if num_lapses in (0, num_examples):
            return LapseModel(base_rate)
        # Partition and sort deterministically so the sums, and hence the weights, do not depend on the input layout.
        partitioned_df = profiles.repartition(
            math.ceil(num_profiles / PROFILES_PER_PARTITION), "traits"
        )
        training_df = _with_features(
            partitioned_df.sortWithinPartitions("traits", "label")
        )
        model = LogisticRegression(weightCol="examples", regParam=1e-3, tol=1e-5).fit(
            training_df
        )
    # Save and reload the model to drop its training summary while keeping the weights. The summary references the
    # session, which cannot be serialised for tasks once it has observed a metric.
    with scratch.temporary_folder(examples.sparkSession, "model") as model_dir:
        model.save(f"{model_dir}/regression")
        return LapseModel(
            base_rate, LogisticRegressionModel.load(f"{model_dir}/regression")
        )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=FEATURE_HASH_BUCKETS,
        binary=True,
    ).transform(df)


def _feature_tokens() -> list[Column]:
    """Encode each feature as ``name=value`` with the value trimmed and lowercased, or as ``name`` if it is null."""
    return [
        F.concat_ws("=", F.lit(name), F.lower(strip_text(F.col(name).cast("string"))))
        for name in FEATURES
    ]
