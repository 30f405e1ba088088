"""Tests for the physical plan properties that determine whether queries scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from fundloom.catalog import QUERIES
from fundloom.operators.joins import join_summary
from fundloom.plans import flows, positions, queries
from tests.support import day, sample_dir

EAGER_JOBS = (
    "warehouse_reports_run",
    "exploratory_analysis_run",
    "category_inflow_matrix",
)
EAGER_JOBS += ("lookalike_scheme_groups", "schemes_bought_together")
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == queries.__name__ and name not in EAGER_JOBS
]
PYTHON_UDF_QUERIES = ("house_return_correlation", "portfolio_overlap", "position_xirr")
# Each has one unpartitioned window over a small input: one row per month, or an eight-row top-N result.
SMALL_GLOBAL_WINDOW_QUERIES = ("sip_yoy_growth", "equity_sector_allocation")


@pytest.fixture(autouse=True)
def full_plan_text(setting):
    setting("spark.sql.maxMetadataStringLength", "2000")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_query_plan(spark, name):
    return get_executed_plan(QUERIES[name](spark, sample_dir("sf0.001")))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_cross_joins_row_wise_udfs_and_global_windows(spark, name):
    plan = get_query_plan(spark, name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert ("Arrow" in plan) == (name in PYTHON_UDF_QUERIES)
    has_global_window = re.search(
        r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)", plan
    )
    assert bool(has_global_window) == (name in SMALL_GLOBAL_WINDOW_QUERIES)


def test_only_top_n_results_are_explicitly_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    broadcast_queries = {
        name
        for name in LAZY_QUERIES
        if "BroadcastExchange" in get_query_plan(spark, name)
    }
    assert broadcast_queries == {
        "top_investors",
        "nav_return_correlation",
        "equity_sector_allocation",
    }


def test_cleaning_preserves_column_pruning_and_predicate_pushdown(spark):
    plan = get_query_plan(spark, "payment_mode_counts")
    scanned_cols = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_cols == [
        "investor_id",
        "transaction_date",
        "amfi_code",
        "transaction_type",
        "amount_inr",
        "payment_mode",
    ]
    assert "GreaterThan(amount_inr,0.0)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "nav_daily_returns",
        "nav_rolling_stats",
        "scheme_max_drawdown",
        "scheme_risk_ratios",
    ],
)
def test_price_analyses_shuffle_once_by_day_and_once_by_scheme(spark, name):
    assert get_query_plan(spark, name).count("Exchange") == 2


@pytest.fixture
def as_if_large(setting):
    """Lower Spark's size thresholds so that a few thousand rows are planned like a large table."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "32")


def test_join_summary_uses_skew_join_for_hot_key(spark, as_if_large):
    skewed_df = spark.range(0, 90_000, numPartitions=24).withColumn(
        "key", F.greatest(F.col("id") - 30_000, F.lit(0))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("forced", ["true", "false"])
@pytest.mark.parametrize(
    "analysis",
    [
        positions.transaction_units,
        positions.valued_positions,
        positions.realised_gains,
        positions.sector_exposure,
        flows.net_flow_rollup,
    ],
)
def test_analysis_uses_skew_join_for_hot_scheme_key(
    spark, setting, as_if_large, analysis, forced
):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", forced)
    as_of_date = day("2024-01-05")
    # Each table includes every column the analyses read from it. The values are conditional expressions because
    # the optimizer would remove plain literals from the join keys.
    fact_values = {
        "transaction_date": as_of_date,
        "transaction_type": "Redemption",
        "amount_inr": 1.0,
        "value_inr": 1.0,
    }
    scheme_values = {
        "date": as_of_date,
        "nav": 2.0,
        "category": "Debt",
        "portfolio_date": as_of_date,
        "sector": "IT",
        "weight_pct": 1.0,
    }
    investors_df = spark.range(0, 30_000, numPartitions=12).select(
        F.col("id").cast("string").alias("investor_id"),
        F.greatest(F.col("id") - 12_500, F.lit(0)).alias("amfi_code"),
        *[
            F.when(F.col("id") >= 0, value).alias(name)
            for name, value in fact_values.items()
        ],
    )
    schemes_df = spark.range(100).select(
        F.col("id").alias("amfi_code"),
        *[
            F.when(F.col("id") >= 0, value).alias(name)
            for name, value in scheme_values.items()
        ],
    )
    result_df = analysis(investors_df, schemes_df)
    assert result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)
