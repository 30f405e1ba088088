"""Entry points that run each model on a data directory with default settings.

The directory holds a raw delivery or, for all queries except ``expense_return_fit``, a loaded warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from fundloom.models import comovement, costs, forecast, lapses, segments
from fundloom.warehouse.schema import FACT_PERFORMANCE, FACT_TRANSACTIONS
from fundloom.warehouse.zones import RawZone, open_zone


def expense_return_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress three-year return on expense ratio for each category."""
    return costs.expense_return_fit(RawZone(spark, data_dir).raw(FACT_PERFORMANCE))


def approx_correlated_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scheme's five most correlated peers across the market, by daily return."""
    return comovement.find_correlated_schemes(
        open_zone(spark, data_dir).observed_navs()
    )


def nav_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's loadings on the top three principal components of daily returns."""
    return comovement.compute_return_factors(open_zone(spark, data_dir).observed_navs())


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster investors into five segments by purchase and redemption behaviour."""
    return segments.segment_investors(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def sip_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active SIPs for the risk of lapsing within a quarter, and include the actual outcomes."""
    return lapses.sip_lapse_prediction(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def scheme_sip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each scheme's SIP inflow for three months, and include the actual inflows."""
    return forecast.scheme_sip_forecast(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )
