"""Market-wide co-movement of scheme returns.

Both models include only schemes with a return on every day of the period and a non-constant price.
"""

from datetime import date

from pyspark.sql import DataFrame

from fundloom.operators.neighbours import find_nearest_neighbours
from fundloom.operators.vectors import compute_pca_loadings, build_unit_vectors
from fundloom.plans.prices import daily_returns

# Start and end dates (inclusive) of the default analysis period.
STUDY_PERIOD = (date(2025, 1, 1), date(2025, 12, 31))


def _return_vectors(navs: DataFrame, period: tuple[date, date]) -> DataFrame:
    return build_unit_vectors(
        daily_returns(navs), "amfi_code", "date", "daily_return", period
    )


def find_correlated_schemes(
    navs: DataFrame,
    num_peers: int = 5,
    tolerance: float = 0.01,
    period: tuple[date, date] = STUDY_PERIOD,
) -> DataFrame:
    """Find each scheme's most correlated peers by daily return, using approximate nearest-neighbour search.

    Each reported correlation is exact, and within ``tolerance`` of the best possible one at that rank.
    """
    neighbours = find_nearest_neighbours(
        _return_vectors(navs, period), num_peers, tolerance
    )
    return neighbours.toDF("amfi_code", "peer_rank", "peer_code", "correlation")


def compute_return_factors(
    navs: DataFrame, k: int = 3, period: tuple[date, date] = STUDY_PERIOD
) -> DataFrame:
    """Compute each scheme's loading on (correlation with) the top ``k`` principal components of daily returns."""
    return compute_pca_loadings(_return_vectors(navs, period), k).withColumnRenamed(
        "key", "amfi_code"
    )
