"""Internal rate of return of dated cash flows (XIRR), vectorised over Arrow batches of accounts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Search interval for the annual growth factor: from a 99% loss to a 1000% gain.
MIN_GROWTH_FACTOR = 0.01
MAX_GROWTH_FACTOR = 11.0
DAYS_PER_YEAR = 365

# Enough iterations to narrow the interval to about 1e-13.
_BISECTION_ITERATIONS = 46


def growth_factor(flows: Column) -> Column:
    """Return one plus the annual rate at which the net present value (NPV) is zero, found by bisection.

    ``flows`` is a non-empty array of structs with a ``day`` and an ``amount``. The result is null unless the
    NPV has opposite signs at the two ends of the search interval.
    """
    return F.arrow_udf(_bisect, "double")(flows)


def _bisect(flows: pa.Array) -> pa.Array:
    counts = flows.value_lengths().to_numpy()
    offsets = np.cumsum(counts) - counts
    entries = flows.flatten()
    amounts = entries.field("amount").to_numpy()
    years = entries.field("day").cast(pa.int32()).to_numpy() / DAYS_PER_YEAR

    # Only the sign of the NPV matters, so any valuation date works. Using the first payment date for a gain and the
    # last for a loss keeps every discount factor at or below 1, which prevents overflow over long time spans.
    is_nonzero = amounts != 0
    first_year = np.repeat(
        np.minimum.reduceat(np.where(is_nonzero, years, np.inf), offsets), counts
    )
    last_year = np.repeat(
        np.maximum.reduceat(np.where(is_nonzero, years, -np.inf), offsets), counts
    )
    to_first = np.where(is_nonzero, first_year - years, 0.0)
    to_last = np.where(is_nonzero, last_year - years, 0.0)

    def npv_sign(growth: np.ndarray) -> np.ndarray:
        rate = np.repeat(np.log(growth), counts)
        return np.sign(
            np.add.reduceat(
                amounts * np.exp(rate * np.where(rate > 0, to_first, to_last)), offsets
            )
        )

    low = np.full(len(flows), MIN_GROWTH_FACTOR)
    high = np.full(len(flows), MAX_GROWTH_FACTOR)
    sign_at_low = npv_sign(low)
    has_root = sign_at_low * npv_sign(high) < 0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        root_is_above = npv_sign(mid) == sign_at_low
        low = np.where(root_is_above, mid, low)
        high = np.where(root_is_above, high, mid)
    return pa.array((low + high) / 2, mask=~has_root)
