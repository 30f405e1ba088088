"""Definitions of the eleven warehouse tables, which drive cleaning, validation, loading and quality checks."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from fundloom.sources import datasets
from fundloom.sources.datasets import Dataset

# Canonical values for the transaction type and the investor's KYC status.
SIP, LUMPSUM, REDEMPTION = TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption")
VERIFIED, PENDING = KYC_STATUSES = ("Verified", "Pending")

# The return metrics that the rating vendor delivers as free text.
RETURN_COLUMNS = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "benchmark_3yr_pct",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table's schema and constraints.

    Attributes:
        source: The source dataset; None for a generated table.
        generated: The column types of a generated table.
        required: Required columns, keyed by the reject reason used when a value is missing.
            A row that violates several rules is rejected with the first reason.
        positive: Required columns whose value must also be greater than zero.
        allowed: The allowed non-null values per column.
        defaults: The default per column for missing or unparseable values.
        primary_key: Columns that uniquely identify a row.
        delivered_unique: Whether the supplier sends unique keys. Loads verify this; queries on a delivery assume it.
        surrogate_key: The id column added to a table without a primary key.
        foreign_keys: The dimension that each column references. Orphan rows are reported but still loaded.
        export_only: Columns in the processed CSV that the table omits because a dimension holds them.
        stored_only: Columns that cleaning adds to the table but not to the processed CSV.
        day: The date column of a table that grows over time.
        by_year: Whether each load is partitioned by the year of ``day``, so date range reads can prune partitions.
    """

    name: str
    source: Dataset | None = None
    generated: Mapping[str, str] = field(default_factory=dict)
    required: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    allowed: Mapping[str, tuple] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    primary_key: tuple[str, ...] = ()
    delivered_unique: bool = False
    surrogate_key: str | None = None
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    export_only: tuple[str, ...] = ()
    stored_only: Mapping[str, str] = field(default_factory=dict)
    day: str | None = None
    by_year: bool = False

    @property
    def required_columns(self) -> tuple[str, ...]:
        """All non-nullable columns."""
        return tuple(name for names in self.required.values() for name in names)

    @property
    def cleaned_types(self) -> dict[str, str]:
        """The column types after cleaning, as exported to the processed CSV."""
        return self.source.parsed_types if self.source else dict(self.generated)

    @property
    def stored_types(self) -> dict[str, str]:
        """The column types of the stored table."""
        surrogate_key_types = (
            {self.surrogate_key: "bigint"} if self.surrogate_key else {}
        )
        column_types = {
            name: dtype
            for name, dtype in self.cleaned_types.items()
            if name not in self.export_only
        }
        return {**surrogate_key_types, **column_types, **self.stored_only}


_CALENDAR_TYPES = {
    "date": "date",
    "year": "int",
    "month": "int",
    "quarter": "int",
    "day": "int",
    "day_of_week": "int",
    "day_name": "string",
    "month_name": "string",
    "is_weekend": "int",
}

DIM_DATE = Table(
    "dim_date",
    generated=_CALENDAR_TYPES,
    required={"bad_key": tuple(_CALENDAR_TYPES)},
    allowed={"is_weekend": (0, 1)},
    primary_key=("date",),
)

DIM_FUND = Table(
    "dim_fund",
    datasets.FUND_MASTER,
    required={"bad_key": ("amfi_code", "fund_house", "scheme_name")},
    primary_key=("amfi_code",),
    delivered_unique=True,
)

FACT_NAV = Table(
    "fact_nav",
    datasets.NAV_HISTORY,
    required={"bad_key": ("amfi_code", "date"), "bad_nav": ("nav",)},
    positive=("nav",),
    primary_key=("amfi_code", "date"),
    foreign_keys={"amfi_code": DIM_FUND, "date": DIM_DATE},
    stored_only={"source_date": "date"},
    day="date",
    by_year=True,
)

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    datasets.INVESTOR_TRANSACTIONS,
    required={
        "bad_amount": ("amount_inr",),
        "bad_type": ("transaction_type",),
        "bad_key": ("investor_id", "transaction_date", "amfi_code"),
    },
    positive=("amount_inr",),
    allowed={"transaction_type": TRANSACTION_TYPES, "kyc_status": KYC_STATUSES},
    defaults={"kyc_status": PENDING},
    surrogate_key="transaction_id",
    foreign_keys={"amfi_code": DIM_FUND, "transaction_date": DIM_DATE},
    day="transaction_date",
    by_year=True,
)

FACT_PERFORMANCE = Table(
    "fact_performance",
    datasets.SCHEME_PERFORMANCE,
    required={"bad_key": ("amfi_code",)},
    defaults=dict.fromkeys(RETURN_COLUMNS, 0.0),
    primary_key=("amfi_code",),
    delivered_unique=True,
    foreign_keys={"amfi_code": DIM_FUND},
    export_only=("scheme_name", "fund_house", "category", "plan"),
)

FACT_AUM = Table(
    "fact_aum",
    datasets.AUM_BY_FUND_HOUSE,
    required={"bad_key": ("date", "fund_house")},
    surrogate_key="aum_id",
    foreign_keys={"date": DIM_DATE},
    day="date",
)

MONTHLY_SIP_INFLOWS = Table(
    "monthly_sip_inflows",
    datasets.MONTHLY_SIP_INFLOWS,
    required={"bad_key": ("month",)},
    primary_key=("month",),
)

CATEGORY_INFLOWS = Table(
    "category_inflows",
    datasets.CATEGORY_INFLOWS,
    required={"bad_key": ("month", "category")},
    surrogate_key="category_inflow_id",
)

INDUSTRY_FOLIO_COUNT = Table(
    "industry_folio_count",
    datasets.INDUSTRY_FOLIO_COUNT,
    required={"bad_key": ("month",)},
    primary_key=("month",),
)

PORTFOLIO_HOLDINGS = Table(
    "portfolio_holdings",
    datasets.PORTFOLIO_HOLDINGS,
    required={"bad_key": ("amfi_code", "stock_symbol", "portfolio_date")},
    surrogate_key="holding_id",
    foreign_keys={"amfi_code": DIM_FUND, "portfolio_date": DIM_DATE},
    day="portfolio_date",
)

BENCHMARK_INDICES = Table(
    "benchmark_indices",
    datasets.BENCHMARK_INDICES,
    required={"bad_key": ("date", "index_name")},
    surrogate_key="benchmark_index_id",
    foreign_keys={"date": DIM_DATE},
    day="date",
)

DIMENSIONS = (DIM_DATE, DIM_FUND)
MONTHLY_TABLES = (MONTHLY_SIP_INFLOWS, CATEGORY_INFLOWS, INDUSTRY_FOLIO_COUNT)
FACTS = (
    FACT_TRANSACTIONS,
    FACT_NAV,
    PORTFOLIO_HOLDINGS,
    FACT_PERFORMANCE,
    FACT_AUM,
    BENCHMARK_INDICES,
)
TABLES = (*DIMENSIONS, *FACTS, *MONTHLY_TABLES)
DELIVERED_TABLES = tuple(table for table in TABLES if table.source)
DATED_TABLES = tuple(table for table in TABLES if table.day)
