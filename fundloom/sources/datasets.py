"""Schemas of the source datasets.

A *scheme* is one plan of a fund, *NAV* the price of one of its units, *AUM* its assets under management and a
*SIP* a monthly instalment plan. A lakh is 10**5 and a crore 10**7.
"""

from collections.abc import Mapping
from dataclasses import dataclass

# Logical types for columns that arrive as strings, and the Spark types they are parsed to during cleaning.
DAY_TEXT = "day text"
MONTH_TEXT = "month text"
NUMBER_TEXT = "number text"
PARSED_TYPES = {DAY_TEXT: "date", MONTH_TEXT: "date", NUMBER_TEXT: "double"}


def as_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source dataset. ``columns`` maps each column to a Spark type or one of the logical types above."""

    name: str
    columns: Mapping[str, str]

    @property
    def raw_types(self) -> dict[str, str]:
        """Spark types of the raw columns."""
        return {
            name: "string" if data_type in PARSED_TYPES else data_type
            for name, data_type in self.columns.items()
        }

    @property
    def parsed_types(self) -> dict[str, str]:
        """Spark types after parsing date and numeric strings."""
        return {
            name: PARSED_TYPES.get(data_type, data_type)
            for name, data_type in self.columns.items()
        }


FUND_MASTER = Dataset(
    "fund_master",
    {
        "amfi_code": "bigint",
        "fund_house": "string",
        "scheme_name": "string",
        "category": "string",
        "sub_category": "string",
        "plan": "string",
        "launch_date": DAY_TEXT,
        "benchmark": "string",
        "expense_ratio_pct": "double",
        "exit_load_pct": "double",
        "min_sip_amount": "int",
        "min_lumpsum_amount": "int",
        "fund_manager": "string",
        "risk_category": "string",
        "sebi_category_code": "string",
    },
)

NAV_HISTORY = Dataset(
    "nav_history", {"amfi_code": "bigint", "date": DAY_TEXT, "nav": "double"}
)

AUM_BY_FUND_HOUSE = Dataset(
    "aum_by_fund_house",
    {
        "date": DAY_TEXT,
        "fund_house": "string",
        "aum_lakh_crore": "double",
        "aum_crore": "double",
        "num_schemes": "int",
    },
)

MONTHLY_SIP_INFLOWS = Dataset(
    "monthly_sip_inflows",
    {
        "month": MONTH_TEXT,
        "sip_inflow_crore": "double",
        "active_sip_accounts_crore": "double",
        "new_sip_accounts_lakh": "double",
        "sip_aum_lakh_crore": "double",
        "yoy_growth_pct": "double",
    },
)

CATEGORY_INFLOWS = Dataset(
    "category_inflows",
    {"month": MONTH_TEXT, "category": "string", "net_inflow_crore": "double"},
)

INDUSTRY_FOLIO_COUNT = Dataset(
    "industry_folio_count",
    {
        "month": MONTH_TEXT,
        "total_folios_crore": "double",
        "equity_folios_crore": "double",
        "debt_folios_crore": "double",
        "hybrid_folios_crore": "double",
        "others_folios_crore": "double",
    },
)

SCHEME_PERFORMANCE = Dataset(
    "scheme_performance",
    {
        "amfi_code": "bigint",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan": "string",
        "return_1yr_pct": NUMBER_TEXT,
        "return_3yr_pct": NUMBER_TEXT,
        "return_5yr_pct": NUMBER_TEXT,
        "benchmark_3yr_pct": NUMBER_TEXT,
        "alpha": "double",
        "beta": "double",
        "sharpe_ratio": "double",
        "sortino_ratio": "double",
        "std_dev_ann_pct": "double",
        "max_drawdown_pct": "double",
        "aum_crore": "double",
        "expense_ratio_pct": "double",
        "morningstar_rating": "int",
        "risk_grade": "string",
    },
)

INVESTOR_TRANSACTIONS = Dataset(
    "investor_transactions",
    {
        "investor_id": "string",
        "transaction_date": DAY_TEXT,
        "amfi_code": "bigint",
        "transaction_type": "string",
        "amount_inr": "double",
        "state": "string",
        "city": "string",
        "city_tier": "string",
        "age_group": "string",
        "gender": "string",
        "annual_income_lakh": "double",
        "payment_mode": "string",
        "kyc_status": "string",
    },
)

PORTFOLIO_HOLDINGS = Dataset(
    "portfolio_holdings",
    {
        "amfi_code": "bigint",
        "stock_symbol": "string",
        "stock_name": "string",
        "sector": "string",
        "weight_pct": "double",
        "market_value_cr": "double",
        "current_price_inr": "double",
        "portfolio_date": DAY_TEXT,
    },
)

BENCHMARK_INDICES = Dataset(
    "benchmark_indices",
    {"date": DAY_TEXT, "index_name": "string", "close_value": "double"},
)

# The ten datasets that make up a delivery to the warehouse.
WAREHOUSE_DATASETS = (
    FUND_MASTER,
    NAV_HISTORY,
    AUM_BY_FUND_HOUSE,
    MONTHLY_SIP_INFLOWS,
    CATEGORY_INFLOWS,
    INDUSTRY_FOLIO_COUNT,
    SCHEME_PERFORMANCE,
    INVESTOR_TRANSACTIONS,
    PORTFOLIO_HOLDINGS,
    BENCHMARK_INDICES,
)

# The schemes to request from the price service, and its response log (one row per scheme, run and attempt).
NAV_REQUESTS = Dataset(
    "nav_requests", {"scheme_code": "bigint", "expected_name": "string"}
)

NAV_REPLIES = Dataset(
    "nav_replies",
    {
        "scheme_code": "bigint",
        "run_date": "date",
        "attempt": "int",
        "fetched_at": "timestamp",
        "elapsed_ms": "int",
        "http_status": "int",
        "body": "string",
    },
)
