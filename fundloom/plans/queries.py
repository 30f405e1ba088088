"""Entry points that run the reports and analyses on a data directory with default settings.

The directory is a loaded warehouse or a raw delivery; raw rows are cleaned within the same query plan. Only
``expense_vs_return``, which needs a column that the warehouse omits, and the two ``*_run`` jobs require raw data.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans import (
    exploration,
    flows,
    investors,
    performance,
    portfolios,
    positions,
    prices,
    reports,
    runs,
)
from fundloom.sources import scratch
from fundloom.sources.parquet import save
from fundloom.warehouse.load import export_tables, load_tables
from fundloom.warehouse.schema import (
    BENCHMARK_INDICES,
    CATEGORY_INFLOWS,
    DIM_FUND,
    FACT_AUM,
    FACT_NAV,
    FACT_PERFORMANCE,
    FACT_TRANSACTIONS,
    INDUSTRY_FOLIO_COUNT,
    MONTHLY_SIP_INFLOWS,
    PORTFOLIO_HOLDINGS,
)
from fundloom.warehouse.zones import ProcessedZone, RawZone, Warehouse, open_zone

logger = logging.getLogger(__name__)


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five largest schemes by assets under management."""
    zone = open_zone(spark, data_dir)
    return reports.top_funds_by_aum(zone.read(FACT_PERFORMANCE), zone.read(DIM_FUND))


def monthly_avg_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each scheme's gap-filled daily NAV by month."""
    zone = open_zone(spark, data_dir)
    return reports.monthly_avg_nav(zone.read(FACT_NAV), zone.read(DIM_FUND))


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the year-over-year growth of industry SIP inflows alongside the published figure."""
    return reports.sip_yoy_growth(open_zone(spark, data_dir).read(MONTHLY_SIP_INFLOWS))


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average the transactions of each state."""
    return reports.transactions_by_state(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def low_expense_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemes with an expense ratio below 1%."""
    return reports.low_expense_funds(open_zone(spark, data_dir).read(DIM_FUND))


def top_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five investors by gross transaction amount."""
    return reports.top_investors(open_zone(spark, data_dir).read(FACT_TRANSACTIONS))


def transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SIPs, lump sums and redemptions by count, total and average."""
    return reports.transactions_by_type(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def holdings_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the portfolio holdings of each sector."""
    return reports.holdings_by_sector(
        open_zone(spark, data_dir).read(PORTFOLIO_HOLDINGS)
    )


def transactions_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average the transactions of each age group and gender."""
    return reports.transactions_by_demographic(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def high_alpha_low_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for schemes with an alpha above 1 and a beta below 1."""
    zone = open_zone(spark, data_dir)
    return reports.high_alpha_low_beta(zone.read(FACT_PERFORMANCE), zone.read(DIM_FUND))


def aum_latest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund house's latest reported AUM in each year."""
    return exploration.aum_latest_by_year(open_zone(spark, data_dir).read(FACT_AUM))


def sip_inflow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry's monthly SIP inflow, with its all-time high flagged."""
    return exploration.sip_inflow_trend(
        open_zone(spark, data_dir).read(MONTHLY_SIP_INFLOWS)
    )


def nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheme's daily NAV, with notable market periods labelled."""
    zone = open_zone(spark, data_dir)
    return exploration.nav_trend(zone.read(FACT_NAV), zone.read(DIM_FUND))


def category_inflow_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute net inflows by category and month and save them in long and wide format, by default to a scratch path."""
    target_dir = output_dir or scratch.new_scratch_path(spark, "inflow-matrix")
    logger.info("saving the long and wide forms of the inflow matrix in %s", target_dir)
    matrix = exploration.category_inflow_matrix(
        open_zone(spark, data_dir).read(CATEGORY_INFLOWS)
    )
    saved_matrix = save(matrix, f"{target_dir}/category_inflow_matrix")
    runs.save_inflow_heatmap(saved_matrix, target_dir)
    return saved_matrix


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age group's share of transactions."""
    return exploration.age_distribution(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def sip_ticket_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of SIP amounts in each age group."""
    return exploration.sip_ticket_by_age(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's share of transactions."""
    return exploration.gender_split(open_zone(spark, data_dir).read(FACT_TRANSACTIONS))


def age_gender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by age group and gender."""
    return exploration.age_gender_activity(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def payment_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by payment mode."""
    return exploration.payment_mode_counts(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def sip_amount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum SIP investments by state."""
    return exploration.sip_amount_by_state(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def city_tier_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city tier's share of transactions."""
    return exploration.city_tier_split(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def folio_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry's folio (investor account) count over time, with milestones marked."""
    return exploration.folio_growth(
        open_zone(spark, data_dir).read(INDUSTRY_FOLIO_COUNT)
    )


def nav_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of the ten schemes with the lowest AMFI codes."""
    zone = open_zone(spark, data_dir)
    return exploration.nav_return_correlation(zone.observed_navs(), zone.read(DIM_FUND))


def equity_sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the allocation of equity portfolios across the eight largest sectors and the remainder."""
    zone = open_zone(spark, data_dir)
    return exploration.equity_sector_allocation(
        zone.read(PORTFOLIO_HOLDINGS), zone.read(DIM_FUND)
    )


def expense_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scheme's expense ratio with its three-year return."""
    return exploration.expense_vs_return(
        RawZone(spark, data_dir).read(FACT_PERFORMANCE)
    )


def sharpe_by_risk_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of Sharpe ratios in the main risk grades."""
    return exploration.sharpe_by_risk_grade(
        open_zone(spark, data_dir).read(FACT_PERFORMANCE)
    )


def nav_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every scheme's return on every calendar day."""
    return prices.daily_returns(open_zone(spark, data_dir).observed_navs())


def nav_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each scheme's NAV history needs gap filling."""
    return prices.series_coverage(open_zone(spark, data_dir).observed_navs())


def nav_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every scheme's moving average, 52-week range and one-year return for each day."""
    return prices.rolling_stats(open_zone(spark, data_dir).read(FACT_NAV))


def benchmark_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill each benchmark index to one row per calendar day."""
    return prices.filled_closes(open_zone(spark, data_dir).read(BENCHMARK_INDICES))


def house_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of the schemes within each fund house."""
    zone = open_zone(spark, data_dir)
    return prices.house_return_correlation(zone.observed_navs(), zone.read(DIM_FUND))


def scheme_trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised one- and three-year trailing returns for each scheme and its benchmark."""
    zone = open_zone(spark, data_dir)
    return performance.trailing_returns(
        zone.observed_navs(), zone.read(DIM_FUND), zone.read(BENCHMARK_INDICES)
    )


def scheme_risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's volatility, Sharpe ratio and Sortino ratio."""
    return performance.risk_ratios(open_zone(spark, data_dir).observed_navs())


def scheme_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scheme's maximum drawdown and whether it recovered."""
    return performance.max_drawdown(open_zone(spark, data_dir).observed_navs())


def scheme_alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's alpha, beta and tracking error against its benchmark."""
    zone = open_zone(spark, data_dir)
    return performance.alpha_beta(
        zone.observed_navs(), zone.read(DIM_FUND), zone.read(BENCHMARK_INDICES)
    )


def scheme_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per scheme, ranked among its peers."""
    zone = open_zone(spark, data_dir)
    return performance.scorecard(
        zone.read(DIM_FUND),
        zone.observed_navs(),
        zone.read(FACT_TRANSACTIONS),
        zone.read(FACT_PERFORMANCE),
        zone.read(PORTFOLIO_HOLDINGS),
    )


def scheme_sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's monthly SIP inflow and its year-over-year growth."""
    return flows.scheme_sip_yoy_growth(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def net_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up inflows, outflows and investors by year, month and fund category."""
    zone = open_zone(spark, data_dir)
    return flows.net_flow_rollup(zone.read(FACT_TRANSACTIONS), zone.read(DIM_FUND))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of transaction amounts per scheme and type."""
    return flows.approx_ticket_quantiles(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def approx_active_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scheme's distinct investors per month and over twelve months."""
    return flows.approx_active_investors(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def sip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each investor's streaks of consecutive monthly SIP instalments."""
    return investors.sip_streaks(open_zone(spark, data_dir).read(FACT_TRANSACTIONS))


def investor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute investor retention for each starting-month cohort."""
    return investors.cohort_retention(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def investor_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 investor dimension with validity periods."""
    return investors.profile_history(open_zone(spark, data_dir).read(FACT_TRANSACTIONS))


def transaction_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every transaction to units at the transaction date's NAV."""
    zone = open_zone(spark, data_dir)
    return positions.transaction_units(
        zone.read(FACT_TRANSACTIONS), zone.observed_navs()
    )


def investor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each investor's position in each scheme."""
    zone = open_zone(spark, data_dir)
    return positions.valued_positions(
        zone.read(FACT_TRANSACTIONS), zone.observed_navs()
    )


def realised_gains_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised gains on redemptions using FIFO lot matching."""
    zone = open_zone(spark, data_dir)
    return positions.realised_gains(zone.read(FACT_TRANSACTIONS), zone.observed_navs())


def position_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the money-weighted annual return (XIRR) of every position."""
    zone = open_zone(spark, data_dir)
    return positions.position_xirr(zone.read(FACT_TRANSACTIONS), zone.observed_navs())


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's look-through exposure to each sector."""
    holdings = open_zone(spark, data_dir).read(PORTFOLIO_HOLDINGS)
    return positions.sector_exposure(investor_positions(spark, data_dir), holdings)


def scheme_assets_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the monthly change in each scheme's assets into inflow, outflow and market movement."""
    zone = open_zone(spark, data_dir)
    return positions.assets_rollforward(
        zone.read(FACT_TRANSACTIONS), zone.observed_navs()
    )


def schemes_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of schemes that the same investors buy."""
    return investors.co_purchase_pairs(
        open_zone(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the portfolios within each fund house overlap."""
    zone = open_zone(spark, data_dir)
    return portfolios.portfolio_overlap(
        zone.read(PORTFOLIO_HOLDINGS), zone.read(DIM_FUND)
    )


def holdings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio snapshot with the previous one."""
    return portfolios.holdings_changes(
        open_zone(spark, data_dir).read(PORTFOLIO_HOLDINGS)
    )


def lookalike_scheme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group schemes with near-duplicate portfolios."""
    return portfolios.near_duplicate_portfolios(
        open_zone(spark, data_dir).read(PORTFOLIO_HOLDINGS)
    )


def warehouse_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse in the shared scratch directory and save the ten standard reports from it."""
    scratch_dir = scratch.new_scratch_path(spark, "reports")
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    load_tables(
        runs.get_input_tables(runs.REPORTS), RawZone(spark, data_dir), None, warehouse
    )
    return runs.run_reports(spark, warehouse.folder, f"{scratch_dir}/reports")


def exploratory_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned datasets as CSV to the shared scratch directory and save the sixteen analyses from them."""
    scratch_dir = scratch.new_scratch_path(spark, "exploration")
    processed_zone = ProcessedZone(spark, f"{scratch_dir}/processed")
    export_tables(
        runs.get_input_tables(runs.ANALYSES), RawZone(spark, data_dir), processed_zone
    )
    return runs.run_exploration(spark, processed_zone.folder, f"{scratch_dir}/analyses")
