"""Batch jobs that compute a set of outputs from stored tables and save each to its own Parquet directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.plans import exploration, reports
from fundloom.session import map_concurrently
from fundloom.sources import csv, scratch
from fundloom.sources.parquet import literal_table, save, stage
from fundloom.warehouse.schema import (
    CATEGORY_INFLOWS,
    DIM_FUND,
    FACT_AUM,
    FACT_NAV,
    FACT_PERFORMANCE,
    FACT_TRANSACTIONS,
    INDUSTRY_FOLIO_COUNT,
    MONTHLY_SIP_INFLOWS,
    PORTFOLIO_HOLDINGS,
    Table,
)
from fundloom.warehouse.zones import ProcessedZone, Warehouse


@dataclass(frozen=True)
class Output:
    """Definition of a job output: its compute function, input tables and the column summed for its control total."""

    compute: Callable[..., DataFrame]
    inputs: tuple[Table, ...]
    control_column: str

    @property
    def name(self) -> str:
        """The name of the output directory."""
        return self.compute.__name__


REPORTS = (
    Output(reports.top_funds_by_aum, (FACT_PERFORMANCE, DIM_FUND), "aum_crore"),
    Output(reports.monthly_avg_nav, (FACT_NAV, DIM_FUND), "avg_nav"),
    Output(reports.sip_yoy_growth, (MONTHLY_SIP_INFLOWS,), "prev_year_inflow_crore"),
    Output(reports.transactions_by_state, (FACT_TRANSACTIONS,), "total_amount_inr"),
    Output(reports.low_expense_funds, (DIM_FUND,), "expense_ratio_pct"),
    Output(reports.top_investors, (FACT_TRANSACTIONS,), "total_invested_inr"),
    Output(reports.transactions_by_type, (FACT_TRANSACTIONS,), "avg_amount_inr"),
    Output(reports.holdings_by_sector, (PORTFOLIO_HOLDINGS,), "total_market_value_cr"),
    Output(reports.transactions_by_demographic, (FACT_TRANSACTIONS,), "avg_amount_inr"),
    Output(reports.high_alpha_low_beta, (FACT_PERFORMANCE, DIM_FUND), "alpha"),
)

ANALYSES = (
    Output(exploration.aum_latest_by_year, (FACT_AUM,), "aum_crore"),
    Output(exploration.sip_inflow_trend, (MONTHLY_SIP_INFLOWS,), "sip_inflow_crore"),
    Output(exploration.nav_trend, (FACT_NAV, DIM_FUND), "nav"),
    Output(exploration.category_inflow_matrix, (CATEGORY_INFLOWS,), "net_inflow_crore"),
    Output(exploration.age_distribution, (FACT_TRANSACTIONS,), "txn_count"),
    Output(exploration.sip_ticket_by_age, (FACT_TRANSACTIONS,), "median"),
    Output(exploration.gender_split, (FACT_TRANSACTIONS,), "txn_count"),
    Output(exploration.age_gender_activity, (FACT_TRANSACTIONS,), "txn_count"),
    Output(exploration.payment_mode_counts, (FACT_TRANSACTIONS,), "txn_count"),
    Output(exploration.sip_amount_by_state, (FACT_TRANSACTIONS,), "amount_inr"),
    Output(exploration.city_tier_split, (FACT_TRANSACTIONS,), "txn_count"),
    Output(exploration.folio_growth, (INDUSTRY_FOLIO_COUNT,), "total_folios_crore"),
    Output(exploration.nav_return_correlation, (FACT_NAV, DIM_FUND), "correlation"),
    Output(
        exploration.equity_sector_allocation,
        (PORTFOLIO_HOLDINGS, DIM_FUND),
        "share_pct",
    ),
    Output(exploration.expense_vs_return, (FACT_PERFORMANCE,), "return_3yr_pct"),
    Output(exploration.sharpe_by_risk_grade, (FACT_PERFORMANCE,), "median"),
)


def get_input_tables(specs: Sequence[Output]) -> list[Table]:
    """Return the distinct input tables required by the given outputs."""
    return list(dict.fromkeys(table for spec in specs for table in spec.inputs))


def run_reports(spark: SparkSession, warehouse_dir: str, output_dir: str) -> DataFrame:
    """Save the ten standard reports from the stored warehouse and return their row counts and control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _save_outputs(spark, REPORTS, warehouse.read, output_dir, "report")


def run_exploration(
    spark: SparkSession, processed_dir: str, output_dir: str
) -> DataFrame:
    """Save the sixteen exploratory tables from the processed CSV and return their row counts and control totals.

    Most datasets feed several analyses, so each is parsed once and staged as temporary Parquet. The inflow matrix
    is also saved as wide-format CSV.
    """
    processed_zone = ProcessedZone(spark, processed_dir)
    with scratch.temporary_folder(spark, "parsed") as staging_dir:

        def stage_table(table: Table) -> DataFrame:
            return stage(processed_zone.read(table), f"{staging_dir}/{table.name}")

        summary = _save_outputs(spark, ANALYSES, stage_table, output_dir, "analysis")
    save_inflow_heatmap(
        spark.read.parquet(f"{output_dir}/category_inflow_matrix"), output_dir
    )
    return summary


def save_inflow_heatmap(matrix: DataFrame, output_dir: str) -> None:
    """Save the inflow matrix as wide-format CSV for spreadsheets and plotting tools."""
    csv.write(
        exploration.category_inflow_heatmap(matrix),
        f"{output_dir}/category_inflow_heatmap.csv",
    )


def _save_outputs(
    spark: SparkSession,
    specs: Sequence[Output],
    read: Callable[[Table], DataFrame],
    output_dir: str,
    name_col: str,
) -> DataFrame:
    input_tables = get_input_tables(specs)
    input_dfs = dict(
        zip(input_tables, map_concurrently(spark, read, input_tables), strict=True)
    )

    def save_output(spec: Output) -> tuple:
        saved_df = save(
            spec.compute(*[input_dfs[table] for table in spec.inputs]),
            f"{output_dir}/{spec.name}",
        )
        return (
            spec.name,
            *saved_df.agg(
                F.count("*"), F.sum(spec.control_column).cast("double")
            ).first(),
        )

    summary_schema = f"{name_col} string, result_rows bigint, control_total double"
    return literal_table(
        spark, map_concurrently(spark, save_output, specs), summary_schema
    )
