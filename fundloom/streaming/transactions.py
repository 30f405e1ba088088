"""Streaming jobs for investor transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_start, quarter_number
from fundloom.functions.numbers import (
    exact_sum,
    is_positive,
    round_half_away,
    rounded_sum,
)
from fundloom.plans.flows import amount_for_types
from fundloom.session import map_concurrently
from fundloom.sources.datasets import INVESTOR_TRANSACTIONS, as_ddl
from fundloom.sources.merge_table import MergeTable
from fundloom.streaming.job import StreamJob
from fundloom.warehouse import cleaning
from fundloom.warehouse.schema import FACT_TRANSACTIONS, LUMPSUM, REDEMPTION, SIP

_SCHEME_DAY_KEYS = ("amfi_code", "transaction_date")
_AMOUNT_COLUMNS = {"sip_inr": SIP, "lumpsum_inr": LUMPSUM, "redemption_inr": REDEMPTION}


class TransactionLoad(StreamJob):
    """Loads cleaned transactions into a fact table and quarantines rejected rows, with exactly-once semantics."""

    dataset = INVESTOR_TRANSACTIONS

    def apply_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        validated_df = raw_df.withColumn(
            "outcome", cleaning.reject_reason(FACT_TRANSACTIONS)
        )
        outputs = {
            FACT_TRANSACTIONS.name: cleaning.filter_valid_rows(
                FACT_TRANSACTIONS, raw_df
            ),
            "rejected": validated_df.filter(F.col("outcome").isNotNull()),
        }
        map_concurrently(
            raw_df.sparkSession,
            lambda name: self._store_batch(name, outputs[name], batch_id),
            outputs,
        )

    def read(self) -> DataFrame:
        """Return the cleaned transactions."""
        return self._read_batches(
            FACT_TRANSACTIONS.name, FACT_TRANSACTIONS.cleaned_types
        )

    def rejected(self) -> DataFrame:
        """Return the rejected raw rows, with the reject reason in ``outcome``."""
        return self._read_batches(
            "rejected", {**self.dataset.raw_types, "outcome": "string"}
        )

    def monthly_outcomes(self) -> DataFrame:
        """Return the row count and the sum of valid amounts per outcome and month, covering every row received."""
        loaded_df = self.read().select(
            F.lit("loaded").alias("outcome"), "transaction_date", "amount_inr"
        )
        rejected_df = self.rejected().select(
            "outcome",
            cleaning.parsed_value(FACT_TRANSACTIONS, "transaction_date"),
            F.when(is_positive(F.col("amount_inr")), F.col("amount_inr")),
        )
        by_month = loaded_df.union(rejected_df).groupBy(
            "outcome", month_start(F.col("transaction_date")).alias("month")
        )
        return by_month.agg(
            F.count("*").alias("row_count"),
            rounded_sum(F.col("amount_inr")).alias("total_amount_inr"),
        )


class DailySchemeFlows(StreamJob):
    """Maintains daily purchase and redemption totals per scheme. Late rows count towards their transaction date."""

    dataset = INVESTOR_TRANSACTIONS

    def apply_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        amount_cols = [
            amount_for_types(txn_type).alias(name)
            for name, txn_type in _AMOUNT_COLUMNS.items()
        ]
        flows_df = cleaning.filter_valid_rows(FACT_TRANSACTIONS, raw_df).select(
            *_SCHEME_DAY_KEYS, F.lit(1).alias("txn_count"), *amount_cols
        )
        self._table().merge(
            _sum_daily_flows(flows_df),
            lambda stored_df, new_df: _sum_daily_flows(stored_df.unionByName(new_df)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per scheme and transaction date. Totals are stored unrounded and rounded on read."""
        sip, lumpsum, redemption = map(F.col, _AMOUNT_COLUMNS)
        totals_df = (
            self._table()
            .read()
            .withColumn("net_inflow_inr", sip + lumpsum - redemption)
        )
        return totals_df.withColumns(
            {
                name: round_half_away(F.col(name))
                for name in (*_AMOUNT_COLUMNS, "net_inflow_inr")
            }
        )

    def _table(self) -> MergeTable:
        column_types = {
            "amfi_code": "bigint",
            "transaction_date": "date",
            "txn_count": "bigint",
        }
        ddl = as_ddl(column_types | dict.fromkeys(_AMOUNT_COLUMNS, "double"))
        return MergeTable(
            self.spark,
            f"{self.folder}/daily_flows",
            ddl,
            quarter_number(F.col("transaction_date")),
        )


def _sum_daily_flows(flows_df: DataFrame) -> DataFrame:
    agg_exprs = [exact_sum(F.col(name)).alias(name) for name in _AMOUNT_COLUMNS]
    return flows_df.groupBy(*_SCHEME_DAY_KEYS).agg(
        F.sum("txn_count").alias("txn_count"), *agg_exprs
    )
