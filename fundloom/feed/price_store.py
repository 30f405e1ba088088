"""Trading-day NAV history table, updated with upserts from the price service."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.feed.policy import STANDARD_POLICY, RetryPolicy
from fundloom.feed.replies import extract_payloads, nav_records, filter_valid_prices
from fundloom.functions.dates import quarter_number
from fundloom.operators.series import drop_conflicting_ranges
from fundloom.operators.sizing import repartition_by_keys, estimate_num_partitions
from fundloom.sources import scratch
from fundloom.sources.merge_table import MergeTable

_KEY = ["amfi_code", "date"]


@dataclass(frozen=True)
class PriceStore:
    """A table with one NAV per scheme and date. Each row also retains its originally delivered price, if any."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the store has been initialised."""
        return self._table().exists()

    def start_from(self, observed_df: DataFrame) -> None:
        """Overwrite the store with delivered NAVs, one per scheme and date."""
        self._table().replace(
            _encode_delivered_nav(observed_df.withColumn("delivered_nav", F.col("nav")))
        )

    def upsert_run(
        self,
        requests_df: DataFrame,
        replies_df: DataFrame,
        policy: RetryPolicy = STANDARD_POLICY,
    ) -> None:
        """Upsert one run, inserting new dates and updating corrected prices. The operation is idempotent.

        Dates with conflicting prices within the run are skipped. Replies contain a scheme's full history, so
        unchanged prices are filtered out first and only quarterly partitions with changes are rewritten.
        """
        table = self._table()
        requested_df = table.read().join(
            requests_df.select(F.col("scheme_code").alias("amfi_code")),
            "amfi_code",
            "semi",
        )
        num_partitions = estimate_num_partitions(requested_df)
        stored_df = _decode_delivered_nav(
            repartition_by_keys(requested_df, "amfi_code", tasks=num_partitions)
        ).withColumnRenamed("nav", "stored_nav")
        # Co-partition with the stored rows before exploding: one row per history shuffles far less than one per date.
        payloads_df = extract_payloads(requests_df, replies_df, policy).select(
            F.col("scheme_code").alias("amfi_code"), "data"
        )
        records_df = filter_valid_prices(
            nav_records(
                repartition_by_keys(payloads_df, "amfi_code", tasks=num_partitions)
            )
        )
        union_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
            records_df, allowMissingColumns=True
        )
        stored_aggs = [
            F.max(name).alias(name)
            for name in ("stored_nav", "delivered_nav", "is_stored")
        ]
        daily_df = union_df.groupBy(*_KEY).agg(
            F.min("nav").alias("low"), F.max("nav").alias("high"), *stored_aggs
        )
        changes_df = drop_conflicting_ranges(daily_df, "nav").filter(
            ~F.col("nav").eqNullSafe(F.col("stored_nav"))
        )
        with scratch.working_copy(changes_df) as staged_df:
            self._apply(staged_df)

    def read(self) -> DataFrame:
        """Return the stored NAVs with their ``change`` since the delivery: ``inserted``, ``updated`` or ``kept``."""
        delivered = F.col("delivered_nav")
        change = (
            F.when(delivered.isNull(), "inserted")
            .when(delivered != F.col("nav"), "updated")
            .otherwise("kept")
        )
        return _decode_delivered_nav(self._table().read()).select(
            *_KEY, "nav", change.alias("change")
        )

    def _apply(self, changes_df: DataFrame) -> None:
        """Merge the changes. Stored rows are already partitioned by quarter, so only the changes are repartitioned."""
        table = self._table()
        if not (partitions := table.partitions_of(changes_df)):
            return
        # Most changes are inserts. Materialising the few updated keys separately gives Spark their size, so the
        # anti join can remove the superseded rows without shuffling the history.
        with scratch.working_copy(
            changes_df.filter("is_stored").select(*_KEY)
        ) as updated_keys_df:
            unchanged_df = table.read(partitions).join(
                updated_keys_df, _KEY, "left_anti"
            )
            table.rewrite(
                partitions,
                unchanged_df.unionByName(
                    table.by_partition(_encode_delivered_nav(changes_df))
                ),
                laid_out=True,
            )

    def _table(self) -> MergeTable:
        ddl = "amfi_code bigint, date date, nav double, delivered_nav double, as_delivered boolean"
        return MergeTable(self.spark, self.path, ddl, quarter_number(F.col("date")))


def _encode_delivered_nav(prices_df: DataFrame) -> DataFrame:
    """Replace ``delivered_nav`` with a flag where it equals ``nav``. Nearly all rows match, so this saves space."""
    is_unchanged = F.col("nav").eqNullSafe(F.col("delivered_nav"))
    delivered = F.when(~is_unchanged, F.col("delivered_nav"))
    return prices_df.select(
        *_KEY,
        "nav",
        delivered.alias("delivered_nav"),
        is_unchanged.alias("as_delivered"),
    )


def _decode_delivered_nav(stored_df: DataFrame) -> DataFrame:
    """Restore ``delivered_nav`` from the flag. Files written without the flag already store every value."""
    delivered = F.when(F.col("as_delivered"), F.col("nav")).otherwise(
        F.col("delivered_nav")
    )
    return stored_df.withColumn("delivered_nav", delivered).drop("as_delivered")
