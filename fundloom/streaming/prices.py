"""Streaming jobs that maintain the NAV tables."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.feed.replies import (
    is_successful_attempt,
    nav_records,
    parse_payload,
    filter_valid_prices,
)
from fundloom.functions.dates import month_sequence, quarter_number
from fundloom.functions.generators import evaluate_once
from fundloom.operators.series import (
    forward_fill_daily,
    drop_conflicting_ranges,
    aggregate_value_range,
)
from fundloom.operators.sizing import estimate_num_partitions
from fundloom.sources import scratch
from fundloom.sources.datasets import NAV_HISTORY, NAV_REPLIES
from fundloom.sources.files import CommitLog
from fundloom.sources.merge_table import MergeTable
from fundloom.streaming.job import StreamJob
from fundloom.warehouse import cleaning
from fundloom.warehouse.schema import FACT_NAV

_SCHEME_QUARTER_KEYS = ["amfi_code", "quarter"]
_RECENCY_COLUMNS = ("nav_date", "fetched_at", "nav")
# Use large partitions for the forward fill: it only sorts rows, and each task writes one file per quarter.
_FILL_PARTITION_SIZE_FACTOR = 8


@dataclass(frozen=True)
class PriceStream(StreamJob):
    """A job whose tables are hash-partitioned by scheme code, so a batch rewrites only the affected buckets.

    The first batch persists ``scheme_buckets`` with the tables, and the stored value takes precedence from then on.
    """

    scheme_buckets: int = 4

    def _bucket(self, key_column: str) -> Column:
        return F.pmod(F.hash(key_column), F.lit(self._stored_buckets()))

    def _stored_buckets(self) -> int:
        settings = CommitLog(self.spark, self.folder).latest()
        return settings["scheme_buckets"] if settings else self.scheme_buckets

    def _fix_buckets(self) -> None:
        if not (commit_log := CommitLog(self.spark, self.folder)).latest():
            commit_log.commit({"scheme_buckets": self.scheme_buckets})


class NavFill(PriceStream):
    """Maintains the forward-filled daily NAV table, repairing it when late or conflicting prices arrive.

    One state table tracks the minimum and maximum price ever reported per scheme and date, which is enough to detect
    conflicts regardless of arrival order. Another tracks each scheme's first and last price date per quarter, which
    is used to find the prices before and after a new one. A batch therefore reads and rewrites only the quarters and
    scheme buckets that cover the gaps adjacent to its dates.
    """

    dataset = NAV_HISTORY

    def apply_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        self._fix_buckets()
        reported_table = self._reported()
        bounds_table = self._extents()
        filled_table = self._filled()
        if filled_table.has_batch(batch_id):
            return
        valid_df = cleaning.filter_valid_rows(FACT_NAV, raw_df)
        with scratch.working_copy(valid_df) as batch_df, scratch.working_copy(
            _get_quarter_date_bounds(batch_df)
        ) as batch_bounds_df:
            changed_parts = reported_table.partitions_of(
                batch_bounds_df.withColumnRenamed("first", "date")
            )
            if changed_parts and not reported_table.has_batch(batch_id):
                existing_df = reported_table.read(changed_parts)
                merged_df = aggregate_value_range(
                    batch_df,
                    FACT_NAV.primary_key,
                    "nav",
                    existing_df,
                    reported_table.partition,
                )
                reported_table.rewrite(
                    changed_parts, merged_df, batch_id, laid_out=True
                )
            conflict_free_df = drop_conflicting_ranges(
                reported_table.read(changed_parts), "nav"
            )
            new_bounds_df = batch_bounds_df.select(*_SCHEME_QUARTER_KEYS).join(
                _get_quarter_date_bounds(conflict_free_df), _SCHEME_QUARTER_KEYS, "left"
            )
            bounds_table.merge(
                new_bounds_df,
                lambda target_df, updates_df: target_df.join(
                    updates_df, _SCHEME_QUARTER_KEYS, "anti"
                ).union(updates_df),
                batch_id,
            )
            boundary_dates_df = bounds_table.read(
                bounds_table.partitions_of(batch_bounds_df)
            ).withColumn("date", F.explode(F.array("first", "last")))
            with scratch.working_copy(
                _find_spans_to_repair(batch_bounds_df, boundary_dates_df)
            ) as spans_df:
                months = F.explode(month_sequence(F.col("start"), F.col("end")))
                if refill_parts := filled_table.partitions_of(
                    spans_df.withColumn("date", months)
                ):
                    prices_df = self._by_bucket(
                        drop_conflicting_ranges(
                            reported_table.read(refill_parts), "nav"
                        )
                    )
                    unchanged_df, refilled_df = _refill_spans(
                        filled_table.read(refill_parts), prices_df, spans_df
                    )
                    filled_table.rewrite(
                        refill_parts,
                        filled_table.by_partition(unchanged_df).union(refilled_df),
                        batch_id,
                        laid_out=True,
                    )

    def read(self) -> DataFrame:
        """Return one row per scheme and calendar day, with the ``source_date`` its price was taken from."""
        return self._filled().read()

    def _reported(self) -> MergeTable:
        ddl = "amfi_code bigint, date date, low double, high double"
        return MergeTable(
            self.spark, f"{self.folder}/reported_nav", ddl, self._quarter_and_bucket()
        )

    def _extents(self) -> MergeTable:
        ddl = "amfi_code bigint, quarter int, first date, last date"
        return MergeTable(
            self.spark, f"{self.folder}/priced_quarters", ddl, self._bucket("amfi_code")
        )

    def _filled(self) -> MergeTable:
        ddl = "amfi_code bigint, date date, nav double, source_date date"
        return MergeTable(
            self.spark, f"{self.folder}/filled_nav", ddl, self._quarter_and_bucket()
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition by scheme into a multiple of the bucket count, so each task holds rows from a single bucket."""
        num_buckets = self._stored_buckets()
        return df.repartition(
            num_buckets
            * math.ceil(
                estimate_num_partitions(df, _FILL_PARTITION_SIZE_FACTOR) / num_buckets
            ),
            "amfi_code",
        )

    def _quarter_and_bucket(self) -> Column:
        return quarter_number(F.col("date")).cast(
            "bigint"
        ) * self._stored_buckets() + self._bucket("amfi_code")


def _get_quarter_date_bounds(df: DataFrame) -> DataFrame:
    by_quarter = df.groupBy("amfi_code", quarter_number(F.col("date")).alias("quarter"))
    return by_quarter.agg(F.min("date").alias("first"), F.max("date").alias("last"))


def _find_spans_to_repair(
    batch_bounds_df: DataFrame, price_dates_df: DataFrame
) -> DataFrame:
    """Extend each changed date range to the surrounding price dates, then merge overlapping spans per scheme.

    The first and last price date of each quarter are sufficient, since quarters are rewritten in full anyway.
    """
    first_date = F.col("first")
    last_date = F.col("last")
    scheme_dates_df = price_dates_df.groupBy("amfi_code").agg(
        F.collect_set("date").alias("days")
    )
    spans_df = batch_bounds_df.join(scheme_dates_df, "amfi_code", "left").select(
        "amfi_code",
        F.coalesce(
            F.array_max(F.filter("days", lambda day: day < first_date)), first_date
        ).alias("start"),
        F.coalesce(
            F.array_min(F.filter("days", lambda day: day > last_date)), last_date
        ).alias("end"),
    )
    window = Window.partitionBy("amfi_code").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_starts_df = spans_df.withColumn(
        "opens",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    span_groups_df = with_starts_df.select(
        "amfi_code", F.max("opens").over(window).alias("start"), "end"
    )
    return span_groups_df.groupBy("amfi_code", "start").agg(F.max("end").alias("end"))


def _refill_spans(
    existing_df: DataFrame, prices_df: DataFrame, spans_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows outside the spans and the recomputed forward fill inside them."""
    spans_df = spans_df.withColumnRenamed("amfi_code", "scheme")
    in_span = (F.col("amfi_code") == F.col("scheme")) & F.col("date").between(
        F.col("start"), F.col("end")
    )
    refilled_df = forward_fill_daily(
        prices_df.join(spans_df, in_span), "amfi_code", "date"
    ).filter(F.col("date") <= F.col("end"))
    return existing_df.join(spans_df, in_span, "anti"), refilled_df.select(
        *existing_df.columns
    )


class LatestNav(PriceStream):
    """Maintains the latest NAV per scheme from the price service's responses, skipping failed ones.

    Ties on NAV date are broken by latest fetch time, then highest price. A bucket is rewritten only if one of its
    schemes needs an insert or update.
    """

    dataset = NAV_REPLIES

    def apply_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        self._fix_buckets()
        table = self._table()
        # Deduplicate responses first, since parsing costs far more than the shuffle.
        responses_df = (
            raw_df.filter(is_successful_attempt())
            .select("scheme_code", "fetched_at", "body")
            .distinct()
        )
        data = evaluate_once(parse_payload(F.col("body"))["data"])
        payloads_df = responses_df.select(
            "scheme_code", "fetched_at", data.alias("data")
        )
        prices_df = filter_valid_prices(nav_records(payloads_df)).withColumnRenamed(
            "date", "nav_date"
        )
        with scratch.working_copy(_get_latest_navs(prices_df)) as candidates_df:
            existing_df = table.read(table.partitions_of(candidates_df)).select(
                "scheme_code", F.struct(*_RECENCY_COLUMNS).alias("held")
            )
            should_upsert = F.col("held").isNull() | (
                F.struct(*_RECENCY_COLUMNS) > F.col("held")
            )
            upserts_df = (
                candidates_df.join(existing_df, "scheme_code", "left")
                .filter(should_upsert)
                .drop("held")
            )
            table.merge(
                upserts_df,
                lambda target_df, updates_df: _get_latest_navs(
                    target_df.unionByName(updates_df)
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return one row per scheme with its latest ``nav_date``, ``nav`` and the response's fetch time."""
        return self._table().read()

    def _table(self) -> MergeTable:
        ddl = "scheme_code bigint, nav_date date, nav double, fetched_at timestamp"
        return MergeTable(
            self.spark, f"{self.folder}/latest_nav", ddl, self._bucket("scheme_code")
        )


def _get_latest_navs(prices_df: DataFrame) -> DataFrame:
    latest_df = prices_df.groupBy("scheme_code").agg(
        F.max(F.struct(*_RECENCY_COLUMNS)).alias("best")
    )
    return latest_df.select(
        "scheme_code", "best.nav_date", "best.nav", "best.fetched_at"
    )
