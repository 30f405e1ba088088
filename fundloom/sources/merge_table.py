"""Crash-safe upserts into partitioned Parquet tables.

Spark's dynamic partition overwrite deletes a partition before moving in its replacement, so a failure in between
loses data. Here each partition has two slots. Changes are written to the inactive slots of the affected partitions
and published in one atomic commit, which also records the micro-batch ID so that replays are skipped. Unaffected
partitions are neither read nor written, and storage never exceeds twice the table size.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundloom.sources import scratch
from fundloom.sources.files import CommitLog
from fundloom.sources.parquet import literal_table, unsorted_writes


@dataclass(frozen=True, eq=False)
class MergeTable:
    """A table with schema ``ddl``, partitioned by the low-cardinality integer expression ``partition``."""

    spark: SparkSession
    path: str
    ddl: str
    partition: Column

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return CommitLog(self.spark, self.path).latest() is not None

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch has already been applied."""
        last_batch_id = self._state()["batch_id"]
        return None not in (batch_id, last_batch_id) and batch_id <= last_batch_id

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). It stays valid through the next write."""
        active_slots = dict(self._state()["slots"])
        selected_parts = (
            active_slots if partitions is None else active_slots.keys() & partitions
        )
        paths = [
            f"{self.path}/part={part}/slot={active_slots[part]}"
            for part in sorted(selected_parts)
        ]
        if not paths:
            return literal_table(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return set(df.agg(F.collect_set(self.partition)).first()[0])

    def by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition into evenly sized tasks."""
        return (
            df.withColumn("part", self.partition).hint("rebalance", "part").drop("part")
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if self.has_batch(batch_id):
            return
        observation = Observation()
        with scratch.working_copy(
            updates_df.observe(
                observation, F.collect_set(self.partition).alias("touched")
            )
        ) as staged_df:
            if affected_parts := set(observation.get["touched"]):
                self.rewrite(
                    affected_parts,
                    merge_fn(self.read(affected_parts), staged_df),
                    batch_id,
                )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.rewrite(dict(self._state()["slots"]), df)

    def rewrite(
        self,
        partitions: Collection[int],
        df: DataFrame,
        batch_id: int | None = None,
        laid_out: bool = False,
    ) -> None:
        """Overwrite every partition present in ``df``. Listed ``partitions`` that receive no rows become empty.

        Set ``laid_out`` to skip the shuffle when each task already holds only a few table partitions.
        """
        df = df if laid_out else self.by_partition(df)
        state = self._state()
        active_slots = dict(state["slots"])
        parts_in_slot_zero = [part for part, slot in active_slots.items() if slot == 0]
        observation = Observation()
        with unsorted_writes(df.sparkSession):
            (
                df.withColumn("part", self.partition)
                .withColumn("slot", F.col("part").isin(parts_in_slot_zero).cast("int"))
                .observe(observation, F.collect_set("part").alias("written"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("part", "slot")
                .parquet(self.path)
            )
        unchanged_slots = {
            part: slot for part, slot in active_slots.items() if part not in partitions
        }
        written_slots = {
            part: int(active_slots.get(part) == 0)
            for part in observation.get["written"]
        }
        state["slots"] = sorted((unchanged_slots | written_slots).items())
        if batch_id is not None:
            state["batch_id"] = batch_id
        CommitLog(self.spark, self.path).commit(state)

    def _state(self) -> dict:
        return CommitLog(self.spark, self.path).latest() or {
            "slots": [],
            "batch_id": None,
        }
