"""File source and base class shared by the streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundloom.sources import csv, files
from fundloom.sources.datasets import Dataset, as_ddl
from fundloom.sources.parquet import literal_table

MALFORMED = "malformed_line"


@dataclass(frozen=True)
class FileSource:
    """A landing directory that complete files are moved into. CSV headers must list the dataset's columns in order."""

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Return a streaming DataFrame with the dataset's declared raw schema.

        CSV sources add a ``malformed_line`` column with the raw text of any row that has the wrong field count.
        """
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.file_format != "csv":
            return (
                reader.schema(as_ddl(dataset.raw_types))
                .format(self.file_format)
                .load(self.folder)
            )
        types = {**dataset.raw_types, MALFORMED: "string"}
        reader = reader.schema(as_ddl(dict.fromkeys(types, "string"))).options(
            **csv.READ_OPTIONS
        )
        return csv.convert_columns(
            reader.csv(
                self.folder, multiLine=True, columnNameOfCorruptRecord=MALFORMED
            ),
            types,
        )


@dataclass(frozen=True)
class StreamJob(ABC):
    """Maintains the tables in ``folder``. The checkpoint is stored there too, as it must stay in sync with them."""

    spark: SparkSession
    folder: str

    dataset: ClassVar[Dataset]

    @abstractmethod
    def apply_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Spark may replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, source: FileSource, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = source.stream(self.spark, self.dataset).writeStream.foreachBatch(
            self._receive
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: FileSource) -> None:
        """Process the files that have arrived since the last run, blocking until complete."""
        self.start(source).awaitTermination()

    def malformed(self) -> DataFrame:
        """Return the CSV rows that were quarantined because their values may be misaligned."""
        return self._read_batches("malformed", {MALFORMED: "string"})

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        if MALFORMED in batch_df.columns:
            self._store_batch(
                "malformed", batch_df.select(MALFORMED).dropna(), batch_id
            )
            batch_df = batch_df.filter(F.col(MALFORMED).isNull()).drop(MALFORMED)
        self.apply_batch(batch_df, batch_id)

    def _store_batch(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's own partition directory, so replays are idempotent."""
        df.write.mode("overwrite").parquet(
            f"{self.folder}/{table_name}/batch_id={batch_id}"
        )

    def _read_batches(self, table_name: str, types: dict[str, str]) -> DataFrame:
        path = f"{self.folder}/{table_name}"
        if not files.exists(self.spark, path):
            return literal_table(self.spark, [], as_ddl(types))
        return self.spark.read.schema(as_ddl(types)).parquet(path).select(*types)
