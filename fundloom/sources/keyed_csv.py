"""Write one small CSV file per key, for high-cardinality keys.

Spark's writer stages each partition directory and commits them sequentially on the driver. On a mounted file system,
Hadoop without its native library also spawns a process for every file and directory. To avoid this, tasks on such file
systems commit each file directly with an atomic rename. Other storage systems, and directories originally created by
Spark's writer, fall back to that writer.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import call, itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.session import map_concurrently
from fundloom.sources import csv, files

FILE_NAME = "part-00000.csv"
# Marks a directory where every key's file is named FILE_NAME, so a new file always replaces the old one.
MARKER_FILE_NAME = "_fixed_names"


@dataclass(frozen=True)
class CombinedOutput:
    """A secondary output containing the rows of all keys.

    Attributes:
        path: Output directory for the part files.
        columns: Columns to include, which must be the leading columns of the input.
        lines: Each row's ``key``, with the included columns serialized in ``line`` and the others in ``rest``.
    """

    path: str
    columns: Sequence[str]
    lines: DataFrame


def replace_files(
    df: DataFrame,
    key: str,
    path: str,
    partition_column: str,
    combined: CombinedOutput | None = None,
) -> None:
    """Overwrite the file in ``<partition_column>=<key>`` for each integer key.

    Each key's rows must be contiguous within one partition. If given, the ``combined`` output is also overwritten,
    in the same pass when tasks commit their files directly.
    """
    spark = df.sparkSession
    fs, jvm_path = files.hadoop_path(spark, path)
    uri = fs.makeQualified(jvm_path).toUri()
    if uri.getScheme() != "file" or (
        files.exists(spark, path)
        and not files.exists(spark, f"{path}/{MARKER_FILE_NAME}")
    ):
        writes = [partial(csv.write_by_key, df, key, path, partition_column)]
        if combined:
            writes.append(
                partial(csv.write, df.select(*combined.columns), combined.path)
            )
        map_concurrently(spark, call, writes)
        return
    root = Path(uri.getPath())
    header = ",".join(df.columns)
    combined_header = combined and ",".join(combined.columns)
    root.mkdir(parents=True, exist_ok=True)
    (root / MARKER_FILE_NAME).touch()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if combined_header:
            yield pa.record_batch({"text": [combined_header]})
        for key_value, chunks in groupby(_iter_text_by_key(batches), itemgetter(0)):
            temp_path = (
                root / f"{partition_column}={key_value}" / f".{uuid.uuid4().hex}.draft"
            )
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("wb") as file:
                file.write(f"{header}\n".encode())
                for _, full_text, leading_text in chunks:
                    file.writelines((full_text, b"\n"))
                    if combined_header:
                        yield pa.record_batch({"text": leading_text})
            temp_path.replace(temp_path.with_name(FILE_NAME))

    if combined:
        csv.write_formatted(
            combined.lines.mapInArrow(write_partition, "text string"), combined.path
        )
    else:
        lines_df = df.select(
            F.col(key).alias("key"), csv.to_csv_line(df.columns).alias("line")
        )
        lines_df.mapInArrow(write_partition, "text string").write.format("noop").mode(
            "overwrite"
        ).save()


def _iter_text_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Buffer, pa.Array]]:
    """For each run of equal keys in a batch, yield the key and its joined lines with and without any ``rest``."""
    for batch in batches:
        runs, leading_text = pc.run_end_encode(batch["key"]), batch["line"].cast(
            pa.string()
        )
        full_text = pc.binary_join_element_wise(
            *[column.cast(pa.string()) for column in batch.columns[1:]], ","
        )
        offsets = [0, *runs.run_ends.to_pylist()]
        full_text, leading_text = (
            pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            for lines in (full_text, leading_text)
        )
        for index, key_value in enumerate(runs.values.to_pylist()):
            yield key_value, full_text[index].as_buffer(), leading_text.slice(index, 1)
