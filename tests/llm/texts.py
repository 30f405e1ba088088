"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.sources.parquet import literal_table
from tests.support import sample_dir

SYLLABLES = "ba ko mi ru te la no si pe du gé ña".split()

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "key _key spans rest found forms hash count part rank before first row_id node size chunk shard slot score leaks "
    "component_id kept containment label features host value"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words; repeated word sequences are very unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, num_sentences: int, words_per_sentence: int = 9) -> str:
    """Generate sentences of random words."""
    tokens = words(seed, num_sentences * words_per_sentence)
    return " ".join(
        " ".join(tokens[i : i + words_per_sentence]).capitalize() + "."
        for i in range(0, len(tokens), words_per_sentence)
    )


# Nulls, blanks, a duplicate row, a duplicate id, the same text under different ids, Unicode and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, None),
    (None, generate_text(901, 12)),
    (9004, generate_text(902, 12)),
    (9004, generate_text(902, 12)),
    (9005, generate_text(903, 12)),
    (9005, generate_text(904, 12)),
    (9006, generate_text(904, 12)),
    (-7, "Ünï 漢字 😀 é \x00 İß x"),
    (9007, generate_text(905, 3000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with an extra column for each name in ``CLASHING_NAMES``."""
    df = literal_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_keeps_columns(result: DataFrame, *overwritten_cols: str) -> None:
    """Assert that column names are unique and ``make_documents_df``'s extra columns are intact unless overwritten."""
    assert len(set(result.columns)) == len(result.columns)
    passthrough_cols = [name for name in CLASHING_NAMES if name not in overwritten_cols]
    assert [
        tuple(row) for row in result.select(*passthrough_cols).distinct().collect()
    ] == [("mine",) * len(passthrough_cols)]
