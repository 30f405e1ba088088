"""Unit-vector normalisation and PCA for time series. The dot product of two such vectors is their correlation."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numbers import has_multiple_values
from fundloom.sources import scratch

# Components with an eigenvalue below this threshold are floating-point noise.
MIN_EIGENVALUE = 1e-9


def build_unit_vectors(
    series: DataFrame, key: str, day: str, value: str, date_range: tuple[date, date]
) -> DataFrame:
    """Return ``key`` and ``vector`` for each series that has no missing days and is not constant in ``date_range``.

    Vectors are mean-centred and L2-normalised.
    """
    start_date, end_date = date_range
    in_range = series.filter(
        F.col(day).between(start_date, end_date) & F.col(value).isNotNull()
    )
    aggregated = in_range.groupBy(F.col(key).alias("key")).agg(
        F.sort_array(F.collect_list(F.struct(day, value)))[value].alias("values"),
        F.avg(value).alias("mean"),
        F.sqrt(F.var_pop(value) * F.count("*")).alias("length"),
        (
            has_multiple_values(F.col(value))
            & (F.count("*") == (end_date - start_date).days + 1)
        ).alias("usable"),
    )
    vector = F.transform("values", lambda x: (x - F.col("mean")) / F.col("length"))
    return aggregated.filter("usable").select("key", vector.alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def compute_pca_loadings(vectors: DataFrame, num_components: int) -> DataFrame:
    """Compute each key's ``loading`` on the top principal components of the series' correlation matrix.

    ``vectors`` is the output of ``build_unit_vectors``. Components are numbered from 1 in ``factor``, with their
    explained variance ratio in ``explained_share``. Signs are chosen so that their loadings have a positive sum.

    The series-by-series matrix is never materialised. It has the same non-zero eigenvalues as the day-by-day Gram
    matrix, whose size is independent of the number of series and which is aggregated in a single pass. A loading is
    then the dot product of a series with an eigenvector of that small matrix.
    """
    vectors = scratch.checkpoint(vectors)
    gram, vector_sum, count = _compute_moments(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues >= MIN_EIGENVALUE)[::-1][:num_components]
    eigenvectors = eigenvectors[:, top_indices] * np.where(
        vector_sum @ eigenvectors[:, top_indices] < 0, -1, 1
    )
    variance_ratios = F.lit((eigenvalues[top_indices] / max(count, 1)).tolist()).cast(
        "array<double>"
    )

    def project(batch: pa.Array) -> pa.Array:
        return as_arrays(np.clip(as_matrix(batch) @ eigenvectors, -1, 1))

    loadings = F.arrow_udf(project, "array<double>")("vector")
    exploded = vectors.select("key", F.posexplode(loadings).alias("place", "loading"))
    pos = F.col("place")
    return exploded.select(
        "key",
        (pos + 1).alias("factor"),
        "loading",
        variance_ratios[pos].alias("explained_share"),
    )


def _compute_moments(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute the vectors' Gram matrix, sum and count in one matrix product by appending a column of ones."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.column_stack([as_matrix(batch["vector"]), np.ones(len(batch))])
            for batch in batches
        )
        product = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(product):
            rows, columns = np.tril_indices(len(product))
            yield pa.record_batch(
                {"row": rows, "column": columns, "product": product[rows, columns]}
            )

    partials = vectors.select("vector").mapInArrow(
        compute_partial_products, "row bigint, column bigint, product double"
    )
    rows, columns, sums = (
        array.to_numpy()
        for array in partials.groupBy("row", "column").sum("product").toArrow()
    )
    product = np.zeros((rows.max(initial=0) + 1,) * 2)
    product[rows, columns] = product[columns, rows] = sums
    return product[:-1, :-1], product[-1, :-1], round(product[-1, -1])
