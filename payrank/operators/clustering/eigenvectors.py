"""Compute the leading eigenvectors of a sparse symmetric matrix stored as a DataFrame.

LOBPCG (Knyazev, 2001) iterates on a narrow block of vectors, with one DataFrame row per matrix row.
Spark multiplies the matrix by the block and aggregates the inner products. Only this small,
fixed-size Gram matrix is collected to the driver to compute the next block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.functions.geometry import to_list_array, to_matrix
from payrank.workspace import materialize, scratch_tables

# Track this many eigenvectors, even if fewer are requested, so close eigenvalues do not hurt convergence.
BLOCK_SIZE = 24

RESIDUAL_TOLERANCE = 1e-12
MAX_ITERATIONS = 1_000


def compute_top_eigenvectors(
    entries: DataFrame, known_eigenvector: DataFrame, k: int
) -> tuple[np.ndarray, DataFrame]:
    """Return up to `k` eigenvalues in descending order, and their unit eigenvectors.

    The result has one row per `key`, whose `vector` holds that key's entry in each eigenvector.

    `entries` holds the full matrix as `key`, `other` and `value`; its eigenvalues must be in [0, 1].
    `known_eigenvector` holds, as `key` and `known`, a unit eigenvector with eigenvalue 1 to deflate.
    """
    init_expr = f"transform(sequence(1, {3 * BLOCK_SIZE}), n -> xxhash64(key, n) / pow(2, 63)) AS vector"
    with scratch_tables(known_eigenvector.sparkSession, "eigenvectors") as store:
        block, eigenvalues = (
            known_eigenvector.selectExpr("key", "known", init_expr),
            None,
        )
        for _ in range(MAX_ITERATIONS):
            augmented = store(_with_matrix_products(block, entries))
            gram = _compute_gram_matrix(augmented)
            if eigenvalues is not None:
                top_values = eigenvalues[:k]
                if (
                    gram.diagonal()[1 + len(eigenvalues) :][: len(top_values)]
                    <= RESIDUAL_TOLERANCE**2
                ).all():
                    vector = F.slice("vector", 2, len(top_values)).alias("vector")
                    return top_values, materialize(augmented.select("key", vector))
            eigenvalues, coeffs = _compute_next_block(gram)
            block = store(
                augmented.withColumn("vector", _linear_combination("vector", coeffs))
            )
    raise RuntimeError(f"the eigenvectors did not settle in {MAX_ITERATIONS} passes")


def _with_matrix_products(block: DataFrame, entries: DataFrame) -> DataFrame:
    """Set each row's `vector` to the concatenation of `known`, the block and the matrix-block product."""
    factors = block.selectExpr("key AS other", "posexplode(vector) AS (at, factor)")
    terms = entries.join(factors, "other")
    sums = terms.groupBy("key", "at").agg(F.expr("sum(value * factor) AS sum"))
    products = sums.groupBy("key").agg(
        F.expr("sort_array(collect_list((at, sum))).sum AS product")
    )
    augmented = F.expr("concat(array(known), vector, product)")
    return block.join(products, "key").select("key", "known", augmented.alias("vector"))


def _compute_gram_matrix(df: DataFrame) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch["vector"]) for batch in batches if len(batch))
        if np.ndim(total := sum(block.T @ block for block in blocks)):
            yield pa.record_batch(
                {"at": np.arange(total.size), "product": total.ravel()}
            )

    partial_sums = df.select("vector").mapInArrow(
        compute_partial_gram, "at bigint, product double"
    )
    _, sums = partial_sums.groupBy("at").sum("product").toArrow().sort_by("at").columns
    return sums.to_numpy().reshape(round(len(sums) ** 0.5), -1)


def _compute_next_block(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top Ritz values and the coefficients of their vectors, residuals and search directions."""
    width = len(gram) // 2
    _, block, product = np.hsplit(np.eye(len(gram)), [1, 1 + width])
    product[0] = -gram[0, 1 : 1 + width]

    # Keep the full span of the current vectors; only directions added by the rest may be dropped.
    block_gram, (current, rest) = block.T @ gram @ block, np.hsplit(
        np.eye(width), [width // 3]
    )
    current = _orthonormalize(current, block_gram)
    rest = _orthonormalize(rest, block_gram)
    complement = _compute_span_basis(
        rest - current @ current.T @ block_gram @ rest, block_gram
    )
    basis = np.hstack([current, complement])

    ritz_values, coeffs = np.linalg.eigh(basis.T @ block.T @ gram @ product @ basis)
    ritz_values = ritz_values[::-1][:BLOCK_SIZE]
    coeffs = coeffs[:, ::-1][:, :BLOCK_SIZE]
    ritz_vectors = basis @ coeffs
    directions = complement @ coeffs[current.shape[1] :]
    residuals = product @ ritz_vectors - block @ ritz_vectors * ritz_values
    return ritz_values, np.hstack([block @ ritz_vectors, residuals, block @ directions])


def _orthonormalize(coeffs: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Like `_compute_span_basis`, but for vectors of any norm. Numerically zero vectors are dropped."""
    norms = np.sqrt((coeffs.T @ gram @ coeffs).diagonal())
    is_nonzero = norms > RESIDUAL_TOLERANCE / 10
    return _compute_span_basis(coeffs[:, is_nonzero] / norms[is_nonzero], gram)


def _compute_span_basis(coeffs: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for vectors of norm at most 1, dropping near-degenerate directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(coeffs.T @ gram @ coeffs)
    is_significant = eigenvalues > 1e-5
    return (
        coeffs @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )


def _linear_combination(column: str, coeffs: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def combine(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(vectors) @ coeffs)

    return combine(column)
