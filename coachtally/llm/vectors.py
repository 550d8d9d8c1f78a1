"""Validation, normalisation and locality-sensitive hashing of embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 64


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero, and has no null or non-finite components."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return (is_finite & F.exists(vector, lambda x: x != 0)).eqNullSafe(True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hyperplane_hashes(matrix: np.ndarray, seed: int, table_index: int) -> np.ndarray:
    """Hash each row to 64 sign bits, one per random hyperplane, most significant bit first.

    Two rows differ in a given bit with probability angle / pi, so more similar rows tend to share
    a longer hash prefix.
    """
    rng = np.random.default_rng([seed, table_index])
    hyperplanes = rng.standard_normal((matrix.shape[1], HASH_BITS), matrix.dtype)
    return (
        np.packbits(matrix @ hyperplanes > 0, axis=1)
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )
