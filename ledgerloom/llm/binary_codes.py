"""64-bit binary codes learned by iterative quantisation (ITQ), with Hamming distance as a proxy for inner product."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.hamming import CODE_BITS

ROTATION_ITERATIONS = 30


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors of at most ``width`` elements to a zero-padded float64 matrix with one row per vector."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), width))
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _project_to_unit_sphere(
    vectors: np.ndarray, scale: float | np.ndarray
) -> np.ndarray:
    """Scale the vectors and append one dimension that gives them unit norm (Neyshabur and Srebro 2015).

    When all indexed vectors share one scale and each query is scaled by its own norm, the smallest angle corresponds
    to the largest inner product. The result is zero-padded to at least ``CODE_BITS`` dimensions.
    """
    scaled = vectors / scale
    residual = np.sqrt((1 - (scaled**2).sum(axis=1, keepdims=True)).clip(min=0))
    return np.pad(
        np.hstack([scaled, residual]),
        ((0, 0), (0, max(CODE_BITS - 1 - vectors.shape[1], 0))),
    )


@dataclass(frozen=True)
class Coder:
    """Binary encoder for vectors of up to ``width`` dimensions. Indexed vector norms must not exceed ``max_norm``."""

    width: int
    max_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float) -> "Coder":
        """Fit PCA on ``sample`` and learn a rotation that minimizes quantisation error (Gong and Lazebnik 2011)."""
        points = _project_to_unit_sphere(sample, max_norm)
        centre = points.mean(axis=0)
        points -= centre
        principal_axes = np.linalg.eigh(points.T @ points).eigenvectors[:, -CODE_BITS:]
        reduced = points @ principal_axes
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(CODE_BITS, CODE_BITS))
        ).Q
        for _ in range(ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
            rotation = u @ vt
        return cls(sample.shape[1], max_norm, centre, principal_axes @ rotation)

    def code(self, vectors: Column | str, as_query: bool) -> Column:
        """Encode each vector as a 64-bit code, stored as a long."""

        def encode_batch(batch: pa.Array) -> pa.Array:
            matrix = to_padded_matrix(batch, self.width)
            scale = (
                np.linalg.norm(matrix, axis=1, keepdims=True)
                if as_query
                else self.max_norm
            )
            bits = (
                _project_to_unit_sphere(matrix, scale) - self.centre
            ) @ self.projection > 0
            return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

        return F.arrow_udf(encode_batch, "long")(vectors)
