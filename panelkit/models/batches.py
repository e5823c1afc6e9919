"""Convert histories to and from matrices, to vectorize over all segments of an Arrow batch."""

from __future__ import annotations

import numpy as np
import pandas as pd


def to_matrix(histories: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return a NaN-padded matrix of shape (periods, histories) and the length of each history."""
    lengths = histories.map(len).to_numpy(dtype=int)
    matrix = np.full((lengths.max(initial=0), len(lengths)), np.nan)
    for col_index, history in enumerate(histories):
        matrix[: len(history), col_index] = history
    return matrix, lengths


def to_histories(matrix: np.ndarray, lengths: np.ndarray) -> pd.Series:
    """Convert a padded matrix back to histories. Inverse of :func:`to_matrix`."""
    return pd.Series(
        [column[:length] for column, length in zip(matrix.T, lengths)], dtype=object
    )
