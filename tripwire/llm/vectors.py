"""Which embedding vectors can be compared, and their transport to numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(column: str) -> Column:
    """True for a non-empty vector whose components are all finite numbers."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(column).isNotNull() & (F.size(column) > 0) & ~F.coalesce(odd, F.lit(True))


def matrix(column) -> np.ndarray:
    """A pandas column of equally long vectors as rows of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64)
