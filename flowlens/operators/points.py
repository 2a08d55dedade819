"""Rows of numbers packed into one binary column, for fits that pass over them many times.

A pass over packed rows hands one value per row to Python instead of one per coordinate, and
runs the same generated code whatever the model's parameters are, so Spark compiles it once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import store

# Executors run these functions without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A stored table with one ``point`` per row of ``df``: its ``columns`` as doubles (null: NaN)."""
    width = 8 * len(columns)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            raw = pdf.to_numpy(dtype=np.float64, na_value=np.nan).tobytes()
            yield pd.DataFrame({"point": [raw[i:i + width] for i in range(0, len(raw), width)]})

    numbers = df.select(*[F.col(c).cast("double").alias(f"x{j}") for j, c in enumerate(columns)])
    return store(numbers.mapInPandas(pack, "point binary"), "points")


def unpack_points(pdf: pd.DataFrame, d: int) -> np.ndarray:
    """The rows x ``d`` matrix of a batch of packed points, each coordinate contiguous."""
    return np.asfortranarray(np.frombuffer(b"".join(pdf["point"]), dtype=np.float64).reshape(-1, d))
