"""Pearson correlation of every pair of numeric columns.

The columns are standardized first, so products are sums of small numbers however large a
column's mean is.  Each task multiplies its rows as one matrix and returns a number a pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.scaling import fit_moments, standardized_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def feature_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, correlation`` for each pair, in the order of ``features``.

    Null where a feature is constant or there are fewer than two rows.  Values of ``rows``
    must not be null.
    """
    moments = fit_moments(rows, features)
    a, b = np.triu_indices(len(features), 1)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(features),) * 2)
        for batch in batches:
            z = batch.to_numpy(np.float64)
            total += z.T @ z
        yield pd.DataFrame({"a": a, "b": b, "product": total[a, b]})

    sums = (rows.select(*standardized_columns(moments)).mapInPandas(products, "a int, b int, product double")
            .groupBy("a", "b").agg(F.sum("product").alias("product")).collect())
    found = {(r["a"], r["b"]): r["product"] for r in sums}
    varies = [bool(s) for s in moments.stddevs]
    pairs = [(features[i], features[j], found[i, j] / (moments.n - 1) if varies[i] and varies[j] else None)
             for i, j in zip(a.tolist(), b.tolist())]
    return rows.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, correlation double")
