"""Sums of arrays over the partitions of a table."""

import numpy as np

from flowlens.llm.arrays import PIECE, summed_over_tasks


def test_long_arrays_are_summed_in_pieces(spark):
    def of(batches):
        ids = np.concatenate([b.column(0).to_numpy() for b in batches] or [np.empty(0, np.int64)])
        return {"long": np.bincount(ids, minlength=2 * PIECE + 5), "short": np.array([len(ids), ids.sum()])}

    found = summed_over_tasks(spark.range(0, 3000, 1, 70), of)
    assert np.array_equal(found["long"], np.arange(2 * PIECE + 5) < 3000)
    assert found["short"].tolist() == [3000, 3000 * 2999 / 2]
