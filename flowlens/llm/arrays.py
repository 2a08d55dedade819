"""Sums of numpy arrays that the tasks of a job produce, such as counts and gradients."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that one call adds up, and the most numbers in a piece.
FAN_IN = 32
PIECE = 1 << 17


def summed_over_tasks(rows: DataFrame, of: Callable[[Iterable[pa.RecordBatch]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The sums by name of the float64 arrays that ``of`` makes of each partition of ``rows``.

    Arrays of a name are equally long in all partitions; one array a name reaches the driver.
    They are added in pieces that meet in a tree, so a call holds ``FAN_IN`` pieces of a
    megabyte, however long the arrays are and however many partitions there are.
    """
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = of(batches)
        task = TaskContext.get().partitionId()
        for name, values in found.items():
            values = np.asarray(values, np.float64)
            for piece in range(-(-len(values) // PIECE)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([piece], pa.int64()), pa.array([task], pa.int64()),
                     pa.array([values[piece * PIECE:(piece + 1) * PIECE].tobytes()], pa.binary())],
                    ["name", "piece", "part", "data"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[:1]
        total = sum(np.frombuffer(x) for x in group["data"])
        return first.assign(part=first["part"] // FAN_IN, data=[total.tobytes()])

    schema = "name string, piece long, part long, data binary"
    parts, sums = rows.rdd.getNumPartitions(), rows.mapInArrow(each, schema)
    while parts > 1:
        sums = sums.groupBy("name", "piece", F.expr(f"part div {FAN_IN}")).applyInPandas(add, schema)
        parts = -(-parts // FAN_IN)
    pieces: dict[str, dict[int, np.ndarray]] = {}
    for r in sums.collect():
        pieces.setdefault(r["name"], {})[r["piece"]] = np.frombuffer(r["data"])
    return {name: np.concatenate([own[i] for i in sorted(own)]) for name, own in pieces.items()}
