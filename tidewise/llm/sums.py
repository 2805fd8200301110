"""Sums of a fixed-size array over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 12


def corpus_sum(docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """Add up ``count(batches)``, an array of ``length`` doubles per task, over all tasks.

    The arrays are added block by block on the executors.  The driver receives ``length``
    numbers, however large the corpus is.
    """

    def per_task(batches):
        total = count(batches)
        used = [i for i in range(0, length, BLOCK) if total[i:i + BLOCK].any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
            [total[i:i + BLOCK].astype(np.float64).tobytes() for i in used], pa.binary())], ["block", "counts"])

    def add(table):
        total = sum(np.frombuffer(x, np.float64) for x in table.column("counts").to_pylist())
        return pa.table({"block": pa.array([table.column("block")[0].as_py()], pa.int32()), "counts": [total.tobytes()]})

    schema, sums = "block int, counts binary", np.zeros(length)
    for row in docs.mapInArrow(per_task, schema).groupBy("block").applyInArrow(add, schema).collect():
        sums[row.block:row.block + BLOCK] = np.frombuffer(row.counts, np.float64)
    return sums
