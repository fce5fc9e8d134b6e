"""Vectors as whole numbers in chunks of rows, and sums of whole numbers over all tasks.

A chunk is one row of a stored table: lists of the columns that travel with its vectors, and
the vectors' own data as bytes that numpy reads without copying. Passes that don't need the
travelling columns never read them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 2**63 - 1


def usable(vector: Column) -> Column:
    """Whether a vector has components and each of them is a finite number."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def whole_numbers(vectors: pa.Array, dims: int, factor: int) -> np.ndarray:
    """``floor(factor * x)`` of all components, a row per vector.

    Values are held within a range, far beyond that of embeddings, in which four times a
    squared distance still fits 64 bits.
    """
    limit = math.isqrt(2**58 // dims)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return np.clip(np.floor(flat * factor), -limit, limit).astype(np.int64).reshape(-1, dims)


def travelling(rows: DataFrame, columns: Sequence[str]) -> tuple[list[Column], str, str]:
    """Columns that travel with the vectors under plain names, and their types as lists (in
    chunks) and as single values (in results), both as schema text."""
    kinds = [rows.schema[c].dataType.simpleString() for c in columns]
    return ([F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)],
            ", ".join(f"c{i} array<{k}>" for i, k in enumerate(kinds)),
            ", ".join(f"c{i} {k}" for i, k in enumerate(kinds)))


def as_chunk(columns: Sequence[pa.Array], data: dict[str, bytes]) -> pa.RecordBatch:
    """One chunk row: every column as a single list, then the vectors' data."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    return pa.RecordBatch.from_arrays(lists + [pa.array([v], pa.binary()) for v in data.values()],
                                      [f"c{i}" for i in range(len(lists))] + list(data))


def summed(chunks: DataFrame, run: Callable[[Iterable[dict]], np.ndarray], size: int) -> list[int]:
    """Exact sums, over all tasks, of the ``size`` whole numbers that ``run`` makes of a
    task's chunks. Only these sums reach the driver."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = run(row for batch in batches for row in batch.to_pylist())
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(totals[slots], pa.int64())],
                                         ["slot", "value"])

    found = (chunks.mapInArrow(emit, "slot int, value long")
             .groupBy("slot").agg(F.sum(F.col("value").cast("decimal(38,0)"))))
    out = [0] * size
    for slot, value in found.collect():
        out[slot] = int(value)
    return out
