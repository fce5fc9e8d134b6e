"""Idempotent sinks for streaming aggregations.

``foreachBatch`` writes each micro-batch's updated rows to
``batch_id=<n>/attempt=<id>`` under the table folder. A batch replayed after a
failure carries the same id and the same rows (its offsets and the state it
starts from are fixed in the checkpoint before it runs), so every complete
attempt of a batch holds the same rows; a crashed attempt leaves only
uncommitted temporary files, which readers skip. Readers take, per key, the
row of the highest batch id, so replays never double-count and nothing is
ever deleted.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def batch_upsert(table_dir: str, distinct: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows, or its ``distinct`` ones, under ``batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        (batch.distinct() if distinct else batch).write.mode("errorifexists").parquet(
            f"{table_dir}/batch_id={batch_id}/attempt={attempt}")
    return write


def read_sink(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Rows under ``path`` with the given schema; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _snapshots(table_dir: str) -> str:
    return f"{table_dir}__compacted"


def latest_by_key(spark: SparkSession, table_dir: str, keys: Sequence[str],
                  schema: str) -> DataFrame:
    """The current table: per key, the row written by the latest batch. ``schema`` lists
    the stored columns (keys and values).

    Reads the newest snapshot written by ``compact`` plus only the batches after it
    (a partition filter on ``batch_id``), so reads do not grow with the stream's age.
    """
    rows = read_sink(spark, table_dir, f"{schema}, batch_id bigint, attempt string")
    snaps = read_sink(spark, _snapshots(table_dir), f"{schema}, upto_batch bigint, attempt string")
    upto = snaps.agg(F.max("upto_batch")).first()[0]
    if upto is not None:
        base = (snaps.where(F.col("upto_batch") == upto)
                .withColumnRenamed("upto_batch", "batch_id").select(*rows.columns))
        rows = base.unionByName(rows.where(F.col("batch_id") > upto))
    values = [c for c in rows.columns if c not in keys and c not in ("batch_id", "attempt")]
    order = F.struct(F.col("batch_id"), F.col("attempt"))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: str) -> None:
    """Write the current table as a snapshot covering every batch so far. Nothing is
    deleted; later reads start from the snapshot, so older batch folders are not read."""
    last = read_sink(spark, table_dir, f"{schema}, batch_id bigint, attempt string") \
        .agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    snaps = read_sink(spark, _snapshots(table_dir), f"{schema}, upto_batch bigint, attempt string")
    if snaps.where(F.col("upto_batch") >= last).limit(1).count():
        return
    current = latest_by_key(spark, table_dir, keys, schema)
    current.write.mode("errorifexists").parquet(
        f"{_snapshots(table_dir)}/upto_batch={last}/attempt={uuid.uuid4().hex}")
