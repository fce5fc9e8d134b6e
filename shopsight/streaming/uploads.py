"""Continuous loading of uploaded export rows into a typed sales-line table.

Rows are standardised and typed as in the batch load, but nulls are kept: no
whole-table statistics exist while streaming. The Parquet file sink records
committed files in its metadata log, so together with the checkpoint every
input row is written exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopsight.operators import schema, uploads
from shopsight.sources.tables import UPLOAD_ROWS
from shopsight.streaming.sinks import read_sink


def update_upload_table(spark: SparkSession, source_dir: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append typed rows of newly arrived upload files to ``state_dir/table``; return it."""
    reader = spark.readStream.schema(UPLOAD_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    std = schema.standardize_columns(reader.parquet(source_dir))
    uploads.require_keys(std)
    typed = uploads.type_upload(std)
    (typed.writeStream.format("parquet").outputMode("append")
     .option("path", f"{state_dir}/table").option("checkpointLocation", f"{state_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return upload_table(spark, state_dir)


def upload_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored typed upload rows (only files committed by the sink)."""
    return read_sink(spark, f"{state_dir}/table", typed_upload_schema(spark))


def typed_upload_schema(spark: SparkSession) -> StructType:
    """Schema of typed upload rows (derived from the typing projection, no data read)."""
    empty = spark.createDataFrame([], UPLOAD_ROWS)
    return uploads.type_upload(schema.standardize_columns(empty)).schema
