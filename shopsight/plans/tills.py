"""Jobs over exports of different till systems (``mixed_exports``), which differ in headers,
column order and date layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import tills
from shopsight.session import job_dir
from shopsight.sources.tables import read_table


def _located(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The exports' lines with each standard column's position. Lines of files without order
    or customer ids are written to ``set_aside`` with the missing columns' names."""
    located = tills.locate_columns(read_table(spark, data_dir, "mixed_exports"))
    missing = tills.missing_keys(located)
    (located.where(missing != "").select(*tills.FILE, "row_no", "headers", "cells", missing.alias("missing_column"))
     .write.mode("errorifexists").parquet(f"{out}/set_aside"))
    return located


def mixed_export_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all exports into one table of standard typed sales lines and return it.

    Also writes which header matched each standard column in each file (``match``) and the
    lines set aside (``set_aside``).
    """
    out = out_dir or job_dir(spark, "mixed_export_load")
    located = _located(spark, data_dir, out)
    tills.header_matches(located).write.mode("errorifexists").parquet(f"{out}/match")
    tills.sales_lines(located).write.mode("errorifexists").parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


def role_driven_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and fill the cells of exports by what each file's columns hold, known or not.

    Writes every file's column roles (``roles``) and the lines set aside (``set_aside``).
    """
    out = out_dir or job_dir(spark, "role_driven_load")
    lines = tills.file_lines(_located(spark, data_dir, out))
    tills.file_roles(lines).write.mode("errorifexists").parquet(f"{out}/roles")
    tills.file_modes(lines, spark.read.parquet(f"{out}/roles")).write.mode("errorifexists").parquet(f"{out}/fills")
    return tills.typed_by_role(lines, spark.read.parquet(f"{out}/fills"))
