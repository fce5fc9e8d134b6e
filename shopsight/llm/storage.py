"""Tables and files that a job writes to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from shopsight.session import job_dir


#: Spark setting that removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: its lineage ends there, so
    later steps neither repeat its work nor depend on the executors that did it.

    With ``free_shuffles``, the shuffle files behind it leave the executors' disks at once.
    """
    path, conf = job_dir(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    if free_shuffles:
        conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores added until no frame has a column of that name."""
    taken = {c.lower() for f in frames for c in f.columns}
    while name.lower() in taken:
        name += "_"
    return name


def semi_filter(rows: DataFrame, ids: DataFrame, key: str, anti: bool = False) -> DataFrame:
    """Rows whose ``key`` occurs (or, with ``anti``, does not occur) in the only column of
    ``ids``. Rows with a null key match nothing."""
    name = free_name("listed_id", rows)
    listed = ids.toDF(name)
    return rows.join(listed, rows[key] == listed[name], "left_anti" if anti else "left_semi")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def new_name(suffix: str) -> str:
    """A file name no other task attempt uses, so a repeated task never meets the files
    of its first attempt; jobs list the files of the attempts that counted."""
    return f"{uuid.uuid4().hex}{suffix}"
