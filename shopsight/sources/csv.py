"""Reading uploaded sales CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole values read as missing (the usual spreadsheet and dataframe missing-value tokens).
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan",
                  "null"]


def read_sales_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV exports with a header row as text columns, missing-value tokens as null.

    Quoted values may hold commas, doubled quotes and, with ``multi_line``, line breaks. Without
    it a large file is split over several tasks. A malformed
    file stops the job (``FAILFAST``), as do files whose headers differ in names or order. ``source_file`` comes from a
    ``source_file=<name>`` folder when the exports are laid out that way, else
    from the file name.
    """
    raw = (spark.read.option("header", True).option("multiLine", multi_line)
           .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
           .option("inferSchema", False).option("nullValue", None).option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    if "source_file" not in raw.columns:
        raw = raw.withColumn("source_file",
                             F.element_at(F.split(F.input_file_name(), "/"), -1))
    data_cols = [c for c in raw.columns if c != "source_file"]
    cols = [F.col("source_file").cast("string").alias("source_file")]
    for c in data_cols:
        v = F.col(f"`{c}`").cast("string")
        cols.append(F.when(v.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v).alias(c))
    return raw.select(*cols)
