"""Comma-separated files: the fact export and delivered log drops.

Delivered drops are read with every field as text and bound to columns by each
file's own header line, so files whose columns come in different orders load
alike.  Lines are numbered in file order (files by name, then line position),
using each split's start offset and the reader's row order inside the split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.log_fields import missing_to_null
from starhouse.sources.workspace import new_run_dir, stage

EXPORT_COLUMNS = (
    "device", "city", "province", "quarter", "platform",
    "successes", "failures", "date_id", "location_id", "platform_id", "device_id",
)
# Columns of a delivered log drop, each written under this header name.
DROP_COLUMNS = ("event_date", "locality", "platform", "device", "os", "success", "received_at")
# Quote with '"', double a quote inside a field, and keep leading and trailing spaces
# (Spark's writer trims them unless told not to).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported aggregate back, binding by header with the export types."""
    schema = T.StructType(
        [T.StructField(c, T.IntegerType() if c == "quarter" else (T.StringType() if c in
                       ("device", "city", "province", "platform") else T.LongType())) for c in EXPORT_COLUMNS]
    )
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def read_drops(spark: SparkSession, path: str, columns: tuple[str, ...] = DROP_COLUMNS) -> DataFrame:
    """Read delivered CSV drops, binding fields by each file's header and numbering lines in file order.

    ``path`` is a folder searched recursively.  Output: ``seq`` (1-based position,
    files in path order, lines in file order), ``file_name`` and the ``columns`` as
    text with missing tokens turned to null.  Typing is left to :func:`type_drop_columns`.
    """
    width = len(columns)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.options(**{**CSV_OPTIONS, "header": "false", "recursiveFileLookup": "true"})
        .schema(raw_schema)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    # Kept as read, so that every later step sees the same splits and row numbers.
    raw = stage(raw, new_run_dir(spark, "drops"))
    is_header = reduce(lambda a, b: a & b, [F.col(f"_c{i}").isin(*columns) for i in range(width)])
    headers = raw.where(is_header).select("_file", *[F.col(f"_c{i}").alias(f"_h{i}") for i in range(width)])
    # One row per split of a file: its header, and how many lines come before it.  The measured size decides how it is joined.
    splits = raw.where(~is_header).groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    splits = stage(splits.join(headers, "_file"), new_run_dir(spark, "drop-splits"))
    lines = raw.where(~is_header).join(splits, ["_file", "_block"])
    numbered = lines.select(
        "_file", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("seq"),
        *[
            reduce(
                lambda acc, i: acc.when(F.col(f"_h{i}") == name, F.col(f"_c{i}")),
                range(1, width),
                F.when(F.col("_h0") == name, F.col("_c0")),
            ).alias(name)
            for name in columns
        ],
    )
    return numbered.select(
        "seq", F.regexp_extract("_file", r"([^/]*)$", 1).alias("file_name"),
        *[missing_to_null(c).alias(c) for c in columns],
    )


def type_drop_columns(df: DataFrame) -> DataFrame:
    """Cast the numeric and time fields of a read drop: success to int, received_at to timestamp."""
    return df.withColumns(
        {
            "success": F.col("success").try_cast("int"),
            "received_at": F.col("received_at").try_cast("timestamp"),
        }
    )
