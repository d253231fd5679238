"""Integrity checks and reconciliation, each returning its violations as rows.

Parquet tables enforce no keys, so primary, unique and foreign keys and the text
length limit are checked by queries.  Every check is an aggregation or an
anti-join over whole tables; an empty result means the table passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.log_fields import MAX_TEXT_LENGTH, is_failure, is_success, locality_parts
from starhouse.functions.log_fields import missing_to_null
from starhouse.schema import DIMENSIONS, FACT_KEYS, FACT_REFERENCES, Star

# Natural keys checked for uniqueness, per stored table.
UNIQUE_KEYS = {
    "dim_location": ("city", "province"),
    "dim_platform": ("platform",),
    "dim_device": ("device",),
    "dim_date": ("day", "month", "year"),
    "fact_usage": FACT_KEYS,
}
# Text attributes limited to 255 characters, per stored dimension.
TEXT_ATTRIBUTES = {
    "dim_location": ("city", "province"),
    "dim_platform": ("platform", "first_connection"),
    "dim_device": ("device", "os"),
}
PRIMARY_KEYS = {"dim_location": "location_id", "dim_platform": "platform_id", "dim_device": "device_id",
                "dim_date": "date_id", "fact_usage": "usage_id"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(df: DataFrame, pk: str, table_name: str) -> DataFrame:
    """Id values that are null or held by more than one row: table_name, id, row_count."""
    return (
        df.groupBy(F.col(pk).alias("id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("id").isNull() | (F.col("row_count") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col("id").cast("long").alias("id"), "row_count")
    )


def check_unique(df: DataFrame, cols: tuple[str, ...], table_name: str) -> DataFrame:
    """Keys without nulls held by more than one row: table_name, key_values (as text), row_count."""
    return (
        df.dropna(subset=list(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.array(*[F.col(c).cast("string") for c in cols]).alias("key_values"),
            "row_count",
        )
    )


def check_foreign_key(fact: DataFrame, dim: DataFrame, col: str, dim_col: str | None = None) -> DataFrame:
    """Fact rows whose non-null ``col`` matches no dimension id: usage_id, column_name, value."""
    dim_col = dim_col or col
    ids = dim.select(F.col(dim_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    refs = fact.where(F.col(col).isNotNull()).select("usage_id", F.col(col).alias("_ref"))
    return refs.join(ids, "_ref", "left_anti").select(
        "usage_id", F.lit(col).alias("column_name"), F.col("_ref").cast("long").alias("value")
    )


def check_text_length(
    df: DataFrame, id_col: str, cols: tuple[str, ...], table_name: str, limit: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Values longer than ``limit`` characters: table_name, row_id, column_name, length."""
    cells = df.select(
        F.col(id_col).cast("long").alias("row_id"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                            for c in cols])).alias("_cell"),
    )
    return cells.select(
        F.lit(table_name).alias("table_name"),
        "row_id",
        F.col("_cell.column_name").alias("column_name"),
        F.length("_cell.v").alias("length"),
    ).where(F.col("length") > limit)


def log_text_cells(log: DataFrame) -> DataFrame:
    """Text attributes of log lines as the load would store them, for lines with at most two parts."""
    parts = locality_parts(missing_to_null("locality"))
    split = log.select(
        "seq",
        parts.alias("_parts"),
        missing_to_null("platform").alias("platform"),
        missing_to_null("device").alias("device"),
        missing_to_null("os").alias("os"),
    ).where(F.coalesce(F.size("_parts") <= 2, F.lit(True)))
    return split.select(
        "seq", F.get("_parts", 0).alias("city"), F.get("_parts", 1).alias("province"), "platform", "device", "os"
    )


def star_primary_keys(star: Star) -> DataFrame:
    return _union([check_primary_key(df, PRIMARY_KEYS[name], name) for name, df in star.tables().items()])


def star_unique_keys(star: Star) -> DataFrame:
    return _union([check_unique(df, UNIQUE_KEYS[name], name) for name, df in star.tables().items()])


def star_foreign_keys(star: Star) -> DataFrame:
    return _union([check_foreign_key(star.fact, star.dimension(spec), col) for col, spec in FACT_REFERENCES.items()])


def star_text_lengths(star: Star, log: DataFrame | None = None) -> DataFrame:
    tables = star.tables()
    frames = [check_text_length(tables[name], PRIMARY_KEYS[name], cols, name) for name, cols in TEXT_ATTRIBUTES.items()]
    if log is not None:
        frames.append(check_text_length(log_text_cells(log), "seq",
                                        ("city", "province", "platform", "device", "os"), "connection_log"))
    return _union(frames)


def star_violations(star: Star) -> DataFrame:
    """Every violation of a star's constraints: the ``constraint``, its ``table_name`` and the violating values as text."""
    found = {"primary_key": star_primary_keys(star), "unique": star_unique_keys(star), "text_length": star_text_lengths(star),
             "foreign_key": star_foreign_keys(star).withColumn("table_name", F.lit("fact_usage"))}
    return _union([
        rows.select(F.lit(name).alias("constraint"), "table_name", F.to_json(F.struct(*sorted(rows.columns))).alias("violation"))
        for name, rows in found.items()])


def totals(fact: DataFrame) -> DataFrame:
    """One row: fact_rows, successes, failures (0 when none) and null_measure_rows."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("successes"), F.lit(0)).cast("long").alias("successes"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
        F.count_if(F.col("successes").isNull() | F.col("failures").isNull()).cast("long").alias("null_measure_rows"),
    )


def reconcile(prepared: DataFrame, batch: DataFrame) -> DataFrame:
    """Success and failure totals of the log against the fact batch: measure, source_total, fact_total, difference."""
    source = prepared.agg(
        F.count_if(is_success("success")).cast("long").alias("successes"),
        F.count_if(is_failure("success")).cast("long").alias("failures"),
    ).unpivot([], ["successes", "failures"], "measure", "source_total")
    fact = batch.agg(
        F.coalesce(F.sum("successes"), F.lit(0)).cast("long").alias("successes"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
    ).unpivot([], ["successes", "failures"], "measure", "fact_total")
    return source.join(fact, "measure").select(
        "measure", "source_total", "fact_total", (F.col("source_total") - F.col("fact_total")).alias("difference")
    )


__all__ = [
    "DIMENSIONS",
    "check_foreign_key",
    "check_primary_key",
    "check_text_length",
    "check_unique",
    "reconcile",
    "totals",
]
