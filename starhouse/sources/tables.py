"""Reading and writing warehouse tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starhouse.schema import TABLE_SCHEMAS, Star


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a data folder holding ``<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table by name, binding columns by name with its declared schema."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw connection log of a data folder."""
    return read_table(spark, root, "connection_log")


def read_star(spark: SparkSession, root: str) -> Star:
    """The five stored star tables of a data folder."""
    return Star(
        location=read_table(spark, root, "dim_location"),
        platform=read_table(spark, root, "dim_platform"),
        device=read_table(spark, root, "dim_device"),
        date=read_table(spark, root, "dim_date"),
        fact=read_table(spark, root, "fact_usage"),
    )


def append_table(df: DataFrame, path: str, columns: list[str] | tuple[str, ...]) -> None:
    """Append rows to a Parquet table, matching columns by name."""
    df.select(*columns).write.mode("append").parquet(path)


def materialize(df: DataFrame, path: str, name: str) -> DataFrame:
    """Store a query result under ``path`` and register it as the temporary view ``name``.

    Calling it again with a new path refreshes the view.  The path must be new:
    overwriting a table the plan reads would delete its own input.
    """
    df.write.mode("errorifexists").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored
