"""Reading star tables from, and appending loaded rows to, a relational database over JDBC.

Connection details come from the caller.  Reads of large tables split on a
numeric key into ``partitions`` parallel range queries; writes go out in
batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types for text attributes, so that the database stores them as bounded
# strings (the warehouse's 255-character limit) rather than large objects.
TEXT_COLUMN_TYPES = {
    "dim_location": "city VARCHAR(255), province VARCHAR(255)",
    "dim_platform": "platform VARCHAR(255), first_connection VARCHAR(255)",
    "dim_device": "device VARCHAR(255), os VARCHAR(255)",
}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read a whole table; with ``partition_column`` and bounds, as parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10000) -> None:
    """Append rows to a table, creating it with bounded text columns when missing."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if table in TEXT_COLUMN_TYPES:
        writer = writer.option("createTableColumnTypes", TEXT_COLUMN_TYPES[table])
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
