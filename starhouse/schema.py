"""Table schemas, dimension specifications and the Star container."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw connection log, one row per received line.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("success", T.IntegerType()),
    ]
)

# A valid log line after typing and splitting.
PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_day", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("success", T.IntegerType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
    ]
)
DIM_PLATFORM_SCHEMA = T.StructType(
    [
        T.StructField("platform_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("first_connection", T.StringType()),
    ]
)
DIM_DEVICE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
    ]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)
FACT_USAGE_SCHEMA = T.StructType(
    [
        T.StructField("usage_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("platform_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("successes", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "connection_log": LOG_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_platform": DIM_PLATFORM_SCHEMA,
    "dim_device": DIM_DEVICE_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "fact_usage": FACT_USAGE_SCHEMA,
    "device_feed": DIM_DEVICE_SCHEMA,
}

# The fact grain: quarter number (all years pooled), location, platform and device type.
GRAIN = ("quarter", "city", "province", "platform", "device")
# Order in which the keyed aggregate is exported and in which first-load fact ids are given.
EXPORT_ORDER = ("device", "city", "province", "quarter", "platform")
FACT_KEYS = ("date_id", "location_id", "platform_id", "device_id")
MEASURES = ("successes", "failures")


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is derived from prepared log rows.

    ``natural_key`` columns identify a member; ``attributes`` maps each stored
    attribute to the prepared-log column whose value on the member's first
    line (smallest ``seq``) the member keeps forever, cast to the stored type.
    """

    name: str
    table: str
    id_col: str
    natural_key: tuple[str, ...]
    attributes: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id_col, *self.natural_key, *self.attributes)

    @property
    def source_columns(self) -> tuple[str, ...]:
        """Columns of the prepared log that the dimension reads."""
        return (*self.natural_key, *(column for column, _ in self.attributes.values()))

    def attribute_exprs(self) -> dict[str, Column]:
        return {name: F.col(column).cast(stored) for name, (column, stored) in self.attributes.items()}


LOCATION = DimensionSpec("location", "dim_location", "location_id", ("city", "province"))
PLATFORM = DimensionSpec(
    "platform", "dim_platform", "platform_id", ("platform",), {"first_connection": ("success", "string")}
)
DEVICE = DimensionSpec("device", "dim_device", "device_id", ("device",), {"os": ("os", "string")})
DATE = DimensionSpec("date", "dim_date", "date_id", ("day", "month", "year"), {"quarter": ("quarter", "int")})
DIMENSIONS = (LOCATION, PLATFORM, DEVICE, DATE)

# Which dimension each fact reference points to.
FACT_REFERENCES = {
    "date_id": DATE,
    "location_id": LOCATION,
    "platform_id": PLATFORM,
    "device_id": DEVICE,
}


@dataclass(frozen=True)
class Star:
    """The five warehouse tables as DataFrames."""

    location: DataFrame
    platform: DataFrame
    device: DataFrame
    date: DataFrame
    fact: DataFrame

    def dimension(self, spec: DimensionSpec) -> DataFrame:
        return {"location": self.location, "platform": self.platform, "device": self.device, "date": self.date}[
            spec.name
        ]

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_location": self.location,
            "dim_platform": self.platform,
            "dim_device": self.device,
            "dim_date": self.date,
            "fact_usage": self.fact,
        }

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        """The star of tables given by their stored names."""
        return cls(tables["dim_location"], tables["dim_platform"], tables["dim_device"], tables["dim_date"], tables["fact_usage"])

    def replace(self, **tables: DataFrame) -> "Star":
        current = {"location": self.location, "platform": self.platform, "device": self.device,
                   "date": self.date, "fact": self.fact}
        current.update(tables)
        return Star(**current)


def empty_star(spark) -> Star:
    """A star with five empty tables of the warehouse schemas."""
    return Star(
        location=spark.createDataFrame([], DIM_LOCATION_SCHEMA),
        platform=spark.createDataFrame([], DIM_PLATFORM_SCHEMA),
        device=spark.createDataFrame([], DIM_DEVICE_SCHEMA),
        date=spark.createDataFrame([], DIM_DATE_SCHEMA),
        fact=spark.createDataFrame([], FACT_USAGE_SCHEMA),
    )
