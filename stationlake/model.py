"""Schemas, element units and the small value types the jobs pass around.

Bronze is the raw delivery as text, Silver the cleaned observations partitioned by
year and month, Gold the published aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eight positional fields of a delivered CSV line, in file order.
RAW_FIELDS = ("station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time")

# CSV files are read with every field as text; typing happens in the cleaning step so that
# one rule decides what a readable integer or date is, whatever the source.
BRONZE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

# A table of delivered rows that remembers the file each row came from.
RAW_ROWS_SCHEMA = T.StructType([T.StructField("source_file", T.StringType(), True)] + list(BRONZE_SCHEMA.fields))

# The scanned form of a delivery file: the value already typed as a 32-bit integer.
SCANNED_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType(), True)]
    + [
        T.StructField(name, T.IntegerType() if name == "value" else T.StringType(), True)
        for name in RAW_FIELDS
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), True),
        T.StructField("obs_date", T.DateType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("m_flag", T.StringType(), True),
        T.StructField("q_flag", T.StringType(), True),
        T.StructField("s_flag", T.StringType(), True),
        T.StructField("obs_time", T.StringType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
PARTITION_COLUMNS = ("year", "month")

ANNUAL_TEMPERATURE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("avg_temp_c", T.DoubleType(), True),
        T.StructField("min_temp_c", T.DoubleType(), True),
        T.StructField("max_temp_c", T.DoubleType(), True),
        T.StructField("record_count", T.LongType(), True),
    ]
)
MONTHLY_PRECIPITATION_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("total_mm", T.DoubleType(), True),
        T.StructField("avg_mm", T.DoubleType(), True),
        T.StructField("station_count", T.LongType(), True),
        T.StructField("record_count", T.LongType(), True),
    ]
)
STATION_COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("active_stations", T.LongType(), True),
        T.StructField("total_records", T.LongType(), True),
        T.StructField("elements_covered", T.ArrayType(T.StringType(), True), True),
        T.StructField("countries_covered", T.LongType(), True),
    ]
)
GOLD_SCHEMAS = {
    "annual_temperature_trends": ANNUAL_TEMPERATURE_SCHEMA,
    "monthly_precipitation": MONTHLY_PRECIPITATION_SCHEMA,
    "station_coverage": STATION_COVERAGE_SCHEMA,
}
GOLD_TABLES = tuple(GOLD_SCHEMAS)

# Elements the lake analyses; case and spacing must match exactly.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")
PRECIPITATION_ELEMENTS = ("PRCP", "SNOW")
ANALYSED_ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW")

# Reasons a raw row is dropped, in the order the cleaning rules are read.
DROP_REASONS = ("quality", "missing_value", "bad_date", "out_of_range", "other_element")
KEPT = "kept"

SILVER_TABLE = "silver_noaa_observations"


@dataclass(frozen=True)
class Period:
    """A calendar month: the unit of loading, correction and idempotency."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if isinstance(self.year, bool) or not isinstance(self.year, int) or not 1 <= self.year <= 9999:
            raise ValueError(f"year must be an integer from 1 to 9999, got {self.year!r}")
        if isinstance(self.month, bool) or not isinstance(self.month, int) or not 1 <= self.month <= 12:
            raise ValueError(f"month must be an integer from 1 to 12, got {self.month!r}")

    @classmethod
    def parse(cls, text: str) -> "Period":
        """The month that ``str`` writes as ``2020-06``."""
        return cls(*map(int, text.split("-")))

    def previous(self) -> "Period":
        return Period(self.year - 1, 12) if self.month == 1 else Period(self.year, self.month - 1)

    @property
    def folder(self) -> str:
        """The zero-padded landing folder, such as ``2020/03``."""
        return f"{self.year:04d}/{self.month:02d}"

    @property
    def partition(self) -> str:
        """The Silver partition directory, such as ``year=2020/month=3``."""
        return f"year={self.year}/month={self.month}"

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years."""

    first: int = 2010
    last: int = 2019

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"empty year range {self}")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


@dataclass(frozen=True)
class Lake:
    """Where one lake keeps its layers. Any filesystem URI Spark can write works as the root.

    History, landing, Silver and Gold lie under the root unless given a place of their own.
    """

    root: str
    history_path: str | None = None
    landing_path: str | None = None
    silver_path: str | None = None
    gold_path: str | None = None

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def history(self) -> str:
        return self.history_path or self._join("history")

    @property
    def landing(self) -> str:
        return self.landing_path or self._join("landing")

    @property
    def silver(self) -> str:
        return self.silver_path or self._join("silver", "noaa_parquet")

    @property
    def gold(self) -> str:
        return self.gold_path or self._join("gold")

    def gold_table(self, name: str) -> str:
        return f"{self.gold.rstrip('/')}/{name}"

    @property
    def quarantine(self) -> str:
        return self._join("quarantine", "rejected_rows")

    @property
    def catalog(self) -> str:
        return self._join("catalog")

    @property
    def state(self) -> str:
        """Progress and running state of continuous jobs."""
        return self._join("_state")

    def landing_month(self, period: Period) -> str:
        return f"{self.landing.rstrip('/')}/{period.folder}"
