"""Reasoning over an object-store listing of the lake.

A listing has one row per stored object (``object_key``, ``size_bytes``, ...). Besides data
files it holds folder markers, ``_SUCCESS`` markers, checksum files, leftovers of failed writes
under ``_temporary/`` and empty Parquet files. These functions decide which objects are data,
which months count as loaded and which months need compaction, all as DataFrame aggregations,
so a listing of millions of objects is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SILVER_PREFIX = "silver/"
SILVER_TABLE_PREFIX = "silver/noaa_parquet/"
# A month directory: silver/noaa_parquet/year=Y/month=M/
MONTH_DIRECTORY = r"^silver/noaa_parquet/year=([0-9]+)/month=([0-9]+)/"
SMALL_FILE_BYTES = 32 * 1024 * 1024


def file_name(key="object_key") -> Column:
    """The text after the last '/'."""
    return F.element_at(F.split(F.col(key), "/"), -1)


def in_temporary(key="object_key") -> Column:
    """A path segment equals ``_temporary``: the leftover of an unfinished write."""
    return F.array_contains(F.split(F.col(key), "/"), "_temporary")


def debris_kind(key="object_key", size="size_bytes") -> Column:
    """The first kind of non-data object that applies, or null for a data object."""
    name = file_name(key)
    k = F.col(key)
    return (
        F.when(in_temporary(key), F.lit("temporary"))
        .when(k.endswith("_$folder$") | (name == F.lit("_SUCCESS")), F.lit("marker"))
        .when(name.startswith(".") & name.endswith(".crc"), F.lit("checksum"))
        .when(k.endswith(".parquet") & (F.col(size) == 0), F.lit("empty_data"))
    )


def is_data_file(key="object_key", size="size_bytes") -> Column:
    """A readable Parquet data file: ``.parquet``, non-empty, not hidden, not under ``_temporary``."""
    name = file_name(key)
    return (
        F.col(key).endswith(".parquet")
        & (F.col(size) > 0)
        & ~name.startswith("_")
        & ~name.startswith(".")
        & ~in_temporary(key)
    )


def lake_debris(objects: DataFrame) -> DataFrame:
    """Objects under the Silver prefix that are not readable data, with their kind."""
    return (
        objects.where(F.col("object_key").startswith(SILVER_PREFIX))
        .select("object_key", debris_kind().alias("kind"), "size_bytes")
        .where(F.col("kind").isNotNull())
    )


def _with_month(objects: DataFrame) -> DataFrame:
    year = F.regexp_extract("object_key", MONTH_DIRECTORY, 1)
    month = F.regexp_extract("object_key", MONTH_DIRECTORY, 2)
    return objects.where(F.col("object_key").rlike(MONTH_DIRECTORY)).select(
        "object_key",
        "size_bytes",
        year.try_cast("int").alias("year"),
        month.try_cast("int").alias("month"),
        is_data_file().alias("is_data"),
    )


def loaded_months(objects: DataFrame) -> DataFrame:
    """Per Silver month directory: how many objects it holds and whether any is a data file."""
    return (
        _with_month(objects)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("objects"), F.bool_or("is_data").alias("loaded"))
        .orderBy("year", "month")
    )


def compaction_candidates(objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per month directory with data: data files, their bytes, how many are small and the mean size."""
    return (
        _with_month(objects)
        .where("is_data")
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("long").alias("total_bytes"),
            F.count_if(F.col("size_bytes") < small_file_bytes).alias("small_files"),
        )
        .withColumn("mean_file_bytes", F.col("total_bytes").cast("double") / F.col("files"))
        .orderBy("year", "month")
    )
