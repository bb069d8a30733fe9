"""Summaries of Silver kept by month, of which only those of changed months are made again.

A month's version is a digest of its files' names and sizes, which every write changes. Each summary row carries
the version of the month that it was made from, so a summary is current when the versions agree, and nothing
else has to be recorded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import approx
from stationlake.sources import writes
from stationlake.sources.silver import in_months, read_silver, silver_files, write_months
from stationlake.sources.storage import path_exists


def month_versions(spark: SparkSession, silver: str) -> dict[tuple[int, int], str]:
    """The version of each month that Silver holds, from a listing alone."""
    file = F.concat_ws(":", F.element_at(F.split("path", "/"), -1), "bytes")
    version = F.sha2(F.array_join(F.array_sort(F.collect_list(file)), ","), 256)
    return {(r["year"], r["month"]): r["version"] for r in silver_files(spark, silver).groupBy("year", "month").agg(version.alias("version")).collect()}


def current_summaries(
    spark: SparkSession, silver: str, kept: str, schema: str, summarize: Callable[[DataFrame], DataFrame], order: tuple[str, ...]
) -> DataFrame:
    """The summaries of all months that Silver holds now, after making those of new and changed months.

    ``summarize`` turns rows of Silver into summary rows with ``year`` and ``month``; ``schema`` describes these,
    without those two. They are kept in month folders under ``kept``, in files sorted by ``order``. Summaries of
    months that Silver no longer holds are passed over.
    """
    writes.finish_moves(spark, silver)
    writes.finish_moves(spark, kept)
    full = f"{schema}, version string, year int, month int"
    read = lambda: spark.read.schema(full).parquet(kept) if path_exists(spark, kept) else spark.createDataFrame([], full)
    now = month_versions(spark, silver)
    known = {(r["year"], r["month"]): r["version"] for r in read().groupBy("year", "month").agg(F.min("version").alias("version")).collect()}
    changed = [(*month, version) for month, version in now.items() if known.get(month) != version]
    if changed:
        versions = F.broadcast(spark.createDataFrame(changed, "year int, month int, version string"))
        rows = read_silver(spark, silver).where(in_months([month[:2] for month in changed]))
        write = writes.begin(spark, kept, "summary", "partitions")
        write_months(summarize(rows).join(versions, ["year", "month"]), write.data, order)
        writes.commit(spark, write)
    return read().where(in_months(now)).drop("version")


def station_overlap(spark: SparkSession, silver: str, kept: str) -> DataFrame:
    """Estimated stations that reported in both of any two years, and in either, from one sketch a month."""
    return approx.year_overlap(current_summaries(spark, silver, kept, "stations binary", approx.station_sketches, ()))
