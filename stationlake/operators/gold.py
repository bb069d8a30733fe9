"""Silver to Gold: the three published aggregates.

Each table is keyed and published in the order of ``GOLD_KEYS``; the functions here leave
ordering to the writer, which sorts the small result inside one file instead of planning a
global range sort.

All three tables are computed from one station-level summary of Silver: one row per year,
month, element and station with the row count, the exact integer sum and the extremes. The
summary is a map-side-combined aggregate, so a station that delivers a third of all rows still
leaves each task with one row per key, and the three tables are small aggregations over it.
This lets a refresh scan Silver once instead of once per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake._util import as_col
from stationlake.functions.units import rounded_mean_of_tenths, tenths_of_mm
from stationlake.model import PRECIPITATION_ELEMENTS, TEMPERATURE_ELEMENTS

SUMMARY_KEYS = ("year", "month", "element", "station_id", "country_code")

GOLD_KEYS = {
    "annual_temperature_trends": ("year", "element"),
    "monthly_precipitation": ("year", "month", "element"),
    "station_coverage": ("year",),
}


def summarize(silver: DataFrame) -> DataFrame:
    """Per year, month, element and station: rows, exact sum of value, lowest and highest value.

    ``country_code`` normally follows from ``station_id``; it is kept as a key so that country
    counts need no second pass over Silver. Station counts never rely on that: they group by
    ``station_id`` alone.
    """
    return silver.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("value").cast("long")).alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def as_observations(silver: DataFrame) -> DataFrame:
    """Silver rows in the summary's shape (one row each), for computing one Gold table directly.

    A single table needs no station-level summary first: its own aggregation combines rows
    map-side, so feeding rows straight in saves a shuffle.
    """
    v = F.col("value")
    return silver.select(
        *SUMMARY_KEYS,
        F.lit(1).cast("long").alias("n"),
        v.cast("long").alias("total"),
        v.alias("low"),
        v.alias("high"),
    )


def annual_temperature_trends(summary: DataFrame) -> DataFrame:
    """Mean, lowest and highest TMAX and TMIN in degrees C and row count, per year and element.

    The mean is over observations, rounded to two decimals half away from zero.
    """
    return (
        summary.where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
        .groupBy("year", "element")
        .agg(
            F.sum("total").alias("s"),
            F.sum("n").alias("record_count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            "element",
            rounded_mean_of_tenths("s", "record_count").alias("avg_temp_c"),
            (F.col("low").cast("double") / 10.0).alias("min_temp_c"),
            (F.col("high").cast("double") / 10.0).alias("max_temp_c"),
            F.col("record_count").cast("long").alias("record_count"),
        )
    )


def monthly_precipitation(summary: DataFrame) -> DataFrame:
    """Total and mean PRCP and SNOW in mm, distinct reporting stations and rows, per year and month.

    ``total_mm`` is summed across all stations, so it is not a depth at any one place.
    """
    per_station = (
        summary.where(F.col("element").isin(*PRECIPITATION_ELEMENTS))
        .groupBy("year", "month", "element", "station_id")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    return (
        per_station.groupBy("year", "month", "element")
        .agg(
            F.sum(tenths_of_mm("element", "total")).alias("t"),
            F.sum("n").alias("record_count"),
            F.count("station_id").alias("station_count"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "element",
            (F.col("t").cast("double") / 10.0).alias("total_mm"),
            rounded_mean_of_tenths("t", "record_count").alias("avg_mm"),
            F.col("station_count").cast("long").alias("station_count"),
            F.col("record_count").cast("long").alias("record_count"),
        )
    )


def station_coverage(summary: DataFrame) -> DataFrame:
    """Per year: distinct stations, all rows, the sorted distinct elements and distinct countries.

    Rows are first combined per year and station, collecting the station's few elements and
    country codes; the yearly step then counts stations and unions those small sets. Its
    buffers hold only the distinct sets seen in a year, never one entry per station, and no
    ``count(DISTINCT)`` makes Spark expand the rows.
    """
    per_station = summary.groupBy("year", "station_id").agg(
        F.sum("n").alias("n"),
        F.collect_set("element").alias("elements"),
        F.collect_set("country_code").alias("countries"),
    )
    return (
        per_station.groupBy("year")
        .agg(
            F.count("station_id").alias("active_stations"),
            F.sum("n").alias("total_records"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("elements")))).alias("elements_covered"),
            F.size(F.array_distinct(F.flatten(F.collect_set("countries")))).alias("countries_covered"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("active_stations").cast("long").alias("active_stations"),
            F.col("total_records").cast("long").alias("total_records"),
            "elements_covered",
            F.col("countries_covered").cast("long").alias("countries_covered"),
        )
    )


def gold_tables(summary: DataFrame) -> dict[str, DataFrame]:
    """The three Gold tables, keyed by table name, all derived from one summary."""
    return {
        "annual_temperature_trends": annual_temperature_trends(summary),
        "monthly_precipitation": monthly_precipitation(summary),
        "station_coverage": station_coverage(summary),
    }


def gold_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every row of the three Gold tables now, as ``new``, ``changed`` or the ``same`` as before.

    ``station_count`` and ``mean_value`` are null for tables without such a figure.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    figures = {
        "annual_temperature_trends": ("record_count", nothing("long"), "avg_temp_c"),
        "monthly_precipitation": ("record_count", "station_count", "avg_mm"),
        "station_coverage": ("total_records", "active_stations", nothing("double")),
    }
    found = []
    for name, (records, stations, mean) in figures.items():
        keys, now = GOLD_KEYS[name], after[name]
        then = before[name].select(*keys, F.struct(*now.columns).alias("then"))
        change = F.when(F.col("then").isNull(), "new").when(F.col("then") == F.struct(*now.columns), "same").otherwise("changed")
        key = [(F.col(k) if k in keys else nothing(kind)).alias(k) for k, kind in (("year", "int"), ("month", "int"), ("element", "string"))]
        figure = [as_col(x).alias(n) for x, n in ((records, "record_count"), (stations, "station_count"), (mean, "mean_value"))]
        found.append(now.join(then, list(keys), "left").select(F.lit(name).alias("table_name"), *key, *figure, change.alias("change")))
    return found[0].unionByName(found[1]).unionByName(found[2])


def consistency_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per coverage year: total rows against the temperature and precipitation record counts.

    ``tables`` holds the three Gold tables by name, as published or as just computed.
    """
    temp = tables["annual_temperature_trends"].groupBy("year").agg(F.sum("record_count").alias("temperature_records"))
    prcp = tables["monthly_precipitation"].groupBy("year").agg(F.sum("record_count").alias("precipitation_records"))
    return (
        tables["station_coverage"]
        .select("year", "total_records")
        .join(temp, "year", "left")
        .join(prcp, "year", "left")
        .select(
            "year",
            "total_records",
            F.coalesce("temperature_records", F.lit(0)).cast("long").alias("temperature_records"),
            F.coalesce("precipitation_records", F.lit(0)).cast("long").alias("precipitation_records"),
        )
        .withColumn(
            "consistent",
            F.col("total_records") == F.col("temperature_records") + F.col("precipitation_records"),
        )
        .orderBy("year")
    )
