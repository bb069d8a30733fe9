"""Per-station views of Silver: what each station reported, when, and how completely.

Work that orders a station's days first collapses rows to one row per station and day, so a
station delivering a large share of all rows still contributes at most one row per calendar
day to any window; windows then partition by station and hold at most the days of its span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.units import metric_value


def _stations(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("station_id").isNotNull())


def station_element_inventory(silver: DataFrame) -> DataFrame:
    """Per station and element: first and last year and rows."""
    return (
        _stations(silver)
        .groupBy("station_id", "element")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def station_activity_span(silver: DataFrame) -> DataFrame:
    """Per station: first and last day, distinct days reported, sorted elements and rows."""
    per_day = _stations(silver).groupBy("station_id", "obs_date", "element").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("station_id").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count_distinct("obs_date").alias("active_days"),
        F.sort_array(F.collect_set("element")).alias("elements"),
        F.sum("n").cast("long").alias("rows"),
    )


def silver_partition_stats(silver: DataFrame) -> DataFrame:
    """Per year and month partition: rows, distinct stations and elements, first and last date.

    Rows are combined per month and station first, collecting the station's few elements; the
    monthly step counts stations and unions those small sets, so no ``count(DISTINCT)`` expands
    the rows.
    """
    per_station = silver.groupBy("year", "month", "station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.collect_set("element").alias("elements"),
    )
    return (
        per_station.groupBy("year", "month")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count("station_id").alias("stations"),
            F.size(F.array_distinct(F.flatten(F.collect_set("elements")))).cast("long").alias("elements"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .orderBy("year", "month")
    )


def _days_in_year(year) -> F.Column:
    y = F.col(year) if isinstance(year, str) else year
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def station_completeness(silver: DataFrame) -> DataFrame:
    """Share of a year's days on which each station reported each element; repeats add nothing."""
    days = (
        _stations(silver)
        .select("station_id", "year", "element", "obs_date")
        .distinct()
        .groupBy("station_id", "year", "element")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return days.select(
        "station_id",
        "year",
        "element",
        "days",
        _days_in_year("year").alias("days_in_year"),
        (F.col("days") / _days_in_year("year")).alias("completeness"),
    )


def station_month_completeness(silver: DataFrame) -> DataFrame:
    """Share of a month's days on which each station reported each element; repeats add nothing.

    Rows are dealt out by station and month first: nearly all differ in their day, so scan tasks that looked
    for repeats would hold all of theirs in memory.
    """
    days = (
        _stations(silver)
        .select("station_id", "element", "year", "month", "obs_date")
        .repartition("station_id", "element", "year", "month")
        .distinct()
        .groupBy("station_id", "element", "year", "month")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    month_days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return days.select(
        "station_id",
        "element",
        "year",
        "month",
        "days",
        month_days.alias("days_in_month"),
        (F.col("days") / month_days).alias("completeness"),
    )


def station_turnover(silver: DataFrame) -> DataFrame:
    """Per year: stations reporting, stations never seen before, and stations of the year before now silent.

    Each station-year contributes to its own year (active, and new when it is the station's
    first) and, when the station is silent the next year, a "lost" count to the next year. Both
    contributions go through one aggregation; years without rows of their own are dropped.
    """
    active = _stations(silver).select("station_id", "year").distinct()
    by_station = Window.partitionBy("station_id").orderBy("year")
    marked = active.select(
        "year",
        (F.row_number().over(by_station) == 1).cast("long").alias("is_new"),
        F.coalesce(F.lead("year").over(by_station) != F.col("year") + 1, F.lit(True)).cast("long").alias("silent_next"),
    )
    contributions = F.array(
        F.struct(F.col("year").alias("y"), F.lit(1).cast("long").alias("a"), F.col("is_new").alias("n"), F.lit(0).cast("long").alias("l")),
        F.struct((F.col("year") + 1).alias("y"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("n"), F.col("silent_next").alias("l")),
    )
    return (
        marked.select(F.inline(contributions))
        .groupBy("y")
        .agg(F.sum("a").alias("active"), F.sum("n").alias("new_stations"), F.sum("l").alias("lost_stations"))
        .where(F.col("active") > 0)
        .select(
            F.col("y").cast("int").alias("year"),
            F.col("active").cast("long").alias("active"),
            F.col("new_stations").cast("long").alias("new_stations"),
            F.col("lost_stations").cast("long").alias("lost_stations"),
        )
        .orderBy("year")
    )


def station_reporting_gaps(silver: DataFrame, min_gap_days: int = 30) -> DataFrame:
    """Stretches of at least ``min_gap_days`` without a value for an element reported before and after."""
    days = _stations(silver).select("station_id", "element", "obs_date").distinct()
    w = Window.partitionBy("station_id", "element").orderBy("obs_date")
    return (
        days.withColumn("next_date", F.lead("obs_date").over(w))
        .where(F.col("next_date").isNotNull())
        .withColumn("gap_days", (F.datediff("next_date", "obs_date") - 1).cast("int"))
        .where(F.col("gap_days") >= min_gap_days)
        .select(
            "station_id",
            "element",
            F.date_add("obs_date", 1).alias("gap_start"),
            F.date_sub("next_date", 1).alias("gap_end"),
            "gap_days",
        )
    )


def station_monthly_summary(silver: DataFrame) -> DataFrame:
    """Per station, month and element: readings, reporting days and mean, lowest and highest value in C or mm.

    The mean is the exact integer sum divided once, so it is the correctly rounded mean. Rows are dealt out by
    station and month first, as in ``station_month_completeness``.
    """
    divisor = F.when(F.col("element") == "SNOW", F.lit(1.0)).otherwise(F.lit(10.0))
    readings = _stations(silver).select("station_id", "year", "month", "element", "obs_date", "value")
    per_day = readings.repartition("station_id", "year", "month", "element").groupBy("station_id", "year", "month", "element", "obs_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("value").cast("long")).alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return (
        per_day.groupBy("station_id", "year", "month", "element")
        .agg(
            F.sum("n").cast("long").alias("readings"),
            F.count(F.lit(1)).alias("days"),
            F.sum("total").alias("total"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .select(
            "station_id",
            "year",
            "month",
            "element",
            "readings",
            "days",
            (F.col("total").cast("double") / (F.col("readings") * divisor)).alias("mean_value"),
            metric_value("element", "low").alias("min_value"),
            metric_value("element", "high").alias("max_value"),
        )
    )


def station_monthly_precipitation(silver: DataFrame) -> DataFrame:
    """Rain and snow totals at each station per month, with days reporting rain and days with rain above 0."""
    per_day = (
        _stations(silver)
        .where(F.col("element").isin("PRCP", "SNOW"))
        .groupBy("station_id", "year", "month", "obs_date")
        .agg(
            F.sum(F.when(F.col("element") == "PRCP", F.col("value").cast("long"))).alias("prcp"),
            F.sum(F.when(F.col("element") == "SNOW", F.col("value").cast("long"))).alias("snow"),
            F.max(F.when(F.col("element") == "PRCP", F.col("value"))).alias("prcp_max"),
        )
    )
    return per_day.groupBy("station_id", "year", "month").agg(
        (F.sum("prcp").cast("double") / 10.0).alias("prcp_mm"),
        F.sum("snow").cast("double").alias("snow_mm"),
        F.count("prcp").alias("prcp_days"),
        F.count_if(F.col("prcp_max") > 0).alias("wet_days"),
    )


def station_id_matches(silver: DataFrame, min_readings: int = 10) -> DataFrame:
    """Pairs of ids under which the same station seems to deliver: in some year both have exactly the same readings.

    A year of readings is reduced to its size and two sums of hashes, and only ids that agree in these meet, so
    ids are never compared all with all. ``shared_readings`` counts what both have in all years, ``conflicts`` the
    days and elements that both report without a common value. Repeated readings count once.
    """
    reading = ["obs_date", "element", "value"]
    readings = silver.where("station_id is not null").select("station_id", *reading).distinct()
    digests = [F.sum(F.xxhash64(*reading, F.lit(seed)).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    years = readings.groupBy("station_id", F.year("obs_date").alias("year")).agg(F.count("*").alias("n"), *digests).where(F.col("n") >= min_readings)
    same = ["year", "n", "sum_1", "sum_2"]
    a, b = (years.select(*same, F.col("station_id").alias(name)) for name in ("station_a", "station_b"))
    pairs = a.join(b, same).where("station_a < station_b").groupBy("station_a", "station_b").agg(F.count("*").alias("matching_years"))
    sides = pairs.select("*", F.explode(F.array("station_a", "station_b")).alias("station_id"))
    days = readings.groupBy("station_id", "obs_date", "element").agg(F.collect_set("value").alias("values"))
    values = lambda name: F.max(F.when(F.col("station_id") == F.col(name), F.col("values"))).alias(f"values_{name[-1]}")
    compared = sides.join(days, "station_id").groupBy("station_a", "station_b", "matching_years", "obs_date", "element").agg(values("station_a"), values("station_b"))
    shared = F.size(F.array_intersect("values_a", "values_b"))
    both = compared.where("values_a is not null and values_b is not null")
    return both.groupBy("station_a", "station_b", "matching_years").agg(F.sum(shared).cast("long").alias("shared_readings"), F.count_if(shared == 0).alias("conflicts"))
