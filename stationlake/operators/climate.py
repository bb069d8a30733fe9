"""Climate views of Silver: converted readings, climatologies, trends, spells and extremes.

Means are computed as an exact integer sum divided once, so they are the correctly rounded
mean of the converted values. Day-ordered work first collapses a station's rows to one row per
day, bounding every window partition by the days of a station's span.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.units import metric_unit, metric_value
from stationlake.operators.quality import is_plausible


# Larger than any day number's distance from 1970-01-01 (years 1 to 9999 lie within 3,000,000
# days of it), so run length dominates and the start date breaks ties.
RUN_KEY_SCALE = 10_000_000


def _divisor(element="element") -> F.Column:
    return F.when(F.col(element) == "SNOW", F.lit(1.0)).otherwise(F.lit(10.0))


def metric_values(silver: DataFrame) -> DataFrame:
    """Each Silver reading in degrees C (TMAX, TMIN) or mm (PRCP, SNOW)."""
    return silver.select(
        "station_id",
        "obs_date",
        "element",
        metric_value("element", "value").alias("metric_value"),
        metric_unit("element").alias("unit"),
    )


def monthly_climatology(silver: DataFrame) -> DataFrame:
    """Per station, calendar month and element: years with rows, readings and the long-term mean."""
    per_year = (
        silver.where(F.col("station_id").isNotNull())
        .groupBy("station_id", "month", "element", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("long")).alias("total"))
    )
    return per_year.groupBy("station_id", "month", "element").agg(
        F.count(F.lit(1)).alias("years"),
        F.sum("n").cast("long").alias("readings"),
        (F.sum("total").cast("double") / (F.sum("n") * _divisor())).alias("mean_value"),
    )


def country_annual_temperature(silver: DataFrame) -> DataFrame:
    """Per country, year and element (TMAX, TMIN): distinct stations, readings and mean in degrees C."""
    per_station = (
        silver.where(F.col("element").isin("TMAX", "TMIN") & F.col("country_code").isNotNull())
        .groupBy("country_code", "year", "element", "station_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("long")).alias("total"))
    )
    return per_station.groupBy("country_code", "year", "element").agg(
        F.count("station_id").alias("stations"),
        F.sum("n").cast("long").alias("readings"),
        (F.sum("total").cast("double") / (F.sum("n") * 10.0)).alias("mean_temp_c"),
    )


def yearly_temperature_means(silver: DataFrame, *keys: str) -> DataFrame:
    """Unrounded mean of TMAX and TMIN in degrees C per ``keys``, year and element, with the row count."""
    return (
        silver.where(F.col("element").isin("TMAX", "TMIN"))
        .groupBy(*keys, "element", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("long")).alias("total"))
        .withColumn("mean_c", F.col("total").cast("double") / (F.col("n") * 10.0))
    )


def temperature_trend_slope(silver: DataFrame) -> DataFrame:
    """Least-squares trend of each year's mean TMAX and TMIN, in degrees C per decade; null below two years."""
    means = yearly_temperature_means(silver)
    return (
        means.groupBy("element")
        .agg(
            F.count(F.lit(1)).alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope("mean_c", F.col("year").cast("double")).alias("slope"),
        )
        .select(
            "element",
            "years",
            "first_year",
            "last_year",
            F.when(F.col("years") >= 2, F.col("slope") * 10.0).alias("slope_c_per_decade"),
        )
    )


def daily_temperature_pivot(silver: DataFrame) -> DataFrame:
    """One row per station and day with its highest TMAX and lowest TMIN side by side and the range."""
    rows = silver.where(F.col("element").isin("TMAX", "TMIN") & F.col("station_id").isNotNull())
    daily = rows.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    return daily.select(
        "station_id",
        "obs_date",
        (F.col("tmax").cast("double") / 10.0).alias("tmax_c"),
        (F.col("tmin").cast("double") / 10.0).alias("tmin_c"),
        ((F.col("tmax") - F.col("tmin")).cast("double") / 10.0).alias("range_c"),
    )


def tmin_above_tmax(silver: DataFrame) -> DataFrame:
    """Station-days whose lowest TMIN exceeds their highest TMAX."""
    return (
        daily_temperature_pivot(silver)
        .where(F.col("tmin_c") > F.col("tmax_c"))
        .select("station_id", "obs_date", "tmax_c", "tmin_c")
    )


def hottest_days(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest station-days of each year by daily maximum temperature, ties kept.

    The filter on ``rank`` lets Spark insert a per-task group limit before the shuffle, so each
    task sends at most its own top ``k`` (plus ties) per year instead of every station-day.
    """
    daily = (
        silver.where((F.col("element") == "TMAX") & F.col("station_id").isNotNull())
        .groupBy("year", "station_id", "obs_date")
        .agg(F.max("value").alias("tmax"))
    )
    w = Window.partitionBy("year").orderBy(F.col("tmax").desc())
    return (
        daily.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("rank").cast("int").alias("rank"),
            "station_id",
            "obs_date",
            (F.col("tmax").cast("double") / 10.0).alias("tmax_c"),
        )
    )


def rolling_precipitation(silver: DataFrame, days: int = 30) -> DataFrame:
    """Running precipitation total over the last ``days`` calendar days, for each day a station reported PRCP."""
    daily = (
        silver.where((F.col("element") == "PRCP") & F.col("station_id").isNotNull())
        .groupBy("station_id", "obs_date")
        .agg(F.sum(F.col("value").cast("long")).alias("tenths"))
        .withColumn("day", F.unix_date("obs_date"))
    )
    w = Window.partitionBy("station_id").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "station_id", "obs_date", (F.sum("tenths").over(w).cast("double") / 10.0).alias("prcp_30d_mm")
    )


def dry_spell_lengths(silver: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days per station and year, and the first day of the earliest such run.

    A day is dry when it has PRCP rows and all of them are 0. Consecutive dry days share
    ``day number - position``, so runs are found with one window per station and year.
    """
    dry_days = (
        silver.where((F.col("element") == "PRCP") & F.col("station_id").isNotNull())
        .groupBy("station_id", "year", "obs_date")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .where((F.col("lo") == 0) & (F.col("hi") == 0))
        .withColumn("day", F.unix_date("obs_date"))
    )
    w = Window.partitionBy("station_id", "year").orderBy("day")
    runs = (
        dry_days.withColumn("run", F.col("day") - F.row_number().over(w))
        .groupBy("station_id", "year", "run")
        .agg(F.count(F.lit(1)).alias("length"), F.min("obs_date").alias("start"))
    )
    # Longest run first, then the earliest start: one long ordering key keeps the aggregate a
    # hash aggregate (a struct ordering would force a sort-based one).
    order = F.col("length").cast("long") * F.lit(RUN_KEY_SCALE) - F.unix_date("start").cast("long")
    return runs.groupBy("station_id", "year").agg(
        F.max("length").cast("int").alias("longest_dry_days"),
        F.max_by("start", order).alias("run_start"),
    )


def heat_waves(silver: DataFrame, min_days: int = 3, min_known_days: int = 30) -> DataFrame:
    """Runs of at least ``min_days`` days in a row that were hot for their station and time of year.

    A day's temperature is its highest plausible TMAX reading. A day is hot above its station's 90th
    percentile for the calendar month: the lowest temperature that nine in ten of that month's days, over
    all years, do not exceed. Calendar months with fewer than ``min_known_days`` days have none. A missing
    day ends a run. ``excess_degree_days`` adds up how far the days were above their percentile.
    """
    days = (
        silver.where((F.col("element") == "TMAX") & F.col("station_id").isNotNull() & is_plausible())
        .groupBy("station_id", "month", "obs_date")
        .agg(F.max("value").alias("high"))
    )
    like = Window.partitionBy("station_id", "month")
    usual = F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY high) OVER (PARTITION BY station_id, month)").cast("int")
    hot = days.withColumn("known", F.count("*").over(like)).withColumn("usual", usual).where((F.col("known") >= min_known_days) & (F.col("high") > F.col("usual")))
    position = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    return (
        hot.withColumn("run", F.unix_date("obs_date") - position)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            (F.max("high") / 10.0).alias("peak_c"),
            (F.sum(F.col("high") - F.col("usual")) / 10.0).alias("excess_degree_days"),
        )
        .where(F.col("days") >= min_days)
        .drop("run")
    )


def _temperature_sums(silver: DataFrame, *keys: str) -> DataFrame:
    """Plausible TMAX and TMIN readings of named stations: ``total`` (tenths of a degree) and ``n`` per station and ``keys``.

    The country is the station id's first two characters, as written.
    """
    rows = silver.where(F.col("element").isin("TMAX", "TMIN") & F.col("station_id").isNotNull() & is_plausible())
    quarter = F.expr("shiftleft(1, cast((month - 1) div 3 AS int))")
    return (
        rows.groupBy("station_id", "element", *keys)
        .agg(F.sum(F.col("value").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"), F.bit_or(quarter).alias("quarters"))
        .withColumn("country_code", F.substring("station_id", 1, 2))
    )


def station_temperature_trend(silver: DataFrame, min_years: int = 5) -> DataFrame:
    """Each station's temperature trend next to its country's over the same years, in degrees C per decade.

    Only years with readings in all four quarters count for a station, so partly reported years do not
    bend the trend; stations with fewer than ``min_years`` of them are left out.
    """
    years = _temperature_sums(silver, "year")
    country = years.groupBy("country_code", "element", "year").agg((F.sum("total") / F.sum("n") / 10.0).alias("country_c"))
    x = F.col("year").cast("double")
    return (
        years.where("quarters = 15")
        .join(country, ["country_code", "element", "year"])
        .groupBy("station_id", "element", "country_code")
        .agg(
            F.count(F.lit(1)).alias("years"),
            (10.0 * F.regr_slope(F.col("total") / F.col("n") / 10.0, x)).alias("slope_c_per_decade"),
            (10.0 * F.regr_slope("country_c", x)).alias("country_slope_c_per_decade"),
        )
        .where(F.col("years") >= min_years)
        .withColumn("departure_c_per_decade", F.round(F.col("slope_c_per_decade") - F.col("country_slope_c_per_decade"), 6))
    )


def station_departures(silver: DataFrame, first_year: int = 2010, last_year: int = 2019, min_years: int = 5) -> DataFrame:
    """How far each station's monthly mean temperature was from the station's own normal, as ``departure``.

    The normal for a calendar month is the mean over the reference years, for stations with readings in at
    least ``min_years`` of them.
    """
    months = _temperature_sums(silver, "year", "month")
    normal = (
        months.where(F.col("year").between(first_year, last_year))
        .groupBy("station_id", "element", "month")
        .agg((F.sum("total") / F.sum("n") / 10.0).alias("normal_c"), F.count(F.lit(1)).alias("years"))
        .where(F.col("years") >= min_years)
    )
    departure = F.col("total") / F.col("n") / 10.0 - F.col("normal_c")
    return months.join(normal, ["station_id", "element", "month"]).withColumn("departure", departure)


def country_temperature_departure(silver: DataFrame, first_year: int = 2010, last_year: int = 2019, min_years: int = 5) -> DataFrame:
    """How far each month was from normal per country, every station measured against its own normal.

    Each station weighs once, so a change of stations does not look like weather.
    """
    return (
        station_departures(silver, first_year, last_year, min_years)
        .groupBy("country_code", "year", "month", "element")
        .agg(F.count(F.lit(1)).alias("stations"), F.round(F.avg("departure"), 6).alias("departure_c"))
    )


def station_breakpoints(silver: DataFrame, min_months: int = 24) -> DataFrame:
    """The month at which each station's temperatures most clearly jumped against its country's other stations.

    A station's monthly departures, less the mean of the others', should stay level; a move or a new instrument
    shifts them for good. Every split of the series is weighed by how far the means before and after lie from
    the overall mean, in standard deviations (``statistic``); the strongest split wins, the earliest among
    equals. ``shift_c`` is the mean after it less the mean before. A series has one value a month, so the windows
    over it stay small however much a station reports.
    """
    country = Window.partitionBy("country_code", "element", "year", "month")
    others = (F.sum("departure").over(country) - F.col("departure")) / (F.count("*").over(country) - 1)
    series = Window.partitionBy("station_id", "element")
    so_far = series.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (
        station_departures(silver)
        .withColumns({"d": F.col("departure") - F.when(F.count("*").over(country) > 1, others), "at": F.make_date("year", "month", F.lit(1))})
        .where("d is not null")
        .withColumns({"months": F.count("*").over(series), "mean": F.avg("d").over(series), "spread": F.stddev_pop("d").over(series)})
        .where((F.col("months") >= min_months) & (F.col("spread") > 1e-6))
        .withColumns({"k": F.row_number().over(so_far), "before": F.avg("d").over(so_far), "break_month": F.lead("at").over(series.orderBy("at"))})
        .where("break_month is not null")
    )
    n, k = F.col("months"), F.col("k")
    after = (n * F.col("mean") - k * F.col("before")) / (n - k)
    a, b = ((x - F.col("mean")) / F.col("spread") for x in (F.col("before"), after))
    split = F.struct((k * a * a + (n - k) * b * b).alias("statistic"), (-k).alias("order"), "break_month", (after - F.col("before")).alias("shift_c"))
    best = levels.groupBy("station_id", "element", "country_code", "months").agg(F.max(split).alias("best"))
    return best.select("station_id", "element", "country_code", "months", "best.break_month", "best.statistic", "best.shift_c")


#: Euler's constant, the mean of the standard Gumbel distribution.
GUMBEL_MEAN = 0.5772156649
RETURN_YEARS = (10, 50, 100)


def rain_return_levels(silver: DataFrame, min_years: int = 5) -> DataFrame:
    """The daily rainfall that each station exceeds once in 10, 50 and 100 years on average.

    A Gumbel distribution is fitted by its moments to the largest plausible day of each year. Years without
    readings in all four quarters are left out, since their wettest day may be missing, and so are stations
    with fewer than ``min_years`` years or the same maximum in all. Repeated rows change nothing.
    """
    year = (
        silver.where((F.col("element") == "PRCP") & F.col("station_id").isNotNull() & is_plausible())
        .groupBy("station_id", "year")
        .agg(F.max("value").alias("highest"), *(F.max(F.ceil(F.col("month") / 3) == q).alias(f"q{q}") for q in range(1, 5)))
        .where("q1 and q2 and q3 and q4")
    )
    highest = F.col("highest") / 10.0
    fitted = (
        year.groupBy("station_id")
        .agg(F.count("*").alias("years"), F.max(highest).alias("highest_mm"), F.min(highest).alias("lowest"), F.avg(highest).alias("mean"), F.stddev_samp(highest).alias("spread"))
        .where((F.col("years") >= min_years) & (F.col("lowest") < F.col("highest_mm")))
    )
    scale = F.col("spread") * math.sqrt(6) / math.pi
    levels = [(F.col("mean") - scale * (GUMBEL_MEAN + math.log(-math.log(1 - 1 / t)))).alias(f"level_{t}y_mm") for t in RETURN_YEARS]
    return fitted.select("station_id", "years", "highest_mm", *levels)
