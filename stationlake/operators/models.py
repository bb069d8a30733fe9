"""Learned views of Silver: climate-type clusters of stations and next-year temperature forecasts.

Features are built with DataFrame aggregations; clustering uses Spark ML's distributed
k-means, and the forecast is a per-country least-squares trend fitted with SQL aggregates.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.quality import is_plausible
from stationlake.session import checkpoint_root

PROFILE_ELEMENTS = ("TMAX", "TMIN", "PRCP")
MONTHS = tuple(range(1, 13))


def climate_profiles(silver: DataFrame) -> DataFrame:
    """Per station, the mean TMAX, TMIN (degrees C) and PRCP (mm per report) of each calendar month.

    Only plausible readings count; a month without any is null, and ``months`` says how many of the 36
    means there are. The pivot lists its columns explicitly, so it needs no extra pass to find them.
    """
    named = silver.where(F.col("station_id").isNotNull())
    value = F.when(is_plausible() & F.col("element").isin(*PROFILE_ELEMENTS), F.col("value").cast("double") / 10.0)
    monthly = (
        named.groupBy("station_id", "element", "month")
        .agg(F.avg(value).alias("mean"))
        .withColumn("feature", F.concat_ws("_", F.lower("element"), F.lpad(F.col("month").cast("string"), 2, "0")))
    )
    names = [f"{e.lower()}_{m:02d}" for e in PROFILE_ELEMENTS for m in MONTHS]
    wide = monthly.groupBy("station_id").pivot("feature", names).agg(F.first("mean"))
    return wide.withColumn("months", sum(F.col(n).isNotNull().cast("int") for n in names))


def _annual_mean(prefix: str) -> F.Column:
    return sum(F.col(f"{prefix}_{m:02d}") for m in MONTHS) / len(MONTHS)


def station_climate_clusters(silver: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 300) -> DataFrame:
    """Group stations into ``k`` climate types by their standardised monthly profiles.

    Returns every station with its cluster, its distance to the centre in standardised units, the
    profile's annual means and ``settled``: whether the centres stopped moving within ``max_iter``
    rounds. A station that lacks some of the 36 monthly means has no cluster, and ``reason`` says so.
    """
    checkpoint_root(silver.sparkSession)
    profiles = climate_profiles(silver).checkpoint()
    names = [c for c in profiles.columns if c not in ("station_id", "months")]
    whole, partial = profiles.where(F.col("months") == len(names)), profiles.where(F.col("months") < len(names))
    reason = F.format_string("%d of %d monthly means", "months", F.lit(len(names)))
    left_out = partial.select(
        "station_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"),
        _annual_mean("tmax").alias("mean_tmax_c"), _annual_mean("tmin").alias("mean_tmin_c"), _annual_mean("prcp").alias("mean_prcp_mm"),
        F.lit(None).cast("boolean").alias("settled"), reason.alias("reason"),
    )
    n_stations = whole.count()
    if n_stations == 0:
        return left_out
    assembled = VectorAssembler(inputCols=names, outputCol="raw").transform(whole)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=min(k, n_stations), seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    centres = F.array(*(F.array(*(F.lit(float(x)) for x in c)) for c in model.clusterCenters()))
    diff = F.zip_with(vector_to_array("features"), centres[F.col("cluster")], lambda a, b: (a - b) * (a - b))
    clustered = model.transform(scaled).select(
        "station_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
        _annual_mean("tmax").alias("mean_tmax_c"),
        _annual_mean("tmin").alias("mean_tmin_c"),
        _annual_mean("prcp").alias("mean_prcp_mm"),
        F.lit(model.summary.numIter < max_iter).alias("settled"),
        F.lit(None).cast("string").alias("reason"),
    )
    return clustered.unionByName(left_out)


def comparable_yearly_means(silver: DataFrame) -> DataFrame:
    """Mean TMAX and TMIN per country and year as if every year held the same calendar months.

    Each month is measured against that calendar month's mean over all years, so a year that so far
    holds only winter does not look cold. Implausible readings are left out.
    """
    rows = silver.where(F.col("country_code").isNotNull() & F.col("element").isin("TMAX", "TMIN") & is_plausible())
    months = rows.groupBy("country_code", "element", "year", "month").agg((F.avg(F.col("value").cast("double")) / 10.0).alias("mean_c"))
    usual = months.groupBy("country_code", "element", "month").agg(F.avg("mean_c").alias("usual_c"))
    level = usual.groupBy("country_code", "element").agg(F.avg("usual_c").alias("level_c"))
    departures = months.join(usual, ["country_code", "element", "month"]).groupBy("country_code", "element", "year").agg(F.avg(F.col("mean_c") - F.col("usual_c")).alias("departure_c"))
    return departures.join(level, ["country_code", "element"]).withColumn("mean_c", F.col("level_c") + F.col("departure_c"))


def annual_temperature_forecast(silver: DataFrame) -> DataFrame:
    """Next year's mean TMAX and TMIN per country from a least-squares trend over its yearly means.

    Yearly means are made comparable first, since the last year may be held only in part. With fewer than two years the forecast is the last yearly mean. ``fitted_last_c`` is the
    trend's value at the last year, so ``last_mean_c - fitted_last_c`` shows how far the latest
    year sits from the trend.
    """
    means = comparable_yearly_means(silver)
    x = F.col("year").cast("double")
    fitted = means.groupBy("country_code", "element").agg(
        F.count(F.lit(1)).alias("years"),
        F.max("year").alias("last_year"),
        F.max_by("mean_c", "year").alias("last_mean_c"),
        F.regr_slope("mean_c", x).alias("slope"),
        F.regr_intercept("mean_c", x).alias("intercept"),
    )
    next_year = F.col("last_year") + 1
    trend = F.col("intercept") + F.col("slope") * next_year.cast("double")
    return fitted.select(
        "country_code",
        "element",
        F.col("years").cast("long").alias("years"),
        F.col("last_year").cast("int").alias("last_year"),
        next_year.cast("int").alias("forecast_year"),
        "last_mean_c",
        F.when(F.col("years") >= 2, F.col("intercept") + F.col("slope") * F.col("last_year").cast("double")).alias(
            "fitted_last_c"
        ),
        F.when(F.col("years") >= 2, F.col("slope")).alias("slope_c_per_year"),
        F.when(F.col("years") >= 2, trend).otherwise(F.col("last_mean_c")).alias("forecast_mean_c"),
    )
