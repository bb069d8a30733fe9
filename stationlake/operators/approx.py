"""Approximate aggregates: cheaper station counts and temperature percentiles.

Both use mergeable sketches, so every task summarises its rows into a small fixed-size state
and only those states cross the shuffle, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the percentile sketch: relative rank error 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Theta sketch size: 2^13 hashes of 63 bits, about 1.1% relative standard error; smaller sets are held
# whole, so their counts are exact.
THETA_LG_ENTRIES = 13


def approx_active_stations(silver: DataFrame) -> DataFrame:
    """Estimated distinct reporting stations per year and month, exact for up to some thousands, with the exact row count."""
    return (
        silver.where(F.col("station_id").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("station_id", THETA_LG_ENTRIES)).alias("approx_stations"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy("year", "month")
    )


def approx_temperature_quantiles(silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of TMAX and TMIN in degrees C per year.

    Each returned percentile is a reading that occurs in the group.
    """
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (
        silver.where(F.col("element").isin("TMAX", "TMIN"))
        .groupBy("year", "element")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "year",
            "element",
            "n",
            *[(F.col("q")[i].cast("double") / 10.0).alias(name) for i, name in enumerate(("p10_c", "p50_c", "p90_c"))],
        )
        .orderBy("year", "element")
    )


def station_sketches(silver: DataFrame) -> DataFrame:
    """One sketch of the reporting stations per year and month, of bounded size, that can be joined and intersected."""
    known = silver.where(F.col("station_id").isNotNull())
    return known.groupBy("year", "month").agg(F.theta_sketch_agg("station_id", THETA_LG_ENTRIES).alias("stations"))


def year_overlap(sketches: DataFrame) -> DataFrame:
    """For any two years: the estimated stations with rows in both, and in at least one. Years bound the pairs."""
    years = sketches.groupBy("year").agg(F.theta_union_agg("stations", THETA_LG_ENTRIES).alias("stations"))
    first, second = (years.select(F.col("year").alias(f"year_{x}"), F.col("stations").alias(x)) for x in "ab")
    return first.join(F.broadcast(second), F.col("year_a") < F.col("year_b")).select(
        "year_a", "year_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("approx_both"),
        F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LG_ENTRIES)).alias("approx_either"),
    )
