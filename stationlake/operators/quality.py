"""Checks on Silver's content: implausible readings, repeated observations and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.model import SILVER_COLUMNS

# Plausible readings in stored units, inclusive: temperatures in tenths of a degree C,
# PRCP in tenths of a mm, SNOW in whole mm.
PLAUSIBLE_BOUNDS = {
    "TMAX": (-900, 600),
    "TMIN": (-900, 600),
    "PRCP": (0, 20000),
    "SNOW": (0, 2000),
}


def is_plausible() -> Column:
    """Readings inside their element's bounds; sentinels such as -9999 are outside."""
    inside = F.lit(False)
    for element, (low, high) in PLAUSIBLE_BOUNDS.items():
        inside |= (F.col("element") == element) & F.col("value").between(low, high)
    return F.coalesce(inside, F.lit(False))


def implausible_values(silver: DataFrame) -> DataFrame:
    """Silver rows whose value lies outside its element's plausible bounds; -9999 is always outside."""
    return silver.where(~is_plausible() & F.col("element").isin(*PLAUSIBLE_BOUNDS)).select(
        *SILVER_COLUMNS
    )


def duplicate_observations(silver: DataFrame) -> DataFrame:
    """Station, day and element combinations held more than once, and whether the copies are identical.

    Whole rows are first grouped with their copy counts (a hash aggregate over all columns,
    nulls grouping together); a combination is an exact repeat when it has a single distinct
    whole row. The per-combination value set holds only the few readings of one station-day.

    Rows are dealt out by combination before they are grouped, once for both steps. Few rows are copies, so
    grouping them where they are read would save nothing and hold a whole scan task's rows in memory.
    """
    variants = silver.where("station_id is not null").repartition("station_id", "obs_date", "element").groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("station_id", "obs_date", "element")
        .agg(
            F.sum("n").alias("rows"),
            F.size(F.collect_set("value")).cast("long").alias("distinct_values"),
            F.count(F.lit(1)).alias("variants"),
        )
        .where(F.col("rows") > 1)
        .select(
            "station_id",
            "obs_date",
            "element",
            F.col("rows").cast("long").alias("rows"),
            "distinct_values",
            (F.col("variants") == 1).alias("exact_repeat"),
        )
    )


def silver_dedup(silver: DataFrame) -> DataFrame:
    """Silver with each distinct row once; nulls match nulls and rows differing in any column stay.

    Rows are dealt out before they are compared: few are copies, so scan tasks would hold all of theirs in memory.
    """
    return silver.select(*SILVER_COLUMNS).repartition("station_id", "obs_date", "element").distinct()


def temperature_anomalies(silver: DataFrame, z_limit: float = 4.0, min_rows: int = 30) -> DataFrame:
    """TMAX and TMIN readings more than ``z_limit`` population standard deviations from their
    station's mean for that calendar month, across all years.

    Group statistics are a map-side-combined aggregate joined back to the readings on the group key.
    Before that join, equal readings of a day become one row with their number, so that however much a
    station delivers, a key has at most its days' distinct readings.
    """
    rows = silver.where(F.col("element").isin("TMAX", "TMIN") & F.col("station_id").isNotNull()).select(
        "station_id", "obs_date", "element", (F.col("value").cast("double") / 10.0).alias("value_c"), "month"
    )
    stats = (
        rows.groupBy("station_id", "element", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value_c").alias("mean_c"),
            F.stddev_pop("value_c").alias("std_c"),
        )
        .where((F.col("n") >= min_rows) & (F.col("std_c") > 0))
    )
    readings = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return (
        readings.join(stats, ["station_id", "element", "month"])
        .withColumn("z", (F.col("value_c") - F.col("mean_c")) / F.col("std_c"))
        .where(F.abs("z") > z_limit)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("station_id", "obs_date", "element", "value_c", "mean_c", "std_c", "z")
    )
