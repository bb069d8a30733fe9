"""Bronze to Silver: the cleaning step and its accounting.

One function types and filters raw rows for both the historical load (a year range) and the
monthly load (one month), so the two can never drift apart. The accounting functions count
what cleaning keeps and drops in a single pass over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.parsing import blank_to_null, parse_date, parse_int
from stationlake.functions.rules import (
    Scope,
    drop_reason,
    has_value,
    in_scope,
    is_element,
    keep_row,
    passed_qc,
)
from stationlake.functions.units import country_code
from stationlake.model import ANALYSED_ELEMENTS, DROP_REASONS, KEPT, SILVER_COLUMNS, YearRange


def typed(raw: DataFrame, scope: Scope) -> DataFrame:
    """Raw rows with their ``reading`` and ``day``, each parsed once, and whether they are ``kept``.

    The cheapest tests come first: rows that fail them are never parsed, so both columns are only filled
    where the row passed all tests before.
    """
    sound = passed_qc() & is_element(*ANALYSED_ELEMENTS)
    read = raw.withColumn("reading", F.when(sound, parse_int(F.col("value").cast("string"))))
    dated = read.withColumn("day", F.when(F.col("reading").isNotNull(), parse_date("obs_date")))
    return dated.withColumn("kept", F.coalesce(in_scope(scope, F.col("day")), F.lit(False)))


def kept_as_silver(rows: DataFrame) -> DataFrame:
    """The kept rows of ``typed`` as Silver rows."""
    text = {name: blank_to_null(F.col(name).cast("string")) for name in ("station_id", "m_flag", "s_flag", "obs_time")}
    station, date = text["station_id"], F.col("day")
    return rows.where("kept").select(
        station.alias("station_id"),
        date.alias("obs_date"),
        F.col("element"),
        F.col("reading").alias("value"),
        text["m_flag"].alias("m_flag"),
        F.lit(None).cast("string").alias("q_flag"),
        text["s_flag"].alias("s_flag"),
        text["obs_time"].alias("obs_time"),
        country_code(station).alias("country_code"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
    )


def to_silver(raw: DataFrame, scope: Scope) -> DataFrame:
    """Clean raw observation rows into Silver rows.

    ``raw`` holds the eight text fields (``value`` may already be an integer). A row is kept when
    its quality flag is empty, its value a readable integer, its date a real ``yyyyMMdd`` date in
    ``scope`` and its element TMAX, TMIN, PRCP or SNOW. Empty text counts as null. Repeated rows
    stay repeated: the lake keeps what was delivered.
    """
    return kept_as_silver(typed(raw, scope))


def reconcile(raw: DataFrame, scope: Scope) -> DataFrame:
    """Raw, kept and dropped rows and the dropped percentage, in one aggregate over the raw rows."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(keep_row(scope)).alias("kept_rows"),
    ).select(
        "raw_rows",
        "kept_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
        (F.lit(100.0) * (F.col("raw_rows") - F.col("kept_rows")) / F.greatest(F.col("raw_rows"), F.lit(1))).alias(
            "dropped_pct"
        ),
    )


def rows_by_reason(raw: DataFrame, scope: Scope) -> DataFrame:
    """Raw rows per first failing rule that some row fails, plus the kept rows; for tables and streams."""
    dated = raw.withColumn("day", parse_date("obs_date"))
    return dated.groupBy(drop_reason(scope, date=F.col("day")).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def drop_reason_counts(raw: DataFrame, scope: Scope) -> DataFrame:
    """Raw rows per first failing rule, plus the kept rows; every reason appears, with 0 allowed.

    Counting is a map-side partial aggregate over six keys, so the shuffle is tiny whatever the
    input size; the six-row list of reasons is then joined on as a literal table.
    """
    counted = rows_by_reason(raw, scope)
    spark = raw.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate((*DROP_REASONS, KEPT))], "reason string, ord int")
    return (
        F.broadcast(reasons)
        .join(counted, "reason", "left")
        .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def rejected_rows(raw: DataFrame, scope: Scope) -> DataFrame:
    """Every raw row that cleaning drops, unchanged, with the first rule it fails."""
    return raw.withColumn("reason", drop_reason(scope)).where(F.col("reason") != F.lit(KEPT))


def quality_filter(raw: DataFrame) -> DataFrame:
    """Raw rows whose quality flag is null or empty; all columns unchanged."""
    return raw.where(passed_qc())


def missing_value_filter(raw: DataFrame) -> DataFrame:
    """Raw rows whose value is a readable 32-bit integer."""
    return raw.where(has_value())


def year_range_filter(raw: DataFrame, years: YearRange) -> DataFrame:
    """Raw rows with a real ``yyyyMMdd`` date inside the inclusive year range."""
    year = F.year(parse_date("obs_date"))
    return raw.where(F.coalesce(year.between(years.first, years.last), F.lit(False)))


def element_filter(raw: DataFrame) -> DataFrame:
    """Raw rows of the four analysed elements, compared exactly."""
    return raw.where(is_element(*ANALYSED_ELEMENTS))


__all__ = [
    "drop_reason_counts",
    "element_filter",
    "missing_value_filter",
    "quality_filter",
    "reconcile",
    "rejected_rows",
    "to_silver",
    "year_range_filter",
    "SILVER_COLUMNS",
]
