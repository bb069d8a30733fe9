"""Profiles of the raw deliveries: how dates parse, where rows come from, which flags occur.

These read raw rows as delivered (every field text) and are grouped aggregations with
map-side combining, so their shuffles carry one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.parsing import blank_to_null, parse_date
from stationlake.functions.rules import has_value, is_element, passed_qc
from stationlake.functions.units import country_code

# A monthly delivery key: landing/YYYY/MM/... with MM a calendar month.
LANDING_KEY = r"^landing/([0-9]{4})/(0[1-9]|1[0-2])/"


def date_parse(raw: DataFrame) -> DataFrame:
    """Each distinct non-null date text with its parsed date (null when malformed) and its row count."""
    return (
        raw.where(F.col("obs_date").isNotNull())
        .groupBy("obs_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("obs_date", parse_date("obs_date").alias("parsed"), "rows")
    )


def country_counts(raw: DataFrame) -> DataFrame:
    """Per country code (first two characters of the station id, exactly): distinct stations and rows."""
    station = blank_to_null(F.col("station_id"))
    return (
        raw.where(station.isNotNull())
        .groupBy(country_code("station_id").alias("country_code"), "station_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum("rows").cast("long").alias("rows"))
    )


def flag_frequencies(raw: DataFrame) -> DataFrame:
    """How often each measurement, quality and source flag value occurs per element text.

    A flag counts when it is neither null nor empty; a single space is a flag value.
    """
    flags = F.array(
        *[
            F.struct(F.lit(kind).alias("flag_kind"), F.col(kind).alias("flag"))
            for kind in ("m_flag", "q_flag", "s_flag")
        ]
    )
    return (
        raw.select("element", F.inline(flags))
        .where(F.col("flag").isNotNull() & (F.col("flag") != F.lit("")))
        .groupBy("element", "flag_kind", "flag")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def misrouted_rows(raw: DataFrame) -> DataFrame:
    """Per monthly landing folder: rows dated inside, before and after the folder's month, and undated rows."""
    year = F.regexp_extract("source_file", LANDING_KEY, 1).cast("int")
    month = F.regexp_extract("source_file", LANDING_KEY, 2).cast("int")
    date = parse_date("obs_date")
    first = F.make_date(year, month, F.lit(1))
    after_end = F.add_months(first, 1)
    rows = raw.where(F.col("source_file").rlike(LANDING_KEY)).select(
        year.alias("folder_year"), month.alias("folder_month"), date.alias("d"), first.alias("first"), after_end.alias("next")
    )
    return (
        rows.groupBy("folder_year", "folder_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("d").isNull()).alias("undated"),
            F.count_if((F.col("d") >= F.col("first")) & (F.col("d") < F.col("next"))).alias("dated_inside"),
            F.count_if(F.col("d") < F.col("first")).alias("dated_before"),
            F.count_if(F.col("d") >= F.col("next")).alias("dated_after"),
        )
        .orderBy("folder_year", "folder_month")
    )


def late_deliveries(raw: DataFrame) -> DataFrame:
    """Rows a monthly load drops because they are dated outside their landing folder's month.

    One row per landing folder and the month the rows are dated in: how many rows, and how many
    would pass every other cleaning rule, so they can be re-delivered to their own month.
    """
    year = F.regexp_extract("source_file", LANDING_KEY, 1).cast("int")
    month = F.regexp_extract("source_file", LANDING_KEY, 2).cast("int")
    date = parse_date("obs_date")
    rows = raw.where(F.col("source_file").rlike(LANDING_KEY)).select(
        year.alias("folder_year"),
        month.alias("folder_month"),
        F.year(date).alias("dated_year"),
        F.month(date).alias("dated_month"),
        F.coalesce(passed_qc() & has_value() & is_element(), F.lit(False)).alias("loadable"),
    )
    return (
        rows.where(
            F.col("dated_year").isNotNull()
            & ((F.col("dated_year") != F.col("folder_year")) | (F.col("dated_month") != F.col("folder_month")))
        )
        .groupBy("folder_year", "folder_month", "dated_year", "dated_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("loadable").alias("loadable_rows"))
        .orderBy("folder_year", "folder_month", "dated_year", "dated_month")
    )
