"""Reports over a folder of exported lake tables.

Each function takes a session and a folder holding the lake's tables as Parquet
(``obs_bronze``: raw delivered rows with their source file; ``obs_silver``: cleaned Silver;
``obs_redelivered``: corrected months; ``file_arrivals``: when files landed; ``lake_objects``: an object listing; ``load_requests``: the workflow's trigger log) and returns
the report as a DataFrame. Gold reports also publish their table, as the refresh job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.model import Period, YearRange
from stationlake.operators import approx, clean, climate, gold, models, profile, quality, stations
from stationlake.plans import deliveries
from stationlake.plans.requests import validate_requests
from stationlake.session import checkpoint_root, scratch_folder
from stationlake.sources import listing
from stationlake.sources.silver import read_gold, read_quarantine, write_gold, write_quarantine
from stationlake.sources.tables import read_table

HISTORY_YEARS = YearRange(2010, 2019)
#: The first and last month whose load is followed by a report on revisions.
REPORTED_MONTHS = (Period(2020, 1), Period(2022, 2))


def _bronze(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "obs_bronze")


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "obs_silver")


def _publish(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    path = f"{scratch_folder(spark, 'gold')}/{name}"
    write_gold(table, path, gold.GOLD_KEYS[name])
    return read_gold(spark, path, name).orderBy(*gold.GOLD_KEYS[name])


# Raw-row filters and cleaning


def quality_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows whose quality flag is null or empty."""
    return clean.quality_filter(_bronze(spark, tables))


def missing_value_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows whose reading is a plain 32-bit integer."""
    return clean.missing_value_filter(_bronze(spark, tables))


def year_range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with a real yyyyMMdd date in 2010..2019."""
    return clean.year_range_filter(_bronze(spark, tables), HISTORY_YEARS)


def element_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows of TMAX, TMIN, PRCP and SNOW."""
    return clean.element_filter(_bronze(spark, tables))


def silver_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows cleaned into Silver rows for 2010..2019."""
    return clean.to_silver(_bronze(spark, tables), HISTORY_YEARS)


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Raw, kept and dropped rows of a 2010..2019 load, with the dropped percentage."""
    return clean.reconcile(_bronze(spark, tables), HISTORY_YEARS)


def drop_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per first failing cleaning rule, plus the kept rows."""
    return clean.drop_reason_counts(_bronze(spark, tables), HISTORY_YEARS)


def rejected_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected raw rows, written as a quarantine table partitioned by reason and read back."""
    path = f"{scratch_folder(spark, 'quarantine')}/rejected_rows"
    rejected = clean.rejected_rows(_bronze(spark, tables), HISTORY_YEARS)
    write_quarantine(rejected, path)
    return read_quarantine(spark, path, rejected.schema)


def layer_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in Bronze, in the Silver that cleaning gives, and in each Gold table built from it."""
    bronze = _bronze(spark, tables)
    silver_rows = clean.to_silver(bronze, HISTORY_YEARS)
    summary = gold.summarize(silver_rows).persist()
    try:
        counts = [("bronze", bronze.count()), ("silver", int(summary.agg({"n": "sum"}).first()[0] or 0))]
        counts += [(name, table.count()) for name, table in gold.gold_tables(summary).items()]
    finally:
        summary.unpersist()
    return spark.createDataFrame(counts, "layer string, row_count bigint")


# Raw-row profiles


def date_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw date text with its strict parse and row count."""
    return profile.date_parse(_bronze(spark, tables))


def country_code(spark: SparkSession, tables: str) -> DataFrame:
    """Stations and rows per two-letter station prefix in the raw rows."""
    return profile.country_counts(_bronze(spark, tables))


def flag_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each non-empty flag value per element and flag kind."""
    return profile.flag_frequencies(_bronze(spark, tables))


def misrouted_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing folder: rows dated inside, before and after its month, and undated rows."""
    return profile.misrouted_rows(_bronze(spark, tables))


def late_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing folder: rows dated in other months, by the month they belong to."""
    return profile.late_deliveries(_bronze(spark, tables))


# Gold


def annual_temperature_trends(spark: SparkSession, tables: str) -> DataFrame:
    """The annual temperature Gold table, published and read back."""
    rows = gold.as_observations(_silver(spark, tables))
    return _publish(spark, "annual_temperature_trends", gold.annual_temperature_trends(rows))


def monthly_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    """The monthly precipitation Gold table, published and read back."""
    rows = gold.as_observations(_silver(spark, tables))
    return _publish(spark, "monthly_precipitation", gold.monthly_precipitation(rows))


def station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """The station coverage Gold table, published and read back."""
    rows = gold.as_observations(_silver(spark, tables))
    return _publish(spark, "station_coverage", gold.station_coverage(rows))


def gold_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Gold computed from one station-level summary of Silver, checkpointed so the three tables
    and the check read it instead of scanning Silver three times."""
    checkpoint_root(spark)
    summary = gold.summarize(_silver(spark, tables)).checkpoint()
    return gold.consistency_check(gold.gold_tables(summary))


# Silver analyses


def metric_values(spark: SparkSession, tables: str) -> DataFrame:
    """Silver readings converted to degrees C or mm."""
    return climate.metric_values(_silver(spark, tables))


def station_element_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and element: first and last year and rows."""
    return stations.station_element_inventory(_silver(spark, tables))


def silver_partition_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per Silver month: rows, stations, elements and date span."""
    return stations.silver_partition_stats(_silver(spark, tables))


def implausible_values(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows outside physically plausible bounds."""
    return quality.implausible_values(_silver(spark, tables))


def duplicate_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Station-day-element combinations held more than once, and whether copies agree."""
    return quality.duplicate_observations(_silver(spark, tables))


def silver_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Silver with exact repeated rows removed."""
    return quality.silver_dedup(_silver(spark, tables))


def temperature_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature readings more than 4 standard deviations from the station's calendar-month mean."""
    return quality.temperature_anomalies(_silver(spark, tables))


def monthly_climatology(spark: SparkSession, tables: str) -> DataFrame:
    """Long-term mean per station, calendar month and element."""
    return climate.monthly_climatology(_silver(spark, tables))


def dry_spell_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Longest run of dry days per station and year."""
    return climate.dry_spell_lengths(_silver(spark, tables))


def station_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Share of a year's days each station reported each element."""
    return stations.station_completeness(_silver(spark, tables))


def temperature_trend_slope(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares warming trend of yearly mean TMAX and TMIN, per decade."""
    return climate.temperature_trend_slope(_silver(spark, tables))


def station_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per station, month and element: readings, days and value statistics."""
    return stations.station_monthly_summary(_silver(spark, tables))


def country_annual_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Mean TMAX and TMIN per country and year, with stations and readings."""
    return climate.country_annual_temperature(_silver(spark, tables))


def station_monthly_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    """Rain and snow totals and rain days per station and month."""
    return stations.station_monthly_precipitation(_silver(spark, tables))


def hottest_days_topk(spark: SparkSession, tables: str) -> DataFrame:
    """The ten hottest station-days of each year, ties kept."""
    return climate.hottest_days(_silver(spark, tables), k=10)


def daily_temperature_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Per station-day: highest TMAX, lowest TMIN and their range."""
    return climate.daily_temperature_pivot(_silver(spark, tables))


def tmin_above_tmax(spark: SparkSession, tables: str) -> DataFrame:
    """Station-days whose lowest TMIN exceeds their highest TMAX."""
    return climate.tmin_above_tmax(_silver(spark, tables))


def station_activity_span(spark: SparkSession, tables: str) -> DataFrame:
    """Per station: first and last day, days reported, elements and rows."""
    return stations.station_activity_span(_silver(spark, tables))


def station_reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps of at least 30 days between reports of an element."""
    return stations.station_reporting_gaps(_silver(spark, tables), min_gap_days=30)


def rolling_precipitation_30d(spark: SparkSession, tables: str) -> DataFrame:
    """Thirty-day running PRCP total per station and reporting day."""
    return climate.rolling_precipitation(_silver(spark, tables), days=30)


def station_month_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Share of a month's days each station reported each element."""
    return stations.station_month_completeness(_silver(spark, tables))


def station_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Per year: active, new and lost stations."""
    return stations.station_turnover(_silver(spark, tables))


def approx_active_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-estimated distinct stations per month, with exact row counts."""
    return approx.approx_active_stations(_silver(spark, tables))


def approx_temperature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-estimated 10th, 50th and 90th temperature percentiles per year."""
    return approx.approx_temperature_quantiles(_silver(spark, tables))


def station_climate_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Stations grouped into climate types by k-means over monthly profiles."""
    return models.station_climate_clusters(_silver(spark, tables))


def annual_temperature_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next year's mean TMAX and TMIN per country from a least-squares trend."""
    return models.annual_temperature_forecast(_silver(spark, tables))


def run_summary(spark: SparkSession, tables: str, period: Period = Period(2020, 4)) -> DataFrame:
    """Silver and Gold sizes for a refresh over the exported Silver, labelled with ``period``."""
    silver = _silver(spark, tables)
    summary = gold.summarize(silver).persist()
    try:
        silver_rows = int(summary.agg({"n": "sum"}).first()[0] or 0)
        sizes = {name: table.count() for name, table in gold.gold_tables(summary).items()}
    finally:
        summary.unpersist()
    row = (
        period.year,
        period.month,
        silver_rows,
        sizes["annual_temperature_trends"],
        sizes["monthly_precipitation"],
        sizes["station_coverage"],
    )
    return spark.createDataFrame(
        [row],
        "year int, month int, silver_rows bigint, temperature_rows bigint, precipitation_rows bigint, coverage_rows bigint",
    )


# Object listing and trigger log


def lake_debris_report(spark: SparkSession, tables: str) -> DataFrame:
    """Objects under the Silver prefix that are not readable data, with their kind."""
    return listing.lake_debris(read_table(spark, tables, "lake_objects"))


def loaded_months(spark: SparkSession, tables: str) -> DataFrame:
    """Per Silver month directory: objects and whether any is a data file."""
    return listing.loaded_months(read_table(spark, tables, "lake_objects"))


def compaction_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Per Silver month directory: data files, bytes and small files."""
    return listing.compaction_candidates(read_table(spark, tables, "lake_objects"))


def request_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Trigger requests validated, with the month each should load."""
    return validate_requests(read_table(spark, tables, "load_requests"))


def station_temperature_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature trend at each station with enough whole years, next to its country's."""
    return climate.station_temperature_trend(_silver(spark, tables))


def country_temperature_departure(spark: SparkSession, tables: str) -> DataFrame:
    """How much warmer or colder than normal each month was per country."""
    return climate.country_temperature_departure(_silver(spark, tables))


def station_breakpoints(spark: SparkSession, tables: str) -> DataFrame:
    """The month in which each station's temperatures most clearly jumped against its country's other stations."""
    return climate.station_breakpoints(_silver(spark, tables))


def rain_return_levels(spark: SparkSession, tables: str) -> DataFrame:
    """The daily rainfall that each station exceeds once in 10, 50 and 100 years."""
    return climate.rain_return_levels(_silver(spark, tables))


def correction_history(spark: SparkSession, tables: str) -> DataFrame:
    """How each reading changed from one delivery of its month to the next, and when each change arrived."""
    landed = _bronze(spark, tables).where(F.col("source_file").startswith("landing/"))
    return deliveries.reading_changes(landed, read_table(spark, tables, "obs_redelivered"))


def precipitation_vintages(spark: SparkSession, tables: str) -> DataFrame:
    """Each month's precipitation as it stood at every monthly report, to see how late files and corrections revised it."""
    landed = _bronze(spark, tables).where(F.col("source_file").startswith("landing/"))
    arrivals, redelivered = (read_table(spark, tables, name) for name in ("file_arrivals", "obs_redelivered"))
    return deliveries.precipitation_vintages(landed, arrivals, redelivered, REPORTED_MONTHS)
