"""Deliveries that come after a month's load: late files, and corrected months.

A corrected month arrives as a redelivery: all rows that share a month folder (``.../YYYY/MM/``) and a
``delivered_at``. It is a complete new version of the month. One without a row that passes cleaning is
rejected and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.parsing import blank_to_null, parse_date, parse_int
from stationlake.functions.rules import FolderMonth, in_scope, is_element, keep_row
from stationlake.functions.units import tenths_of_mm
from stationlake.model import PRECIPITATION_ELEMENTS, Lake, Period, YearRange
from stationlake.operators.clean import to_silver, typed
from stationlake.session import checkpoint_root
from stationlake.sources import writes
from stationlake.sources.bronze import MONTH_FOLDER, read_bronze, with_folder_month
from stationlake.sources.silver import write_silver
from stationlake.sources.storage import path_exists

FOLDER = ("folder_year", "folder_month")
READING = ("station_id", "obs_date", "element")


def load_time(year="folder_year", month="folder_month") -> Column:
    """When a month's scheduled load runs and reports are made: 06:00 UTC on the 2nd of the next month."""
    return F.concat(F.add_months(F.make_date(year, month, F.lit(2)), 1).cast("string"), F.lit(" 06:00:00+00:00")).cast("timestamp")


def late_files(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each ``source_file`` with its folder's month and whether it missed the scheduled load.

    A month is loaded at its ``load_time``, with the files there by then. A file counts from its first
    arrival; one without a recorded arrival is late.
    """
    first = arrivals.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    known = with_folder_month(files.select("source_file").distinct(), "source_file", MONTH_FOLDER).join(first, "source_file", "left")
    return known.select("source_file", *FOLDER, F.coalesce(F.col("arrived_at") > load_time(), F.lit(True)).alias("late"))


def loaded_file_counts(spark: SparkSession, lake: Lake, years: YearRange = YearRange()) -> DataFrame:
    """``source_file, loaded_by, raw_rows, kept_rows`` of every delivery file that the lake holds.

    ``loaded_by`` comes from the ledger: ``history``, ``stream`` or ``monthly``, late files included. Rows are
    counted from the files, in one pass: those of a landing folder must be dated in its month, others in
    ``years``. They are first counted by file and month, so that a folder is compared with months, not with
    every row. Names are relative to the lake; files without a line are left out.
    """
    history, landing = ([path] if path_exists(spark, path) else [] for path in (lake.history, lake.landing))
    if not history + landing:
        return spark.createDataFrame([], "source_file string, loaded_by string, raw_rows bigint, kept_rows bigint")
    month = F.trunc("day", "month").alias("month")  # null for rows that fail another rule than the scope
    months = typed(read_bronze(spark, history + landing), years).groupBy("file_path", month).agg(F.count("*").alias("rows"))
    in_folder = F.when(F.col("folder_year").isNull(), in_scope(years, F.col("month"))).otherwise(in_scope(FolderMonth(), F.col("month")))
    kept = F.when(in_folder, F.col("rows")).otherwise(0)
    counts = with_folder_month(months, pattern=MONTH_FOLDER).groupBy("file_path").agg(F.sum("rows").alias("raw_rows"), F.sum(kept).alias("kept_rows"))
    ledger = writes.loaded_files(spark, lake.silver)
    job = F.when(F.col("job").isin("history", "stream"), F.col("job")).otherwise("monthly")
    root = writes.delivery_key(lake.root).rstrip("/") + "/"
    return counts.join(ledger, writes.delivery_key_of("file_path") == ledger.file).select(
        F.replace("file", F.lit(root), F.lit("")).alias("source_file"), job.alias("loaded_by"), "raw_rows", "kept_rows"
    )


def redeliveries(redelivered: DataFrame) -> DataFrame:
    """Each redelivery with its raw and kept rows and its status: applied, superseded or rejected."""
    versions = (
        with_folder_month(redelivered, "source_file", MONTH_FOLDER)
        .groupBy(*FOLDER, "delivered_at")
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(keep_row(FolderMonth())).alias("kept_rows"))
    )
    newest = Window.partitionBy(*FOLDER, F.col("kept_rows") > 0).orderBy(F.desc("delivered_at"))
    status = F.when(F.col("kept_rows") == 0, "rejected").when(F.row_number().over(newest) == 1, "applied").otherwise("superseded")
    return versions.withColumn("status", status)


def apply_corrections(spark: SparkSession, redelivered: DataFrame, silver: str) -> DataFrame:
    """Replace each redelivered month of Silver by its newest usable version; the redeliveries with their status.

    The result is the same as applying all of them in the order of delivery, but each month is written
    once. Other months are not touched, and a second run changes nothing.
    """
    checkpoint_root(spark)
    report = redeliveries(redelivered).checkpoint()
    applied = report.where("status = 'applied'").select(*FOLDER, "delivered_at")
    rows = with_folder_month(redelivered, "source_file", MONTH_FOLDER).join(applied, [*FOLDER, "delivered_at"])
    write_silver(to_silver(rows, FolderMonth()), silver, "partitions", "redelivery")
    return report


def _kept_rows(raw: DataFrame, *more: str) -> DataFrame:
    kept = with_folder_month(raw, "source_file", MONTH_FOLDER).where(keep_row(FolderMonth()))
    value = parse_int(F.col("value").cast("string"))
    return kept.select(blank_to_null(F.col("station_id")).alias("station_id"), parse_date("obs_date").alias("obs_date"), "element", value.alias("value"), *FOLDER, *more)


def _kept_readings(raw: DataFrame, *more: str) -> DataFrame:
    return _kept_rows(raw, *more).where("station_id is not null")


def reading_changes(first: DataFrame, redelivered: DataFrame) -> DataFrame:
    """How each reading's values changed from one version of its month to the next.

    ``first`` holds the rows of the first deliveries. A reading is a station, day and element; its values
    in a version are the distinct ones, ascending, or null without any. Each version's values are compared
    with those of the version before by one aggregation over readings: they are the values after its own
    delivery and the values before the next.
    """
    order = Window.partitionBy(*FOLDER).orderBy("delivered_at")
    versions = (
        redeliveries(redelivered)
        .where("kept_rows > 0")
        .select(*FOLDER, "delivered_at", F.row_number().over(order).alias("version"), F.count("*").over(Window.partitionBy(*FOLDER)).alias("versions"))
    )
    months = versions.where("version = 1").select(*FOLDER, F.lit(0).alias("version"), "versions")
    rows = (
        _kept_readings(first).join(months, [*FOLDER])
        .unionByName(_kept_readings(redelivered, "delivered_at").join(versions, [*FOLDER, "delivered_at"]).drop("delivered_at"))
    )
    values = rows.groupBy(*READING, *FOLDER, "version", "versions").agg(F.array_sort(F.collect_set("value")).alias("values"))
    sides = F.explode(F.array(F.struct(F.col("version").alias("at"), F.lit(True).alias("after")), F.struct((F.col("version") + 1).alias("at"), F.lit(False).alias("after"))))
    compared = (
        values.withColumn("side", sides)
        .where("side.at between 1 and versions")
        .groupBy(*READING, *FOLDER, F.col("side.at").alias("version"))
        .agg(F.max(F.when(~F.col("side.after"), F.col("values"))).alias("values_before"), F.max(F.when(F.col("side.after"), F.col("values"))).alias("values_after"))
        .where(~F.col("values_before").eqNullSafe(F.col("values_after")))
    )
    change = F.when(F.col("values_before").isNull(), "added").when(F.col("values_after").isNull(), "withdrawn").otherwise("changed")
    return compared.join(versions, [*FOLDER, "version"]).select(*READING, "delivered_at", change.alias("change"), "values_before", "values_after")


def precipitation_vintages(first: DataFrame, arrivals: DataFrame, redelivered: DataFrame, months: tuple[Period, Period]) -> DataFrame:
    """Each month's rain and snow totals as they stood at every monthly report.

    Reports are made at the ``load_time`` of each month from the first to the last of ``months``, and cover
    the months that had ended. Until a usable redelivery arrives, a month is known by the rows of its first
    deliveries' files that had arrived; files without a recorded arrival never count. From then on it is
    known by its newest usable redelivery alone.

    Rows are summed once, by the report that first knew them, and only those sums are added up over the
    reports. A station counts from the first report that knew a row of it.
    """
    spark = first.sparkSession
    start, end = (F.make_date(F.lit(m.year), F.lit(m.month), F.lit(1)) for m in months)
    day = spark.range(1).select(F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("day"))
    reports = F.broadcast(day.select(load_time(F.year("day"), F.month("day")).alias("reported_at")))
    rain, month = is_element(*PRECIPITATION_ELEMENTS), [*FOLDER, "element"]
    sums = [F.sum(tenths_of_mm("element", "value")).alias("tenths"), F.count("*").alias("record_count")]

    arrived = arrivals.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    by_file = _kept_rows(first, "source_file").where(rain).groupBy(*month, "station_id", "source_file").agg(*sums)
    known = by_file.join(arrived, "source_file").withColumn("since", F.greatest("arrived_at", load_time()))
    debut = F.row_number().over(Window.partitionBy(*month, "station_id").orderBy("since")) == 1
    steps = (
        known.groupBy(*month, "station_id", "since")
        .agg(F.sum("tenths").alias("tenths"), F.sum("record_count").alias("record_count"))
        .withColumn("debut", debut & F.col("station_id").isNotNull())
        .groupBy(*month, "since")
        .agg(F.sum("tenths").alias("tenths"), F.count_if("debut").alias("station_count"), F.sum("record_count").alias("record_count"))
    )
    figures = ("tenths", "station_count", "record_count")
    from_files = steps.join(reports, F.col("since") <= F.col("reported_at")).groupBy("reported_at", *month).agg(*(F.sum(x).alias(x) for x in figures))

    usable = redeliveries(redelivered).where("kept_rows > 0").select(*FOLDER, "delivered_at")
    newest = (
        usable.join(reports, F.greatest("delivered_at", load_time()) <= F.col("reported_at"))
        .groupBy("reported_at", *FOLDER)
        .agg(F.max("delivered_at").alias("delivered_at"))
    )
    versions = (
        _kept_rows(redelivered, "delivered_at").where(rain)
        .groupBy(*month, "delivered_at", "station_id").agg(*sums)
        .groupBy(*month, "delivered_at")
        .agg(F.sum("tenths").alias("tenths"), F.count("station_id").alias("station_count"), F.sum("record_count").alias("record_count"))
    )
    from_versions = versions.join(newest, [*FOLDER, "delivered_at"]).select("reported_at", *month, *figures)
    stands = from_files.join(newest, ["reported_at", *FOLDER], "left_anti").unionByName(from_versions)
    return stands.select(
        "reported_at", F.col("folder_year").alias("year"), F.col("folder_month").alias("month"), "element",
        (F.col("tenths").cast("double") / 10).alias("total_mm"), "station_count", "record_count",
    )
