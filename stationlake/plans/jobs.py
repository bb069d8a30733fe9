"""The lake's batch jobs: historical load, Gold refresh, monthly load, correction and catch-up.

Each job takes the caller's session and paths, never stops the session, and is safe to rerun:
a retried monthly load skips a month Silver already holds, a correction replaces exactly one
month, and a refresh rewrites Gold whole. Jobs return plain reports; the run functions turn
them into one-row summary DataFrames.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.functions.rules import FolderMonth
from stationlake.model import GOLD_SCHEMAS, GOLD_TABLES, Lake, Period, YearRange
from stationlake.operators.clean import kept_as_silver, reconcile, rejected_rows, typed
from stationlake.operators.gold import GOLD_KEYS, gold_changes, gold_tables, summarize
from stationlake.plans.summaries import current_summaries
from stationlake.sources import catalog, writes
from stationlake.sources.bronze import MONTH_FOLDER, packed_small_files, read_bronze, read_files, read_landing, with_folder_month
from stationlake.sources.listing import SMALL_FILE_BYTES
from stationlake.sources.silver import (
    Staged,
    has_period,
    in_months,
    publish_silver,
    read_gold,
    read_silver,
    silver_files,
    stage_silver,
    write_gold,
    write_quarantine,
    write_silver,
)
from stationlake.sources.storage import path_exists


class NoRowsKept(RuntimeError):
    """Raised before any write when a load that replaces data would keep no rows."""


@dataclass(frozen=True)
class LoadReport:
    """What one load read, kept and dropped. ``status`` is 'loaded', 'skipped' or 'empty'."""

    status: str
    raw_rows: int = 0
    kept_rows: int = 0
    period: Period | None = None

    @property
    def dropped_rows(self) -> int:
        return self.raw_rows - self.kept_rows

    @property
    def dropped_pct(self) -> float:
        return 100.0 * self.dropped_rows / max(self.raw_rows, 1)

    def __str__(self) -> str:
        month = f"{self.period}: " if self.period else ""
        return f"{month}{self.status}, {self.raw_rows} rows read, {self.kept_rows} kept, {self.dropped_rows} dropped ({self.dropped_pct:.2f} %)"


def _counts(raw: DataFrame, scope) -> tuple[int, int]:
    row = reconcile(raw, scope).first()
    return int(row["raw_rows"]), int(row["kept_rows"])


def _clean(raw: DataFrame, scope, silver: str, replace: writes.Replace, job: str) -> tuple[int, Staged]:
    """Clean ``raw`` into staged Silver files in one pass over the input; the raw rows and what was kept.

    Raw rows are counted with ``observe`` on the way. Observed counts come from accumulators, which can
    count a stage twice if it runs again after a lost executor; then the kept count differs from the
    staged rows and the input is counted again. So it is when no row is kept, as Spark then drops the counts.
    """
    observation = Observation("load")
    observed = typed(raw, scope).observe(observation, F.count(F.lit(1)).alias("raw_rows"), F.count_if("kept").alias("kept_rows"))
    with packed_small_files(raw.sparkSession):
        staged = stage_silver(kept_as_silver(observed), silver, replace, job, str(scope), writes.input_files(raw))
        if staged.rows and observation.get.get("kept_rows") == staged.total:
            return int(observation.get["raw_rows"]), staged
        return _counts(raw, scope)[0], staged


def load_history(
    spark: SparkSession, source: str, silver: str, years: YearRange = YearRange(), replace: writes.Replace = "table"
) -> LoadReport:
    """Clean every delivery file under ``source`` and rebuild Silver from the rows dated in ``years``.

    Silver is replaced whole: months not in this load disappear. With ``replace="partitions"`` only the months
    with kept rows are renewed, for a backfill that runs again on a lake in use. A load that fails on its
    input or keeps nothing leaves Silver as it was.
    """
    raw_rows, staged = _clean(read_bronze(spark, source), years, silver, replace, "history")
    if not staged.rows:
        writes.drop(spark, staged.write, "failed")
        raise NoRowsKept(f"no row of {source} passed cleaning for {years.first}..{years.last}; Silver left as it was")
    publish_silver(spark, staged)
    return LoadReport("loaded", raw_rows, staged.total)


def refresh_gold(spark: SparkSession, silver: str, gold_root: str) -> DataFrame:
    """Recompute the three Gold tables from all of Silver and return each table's row count.

    Silver is scanned once, reading only the columns Gold needs, into a station-level summary
    that is persisted while the three small tables are derived from it and written. Months that a
    stopped write left half in place are completed first.
    """
    writes.finish_moves(spark, silver)
    rows = read_silver(spark, silver).select("year", "month", "element", "station_id", "country_code", "value")
    summary = summarize(rows).persist()
    try:
        summary.count()
        _write_gold_tables(gold_tables(summary), gold_root)
    finally:
        summary.unpersist()
    return gold_row_counts(spark, gold_root)


SUMMARY_SCHEMA = "element string, station_id string, country_code string, n bigint, total bigint, low int, high int"


def update_gold(spark: SparkSession, silver: str, gold_root: str) -> DataFrame:
    """Bring the three Gold tables up to date, reading only the Silver months that changed since the last time.

    The station-level summary that Gold is made of is kept by month beside Gold; see ``plans.summaries``.
    The result equals ``refresh_gold``'s. Returns Gold's rows and how each compares with before.
    """
    kept = f"{gold_root.rstrip('/')}.summaries"
    summary = current_summaries(spark, silver, kept, SUMMARY_SCHEMA, summarize, ("element", "station_id"))
    before = {name: _gold_if_any(spark, gold_root, name) for name in GOLD_TABLES}
    _write_gold_tables(gold_tables(summary), gold_root)
    return gold_changes(before, {name: read_gold(spark, f"{gold_root.rstrip('/')}/{name}", name) for name in GOLD_TABLES})


def _gold_if_any(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A Gold table as it is now, held apart from its files, which are about to be replaced; it is small."""
    path = f"{gold_root.rstrip('/')}/{name}"
    rows = read_gold(spark, path, name).collect() if path_exists(spark, path) else []
    return spark.createDataFrame(rows, GOLD_SCHEMAS[name])


def _write_gold_tables(tables: dict[str, DataFrame], gold_root: str) -> None:
    """Write the three small tables side by side instead of one after another."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(write_gold, table, f"{gold_root.rstrip('/')}/{name}", GOLD_KEYS[name]) for name, table in tables.items()]
        for future in futures:
            future.result()


def gold_row_counts(spark: SparkSession, gold_root: str) -> DataFrame:
    """Rows each Gold table holds, counted from the written files."""
    counts = [
        (name, read_gold(spark, f"{gold_root.rstrip('/')}/{name}", name).count()) for name in GOLD_TABLES
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_month(spark: SparkSession, landing: str, silver: str, period: Period) -> LoadReport:
    """Add one delivered month to Silver unless Silver already holds it.

    The check reads only that month's partition. Only ``<landing>/YYYY/MM/`` is read, and rows
    dated outside the month are dropped. Only that month's partition is written; every other
    month stays untouched. A month with no kept row changes nothing and reports zeros.
    """
    writes.finish_moves(spark, silver)
    if has_period(spark, silver, period):
        return LoadReport("skipped", period=period)
    raw = read_landing(spark, landing, period)
    if raw is None:
        return LoadReport("empty", period=period)
    raw_rows, staged = _clean(raw, period, silver, "partitions", "monthly")
    publish_silver(spark, staged)
    return LoadReport("loaded" if staged.rows else "empty", raw_rows, staged.total, period)


def correct_month(spark: SparkSession, landing: str, silver: str, period: Period) -> LoadReport:
    """Replace one month of Silver with a corrected delivery, leaving every other month alone.

    Fails before writing, with Silver unchanged, when the delivery keeps no row.
    """
    raw = read_landing(spark, landing, period)
    if raw is None:
        raise NoRowsKept(f"no delivery folder for {period}; Silver left as it was")
    raw_rows, staged = _clean(raw, period, silver, "partitions", "correction")
    if not staged.rows:
        writes.drop(spark, staged.write, "failed")
        raise NoRowsKept(f"the delivery for {period} keeps no row; Silver left as it was")
    publish_silver(spark, staged)
    return LoadReport("loaded", raw_rows, staged.total, period)


def load_new_files(spark: SparkSession, files: DataFrame, silver: str, job: str = "late") -> LoadReport:
    """Add the delivery files that no load has taken in yet to their months, which may hold rows already.

    ``files`` lists landing files in its column ``path``. Those in Silver's ledger are skipped, whichever job
    loaded them, so each file enters once. Rows must be dated in the month of their folder.
    """
    writes.finish_moves(spark, silver)
    named = files.select("path", writes.delivery_key_of("path").alias("file"))
    new = [r["path"] for r in named.join(writes.loaded_files(spark, silver), "file", "left_anti").select("path").distinct().collect()]
    if not new:
        return LoadReport("skipped")
    raw_rows, staged = _clean(with_folder_month(read_files(spark, new), pattern=MONTH_FOLDER), FolderMonth(), silver, "nothing", job)
    publish_silver(spark, staged)
    return LoadReport("loaded" if staged.rows else "empty", raw_rows, staged.total)


def delivered_files(spark: SparkSession, landing: str) -> DataFrame:
    """The ``path`` of every file in a month folder of the landing zone, by a listing alone. Empty files are left out."""
    if not landing_months(spark, landing):
        return spark.createDataFrame([], "path string")
    return spark.read.format("binaryFile").load(f"{landing.rstrip('/')}/*/*/").select("path")


def recover_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Find every job that stopped while writing Silver, finish it, and refresh Gold; one row per stopped job.

    A job whose files were complete only has them moved in. One that stopped before is run again from its
    deliveries. Jobs with other sources (a stream, redelivered tables) continue when they are next started;
    they are reported as ``waiting``. Recovery can itself stop and start again; a further run finds nothing.
    """
    found = [(write.job, write.subject, "moved in") for write in writes.finish_moves(spark, lake.silver)]
    again = {
        "history": lambda w: load_history(spark, lake.history, lake.silver, YearRange(*map(int, w.subject.split(".."))), w.replace),
        "monthly": lambda w: load_month(spark, lake.landing, lake.silver, Period.parse(w.subject)),
        "correction": lambda w: correct_month(spark, lake.landing, lake.silver, Period.parse(w.subject)),
        "catch_up": lambda w: catch_up_months(spark, lake.landing, lake.silver),
        "late": lambda w: load_new_files(spark, delivered_files(spark, lake.landing), lake.silver),
        "compaction": lambda w: compact_silver(spark, lake.silver),
    }
    for write in writes.stopped_writes(spark, lake.silver):
        if write.job in again:
            again[write.job](write)
            writes.drop(spark, write, "failed")
        found.append((write.job, write.subject, "run again" if write.job in again else "waiting"))
    refresh_gold(spark, lake.silver, lake.gold)
    return spark.createDataFrame(found, "job string, subject string, outcome string")


def quarantine_rejected(spark: SparkSession, source: str, quarantine: str, scope=YearRange()) -> None:
    """Write every raw row under ``source`` that cleaning drops, with its first failing rule, to ``quarantine``."""
    with packed_small_files(spark):
        write_quarantine(rejected_rows(read_bronze(spark, source), scope), quarantine)


def landing_months(spark: SparkSession, landing: str) -> list[Period]:
    """The months that have a ``<landing>/YYYY/MM/`` folder, from a listing of two directory levels."""
    if not path_exists(spark, landing):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    months = []
    for ystat in fs.listStatus(root):
        yname = ystat.getPath().getName()
        if not (ystat.isDirectory() and len(yname) == 4 and yname.isdigit()):
            continue
        for mstat in fs.listStatus(ystat.getPath()):
            mname = mstat.getPath().getName()
            if mstat.isDirectory() and len(mname) == 2 and mname.isdigit() and 1 <= int(mname) <= 12:
                months.append(Period(int(yname), int(mname)))
    return sorted(months, key=lambda p: (p.year, p.month))


def held_months(spark: SparkSession, silver: str, periods: list[Period]) -> set[tuple[int, int]]:
    """Which of ``periods`` Silver holds at least one readable row of, in one query.

    The month predicate is on the partition columns, so Spark lists and reads only those months,
    and only partition columns are selected, so no data column is decoded.
    """
    if not periods:
        return set()
    rows = {
        (r["year"], r["month"])
        for r in read_silver(spark, silver).select("year", "month").where(in_months(periods)).distinct().collect()
    }
    return rows - writes.half_moved_months(spark, silver)


#: Month folders whose rows are counted exactly in one load: a thousand years of them.
COUNTED_FOLDERS = 12_000


def clean_folders(spark: SparkSession, landing: str, periods: list[Period], silver: str, job: str = "catch_up") -> tuple[dict[tuple[int, int], int], Staged]:
    """Clean several months' landing folders in one pass; raw rows by month and the staged files.

    Each row must be dated inside the month of its own folder. The raw rows of all folders are counted
    on the way by one observed aggregate, which is exact for that many folders; see ``_clean`` for the check.
    """
    raw = with_folder_month(read_bronze(spark, [f"{landing.rstrip('/')}/{p.folder}" for p in periods]), pattern=MONTH_FOLDER)
    folder = (F.col("folder_year") * 100 + F.col("folder_month")).alias("folder")
    scope, observation = FolderMonth(), Observation("folders")
    counted = F.call_function("approx_top_k", folder, F.lit(COUNTED_FOLDERS), F.lit(1 << 15)).alias("folders")
    with packed_small_files(spark):
        observed = typed(raw, scope).observe(observation, F.count_if("kept").alias("kept"), counted)
        staged = stage_silver(kept_as_silver(observed), silver, "partitions", job, "landing", writes.input_files(raw))
        exact = staged.rows and observation.get.get("kept") == staged.total
        rows = observation.get["folders"] if exact else raw.groupBy(folder).count().collect()
    counts = {item: n for item, n in rows}
    return {(p.year, p.month): int(counts.get(p.year * 100 + p.month, 0)) for p in periods}, staged


def catch_up_months(spark: SparkSession, landing: str, silver: str) -> DataFrame:
    """Load every delivered month that Silver does not yet hold, in one job.

    All missing months' folders are read once; each row must be dated inside the month of its own
    folder. Months already loaded are never touched. Returns the raw and kept rows per delivered
    month that was missing.
    """
    writes.finish_moves(spark, silver)
    delivered = landing_months(spark, landing)
    held = held_months(spark, silver, delivered)
    missing = [p for p in delivered if (p.year, p.month) not in held]
    rows = []
    if missing:
        raw_rows, staged = clean_folders(spark, landing, missing, silver)
        publish_silver(spark, staged)
        rows = [(y, m, n, staged.rows.get((y, m), 0)) for (y, m), n in raw_rows.items() if n]
    return spark.createDataFrame(rows, "year int, month int, raw_rows bigint, kept_rows bigint")


def silver_file_stats(spark: SparkSession, silver: str, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per Silver month: data files, their total bytes and how many are smaller than ``small_file_bytes``."""
    return (
        silver_files(spark, silver)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("bytes").alias("total_bytes"),
            F.count_if(F.col("bytes") < small_file_bytes).alias("small_files"),
        )
    )


def compact_silver(spark: SparkSession, silver: str, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Rewrite every Silver month that holds more than one file and at least one small file.

    Candidates come from a file listing, not from reading data. Their rows are read with a
    predicate on the partition columns, so Spark reads only those months: rows are unchanged, months
    not compacted are untouched, and each month gets as many files as its size asks for. Returns, per
    compacted month, the files before and after and the rows it holds.
    """
    writes.finish_moves(spark, silver)
    candidates = (
        silver_file_stats(spark, silver, small_file_bytes)
        .where((F.col("files") > 1) & (F.col("small_files") > 0))
        .select("year", "month", F.col("files").alias("files_before"))
        .collect()
    )
    schema = "year int, month int, files_before bigint, files_after bigint, rows bigint"
    if not candidates:
        return spark.createDataFrame([], schema)
    chosen = in_months([(r["year"], r["month"]) for r in candidates])
    rows = write_silver(read_silver(spark, silver).where(chosen), silver, "partitions", "compaction")
    after = {(r["year"], r["month"]): r["files"] for r in silver_file_stats(spark, silver, small_file_bytes).where(chosen).collect()}
    months = [(r["year"], r["month"], r["files_before"]) for r in candidates]
    return spark.createDataFrame([(y, m, n, after.get((y, m), 0), rows.get((y, m), 0)) for y, m, n in months], schema)


RUN_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("raw_rows", T.LongType(), True),
        T.StructField("kept_rows", T.LongType(), True),
        T.StructField("silver_rows", T.LongType(), True),
        T.StructField("temperature_rows", T.LongType(), True),
        T.StructField("precipitation_rows", T.LongType(), True),
        T.StructField("coverage_rows", T.LongType(), True),
    ]
)


def run_summary(spark: SparkSession, lake: Lake, report: LoadReport | None, gold_counts: DataFrame) -> DataFrame:
    """One row: the run's period and status, rows read and kept, Silver rows and each Gold table's rows."""
    counts = {r["table_name"]: int(r["row_count"]) for r in gold_counts.collect()}
    period = report.period if report else None
    silver_rows = read_silver(spark, lake.silver).count()
    row = (
        period.year if period else None,
        period.month if period else None,
        report.status if report else None,
        report.raw_rows if report else None,
        report.kept_rows if report else None,
        silver_rows,
        counts["annual_temperature_trends"],
        counts["monthly_precipitation"],
        counts["station_coverage"],
    )
    return spark.createDataFrame([row], RUN_SUMMARY_SCHEMA)


def run_backfill(spark: SparkSession, lake: Lake, years: YearRange = YearRange()) -> DataFrame:
    """Historical load of ``<lake>/history`` then a Gold refresh; the refresh runs only if the load succeeded."""
    report = load_history(spark, lake.history, lake.silver, years)
    gold_counts = refresh_gold(spark, lake.silver, lake.gold)
    return run_summary(spark, lake, report, gold_counts)


def run_month(spark: SparkSession, lake: Lake, period: Period, replace: bool = False) -> DataFrame:
    """Monthly run: load (or, with ``replace``, correct) one month, then bring Gold up to date with Silver.

    Gold is refreshed even when the load skipped, so a retried run still publishes. ``period``
    is validated on construction, so a month outside 1..12 is rejected before any data is read.
    """
    if not isinstance(period, Period):
        raise TypeError("period must be a Period")
    if replace:
        report = correct_month(spark, lake.landing, lake.silver, period)
    else:
        report = load_month(spark, lake.landing, lake.silver, period)
    update_gold(spark, lake.silver, lake.gold)
    return run_summary(spark, lake, report, gold_row_counts(spark, lake.gold))


def publish_month(spark: SparkSession, lake: Lake, period: Period, database: str) -> LoadReport:
    """Load one month, refresh Gold, then let readers who query by table name see both.

    ``database`` must hold the lake's registered tables. Each step can be retried on its own.
    """
    report = load_month(spark, lake.landing, lake.silver, period)
    update_gold(spark, lake.silver, lake.gold)
    catalog.refresh_registration(spark, database)
    return report
