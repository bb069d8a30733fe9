"""Silver and Gold storage: partitioned Parquet reads and writes.

Silver lives at ``<silver>/year=Y/month=M/`` (month not zero-padded). A historical load
replaces the whole table; a monthly load or correction replaces only the partitions it writes, and
late files are added to theirs, so every other month stays as it was. Gold tables are
small and always rewritten whole.

Rows are written once, as the files that Silver will hold, and moved in when all are complete; see
``sources.writes`` for what happens when a write stops. Rows of a file are ordered by station, so that a
query for one station reads few pages of it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stationlake.model import BRONZE_SCHEMA, GOLD_SCHEMAS, PARTITION_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, Period
from stationlake.session import checkpoint_root, many_tasks, session_settings
from stationlake.sources import writes
from stationlake.sources.storage import file_system, path_exists


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read Silver with its fixed schema; ``year`` and ``month`` come from the directory names.

    Files and folders whose names start with ``_`` or ``.``, and empty files, are ignored. A missing or
    empty Silver gives zero rows with the Silver schema. A damaged file is an error: skipping it would
    lose its rows for good at the next rewrite.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


#: A month whose files are smaller than this together is one file.
FILE_BYTES = 136 * 1000 * 1000
#: Shuffled rows take up at least so many times the space of the file they become.
SHUFFLE_RATIO = 4
#: Tasks that a write is divided into, as far as they don't get tiny.
WRITE_TASKS = 1000
#: Rows of a Parquet page, the least that a reader can skip.
PAGE_ROWS = 1000
FILE_ORDER = ("station_id", "obs_date", "element")


@dataclass(frozen=True)
class Staged:
    """Finished files on their way into Silver: the write they belong to, and the rows of each month."""

    write: writes.Write
    rows: dict[tuple[int, int], int]

    @property
    def total(self) -> int:
        return sum(self.rows.values())


def stage_silver(
    df: DataFrame, path: str, replace: writes.Replace, job: str = "write", subject: str | None = None, files: Iterable[str] = (), file_bytes: int = FILE_BYTES
) -> Staged:
    """Write rows as the files that Silver will hold, and count them by month. Silver is not touched."""
    spark = df.sparkSession
    write = writes.begin(spark, path, job, replace, subject, files)
    write_months(df.select(*SILVER_COLUMNS), write.data, FILE_ORDER, file_bytes)
    return Staged(write, _rows_by_month(spark, write.data))


def write_months(rows: DataFrame, path: str, order: tuple[str, ...], file_bytes: int = FILE_BYTES) -> None:
    """Write rows to month folders, each with as few files as its size allows.

    One shuffle brings each month's rows together, and Spark splits those of a large month over several
    tasks, by the sizes it measured in that shuffle. Only tiny months share a task, so a task sorts about one
    month however many there are. A month that shared its place with a large one is split
    with it; where that left small files, the month is written again in the right number of parts.
    """
    spark = rows.sparkSession
    advisory = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes * SHUFFLE_RATIO)}
    with session_settings(spark, **advisory, **many_tasks(WRITE_TASKS)):
        _write(rows.hint("rebalance", *PARTITION_COLUMNS), path, order)
    if all(len(files) < 2 for files in writes.month_files(spark, path).values()):
        return
    sizes = silver_files(spark, path).groupBy("year", "month").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.count_if(F.col("bytes") < file_bytes / 4).alias("small")
    )
    split = {(r["year"], r["month"]): -(-r["bytes"] // file_bytes) for r in sizes.where(f"files > 1 and (small > 1 or bytes < {file_bytes})").collect()}
    if not split:
        return
    joined = f"{path}.joined"
    parts = F.broadcast(spark.createDataFrame([(*month, n) for month, n in split.items()], "year int, month int, parts int"))
    again = spark.read.schema(rows.schema).parquet(path).where(in_months(split)).join(parts, [*PARTITION_COLUMNS])
    part = F.pmod(F.xxhash64(*order), F.col("parts"))
    _write(again.repartition(sum(split.values()), *PARTITION_COLUMNS, part).select(*rows.columns), joined, order)
    for folder in (Period(*month).partition for month in split):
        fs, old = file_system(spark, f"{path}/{folder}")
        fs.delete(old, True)
        fs.rename(file_system(spark, f"{joined}/{folder}")[1], old)
    fs, rest = file_system(spark, joined)
    fs.delete(rest, True)


def silver_files(spark: SparkSession, silver: str) -> DataFrame:
    """One row per Parquet data file in Silver: its year and month partition, path and size.

    Spark's ``binaryFile`` source lists the files (in parallel for large tables) and, since the
    ``content`` column is never selected, reads none of their bytes. Hidden files and folders
    (names starting with ``_`` or ``.``) are left out, as every Silver reader leaves them out.
    """
    if not writes.month_folders(spark, silver):
        return spark.createDataFrame([], "year int, month int, path string, bytes bigint")
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(silver)
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "path",
            F.col("length").alias("bytes"),
        )
    )


def _write(rows: DataFrame, path: str, order: tuple[str, ...]) -> None:
    writer = rows.sortWithinPartitions(*PARTITION_COLUMNS, *order).write.option("compression", "snappy")
    writer.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(*PARTITION_COLUMNS).parquet(path)


def _rows_by_month(spark: SparkSession, path: str) -> dict[tuple[int, int], int]:
    """Rows of each month folder, from the files' footers."""
    if not writes.month_folders(spark, path):
        return {}
    rows = spark.read.schema(SILVER_SCHEMA).parquet(path)
    return {(r["year"], r["month"]): r["count"] for r in rows.groupBy("year", "month").count().collect()}


def publish_silver(spark: SparkSession, staged: Staged, months: Iterable[tuple[int, int]] | None = None) -> None:
    """Move staged months into Silver: all of them, or only ``months``."""
    for month in set(staged.rows) - set(staged.rows if months is None else months):
        fs, folder = file_system(spark, f"{staged.write.data}/{Period(*month).partition}")
        fs.delete(folder, True)
    writes.commit(spark, staged.write)


def write_silver(df: DataFrame, path: str, replace: writes.Replace, job: str = "write", file_bytes: int = FILE_BYTES) -> dict[tuple[int, int], int]:
    """Stage and publish Silver rows; the rows written by month. Without rows, only a table is replaced."""
    staged = stage_silver(df, path, replace, job, file_bytes=file_bytes)
    publish_silver(df.sparkSession, staged)
    return staged.rows


def read_period(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Only the Silver rows of one month; no other folder is listed or read."""
    partition = f"{path.rstrip('/')}/{period.partition}"
    if not path_exists(spark, partition):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).option("basePath", path).parquet(partition).select(*SILVER_COLUMNS)


def station_records(spark: SparkSession, path: str, stations: list[str]) -> tuple[DataFrame, float]:
    """All rows of a few stations, and the share of Silver's rows that was read to find them.

    Files are ordered by station, so Parquet's statistics let the reader skip the pages, and mostly the files,
    that cannot hold one. Ids must match exactly; unknown ones give no rows.
    """
    checkpoint_root(spark)
    found = read_silver(spark, path).where(F.col("station_id").isin(stations))
    records = found.checkpoint()
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    read = sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
    return records, read / max(read_silver(spark, path).count(), 1)


def in_months(periods) -> "F.Column":
    """Rows of the given months, as a predicate on the partition columns alone.

    Spark evaluates it against the directory names when it plans the scan, so only those months'
    files are listed and read. ``periods`` holds ``Period`` values or (year, month) pairs.
    """
    keys = sorted({(p.year * 100 + p.month) if isinstance(p, Period) else (p[0] * 100 + p[1]) for p in periods})
    return (F.col("year") * 100 + F.col("month")).isin(keys)


def has_period(spark: SparkSession, path: str, period: Period) -> bool:
    """Whether Silver holds the month: some row is readable and no write has yet to bring it in."""
    if (period.year, period.month) in writes.half_moved_months(spark, path):
        return False
    return not read_period(spark, path, period).select(*PARTITION_COLUMNS).isEmpty()


def write_gold(df: DataFrame, path: str, keys: tuple[str, ...] = ()) -> None:
    """Replace one Gold table whole, as one file sorted by ``keys``.

    Gold tables are bounded by the calendar (years, months and elements), never by the data
    volume, so a single sorted file is both cheap to write and convenient to read.
    """
    out = df.repartition(1)
    if keys:
        out = out.sortWithinPartitions(*keys)
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def read_gold(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMAS[name]).parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Replace the quarantine table of rejected raw rows, partitioned by the reason they failed.

    Partitioning by reason lets an inspection of one rule read only that rule's rows. Rows of a reason
    are gathered into few files first, split where a reason has many.
    """
    rows = rejected.hint("rebalance", "reason")
    rows.write.mode("overwrite").option("compression", "snappy").partitionBy("reason").parquet(path)


QUARANTINE_SCHEMA = StructType([StructField("file_path", StringType()), *BRONZE_SCHEMA.fields, StructField("reason", StringType())])


def read_quarantine(spark: SparkSession, path: str, schema: StructType = QUARANTINE_SCHEMA) -> DataFrame:
    """The quarantined rows with their reason, which the partition layout puts last; none when nothing was rejected."""
    return spark.read.schema(schema).parquet(path)
