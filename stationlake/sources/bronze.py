"""Scans of delivered headerless CSV files.

Files are read as lines and split into a fixed positional schema of eight text fields;
nothing is inferred. Malformed lines never fail the scan: short lines are padded with nulls,
extra fields are ignored and an unreadable value becomes null. History file names end in
``.csvNNN``, so whole prefixes are read rather than a ``*.csv`` glob.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.parsing import blank_to_null, parse_int
from stationlake.model import RAW_FIELDS, Period
from stationlake.session import session_settings
from stationlake.sources.storage import path_exists

# Options for lines with quotes: RFC 4180 quoting (a doubled quote inside quotes is a quote), and never abort on a bad line.
CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}

# Small delivery files (a few hundred KB each) are packed into one read task up to
# maxPartitionBytes; a low open cost lets Spark put more of them in one task. Spark reads this
# from the session when it plans a scan, so jobs apply it with ``packed_small_files``.
SMALL_FILE_OPEN_COST = str(1024 * 1024)


def packed_small_files(spark: SparkSession):
    """Settings block under which delivery scans pack many small files into each read task."""
    return session_settings(spark, **{"spark.sql.files.openCostInBytes": SMALL_FILE_OPEN_COST})


def file_path() -> Column:
    """The path of a row's file as it is written on disk; Spark reports it with URL escapes, which few paths need."""
    path = F.col("_metadata.file_path")
    return F.when(F.contains(path, F.lit("%")), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read every delivery file under ``path`` as text fields, plus the file each line came from.

    Lines without a quote, nearly all, are split at their commas, in a fraction of the CSV parser's time; the
    others go through that parser. Both give the same fields: empty ones are null, and blank lines are no rows.
    """
    line = F.col("value")
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .where(line.rlike(r"[^\x00-\x20]"))
        .select(file_path().alias("file_path"), line.alias("line"), F.split(line, ",", len(RAW_FIELDS) + 1).alias("parts"))
    )
    split = F.struct(*(blank_to_null(F.get("parts", F.lit(i))).alias(name) for i, name in enumerate(RAW_FIELDS)))
    parsed = F.from_csv("line", ", ".join(f"{name} string" for name in RAW_FIELDS), CSV_OPTIONS)
    fields = F.when(F.contains("line", F.lit('"')), parsed).otherwise(split)
    return lines.select("file_path", fields.alias("fields")).select("file_path", *(F.col(f"fields.{name}").alias(name) for name in RAW_FIELDS))


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read just these delivery files; characters that would make a path a pattern are taken as they are."""
    return read_bronze(spark, [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths])


#: What a listing of files tells; their content is never read.
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def scan_deliveries(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Delivery lines with the reading typed as a 32-bit integer, or null when it is not one.

    ``file_path`` is given relative to ``relative_to`` when that prefix is passed, so that a
    file's name reads the same wherever the lake is mounted.
    """
    raw = read_bronze(spark, path)
    path_col = F.col("file_path")
    if relative_to is not None:
        # The scan reports qualified URIs; cut everything up to the root's own path.
        root = _path_part(spark, relative_to).rstrip("/") + "/"
        at = F.instr(path_col, root)
        path_col = F.when(at > 0, F.substr(path_col, at + len(root))).otherwise(path_col)
    return raw.select(
        path_col.alias("file_path"),
        *[parse_int("value").alias("value") if name == "value" else F.col(name) for name in RAW_FIELDS],
    )


# A landing file key: landing/YYYY/MM/<file>; and the same for a landing folder of any name.
LANDING_FOLDER = r"(^|/)landing/([0-9]{4})/([0-9]{2})/[^/]+$"
MONTH_FOLDER = r"(^|/)([0-9]{4})/([0-9]{2})/[^/]+$"


def with_folder_month(raw: DataFrame, path_col: str = "file_path", pattern: str = LANDING_FOLDER) -> DataFrame:
    """Add the year and month of each row's landing folder as integers; null outside such a folder.

    Rows read from a landing folder itself pass ``MONTH_FOLDER``, so that its name does not matter.
    """
    end = F.substring_index(path_col, "/", -4)  # all that a pattern looks at; a search of the whole path takes longer
    return raw.withColumns(
        {
            "folder_year": F.regexp_extract(end, pattern, 2).try_cast("int"),
            "folder_month": F.regexp_extract(end, pattern, 3).try_cast("int"),
        }
    )


def landing_month_path(landing_root: str, period: Period) -> str:
    return f"{landing_root.rstrip('/')}/{period.folder}"


def read_landing(spark: SparkSession, landing_root: str, period: Period) -> DataFrame | None:
    """Read only one month's landing folder, ``<root>/YYYY/MM/``; None when that folder is absent."""
    path = landing_month_path(landing_root, period)
    if not path_exists(spark, path):
        return None
    return read_bronze(spark, path)


def _path_part(spark: SparkSession, path: str) -> str:
    """The path component of a location, without scheme or authority."""
    return str(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath())

