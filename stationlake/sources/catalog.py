"""Expose Silver and Gold to SQL by name.

Tables are registered as external Parquet tables over the lake's folders, so dropping or
re-registering an entry never touches data. Silver is registered with its year and month
partitions and its partitions are recovered from the directory layout, so a month written
after the first registration becomes visible at the next one. The session catalog is the
process's own unless the session is configured with a shared metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.model import GOLD_SCHEMAS, GOLD_TABLES, SILVER_SCHEMA, SILVER_TABLE, Lake, Period

_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*"


def _check_name(name: str) -> str:
    import re

    if not re.fullmatch(_IDENTIFIER, name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def register_tables(spark: SparkSession, lake: Lake, database: str) -> DataFrame:
    """Register Silver and the three Gold tables in ``database`` and return each table's SQL row count."""
    db = _check_name(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{_quote_path(lake.catalog)}/{db}.db'")

    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{SILVER_TABLE}`")
    spark.sql(
        f"CREATE TABLE `{db}`.`{SILVER_TABLE}` ({_ddl(SILVER_SCHEMA)}) USING parquet "
        f"PARTITIONED BY (year, month) LOCATION '{_quote_path(lake.silver)}'"
    )
    spark.catalog.recoverPartitions(f"{db}.{SILVER_TABLE}")

    for name in GOLD_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.sql(
            f"CREATE TABLE `{db}`.`{name}` ({_ddl(GOLD_SCHEMAS[name])}) USING parquet "
            f"LOCATION '{_quote_path(lake.gold_table(name))}'"
        )
    return table_row_counts(spark, db)


def refresh_registration(spark: SparkSession, database: str) -> None:
    """Make newly written Silver partitions and rewritten Gold files visible to SQL."""
    db = _check_name(database)
    spark.catalog.recoverPartitions(f"{db}.{SILVER_TABLE}")
    for name in (SILVER_TABLE, *GOLD_TABLES):
        spark.catalog.refreshTable(f"{db}.{name}")


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per registered table with the row count a SQL ``count(*)`` over its name returns."""
    db = _check_name(database)
    parts = [
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM `{db}`.`{name}`"
        for name in (SILVER_TABLE, *GOLD_TABLES)
    ]
    return spark.sql(" UNION ALL ".join(parts))


def observation_counts(spark: SparkSession, database: str) -> dict[str, int]:
    """How many observations each registered table stands for, asked through SQL: Silver's rows and the sums of Gold's counts."""
    db = _check_name(database)
    counted = {SILVER_TABLE: "count(*)"} | {
        name: f"coalesce(sum({'total_records' if name == 'station_coverage' else 'record_count'}), 0)" for name in GOLD_TABLES
    }
    return {name: int(spark.sql(f"SELECT {count} FROM `{db}`.`{name}`").first()[0]) for name, count in counted.items()}


def month_count(spark: SparkSession, database: str, period: Period) -> DataFrame:
    """Count one month of Silver through SQL; the filter on the partition columns prunes every other month."""
    db = _check_name(database)
    return spark.sql(
        f"SELECT count(*) AS row_count FROM `{db}`.`{SILVER_TABLE}` WHERE year = :year AND month = :month",
        args={"year": period.year, "month": period.month},
    ).select(F.col("row_count").cast("long"))
