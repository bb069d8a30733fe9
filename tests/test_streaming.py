"""Streaming jobs equal their batch counterparts and survive restarts without double counting."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import tables
from stationlake.model import SILVER_COLUMNS, Lake, YearRange
from stationlake.operators import clean, gold
from stationlake.sources.silver import read_silver, write_silver
from stationlake.sources.tables import read_table
from stationlake.streaming import aggregates
from stationlake.streaming.aggregates import (
    current_drop_reason_counts,
    current_monthly_precipitation,
    start_drop_reason_counts,
    start_monthly_precipitation,
)
from stationlake.streaming.ingest import start_landing_ingest


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("batches", [2, 20])
def test_streaming_precipitation_survives_a_restart(spark, workdir, monkeypatch, batches):
    """With few batches to a snapshot, the table comes from the last one and what followed."""
    monkeypatch.setattr(aggregates, "SNAPSHOT_BATCHES", batches)
    silver = read_table(spark, tables("sf0.01"), "obs_silver").select(*SILVER_COLUMNS)
    inbox, state = f"{workdir}/inbox", f"{workdir}/state"
    first, second = silver.randomSplit([0.5, 0.5], seed=5)
    first.repartition(4).write.parquet(f"{inbox}/a")
    source = spark.readStream.schema(silver.schema).option("maxFilesPerTrigger", "1").parquet(f"{inbox}/*")
    start_monthly_precipitation(source, state).awaitTermination()
    second.repartition(4).write.parquet(f"{inbox}/b")
    source = spark.readStream.schema(silver.schema).option("maxFilesPerTrigger", "3").parquet(f"{inbox}/*")
    start_monthly_precipitation(source, state).awaitTermination()
    expected = gold.monthly_precipitation(gold.as_observations(silver))
    assert rows_of(current_monthly_precipitation(spark, state)) == rows_of(expected)
    if batches == 2:  # older batches are no longer read
        shutil.rmtree(f"{state}/totals/group=0")
        assert rows_of(current_monthly_precipitation(spark, state)) == rows_of(expected)


def test_streaming_drop_reasons_equal_the_batch_counts(spark, workdir):
    raw = read_table(spark, tables("sf0.01"), "obs_bronze")
    inbox, state = f"{workdir}/inbox", f"{workdir}/state"
    raw.repartition(5).write.parquet(inbox)
    source = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "2").parquet(inbox)
    start_drop_reason_counts(source, YearRange(2010, 2019), state).awaitTermination()
    got = rows_of(current_drop_reason_counts(spark, state))
    assert got == rows_of(clean.drop_reason_counts(raw, YearRange(2010, 2019)))
    assert len(got) == 6


def _write(root, key, lines):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_landing_ingest_adds_each_file_once_across_restarts(spark, workdir):
    lake = Lake(workdir)
    # Made-up Silver history and made-up deliveries; one row arrives a month late.
    base = spark.createDataFrame(
        [("USW00000001", None, "TMAX", 10, None, None, None, None, "US", 2022, 1)],
        "station_id string, obs_date date, element string, value int, m_flag string, q_flag string, "
        "s_flag string, obs_time string, country_code string, year int, month int",
    ).withColumn("obs_date", F.to_date(F.lit("2022-01-05")))
    write_silver(base, lake.silver, replace="table")
    _write(workdir, "landing/2022/01/2022.csv000", ["USW00000001,20220106,TMAX,11,,,W,", "USW00000001,20211231,TMAX,9,,,W,"])
    _write(workdir, "landing/2022/02/2022.csv000", ["USW00000001,20220201,PRCP,3,,,W,", "USW00000001,20220201,PRCP,3,,,W,"])
    checkpoint = f"{workdir}/_state/ingest"
    start_landing_ingest(spark, lake, checkpoint, max_files_per_trigger=1).awaitTermination()
    _write(workdir, "landing/2022/02/2022.csv001", ["CAW00000002,20220202,SNOW,7,,,C,", "CAW00000002,20220202,SNOW,7,,X,C,"])
    start_landing_ingest(spark, lake, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_landing_ingest(spark, lake, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = [(r["obs_date"].isoformat(), r["element"], r["value"]) for r in read_silver(spark, lake.silver).collect()]
    assert sorted(got) == sorted(
        [("2022-01-05", "TMAX", 10), ("2022-01-06", "TMAX", 11), ("2022-02-01", "PRCP", 3), ("2022-02-01", "PRCP", 3),
         ("2022-02-02", "SNOW", 7)]
    )


def _silver_values(spark, lake):
    return sorted(r["value"] for r in read_silver(spark, lake.silver).collect())


def test_ingest_keeps_corrections_and_takes_old_files(spark, workdir):
    lake, checkpoint = Lake(workdir), f"{workdir}/_state/ingest"
    _write(workdir, "landing/2022/01/2022.csv000", [f"USW00000001,20220106,TMAX,{v},,,W," for v in (1, 2, 3)])
    start_landing_ingest(spark, lake, checkpoint).awaitTermination()
    write_silver(read_silver(spark, lake.silver).where("value = 1"), lake.silver, replace="partitions")  # a correction
    _write(workdir, "landing/2022/01/2022.csv001", ["USW00000001,20220107,TMAX,9,,,W,"])
    os.utime(f"{workdir}/landing/2022/01/2022.csv001", (1, 1))
    start_landing_ingest(spark, lake, checkpoint).awaitTermination()
    assert _silver_values(spark, lake) == [1, 9]
