"""Lake scenarios on a temporary lake: backfill, monthly loads, reruns, corrections and SQL access."""

from __future__ import annotations

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from stationlake.model import Lake, Period, YearRange
from stationlake.plans import jobs
from stationlake.sources import catalog
from stationlake.sources.silver import has_period, read_silver

# Made-up history deliveries, one headerless CSV file per year (names end in .csvNNN).
HISTORY = {
    "history/2019/2019.csv000": [
        "USW00000001,20190101,TMAX,100,,,W,0700",
        "USW00000001,20190102,TMAX,205,,,W,0700",
        "USW00000001,20190102,TMAX,205,,,W,0700",
        'CAW00000002,20190101,TMIN,-55,,"",C,',
        "USW00000001,20190101,PRCP,25,,,W,",
        "CAW00000002,20190131,PRCP,0,T,,C,",
        "CAW00000002,20190131,SNOW,30,,,C,",
        "GMW00000003,20191231,PRCP,7",
        ",20190101,PRCP,10,,,W,",
        "USW00000001,20190103,TMAX,999,,X,W,",
        "USW00000001,20190104,TMAX,120,, ,W,",
        "USW00000001,20190105,TMAX,,,,W,",
        "USW00000001,20190106,TMAX,12.5,,,W,",
        "USW00000001,20190231,TMAX,50,,,W,",
        "USW00000001,20091231,TMAX,50,,,W,",
        "USW00000001,20190107,SNWD,50,,,W,",
        "USW00000001,20190108,tmax,50,,,W,",
        "ID,DATE,ELEMENT,VALUE,M,Q,S,TIME",
    ],
    "history/2010/2010.csv001": ["GMW00000003,20100101,TMIN,-1,,,E,,extra"],
}

# Made-up monthly deliveries; February 2020 holds one late January row.
LANDING = {
    "landing/2020/02/2020.csv000": [
        "USW00000001,20200229,TMAX,50,,,W,",
        "USW00000001,20200201,PRCP,3,,,W,",
        "USW00000001,20200131,PRCP,9,,,W,",
    ],
    "landing/2020/03/2020.csv000": ["USW00000001,20200301,TMAX,11,,Q,W,"],
    "landing/2019/01/2019.csv000": ["USW00000001,20190101,TMAX,101,,,W,"],
}


def write_files(root: str, files: dict[str, list[str]]) -> None:
    for key, lines in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def lake(spark, workdir):
    lake = Lake(workdir)
    write_files(workdir, {**HISTORY, **LANDING})
    report = jobs.load_history(spark, lake.history, lake.silver, YearRange(2010, 2019))
    assert (report.raw_rows, report.kept_rows) == (19, 10)
    return lake


def month_counts(spark, lake):
    rows = read_silver(spark, lake.silver).groupBy("year", "month").count().collect()
    return {(r["year"], r["month"]): r["count"] for r in rows}


def test_backfill_writes_one_partition_per_month(spark, lake):
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 8, (2019, 12): 1}
    names = sorted(n for n in os.listdir(lake.silver) if not n.startswith(("_", ".")))
    assert names == ["year=2010", "year=2019"]
    assert sorted(os.listdir(os.path.join(lake.silver, "year=2019"))) == ["month=1", "month=12"]


def test_backfill_replaces_the_whole_table(spark, lake):
    jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 2))
    jobs.load_history(spark, lake.history, lake.silver, YearRange(2019, 2019))
    assert month_counts(spark, lake) == {(2019, 1): 8, (2019, 12): 1}


def test_backfill_with_no_kept_rows_fails_and_keeps_silver(spark, lake):
    with pytest.raises(jobs.NoRowsKept):
        jobs.load_history(spark, lake.history, lake.silver, YearRange(2000, 2001))
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 8, (2019, 12): 1}


def test_failed_backfill_leaves_gold_alone(spark, lake):
    jobs.refresh_gold(spark, lake.silver, lake.gold)
    files = sorted(str(f) for f in pathlib.Path(lake.gold).rglob("*.parquet"))
    with pytest.raises(jobs.NoRowsKept):
        jobs.run_backfill(spark, lake, YearRange(2000, 2001))
    assert files and sorted(str(f) for f in pathlib.Path(lake.gold).rglob("*.parquet")) == files


def test_monthly_load_adds_only_its_month(spark, lake):
    report = jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 2))
    assert (report.status, report.raw_rows, report.kept_rows) == ("loaded", 3, 2)
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 8, (2019, 12): 1, (2020, 2): 2}


def test_monthly_rerun_skips_and_changes_nothing(spark, lake):
    jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 2))
    before = sorted(map(tuple, read_silver(spark, lake.silver).collect()), key=repr)
    again = jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 2))
    assert again.status == "skipped"
    assert sorted(map(tuple, read_silver(spark, lake.silver).collect()), key=repr) == before


def test_month_without_kept_rows_changes_nothing(spark, lake):
    report = jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 3))
    assert (report.status, report.kept_rows) == ("empty", 0)
    missing = jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 5))
    assert missing.status == "empty"
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 8, (2019, 12): 1}


def test_correction_replaces_one_month(spark, lake):
    report = jobs.correct_month(spark, lake.landing, lake.silver, Period(2019, 1))
    assert report.kept_rows == 1
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 1, (2019, 12): 1}
    jobs.correct_month(spark, lake.landing, lake.silver, Period(2019, 1))
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 1, (2019, 12): 1}


def test_correction_without_kept_rows_fails_and_keeps_silver(spark, lake):
    with pytest.raises(jobs.NoRowsKept):
        jobs.correct_month(spark, lake.landing, lake.silver, Period(2020, 3))
    with pytest.raises(jobs.NoRowsKept):
        jobs.correct_month(spark, lake.landing, lake.silver, Period(2021, 3))
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 8, (2019, 12): 1}


def test_marker_or_debris_does_not_count_as_loaded(spark, lake):
    month = os.path.join(lake.silver, "year=2020", "month=2")
    os.makedirs(os.path.join(month, "_temporary", "0"))
    open(os.path.join(month, "_SUCCESS"), "w").close()
    open(os.path.join(month, "part-00000-empty.snappy.parquet"), "wb").close()
    assert not has_period(spark, lake.silver, Period(2020, 2))
    report = jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 2))
    assert report.status == "loaded"
    assert month_counts(spark, lake)[(2020, 2)] == 2
    assert "_SUCCESS" not in os.listdir(month)


def test_catch_up_loads_every_missing_month(spark, lake):
    added = {(r["year"], r["month"]): r["kept_rows"] for r in jobs.catch_up_months(spark, lake.landing, lake.silver).collect()}
    assert added == {(2020, 2): 2, (2020, 3): 0}
    assert month_counts(spark, lake) == {(2010, 1): 1, (2019, 1): 8, (2019, 12): 1, (2020, 2): 2}


def test_monthly_run_refreshes_gold_even_when_skipped(spark, lake):
    first = jobs.run_month(spark, lake, Period(2020, 2)).first().asDict()
    second = jobs.run_month(spark, lake, Period(2020, 2)).first().asDict()
    assert first["status"] == "loaded" and second["status"] == "skipped"
    assert first["silver_rows"] == second["silver_rows"] == 12
    assert (second["temperature_rows"], second["precipitation_rows"], second["coverage_rows"]) == (4, 4, 3)


def test_period_rejects_months_outside_the_calendar():
    for bad in (0, 13, -1):
        with pytest.raises(ValueError):
            Period(2020, bad)
    assert Period(2020, 1).previous() == Period(2019, 12)


def test_gold_refresh_of_an_empty_silver_gives_empty_tables(spark, workdir):
    lake = Lake(workdir)
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_gold(spark, lake.silver, lake.gold).collect()}
    assert counts == {"annual_temperature_trends": 0, "monthly_precipitation": 0, "station_coverage": 0}


def test_sql_sees_months_after_reregistration_and_prunes_partitions(spark, lake):
    jobs.refresh_gold(spark, lake.silver, lake.gold)
    db = "lake_" + os.path.basename(lake.root).replace("-", "_")
    counts = {r["table_name"]: r["row_count"] for r in catalog.register_tables(spark, lake, db).collect()}
    assert counts["silver_noaa_observations"] == 10
    assert catalog.month_count(spark, db, Period(2019, 1)).first()["row_count"] == 8
    jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 2))
    catalog.register_tables(spark, lake, db)
    assert catalog.month_count(spark, db, Period(2020, 2)).first()["row_count"] == 2
    assert catalog.month_count(spark, db, Period(2017, 8)).first()["row_count"] == 0
    plan = catalog.month_count(spark, db, Period(2019, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan


def test_small_files_are_packed_into_few_files_per_month(spark, workdir):
    lake = Lake(workdir)
    files = {
        f"history/2019/2019.csv{i:03d}": [f"USW{i:08d},201901{d:02d},TMAX,{d},,,W," for d in range(1, 29)]
        for i in range(40)
    }
    write_files(workdir, files)
    jobs.load_history(spark, lake.history, lake.silver, YearRange(2019, 2019))
    data_files = [n for n in os.listdir(os.path.join(lake.silver, "year=2019", "month=1")) if n.endswith(".parquet")]
    assert len(data_files) == 1
    assert read_silver(spark, lake.silver).where(F.col("month") == 1).count() == 40 * 28


def test_command_line_runs_a_monthly_job(spark, lake, capsys):
    from stationlake.__main__ import main

    assert main(["month", "--lake", lake.root, "--year", "2020", "--month", "2"]) == 0
    assert "loaded" in capsys.readouterr().out
    with pytest.raises(ValueError):
        main(["month", "--lake", lake.root, "--year", "2020", "--month", "13"])


def test_compaction_rewrites_only_months_with_small_files(spark, workdir):
    from stationlake.sources.tables import read_table

    from conftest import tables

    lake = Lake(workdir)
    silver = read_table(spark, tables("sf0.001"), "obs_silver")
    silver.where("year = 2019").repartition(6).write.partitionBy("year", "month").parquet(lake.silver)
    silver.where("year = 2018").coalesce(1).write.mode("append").partitionBy("year", "month").parquet(lake.silver)
    month = os.path.join(lake.silver, "year=2019", "month=1")
    open(os.path.join(month, "_SUCCESS"), "w").close()
    open(os.path.join(month, ".part-x.parquet.crc"), "w").close()
    listed = jobs.silver_files(spark, lake.silver).where("year = 2019 AND month = 1").count()
    assert listed == len([n for n in os.listdir(month) if n.endswith(".parquet") and not n.startswith((".", "_"))])
    before = sorted((tuple(r) for r in read_silver(spark, lake.silver).collect()), key=repr)
    report = {(r["year"], r["month"]): r for r in jobs.compact_silver(spark, lake.silver).collect()}
    assert {y for y, _ in report} == {2019}
    assert all(r["files_after"] == 1 for r in report.values())
    assert sorted((tuple(r) for r in read_silver(spark, lake.silver).collect()), key=repr) == before
    assert jobs.compact_silver(spark, lake.silver).count() == 0


def test_quarantine_holds_every_dropped_line_by_reason(spark, lake):
    from stationlake.sources.silver import read_quarantine

    jobs.quarantine_rejected(spark, lake.history, lake.quarantine, YearRange(2010, 2019))
    reasons = {r["reason"]: r["count"] for r in read_quarantine(spark, lake.quarantine).groupBy("reason").count().collect()}
    assert reasons == {"quality": 3, "missing_value": 2, "bad_date": 1, "out_of_range": 1, "other_element": 2}
    assert sorted(n for n in os.listdir(lake.quarantine) if n.startswith("reason=")) == sorted(f"reason={r}" for r in reasons)


def test_held_months_ignore_debris_only_months(spark, lake):
    month = os.path.join(lake.silver, "year=2020", "month=2")
    os.makedirs(os.path.join(month, "_temporary", "0"))
    open(os.path.join(month, "part-00000-empty.snappy.parquet"), "wb").close()
    held = jobs.held_months(spark, lake.silver, [Period(2019, 1), Period(2019, 12), Period(2020, 2), Period(2021, 1)])
    assert held == {(2019, 1), (2019, 12)}
