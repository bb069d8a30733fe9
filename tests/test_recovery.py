"""Silver survives damaged files, stopped writes and short ones; file counts follow month sizes."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from conftest import tables
from stationlake.__main__ import main
from stationlake.model import Lake, Period, YearRange
from stationlake.plans import jobs, summaries
from stationlake.plans.deliveries import loaded_file_counts
from stationlake.plans.requests import validate_requests
from stationlake.sources import silver as store
from stationlake.sources.bronze import read_bronze
from stationlake.sources.tables import read_table
from stationlake.streaming.ingest import start_landing_ingest


def deliver(root: str, month: str, lines: list[str], name: str = "a.csv000") -> None:
    os.makedirs(f"{root}/{month}", exist_ok=True)
    with open(f"{root}/{month}/{name}", "w", encoding="utf-8") as f:
        f.writelines(line + "\n" for line in lines)


def june(values) -> list[str]:
    """Made-up readings of June 2020."""
    return [f"USW00000001,20200605,TMAX,{v},,,W," for v in values]


def test_damaged_file_is_an_error_and_stays(spark, workdir):
    silver = f"{workdir}/silver"
    rows = read_table(spark, tables("sf0.001"), "obs_silver").where("year = 2019 and month < 3")
    rows.repartition(2).write.partitionBy("year", "month").parquet(silver)
    files = sorted(glob.glob(f"{silver}/year=2019/month=1/*.parquet"))
    open(f"{silver}/year=2019/month=1/part-empty.parquet", "wb").close()
    assert store.read_silver(spark, silver).count() == rows.count()
    with open(files[0], "r+b") as f:
        f.truncate(os.path.getsize(files[0]) // 2)
    for attempt in (
        lambda: store.read_silver(spark, silver).collect(),
        lambda: jobs.compact_silver(spark, silver),
        lambda: jobs.refresh_gold(spark, silver, f"{workdir}/gold"),
        lambda: store.has_period(spark, silver, Period(2019, 1)),
    ):
        with pytest.raises(Exception, match="(?i)parquet|footer|read"):
            attempt()
    assert [f for f in files if os.path.exists(f)] == files


class Stop(Exception):
    """A job ends here, as when its machine is lost."""


def values(spark, lake) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for r in store.read_silver(spark, lake.silver).collect():
        found.setdefault(r["month"], []).append(r["value"])
    return {month: sorted(v) for month, v in found.items()}


def test_each_file_enters_once_whoever_loads_it(spark, workdir):
    lake = Lake(workdir)
    deliver(lake.landing, "2020/06", june([1]))
    jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 6))
    deliver(lake.landing, "2020/06", june([2]), "late [1].csv001")
    deliver(lake.landing, "2020/07", ["USW00000001,20200705,TMAX,7,,,W,", "USW00000001,20200605,TMAX,8,,,W,"])
    first = jobs.load_new_files(spark, jobs.delivered_files(spark, lake.landing), lake.silver)
    assert (first.status, first.raw_rows, first.kept_rows) == ("loaded", 3, 2)
    assert jobs.load_new_files(spark, jobs.delivered_files(spark, lake.landing), lake.silver).status == "skipped"
    deliver(lake.landing, "2020/08", ["USW00000001,20200805,TMAX,9,,,W,"])
    start_landing_ingest(spark, lake, f"{lake.state}/landing").awaitTermination()
    assert values(spark, lake) == {6: [1, 2], 7: [7], 8: [9]}
    counts = {r["source_file"]: (r["loaded_by"], r["raw_rows"], r["kept_rows"]) for r in loaded_file_counts(spark, lake).collect()}
    assert counts == {
        "landing/2020/06/a.csv000": ("monthly", 1, 1), "landing/2020/06/late [1].csv001": ("monthly", 1, 1),
        "landing/2020/07/a.csv000": ("monthly", 2, 1), "landing/2020/08/a.csv000": ("stream", 1, 1),
    }


def test_files_are_counted_by_month_before_their_folders_are_looked_at(spark, workdir):
    lake = Lake(workdir)
    # Made-up lines: a date in the range, one before it, an impossible one and a failed reading.
    days = [("20190630", ""), ("20091231", ""), ("20190631", ""), ("20190701", "X")]
    deliver(lake.history, "2019", [f"USW00000001,{day},TMAX,1,,{flag},W," for day, flag in days])
    deliver(lake.landing, "2020/06", [*june([1, 2]), "USW00000001,20190605,TMAX,8,,,W,", "USW00000001,20200631,TMAX,8,,,W,"])
    jobs.load_history(spark, lake.history, lake.silver, YearRange(2010, 2019))
    jobs.load_month(spark, lake.landing, lake.silver, Period(2020, 6))
    counts = loaded_file_counts(spark, lake, YearRange(2010, 2019))
    assert {tuple(r) for r in counts.collect()} == {("history/2019/a.csv000", "history", 4, 1), ("landing/2020/06/a.csv000", "monthly", 4, 2)}
    below = counts._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [file_path")[-1].partition("\n")[2]
    assert "Relation" in below and "regexp_extract" not in below  # no row's path is searched for its folder


def test_gold_follows_changed_months_alone(spark, workdir, monkeypatch):
    lake = Lake(workdir)
    rows = read_table(spark, tables("sf0.001"), "obs_silver").where("year >= 2018")
    store.write_silver(rows, lake.silver, "table")
    assert {r["change"] for r in jobs.update_gold(spark, lake.silver, lake.gold).collect()} == {"new"}
    read, seen = summaries.read_silver, []
    monkeypatch.setattr(summaries, "read_silver", lambda *args: seen.append(args) or read(*args))
    assert {r["change"] for r in jobs.update_gold(spark, lake.silver, lake.gold).collect()} == {"same"}
    assert not seen  # nothing changed, so no row of Silver is read

    store.write_silver(rows.where("year = 2019 and month = 3").withColumn("value", store.F.col("value") + 1), lake.silver, "partitions")
    shutil.rmtree(f"{lake.silver}/year=2018")  # a year that is taken out of the lake
    summarized = []
    monkeypatch.setattr(jobs, "summarize", lambda silver, make=jobs.summarize: summarized.append(silver) or make(silver))
    changes = {(r["table_name"], r["year"], r["month"]): r["change"] for r in jobs.update_gold(spark, lake.silver, lake.gold).collect()}
    assert {(r["year"], r["month"]) for r in summarized[0].select("year", "month").distinct().collect()} == {(2019, 3)}
    assert changes["monthly_precipitation", 2019, 3] == "changed" and changes["monthly_precipitation", 2019, 4] == "same"
    jobs.refresh_gold(spark, lake.silver, f"{workdir}/full")
    for name in jobs.GOLD_TABLES:
        updated, full = (sorted(map(str, store.read_gold(spark, f"{root}/{name}", name).collect())) for root in (lake.gold, f"{workdir}/full"))
        assert updated == full and not any("year=2018" in row for row in updated)


def test_station_lookup_reads_little(spark, workdir):
    rows = spark.range(60_000).selectExpr(
        "concat('US', lpad(id % 600, 9, '0')) as station_id", "date'2020-06-01' as obs_date", "'TMAX' as element", "int(id) as value", "string(null) as m_flag",
        "string(null) as q_flag", "string(null) as s_flag", "string(null) as obs_time", "'US' as country_code", "2020 as year", "int(id % 2) + 6 as month",
    )
    store.write_silver(rows.checkpoint(), f"{workdir}/silver", "table")
    found, share = store.station_records(spark, f"{workdir}/silver", ["US000000007", "us000000007", "none"])
    assert found.count() == 100 and share < 0.1


def test_files_follow_the_size_of_each_month(spark, workdir):
    rows = read_table(spark, tables("sf0.01"), "obs_silver").withColumn("obs_time", store.F.expr("cast(rand(1) as string)"))
    large = rows.where("year = 2018").crossJoin(spark.range(6)).drop("id")
    large = large.withColumns({"year": store.F.lit(2019), "month": store.F.lit(1)})
    limit = 30_000
    rows = rows.where("year < 2019").unionByName(large).repartition(4).checkpoint()
    store.write_silver(rows, f"{workdir}/silver", "table", file_bytes=limit)
    for folder in glob.glob(f"{workdir}/silver/year=*/month=*"):
        sizes = [os.path.getsize(f) for f in glob.glob(f"{folder}/*.parquet")]
        if folder.endswith("year=2019/month=1"):
            assert len(sizes) > 2 and sum(s < limit / 4 for s in sizes) <= 1
        else:
            assert len(sizes) == 1


def test_file_names_and_landing_folders_of_any_name(spark, workdir):
    root = f"{workdir}/deliveries"
    deliver(root, "2020/06", june([1, 2]), "a b+c%20d.csv")
    assert read_bronze(spark, root).first()["file_path"].endswith("/a b+c%20d.csv")
    added = jobs.catch_up_months(spark, root, f"{workdir}/silver").collect()
    assert [tuple(r) for r in added] == [(2020, 6, 2, 2)]


def test_payload_must_be_one_object(spark):
    good = '{"year": 2020, "month": 6}'
    payloads = [good, f" {good} \n", f"{good} junk}}", f"{good} {good}", f"{good}, {good}", f"[{good}]", f"{good}]", f"{good}] {{}}", f"{good}}} {{"]
    rows = spark.createDataFrame([(i, "manual", p) for i, p in enumerate(payloads)], "request_id long, trigger string, payload string")
    found = validate_requests(rows.selectExpr("*", "timestamp'2020-07-02 06:00:00' as requested_at")).where("valid").collect()
    assert sorted(r["request_id"] for r in found) == [0, 1]


def test_nothing_rejected_gives_no_rows(spark, workdir):
    deliver(f"{workdir}/history", "2020", june([1]))
    jobs.quarantine_rejected(spark, f"{workdir}/history", f"{workdir}/quarantine", jobs.YearRange(2020, 2020))
    assert store.read_quarantine(spark, f"{workdir}/quarantine").count() == 0


def test_command_line_with_separate_places_and_catalog(spark, workdir, capsys):
    deliver(f"{workdir}/elsewhere", "2020/06", june([1, 2, "x"]))
    places = ["--lake", f"{workdir}/lake", "--landing", f"{workdir}/elsewhere", "--silver", f"{workdir}/s", "--gold", f"{workdir}/g"]
    month = ["--year", "2020", "--month", "6"]
    assert main(["load", *places, *month]) == 0
    assert "3 rows read, 2 kept, 1 dropped (33.33 %)" in capsys.readouterr().out and not os.path.exists(f"{workdir}/g")
    deliver(f"{workdir}/elsewhere", "2020/07", ["USW00000001,20200705,TMAX,3,,,W,"])
    name = "places_" + os.path.basename(workdir).replace("-", "_")
    assert main(["refresh", *places, "--database", name]) == 0
    assert main(["month", *places, "--year", "2020", "--month", "7", "--database", name]) == 0
    assert spark.sql(f"SELECT count(*) FROM {name}.silver_noaa_observations").first()[0] == 3


def test_command_line_applies_redeliveries_and_late_files(spark, workdir, capsys):
    deliver(f"{workdir}/landing", "2020/06", june([1, 2]))
    assert main(["month", "--lake", workdir, "--year", "2020", "--month", "6"]) == 0
    rows = [("redelivery/2020/06/a.csv000", "USW00000001", "20200605", "TMAX", v, None, None, "W", None, day) for v, day in (("7", 1), ("x", 2))]
    columns = "source_file string, station_id string, obs_date string, element string, value string, m_flag string, q_flag string, s_flag string, obs_time string, day int"
    again = spark.createDataFrame(rows, columns).selectExpr("* except (day)", "timestamp'2020-08-01' + make_interval(0, 0, 0, day) as delivered_at")
    again.write.parquet(f"{workdir}/again")
    assert main(["redeliver", "--lake", workdir, "--redelivered", f"{workdir}/again"]) == 0
    printed = capsys.readouterr().out
    assert "applied" in printed and "rejected" in printed
    deliver(f"{workdir}/landing", "2020/06", june([9]), "b.csv001")
    assert main(["late", "--lake", workdir]) == 0 and values(spark, Lake(workdir)) == {6: [7, 9]}
    assert main(["recover", "--lake", workdir]) == 0
    with pytest.raises(SystemExit, match="redelivered"):
        main(["redeliver", "--lake", workdir])
