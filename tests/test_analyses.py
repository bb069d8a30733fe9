"""Analyses without reference SQL, checked against brute force on built rows or the exact answer."""

from __future__ import annotations

import datetime as dt
import pathlib
import random
import shutil
from collections import defaultdict

from pyspark.sql import functions as F

from compare import assert_same
from conftest import tables
from stationlake.model import SILVER_SCHEMA
from stationlake.operators import approx, climate, models, quality
from stationlake.plans import reports
from stationlake.sources.tables import read_table


def silver_rows(spark, rows):
    """Build Silver rows from (station, date, element, value)."""
    full = [
        (s, d, e, v, None, None, None, None, s[:2] if s else None, d.year, d.month) for s, d, e, v in rows
    ]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_approx_station_counts_are_within_tolerance(spark):
    silver = read_table(spark, tables("sf0.1"), "obs_silver")
    got = {(r["year"], r["month"]): (r["approx_stations"], r["rows"]) for r in approx.approx_active_stations(silver).collect()}
    exact = {
        (r["year"], r["month"]): (r["s"], r["n"])
        for r in silver.where("station_id IS NOT NULL").groupBy("year", "month")
        .agg(F.count_distinct("station_id").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    within = 0
    for key, (est, rows) in got.items():
        true, n = exact[key]
        assert rows == n
        if true < 100:
            assert est == true
        assert abs(est - true) <= 0.15 * true
        within += abs(est - true) <= 0.05 * true
    assert within >= 0.95 * len(got)


def test_approx_station_counts_exact_on_many_stations(spark):
    # 20,000 made-up station ids in one month: the estimate stays within 5%.
    rows = [(f"XX{i:09d}", dt.date(2020, 1, 1 + i % 28), "TMAX", 1) for i in range(20000)]
    got = approx.approx_active_stations(silver_rows(spark, rows)).first()
    assert abs(got["approx_stations"] - 20000) <= 0.05 * 20000


def test_approx_quantiles_are_within_rank_error(spark):
    silver = read_table(spark, tables("sf0.01"), "obs_silver")
    values = defaultdict(list)
    for r in silver.where("element IN ('TMAX', 'TMIN')").select("year", "element", "value").collect():
        values[(r["year"], r["element"])].append(r["value"] / 10.0)
    for r in approx.approx_temperature_quantiles(silver).collect():
        vals = sorted(values[(r["year"], r["element"])])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.1, "p10_c"), (0.5, "p50_c"), (0.9, "p90_c")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_forecast_extends_an_exact_linear_trend(spark):
    # A made-up country warming by exactly 0.2 C a year; another reporting a single year.
    rows = []
    for year in range(2010, 2016):
        for day in range(1, 4):
            rows.append(("AAX00000001", dt.date(year, 7, day), "TMAX", 200 + 2 * (year - 2010)))
    rows.append(("BBX00000001", dt.date(2015, 7, 1), "TMAX", 150))
    out = {r["country_code"]: r for r in models.annual_temperature_forecast(silver_rows(spark, rows)).collect()}
    a = out["AA"]
    assert (a["years"], a["last_year"], a["forecast_year"]) == (6, 2015, 2016)
    assert abs(a["slope_c_per_year"] - 0.2) < 1e-9
    assert abs(a["forecast_mean_c"] - 21.2) < 1e-9
    assert out["BB"]["forecast_mean_c"] == 15.0 and out["BB"]["slope_c_per_year"] is None


def test_forecast_beats_persistence_on_held_out_year(spark):
    """Hold out the last year of Silver: the trend forecast should not be far worse than last year's mean."""
    silver = read_table(spark, tables("sf0.1"), "obs_silver").where("year <= 2019")
    train = silver.where("year <= 2018")
    held = {
        (r["country_code"], r["element"]): r["m"]
        for r in silver.where("year = 2019 AND country_code IS NOT NULL AND element IN ('TMAX', 'TMIN')")
        .groupBy("country_code", "element")
        .agg((F.sum("value") / (F.count(F.lit(1)) * 10.0)).alias("m"))
        .collect()
    }
    errors_trend, errors_last = [], []
    for r in models.annual_temperature_forecast(train).collect():
        key = (r["country_code"], r["element"])
        if key in held and r["last_year"] == 2018 and r["years"] >= 5:
            errors_trend.append(abs(r["forecast_mean_c"] - held[key]))
            errors_last.append(abs(r["last_mean_c"] - held[key]))
    assert errors_trend
    assert sum(errors_trend) / len(errors_trend) <= 1.5 * sum(errors_last) / len(errors_last)


def test_clusters_separate_distinct_climates(spark):
    # Made-up stations: three hot and wet, three cold and dry, with every month reported.
    rng = random.Random(3)
    rows = []
    for s, (t, p) in enumerate([(300, 80)] * 3 + [(-100, 5)] * 3):
        sid = f"ZZX{s:08d}"
        for month in range(1, 13):
            for day in (1, 15):
                d = dt.date(2019, month, day)
                rows += [(sid, d, "TMAX", t + rng.randint(-5, 5)), (sid, d, "TMIN", t - 80), (sid, d, "PRCP", p)]
    out = {r["station_id"]: r["cluster"] for r in models.station_climate_clusters(silver_rows(spark, rows), k=2).collect()}
    assert len(out) == 6
    hot = {out[f"ZZX{s:08d}"] for s in range(3)}
    cold = {out[f"ZZX{s:08d}"] for s in range(3, 6)}
    assert len(hot) == 1 and len(cold) == 1 and hot != cold


def test_cluster_report_covers_every_station(spark):
    folder = tables("sf0.01")
    out = reports.station_climate_clusters(spark, folder)
    profiles = models.climate_profiles(read_table(spark, folder, "obs_silver"))
    assert out.count() == profiles.count() > 0
    assert out.where("distance < 0 OR (cluster IS NULL) <> (reason IS NOT NULL) OR NOT settled").count() == 0
    assert out.where("cluster IS NOT NULL").count() > 0
    assert out.where("mean_tmax_c < -90 OR mean_tmin_c < -90 OR mean_prcp_mm < 0").count() == 0  # no sentinel in a profile


def test_forecast_with_a_year_held_in_part(spark):
    # Made-up readings: the same warm and cold months every year; the last year holds only the cold ones.
    rows = [("AAX00000001", dt.date(y, m, 1), e, 200 if 4 < m < 11 else 0) for y in range(2010, 2021) for m in range(1, 13) for e in ("TMAX",) if y < 2020 or m < 4]
    rows.append(("AAX00000001", dt.date(2020, 1, 2), "TMAX", -9999))
    out = models.annual_temperature_forecast(silver_rows(spark, rows)).first()
    assert abs(out["forecast_mean_c"] - 10.0) < 1e-9 and out["forecast_year"] == 2021


def test_anomaly_join_has_one_row_per_day_and_reading(spark):
    # One made-up station delivers the same readings thousands of times.
    rows = [("AAX00000001", dt.date(2019, 1, d), "TMAX", 500 if d == 31 else d % 3) for d in range(1, 32)] * 100
    out = quality.temperature_anomalies(silver_rows(spark, rows))
    assert out.count() == 100 and out.distinct().count() == 1


def test_heat_waves_end_at_a_missing_day(spark):
    first = dt.date(2020, 7, 1)
    usual = [("XX1", dt.date(year, 7, day), "TMAX", 200) for year in range(2010, 2016) for day in range(1, 32)]
    hot = [("XX1", first + dt.timedelta(i), "TMAX", 300 + i) for i in (0, 1, 2, 4, 5, 10, 11, 12, 13)]
    rare = [("XX2", first + dt.timedelta(i), "TMAX", 100 + i) for i in range(20)]
    odd = [(None, first, "TMAX", 400), ("XX1", first + dt.timedelta(3), "TMAX", -9999), ("XX1", first, "TMAX", 250)]
    found = climate.heat_waves(silver_rows(spark, usual + hot + rare + odd)).orderBy("first_day").collect()
    assert [tuple(r) for r in found] == [
        ("XX1", first, dt.date(2020, 7, 3), 3, 30.2, 30.3),
        ("XX1", dt.date(2020, 7, 11), dt.date(2020, 7, 14), 4, 31.3, 44.6),
    ]


def test_heat_waves_match_reference_sql(spark, workdir):
    # Made-up daily readings that drift from day to day, so that hot days follow each other.
    rng, rows = random.Random(4), []
    for station in ("XX1", "XX2", "XX3"):
        high = 200
        for i in range(1500):
            high = round(200 + 0.8 * (high - 200) + rng.gauss(0, 30))
            if rng.random() > 0.03:
                rows += [(station, dt.date(2015, 1, 1) + dt.timedelta(i), "TMAX", high - rng.choice((0, 0, 5)))] * rng.choice((1, 1, 2))
    silver_rows(spark, rows).coalesce(1).write.parquet(f"{workdir}/lake")
    (part,) = pathlib.Path(workdir, "lake").glob("*.parquet")
    shutil.copy(part, f"{workdir}/obs_silver.parquet")
    found = climate.heat_waves(read_table(spark, workdir, "obs_silver"))
    assert found.count() > 20
    assert_same(found, workdir, "heat_waves")
