"""Day-ordered analyses against brute force on random Silver rows with repeats, gaps and null stations."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest

from stationlake.model import SILVER_SCHEMA
from stationlake.operators import climate, quality, stations

ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW")


def random_rows(seed: int, n: int = 3000):
    """Made-up readings: four stations (one very busy), two years, sparse days, repeats and sentinels."""
    rng = random.Random(seed)
    start = dt.date(2019, 11, 1)
    rows = []
    for _ in range(n):
        station = rng.choice(["AAX00000001"] * 5 + ["BBX00000002", "CCX00000003", None])
        day = start + dt.timedelta(days=rng.randrange(0, 500))
        element = rng.choice(ELEMENTS)
        if element == "PRCP":
            value = rng.choice([0, 0, 0, 0, 3, 12, 250])
        elif element == "SNOW":
            value = rng.choice([0, 5, 30])
        else:
            value = rng.randint(-150, 350) if rng.random() > 0.01 else -9999
        row = (station, day, element, value, None, None, "W", None, station[:2] if station else None, day.year, day.month)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


@pytest.fixture(scope="module", params=[1, 2])
def data(spark, request):
    rows = random_rows(request.param)
    return rows, spark.createDataFrame(rows, SILVER_SCHEMA)


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


def test_rolling_precipitation(data):
    rows, silver = data
    daily = defaultdict(int)
    for s, d, e, v, *_ in rows:
        if e == "PRCP" and s is not None:
            daily[(s, d)] += v
    want = Counter()
    for (s, d) in daily:
        total = sum(t for (s2, d2), t in daily.items() if s2 == s and 0 <= (d - d2).days <= 29)
        want[(s, d, total / 10.0)] += 1
    assert as_set(climate.rolling_precipitation(silver, 30)) == want


def test_dry_spells(data):
    rows, silver = data
    days = defaultdict(list)
    for s, d, e, v, *_ in rows:
        if e == "PRCP" and s is not None:
            days[(s, d)].append(v)
    dry = sorted((s, d) for (s, d), vs in days.items() if all(v == 0 for v in vs))
    best = {}
    for s, d in dry:
        length, start = 1, d
        while (s, start - dt.timedelta(days=1)) in set(dry) and (start - dt.timedelta(days=1)).year == d.year:
            start -= dt.timedelta(days=1)
            length += 1
        key = (s, d.year)
        if key not in best or length > best[key][0] or (length == best[key][0] and start < best[key][1]):
            best[key] = (length, start)
    want = Counter((s, y, n, st) for (s, y), (n, st) in best.items())
    assert as_set(climate.dry_spell_lengths(silver)) == want


def test_reporting_gaps(data):
    rows, silver = data
    dates = defaultdict(set)
    for s, d, e, *_ in rows:
        if s is not None:
            dates[(s, e)].add(d)
    want = Counter()
    for (s, e), ds in dates.items():
        ordered = sorted(ds)
        for a, b in zip(ordered, ordered[1:]):
            gap = (b - a).days - 1
            if gap >= 30:
                want[(s, e, a + dt.timedelta(days=1), b - dt.timedelta(days=1), gap)] += 1
    assert as_set(stations.station_reporting_gaps(silver, 30)) == want


def test_hottest_days_keep_ties(data):
    rows, silver = data
    tmax = {}
    for s, d, e, v, *_ in rows:
        if e == "TMAX" and s is not None:
            tmax[(s, d)] = max(v, tmax.get((s, d), v))
    want = Counter()
    for (s, d), v in tmax.items():
        rank = 1 + sum(1 for (s2, d2), v2 in tmax.items() if d2.year == d.year and v2 > v)
        if rank <= 10:
            want[(d.year, rank, s, d, v / 10.0)] += 1
    assert as_set(climate.hottest_days(silver, 10)) == want


def test_daily_pivot(data):
    rows, silver = data
    hi, lo, keys = {}, {}, set()
    for s, d, e, v, *_ in rows:
        if s is None or e not in ("TMAX", "TMIN"):
            continue
        keys.add((s, d))
        if e == "TMAX":
            hi[(s, d)] = max(v, hi.get((s, d), v))
        else:
            lo[(s, d)] = min(v, lo.get((s, d), v))
    want = Counter()
    for k in keys:
        h, l_ = hi.get(k), lo.get(k)
        want[(*k, None if h is None else h / 10.0, None if l_ is None else l_ / 10.0,
              None if h is None or l_ is None else (h - l_) / 10.0)] += 1
    assert as_set(climate.daily_temperature_pivot(silver)) == want


def test_turnover(data):
    rows, silver = data
    active = defaultdict(set)
    for s, d, *_ in rows:
        if s is not None:
            active[d.year].add(s)
    want = Counter()
    seen = set()
    for y in sorted(active):
        new = active[y] - seen
        lost = active.get(y - 1, set()) - active[y]
        want[(y, len(active[y]), len(new), len(lost))] += 1
        seen |= active[y]
    assert as_set(stations.station_turnover(silver)) == want


def test_anomalies_find_a_planted_outlier(spark):
    # A made-up station with steady January maxima and one reading far outside them.
    rows = [("ZZX00000001", dt.date(2015 + i % 5, 1, 1 + i % 28), "TMAX", 100 + (i % 7), None, None, None, None, "ZZ",
             2015 + i % 5, 1) for i in range(60)]
    rows.append(("ZZX00000001", dt.date(2019, 1, 30), "TMAX", 400, None, None, None, None, "ZZ", 2019, 1))
    rows.append(("ZZX00000001", dt.date(2019, 1, 30), "TMAX", 400, None, None, None, None, "ZZ", 2019, 1))
    values = [r[3] / 10.0 for r in rows]
    mean, std = statistics.fmean(values), statistics.pstdev(values)
    out = quality.temperature_anomalies(spark.createDataFrame(rows, SILVER_SCHEMA), z_limit=4, min_rows=30).collect()
    assert len(out) == 2
    assert all(r["value_c"] == 40.0 and abs(r["mean_c"] - mean) < 1e-9 and abs(r["std_c"] - std) < 1e-9 for r in out)
    few = quality.temperature_anomalies(spark.createDataFrame(rows[:20] + rows[-1:], SILVER_SCHEMA), 4, 30)
    assert few.count() == 0
