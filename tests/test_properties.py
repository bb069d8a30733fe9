"""Properties: parsing agrees with a plain statement of the rules, results ignore partitioning,
and a backfill equals loading the same rows month by month."""

from __future__ import annotations

import datetime as dt
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import tables
from stationlake.functions import parse_date, parse_int
from stationlake.model import Lake, Period, YearRange
from stationlake.operators import clean, gold
from stationlake.plans import jobs
from stationlake.sources.silver import read_silver
from stationlake.sources.tables import read_table

_TEXT = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,12}", fullmatch=True),
    st.from_regex(r"[0-9]{8}", fullmatch=True),
    st.from_regex(r"(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])", fullmatch=True),
    st.text(alphabet=" +-.0123456789eExO１２\t", max_size=12),
)


def expected_int(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def expected_date(s):
    if not re.fullmatch(r"[0-9]{8}", s, flags=re.ASCII):
        return None
    try:
        d = dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None
    return d if d.year >= 1 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(_TEXT, min_size=50, max_size=200))
def test_parsers_agree_with_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_int("t").alias("i"), parse_date("t").alias("d")).collect():
        assert r["i"] == expected_int(r["t"]), r["t"]
        if not r["t"].startswith("0000"):
            assert r["d"] == expected_date(r["t"]), r["t"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark):
    bronze = read_table(spark, tables("sf0.01"), "obs_bronze")
    one = clean.to_silver(bronze.coalesce(1), YearRange(2010, 2019))
    many = clean.to_silver(bronze.repartition(37), YearRange(2010, 2019))
    assert rows_of(one) == rows_of(many)
    for name in ("annual_temperature_trends", "monthly_precipitation", "station_coverage"):
        a = getattr(gold, name)(gold.as_observations(one))
        b = getattr(gold, name)(gold.summarize(many))
        assert rows_of(a) == rows_of(b)


def test_backfill_equals_month_by_month_loading(spark, workdir):
    # The same made-up lines delivered once as a year file and once split into monthly folders.
    lines = []
    for month in range(1, 13):
        for day in (1, 15, 28):
            lines.append(f"USW00000001,2019{month:02d}{day:02d},TMAX,{month * 10 + day},,,W,")
            lines.append(f"CAW00000002,2019{month:02d}{day:02d},PRCP,{day},,,C,")
        lines.append(f"CAW00000002,2019{month:02d}31,PRCP,1,,,C,")
    by_month = {}
    for line in lines:
        by_month.setdefault(line.split(",")[1][4:6], []).append(line)

    def write(key, content):
        path = os.path.join(workdir, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("".join(x + "\n" for x in content))

    write("a/history/2019/2019.csv000", lines)
    for mm, content in by_month.items():
        write(f"b/landing/2019/{mm}/2019.csv000", content)
    backfill, monthly = Lake(f"{workdir}/a"), Lake(f"{workdir}/b")
    jobs.load_history(spark, backfill.history, backfill.silver, YearRange(2019, 2019))
    for month in range(1, 13):
        jobs.load_month(spark, monthly.landing, monthly.silver, Period(2019, month))
    assert rows_of(read_silver(spark, backfill.silver)) == rows_of(read_silver(spark, monthly.silver))
    assert read_silver(spark, backfill.silver).count() == 12 * 6 + 7
