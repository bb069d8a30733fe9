"""Cleaning rules on a small raw delivery that exercises every filter and kind of malformed row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.functions import parse_date, parse_int
from stationlake.model import RAW_ROWS_SCHEMA, YearRange
from stationlake.operators import clean, gold

# Made-up delivery lines: (station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time), expected outcome.
EDGE_ROWS = [
    (("USW00000001", "20190101", "TMAX", "100", None, None, "W", "0700"), "kept"),
    (("USW00000001", "20190102", "TMAX", "205", None, None, "W", "0700"), "kept"),
    (("USW00000001", "20190102", "TMAX", "205", None, None, "W", "0700"), "kept"),
    (("CAW00000002", "20190101", "TMIN", "-55", None, "", "C", None), "kept"),
    (("USW00000001", "20190101", "PRCP", "25", None, None, "W", None), "kept"),
    (("CAW00000002", "20190131", "PRCP", "0", "T", None, "C", None), "kept"),
    (("CAW00000002", "20190131", "SNOW", "30", None, None, "C", None), "kept"),
    (("GMW00000003", "20191231", "PRCP", "7", None, None, None, None), "kept"),
    (("GMW00000003", "20100101", "TMIN", "-1", None, None, "E", None), "kept"),
    ((None, "20190101", "PRCP", "10", None, None, "W", None), "kept"),
    (("USW00000001", "20190103", "TMAX", "999", None, "X", "W", None), "quality"),
    (("USW00000001", "20190104", "TMAX", "120", None, " ", "W", None), "quality"),
    (("USW00000001", "20190105", "TMAX", None, None, None, "W", None), "missing_value"),
    (("USW00000001", "20190106", "TMAX", "12.5", None, None, "W", None), "missing_value"),
    (("USW00000001", "20190231", "TMAX", "50", None, None, "W", None), "bad_date"),
    (("USW00000001", "20091231", "TMAX", "50", None, None, "W", None), "out_of_range"),
    (("USW00000001", "20200229", "TMAX", "50", None, None, "W", None), "out_of_range"),
    (("USW00000001", "20190107", "SNWD", "50", None, None, "W", None), "other_element"),
    (("USW00000001", "20190108", "tmax", "50", None, None, "W", None), "other_element"),
    (("ID", "DATE", "ELEMENT", "VALUE", "M", "Q", "S", "TIME"), "quality"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [("history/2019/2019.csv000", *fields) for fields, _ in EDGE_ROWS]
    return spark.createDataFrame(rows, RAW_ROWS_SCHEMA)


def test_parse_int_accepts_only_plain_integers(spark):
    cases = {
        "0": 0, "-9999": -9999, "+5": 5, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, "99999999999": None, "12.5": None, "NaN": None, " 42": None, "42 ": None,
        "1e3": None, "0x1F": None, "": None, "--5": None, "１２": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: r["p"] for r in df.select("v", parse_int("v").alias("p")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_parse_date_is_strict(spark):
    cases = {
        "20190105": dt.date(2019, 1, 5), "20200229": dt.date(2020, 2, 29), "19000229": None, "20190231": None,
        "20181301": None, "2019011": None, "2019-01-05": None, " 20190105": None, "2O190105": None, "0": None,
        "201901050": None, "20190105\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["p"] for r in df.select("d", parse_date("d").alias("p")).collect()}
    assert got == cases


def test_drop_reasons_follow_rule_order(raw):
    got = [r["reason"] for r in raw.select(clean.drop_reason(YearRange(2010, 2019)).alias("reason")).collect()]
    assert got == [expected for _, expected in EDGE_ROWS]


def test_drop_reason_counts_list_every_reason(raw):
    got = {r["reason"]: r["rows"] for r in clean.drop_reason_counts(raw, YearRange(2010, 2019)).collect()}
    assert got == {"quality": 3, "missing_value": 2, "bad_date": 1, "out_of_range": 2, "other_element": 2, "kept": 10}


def test_reconcile_counts_raw_kept_and_dropped(raw):
    row = clean.reconcile(raw, YearRange(2010, 2019)).first().asDict()
    assert row == {"raw_rows": 20, "kept_rows": 10, "dropped_rows": 10, "dropped_pct": 50.0}


def test_rejected_rows_plus_silver_equal_input(raw):
    scope = YearRange(2010, 2019)
    assert clean.rejected_rows(raw, scope).count() + clean.to_silver(raw, scope).count() == raw.count()


def test_to_silver_types_and_keeps_repeats(raw):
    silver = clean.to_silver(raw, YearRange(2010, 2019))
    rows = silver.collect()
    assert len(rows) == 10
    assert silver.columns == [
        "station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time",
        "country_code", "year", "month",
    ]
    repeated = [r for r in rows if r["obs_date"] == dt.date(2019, 1, 2)]
    assert len(repeated) == 2
    nameless = [r for r in rows if r["station_id"] is None]
    assert len(nameless) == 1 and nameless[0]["country_code"] is None
    assert all(r["q_flag"] is None for r in rows)
    assert {(r["year"], r["month"]) for r in rows} == {(2010, 1), (2019, 1), (2019, 12)}


def test_empty_text_counts_as_null(spark):
    # A made-up row whose optional text fields arrive as empty strings.
    raw = spark.createDataFrame(
        [("f", "", "20190101", "TMAX", "1", "", "", "", "")], RAW_ROWS_SCHEMA
    )
    row = clean.to_silver(raw, YearRange(2010, 2019)).first()
    assert (row["station_id"], row["m_flag"], row["s_flag"], row["obs_time"], row["country_code"]) == (None,) * 5


def test_gold_tables_of_the_edge_delivery(raw):
    silver = clean.to_silver(raw, YearRange(2010, 2019))
    tables = gold.gold_tables(gold.summarize(silver))
    temp = sorted(tuple(r) for r in tables["annual_temperature_trends"].collect())
    assert temp == [(2010, "TMIN", -0.1, -0.1, -0.1, 1), (2019, "TMAX", 17.0, 10.0, 20.5, 3), (2019, "TMIN", -5.5, -5.5, -5.5, 1)]
    prcp = sorted(tuple(r) for r in tables["monthly_precipitation"].collect())
    assert prcp == [(2019, 1, "PRCP", 3.5, 1.17, 2, 3), (2019, 1, "SNOW", 30.0, 30.0, 1, 1), (2019, 12, "PRCP", 0.7, 0.7, 1, 1)]
    cov = sorted(tuple(r) for r in tables["station_coverage"].collect())
    assert cov == [(2010, 1, 1, ["TMIN"], 1), (2019, 3, 9, ["PRCP", "SNOW", "TMAX", "TMIN"], 3)]


def test_rounding_is_half_away_from_zero_at_exact_ties(spark):
    # Made-up readings whose mean is exactly x.xx5 degrees, positive and negative.
    rows = [("S1", dt.date(2019, 1, 1), "TMAX", v, None, None, None, None, "S1", 2019, 1) for v in (10, 11)]
    rows += [("S1", dt.date(2018, 1, 1), "TMAX", v, None, None, None, None, "S1", 2018, 1) for v in (-10, -11)]
    rows += [("S1", dt.date(2017, 1, 1), "TMAX", v, None, None, None, None, "S1", 2017, 1) for v in (0, 0, 0, 0, 0, 0, 0, 1)]
    from stationlake.model import SILVER_SCHEMA

    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    got = {r["year"]: r["avg_temp_c"] for r in gold.annual_temperature_trends(gold.summarize(silver)).collect()}
    assert got == {2019: 1.05, 2018: -1.05, 2017: 0.01}


def test_gold_totals_add_up(raw):
    silver = clean.to_silver(raw, YearRange(2010, 2019))
    check = gold.consistency_check(gold.gold_tables(gold.summarize(silver)))
    assert all(r["consistent"] for r in check.collect())
    assert check.agg(F.sum("total_records")).first()[0] == 10
