"""Physical plans: filters reach the Parquet scan, columns are pruned, and the work stays in the JVM."""

from __future__ import annotations

import re

import pytest

from conftest import tables
from stationlake.model import YearRange
from stationlake.operators import clean, climate, gold, quality, stations
from stationlake.plans import reports
from stationlake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.MULTILINE))


@pytest.fixture(scope="module")
def silver(spark):
    return read_table(spark, tables("sf0.01"), "obs_silver")


def test_temperature_table_pushes_the_element_filter_and_prunes_columns(silver):
    text = plan(gold.annual_temperature_trends(gold.as_observations(silver)))
    assert "PushedFilters: [In(element, [TMAX,TMIN])]" in text
    assert "ReadSchema: struct<element:string,value:int,year:int>" in text


def test_coverage_needs_no_expand_and_one_scan(silver):
    text = plan(gold.station_coverage(gold.as_observations(silver)))
    assert "Expand" not in text
    assert scans(text) == 1


def test_refresh_summary_scans_silver_once(silver):
    summary = gold.summarize(silver)
    text = plan(summary)
    assert scans(text) == 1
    assert "obs_date" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_limits_each_task_before_the_shuffle(silver):
    text = plan(climate.hottest_days(silver, k=10))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_cleaning_is_one_scan_without_shuffle(spark):
    bronze = read_table(spark, tables("sf0.01"), "obs_bronze")
    text = plan(clean.to_silver(bronze, YearRange(2010, 2019)))
    assert "Exchange" not in text
    assert scans(text) == 1


REPORTS = sorted(
    name
    for name, fn in vars(reports).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == reports.__name__
)


@pytest.mark.parametrize("name", [n for n in REPORTS if n not in {"station_climate_clusters", "layer_row_counts", "run_summary"}])
def test_reports_run_no_python_per_row(spark, name):
    text = plan(getattr(reports, name)(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_month_selection_prunes_partitions(spark, workdir):
    from stationlake.model import Period
    from stationlake.sources.silver import in_months, read_silver, write_silver

    write_silver(read_table(spark, tables("sf0.001"), "obs_silver"), f"{workdir}/silver", replace="table")
    df = read_silver(spark, f"{workdir}/silver").select("year", "month").where(in_months([Period(2019, 6), (2020, 1)]))
    text = plan(df)
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters:")]
    assert filters and "IN (201906,202001)" in filters[0]
    assert "ReadSchema: struct<>" in text


@pytest.mark.parametrize(
    "report", [stations.station_month_completeness, quality.duplicate_observations, stations.station_monthly_summary, quality.silver_dedup]
)
def test_nearly_distinct_rows_are_dealt_out_before_they_are_grouped(silver, report):
    """Otherwise a scan task holds all of its rows in memory."""
    steps = re.findall(r"^\(\d+\) (\w+)", plan(report(silver)), flags=re.MULTILINE)
    assert steps.index("Exchange") < steps.index("HashAggregate")
    assert steps.count("Exchange") == 1


def test_each_date_is_parsed_once_to_count_drop_reasons(spark):
    raw = read_table(spark, tables("sf0.01"), "obs_bronze")
    text = clean.rows_by_reason(raw, YearRange(2010, 2019))._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("[0-9]{8}") == 1
