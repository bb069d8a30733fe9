"""Every report with reference SQL returns exactly what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import tables
from stationlake.plans import reports
from stationlake.plans.sql import reference_names

NAMES = [n for n in reference_names() if hasattr(reports, n)]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name):
    folder = tables("sf0.01")
    assert_same(getattr(reports, name)(spark, folder), folder, name)


@pytest.mark.parametrize(
    "name",
    ["silver_clean", "drop_reason_counts", "monthly_precipitation", "station_coverage", "duplicate_observations",
     "silver_dedup", "station_activity_span", "request_validation", "misrouted_rows", "flag_frequencies", "correction_history",
     "precipitation_vintages"],
)
def test_report_matches_reference_sql_on_odd_rows(spark, name):
    folder = tables("odd")
    assert_same(getattr(reports, name)(spark, folder), folder, name)
