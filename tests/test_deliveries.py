"""Late files and corrected months, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from stationlake.plans.deliveries import apply_corrections, late_files, reading_changes
from stationlake.sources.silver import read_silver, write_silver
from stationlake.operators.clean import to_silver
from stationlake.model import YearRange

RAW = "source_file string, station_id string, obs_date string, element string, value string, m_flag string, q_flag string, s_flag string, obs_time string"


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def raw_rows(spark, *rows):
    """Raw rows from (file, station, date, value, quality flag[, delivered_at])."""
    redelivered = bool(rows) and len(rows[0]) == 6
    data = [(f, s, d, "TMAX", v, None, q, None, None, *more) for f, s, d, v, q, *more in rows]
    return spark.createDataFrame(data, RAW + (", delivered_at timestamp" if redelivered else ""))


def test_a_file_is_late_after_six_on_the_second_of_the_next_month(spark):
    names = ["landing/2020/12/a", "landing/2020/12/b", "landing/2020/12/c"]
    arrivals = [
        (names[0], utc(2021, 1, 2, 6)), (names[0], utc(2021, 1, 5)),  # in time, then copied again
        (names[1], utc(2021, 1, 2, 6, 0, 1)),
    ]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    found = late_files(files, spark.createDataFrame(arrivals, "source_file string, arrived_at timestamp"))
    assert {r.source_file: r.late for r in found.collect()} == {names[0]: False, names[1]: True, names[2]: True}


def test_the_newest_usable_version_replaces_only_its_month(spark, workdir):
    before = raw_rows(spark, ("x", "S1", "20200305", "1", None), ("x", "S1", "20200401", "2", None))
    write_silver(to_silver(before, YearRange(2020, 2020)), workdir + "/silver", "table")
    redelivered = raw_rows(
        spark,
        ("redelivery/2020/03/a", "S1", "20200305", "20", None, utc(2020, 6, 1)),
        ("redelivery/2020/03/a", "S1", "20200305", "10", None, utc(2020, 5, 1)),
        ("redelivery/2020/03/a", "S1", "20200305", "30", "X", utc(2020, 7, 1)),  # keeps nothing
        ("redelivery/2020/04/a", "S1", "20200305", "40", None, utc(2020, 7, 1)),  # dated in another month
    )
    for _ in range(2):
        report = apply_corrections(spark, redelivered, workdir + "/silver")
        assert sorted((r.folder_month, r.delivered_at.month, r.status) for r in report.collect()) == [
            (3, 5, "superseded"), (3, 6, "applied"), (3, 7, "rejected"), (4, 7, "rejected")
        ]
        assert sorted((r.month, r.value) for r in read_silver(spark, workdir + "/silver").collect()) == [(3, 20), (4, 2)]


def test_changes_skip_rejected_versions_and_repeated_lines(spark):
    first = raw_rows(spark, ("landing/2020/03/a", "S1", "20200305", "1", None), ("landing/2020/03/a", "S2", "20200305", "5", None))
    redelivered = raw_rows(
        spark,
        ("redelivery/2020/03/a", "S1", "20200305", "1", None, utc(2020, 5, 1)),
        ("redelivery/2020/03/a", "S1", "20200305", "1", None, utc(2020, 5, 1)),
        ("redelivery/2020/03/a", "S1", "20200305", "7", "X", utc(2020, 6, 1)),
        ("redelivery/2020/03/a", "S1", "20200305", "3", None, utc(2020, 7, 1)),
        ("redelivery/2020/03/a", "S1", "20200305", "2", None, utc(2020, 7, 1)),
        ("redelivery/2020/03/a", "S3", "20200306", "4", None, utc(2020, 7, 1)),
    )
    found = {(r.station_id, r.delivered_at.month, r.change, tuple(r.values_before or ()), tuple(r.values_after or ())) for r in reading_changes(first, redelivered).collect()}
    assert found == {("S2", 5, "withdrawn", (5,), ()), ("S1", 7, "changed", (1,), (2, 3)), ("S3", 7, "added", (), (4,))}
