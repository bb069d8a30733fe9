"""Delivery scans, object listings and trigger validation on small built inputs."""

from __future__ import annotations

import os

from stationlake.model import BRONZE_SCHEMA, RAW_FIELDS, Period
from stationlake.plans.requests import validate_requests
from stationlake.sources import listing
from stationlake.sources.bronze import read_bronze, read_landing, scan_deliveries
from stationlake.sources.silver import read_silver


def _write_bytes(root, key, data: bytes):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_scan_tolerates_every_kind_of_malformed_line(spark, workdir):
    # Made-up delivery file with a byte-order mark, a CR line end, quotes, short, long and tab-separated lines.
    lines = [
        "﻿USX00000001,20220301,PRCP,3,,,T,1700",
        "USX00000001,20220302,PRCP,4,,,T,0700\r",
        'USX00000001,20220303,TMAX,-5,"T,P","",N,',
        'USX00000001,20220304,TMAX,7,," ",N,',
        "",
        "USX00000001,20220305,SNOW,0",
        "USX00000001,20220306,SNOW,1,,,N,0700,extra,extra",
        "USX00000001\t20220307\tPRCP\t18\t\t\t\t",
        "ID,DATE,ELEMENT,VALUE,M,Q,S,TIME",
        "USX00000001,20220308,PRCP,1e3,,,N," + "x" * 5000,
        "FRX０００００１,20220309,TMIN,99999999999,,,N,",
    ]
    _write_bytes(workdir, "landing/2022/03/2022.csv000", "".join(line + "\n" for line in lines).encode("utf-8"))
    got = [tuple(r) for r in scan_deliveries(spark, f"{workdir}/landing", relative_to=workdir).collect()]
    f = "landing/2022/03/2022.csv000"
    assert sorted(got, key=repr) == sorted(
        [
            (f, "USX00000001", "20220301", "PRCP", 3, None, None, "T", "1700"),
            (f, "USX00000001", "20220302", "PRCP", 4, None, None, "T", "0700"),
            (f, "USX00000001", "20220303", "TMAX", -5, "T,P", None, "N", None),
            (f, "USX00000001", "20220304", "TMAX", 7, None, " ", "N", None),
            (f, "USX00000001", "20220305", "SNOW", 0, None, None, None, None),
            (f, "USX00000001", "20220306", "SNOW", 1, None, None, "N", "0700"),
            (f, "USX00000001\t20220307\tPRCP\t18\t\t\t\t", None, None, None, None, None, None, None),
            (f, "ID", "DATE", "ELEMENT", None, "M", "Q", "S", "TIME"),
            (f, "USX00000001", "20220308", "PRCP", None, None, None, "N", "x" * 5000),
            (f, "FRX０００００１", "20220309", "TMIN", None, None, None, "N", None),
        ],
        key=repr,
    )


def test_split_lines_have_the_fields_that_a_csv_parser_finds(spark, workdir):
    # Made-up lines, most of them damaged on purpose: blank, short, long, quoted, cut inside a quote or a character.
    data = (
        b'A,20200101,TMAX,1,,,S,0700\n\n  \t \nB,1\n"Q,""x""",20200101,TMAX,"1",,"",S,\nC,a"b,c,d,e\n D , x ,,,,,,,,extra\n,,,,,,,\n'
        b'"open,20200101\nE\xff\xc3,\xe2\x82,\xe2\x82\xac\r\nF,1,2,3,4,5,6,7\rG\n#H,\x00\n\x00,1\nlast,"a" b,c'
    )
    _write_bytes(workdir, "landing/2022/03/a b+c%.csv000", data)
    folder = f"{workdir}/landing/2022/03"
    parsed = spark.read.schema(BRONZE_SCHEMA).options(mode="PERMISSIVE", quote='"', escape='"').csv(folder)
    read = read_bronze(spark, folder)
    assert sorted(map(repr, read.select(*RAW_FIELDS).collect())) == sorted(map(repr, parsed.collect()))
    assert read.first()["file_path"].endswith("/a b+c%.csv000")
    assert "Scan csv" not in read._jdf.queryExecution().executedPlan().toString()  # only quoted lines need the slow parser


def test_landing_scan_reads_only_its_month(spark, workdir):
    _write_bytes(workdir, "landing/2022/03/a.csv000", b"USX00000001,20220228,PRCP,3,,,T,\n")
    _write_bytes(workdir, "landing/2022/04/a.csv000", b"USX00000001,20220401,PRCP,3,,,T,\n")
    rows = read_landing(spark, f"{workdir}/landing", Period(2022, 3)).collect()
    assert [r["obs_date"] for r in rows] == ["20220228"]
    assert read_landing(spark, f"{workdir}/landing", Period(2022, 5)) is None


def test_empty_silver_reads_as_zero_rows(spark, workdir):
    os.makedirs(os.path.join(workdir, "silver"))
    assert read_silver(spark, os.path.join(workdir, "silver")).count() == 0
    assert read_silver(spark, os.path.join(workdir, "missing")).columns[-2:] == ["year", "month"]


def test_listing_classifies_debris_and_loaded_months(spark):
    p = "silver/noaa_parquet/"
    objects = spark.createDataFrame(
        [
            (p + "year=2019/month=11/_SUCCESS", 0),
            (p + "year=2019/month=12/part-0.snappy.parquet", 100),
            (p + "year=2019/month=12/.part-0.snappy.parquet.crc", 12),
            (p + "year=2020/month=1/_temporary/0/part-1.snappy.parquet", 50),
            (p + "year=2020/month=2/part-2.snappy.parquet", 0),
            (p + "year=2020/month=3_$folder$", 0),
            ("landing/2020/01/2020.csv000", 10),
        ],
        "object_key string, size_bytes bigint",
    )
    kinds = {r["object_key"].split("/", 2)[2]: r["kind"] for r in listing.lake_debris(objects).collect()}
    assert kinds == {
        "year=2019/month=11/_SUCCESS": "marker",
        "year=2019/month=12/.part-0.snappy.parquet.crc": "checksum",
        "year=2020/month=1/_temporary/0/part-1.snappy.parquet": "temporary",
        "year=2020/month=2/part-2.snappy.parquet": "empty_data",
        "year=2020/month=3_$folder$": "marker",
    }
    loaded = {(r["year"], r["month"]): (r["objects"], r["loaded"]) for r in listing.loaded_months(objects).collect()}
    assert loaded == {(2019, 11): (1, False), (2019, 12): (2, True), (2020, 1): (1, False), (2020, 2): (1, False)}


def test_request_validation_resolves_target_months(spark):
    # Made-up trigger payloads covering each validity rule.
    payloads = [
        (1, "schedule", '{"year": 2020, "month": 1}'),
        (2, "schedule", '{"year": 2020, "month": 5}  '),
        (3, "manual", '{"year": 2020, "month": 6, "mode": "CORRECT"}'),
        (4, "manual", '{"year": "2021", "month": 7}'),
        (5, "manual", '{"year": 2020, "month": 2.0}'),
        (6, "manual", '{"year": 2020, "month": 13}'),
        (7, "manual", '{"year": 20201, "month": 6}'),
        (8, "manual", '{"year": null, "month": 5}'),
        (9, "manual", '{"bucket": "b" "year": 2020, "month": 6}'),
        (10, "manual", '{"year": 2021}'),
        (11, "manual", '{"year": 2020, "month": 4, "mode": "replace"}'),
        (12, "retry", '{"year": 2020, "month": 4, "note": "résumé"}'),
        (12, "retry", '{"year": 2020, "month": 4, "note": "résumé"}'),
    ]
    requests = spark.createDataFrame(
        [(i, t, p) for i, t, p in payloads], "request_id bigint, trigger string, payload string"
    ).selectExpr("request_id", "timestamp'2021-01-02 06:00:00' AS requested_at", "trigger", "payload")
    got = {r["request_id"]: (r["valid"], r["mode"], r["target_year"], r["target_month"]) for r in validate_requests(requests).collect()}
    assert got == {
        1: (True, "append", 2019, 12),
        2: (True, "append", 2020, 4),
        3: (True, "correct", 2020, 6),
        4: (False, None, None, None),
        5: (False, None, None, None),
        6: (False, None, None, None),
        7: (False, None, None, None),
        8: (False, None, None, None),
        9: (False, None, None, None),
        10: (False, None, None, None),
        11: (False, None, None, None),
        12: (True, "append", 2020, 4),
    }


def test_small_delivery_files_pack_into_fewer_read_tasks(spark, workdir):
    from stationlake.sources.bronze import packed_small_files, read_bronze

    # Made-up history files of about 270 KB each.
    line = b"USW00000001,20190101,TMAX,100,,,W,0700\n" * 7000
    for i in range(480):
        _write_bytes(workdir, f"history/2019/2019.csv{i:03d}", line)
    from stationlake.session import session_settings

    with session_settings(spark, **{"spark.sql.files.openCostInBytes": str(4 * 1024 * 1024)}):
        plain = read_bronze(spark, f"{workdir}/history").rdd.getNumPartitions()
        with packed_small_files(spark):
            packed = read_bronze(spark, f"{workdir}/history").rdd.getNumPartitions()
        assert spark.conf.get("spark.sql.files.openCostInBytes") == str(4 * 1024 * 1024)
    assert packed < plain
