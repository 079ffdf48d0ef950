"""Object selection, target names, gzip checks, tolerant scans and local date stamps."""

from __future__ import annotations

import time
import os
import datetime as dt
import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tableflow.operators.objects import _gunzip_chunks

from tableflow.operators import objects

OBJ_SCHEMA = "name string, size long, content binary"


def _objs(spark, items):
    return spark.createDataFrame([(n, len(c), bytearray(c)) for n, c in items], OBJ_SCHEMA)


SELECTION = [
    ("data/Questions.csv", "Questions.csv", True),
    ("data/b.csv.bak", "b.csv.bak", True),
    ("data2/f.csv", "f.csv", True),
    ("data/out.csv/part-0", "out.csv", True),
    ("data/out.csv/part-1", "out.csv", True),
    ("data/c.CSV", "c.CSV", False),
    ("data/sub/d.csv", "sub", False),
    ("data/_SUCCESS", "_SUCCESS", False),
    ("data.csv", None, False),
]


def test_manifest_and_collisions(spark):
    df = _objs(spark, [(n, b"x") for n, _, _ in SELECTION] + [("root.csv", b"x"), ("logs/a.csv", b"")])
    got = {r.name: (r.target_name, r.selected) for r in objects.object_manifest(df).collect()}
    assert got == {n: (t, s) for n, t, s in SELECTION}
    coll = [tuple(r) for r in objects.delivery_name_collisions(df).collect()]
    assert coll == [("out.csv", 2, "data/out.csv/part-0", "data/out.csv/part-1")]


def test_gzip_check(spark):
    good = gzip.compress(b"a\nb\nc")
    two = gzip.compress(b"x\n") + gzip.compress(b"y\n")
    df = _objs(
        spark,
        [
            ("data/good.csv.gz", good),
            ("data/two.csv.gz", two),
            ("data/trunc.csv.gz", good[:-6]),
            ("data/junk.gz", b"not gzip at all"),  # made up for the test: corrupt bytes
            ("data/empty.gz", b""),
            ("data/plain.csv", b"a\n"),
            ("data/upper.GZ", good),
        ],
    )
    got = {r.name: (r.readable, r.lines) for r in objects.compressed_object_check(df).collect()}
    assert got == {
        "data/good.csv.gz": (True, 3),
        "data/two.csv.gz": (True, 2),
        "data/trunc.csv.gz": (False, None),
        "data/junk.gz": (False, None),
        "data/empty.gz": (False, None),
    }


def test_tolerant_scan_skips_only_corrupt_objects(spark):
    items = [
        ("data/a.csv", b"h\r\nx\ry\n\nz"),
        ("data/deep/b.csv.gz", gzip.compress(b"1\n2\n")),
        ("data/bad.csv.gz", b"\x1f\x8b broken"),  # made up for the test: corrupt gzip
        ("data/latin.csv", "caf\xe9".encode("latin-1")),  # made up: not UTF-8
        ("data/latin.csv.gz", gzip.compress("caf\xe9".encode("latin-1"))),
        ("data/_hidden.csv", b"no"),
        ("data/.dot.csv", b"no"),
        ("data/empty.csv", b""),
        ("data2/c.csv", b"no"),
        ("data/c.txt", b"no"),
    ]
    df = _objs(spark, items)
    got = sorted(tuple(r) for r in objects.data_object_lines(df, tolerant=True).collect())
    assert got == sorted(
        [("data/a.csv", "h"), ("data/a.csv", "x"), ("data/a.csv", "y"), ("data/a.csv", ""),
         ("data/a.csv", "z"), ("data/deep/b.csv.gz", "1"), ("data/deep/b.csv.gz", "2")]
    )
    with pytest.raises((CapturedException, PySparkException)):
        objects.data_object_lines(df, tolerant=False).collect()


def test_local_date_stamp_ignores_session_zone(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2020, 5, 7, 3, 30, tzinfo=dt.timezone.utc)),
         ("b", dt.datetime(2020, 1, 7, 3, 30, tzinfo=dt.timezone.utc)),
         ("c", None)],
        "name string, updated timestamp",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r.name: r.stamp for r in objects.object_local_date_stamp(df).collect()}
            assert got == {"a": "20200506", "b": "20200107", "c": None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("cut", range(1, 12))
def test_chunked_line_split_matches_whole_split(cut):
    from tableflow.operators.objects import _text_lines_of

    data = "h\r\nx\ry\n\nzü\r".encode()
    chunks = [data[i : i + cut] for i in range(0, len(data), cut)]
    assert list(_text_lines_of(iter(chunks))) == ["h", "x", "y", "", "zü"]
    assert list(_text_lines_of(iter([b""]))) == []
    assert list(_text_lines_of(iter([b"a", b"\r", b"\nb"]))) == ["a", "b"]


def test_gzip_reading_takes_linear_time_for_many_members():
    member = gzip.compress(os.urandom(8000) + b"\n")
    many = member * 4000
    start = time.perf_counter()
    assert sum(map(len, _gunzip_chunks(many))) == 4000 * 8001
    assert time.perf_counter() - start < 10
