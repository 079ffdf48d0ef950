"""Text files as numbered lines: whole-file and reads in splits, header skipping."""

from __future__ import annotations

import gzip
import os
import tempfile
from contextlib import contextmanager

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tableflow.sources.text import read_lines, skip_first_line, whole_file_lines


@contextmanager
def split_size(spark, size):
    """Let Spark cut files into splits of ``size`` bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _lines_in_splits(spark, pattern, root, size):
    with split_size(spark, size):
        return sorted(map(tuple, read_lines(spark, pattern, root=root).collect()))


def _whole_lines(spark, pattern, root):
    rows = whole_file_lines(spark, pattern).collect()
    return sorted((r.path.partition(f"{root}/")[2], r.line_no, r.value) for r in rows)


def _write(root: str, name: str, data: bytes) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_whole_file_lines_keep_everything_but_the_break(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    _write(root, "a/one.csv", "﻿H,x\r\na,b\r\n\r\nq\rr\nlast".encode())
    _write(root, "a/two.csv", b"H\na\n\nH\nb\n")
    _write(root, "a/empty.csv", b"")
    got = sorted(tuple(r) for r in read_lines(spark, f"{root}/a/*.csv", root=root).collect())
    assert got == sorted(
        [
            ("a/one.csv", 1, "﻿H,x"), ("a/one.csv", 2, "a,b"), ("a/one.csv", 3, ""),
            ("a/one.csv", 4, "q\rr"), ("a/one.csv", 5, "last"),
            ("a/two.csv", 1, "H"), ("a/two.csv", 2, "a"), ("a/two.csv", 3, ""),
            ("a/two.csv", 4, "H"), ("a/two.csv", 5, "b"),
        ]
    )
    skipped = sorted(r.value for r in skip_first_line(read_lines(spark, f"{root}/a/two.csv")).collect())
    assert skipped == sorted(["a", "", "H", "b"])


def test_lines_are_numbered_across_splits(spark):
    root = tempfile.mkdtemp(prefix="split-")
    body = "".join(f"line-{i:05d}\n" for i in range(1, 4001))
    _write(root, "big.txt", ("H\n" + body).encode())
    _write(root, "small.txt", b"H\nx\n")
    rows = {(path, line_no): value for path, line_no, value in _lines_in_splits(spark, f"{root}/*.txt", root, 4096)}
    assert rows[("big.txt", 1)] == "H"
    assert all(rows[("big.txt", i + 1)] == f"line-{i:05d}" for i in range(1, 4001))
    assert rows[("small.txt", 2)] == "x"
    assert len(rows) == 4001 + 2


ODD_FILES = {
    "bom.csv": "\ufeffH,x\r\na,b\r\n\r\nq\rr\nlast".encode(),
    "plain.csv": b"H\na\n\nH\nb\n",
    "crlf.csv": b"H\r\n\r\n\r\nend\r\n",
    "empty.csv": b"",
    "one.csv": "\u00fc\u2713 no break".encode(),
}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13])
def test_split_reader_equals_whole_file_reader(spark, size):
    root = tempfile.mkdtemp(prefix="splitodd-")
    for name, data in ODD_FILES.items():
        _write(root, f"d/{name}", data)
    pattern = f"{root}/d/*.csv"
    assert _lines_in_splits(spark, pattern, root, size) == _whole_lines(spark, pattern, root)


line_bytes = st.binary(min_size=0, max_size=40).map(
    lambda b: bytes(c for c in b if c in b"ab\r\n\"").decode()
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_bytes, min_size=1, max_size=4), st.integers(1, 9))
def test_split_reader_property(spark, texts, size):
    root = tempfile.mkdtemp(prefix="splitprop-")
    for i, t in enumerate(texts):
        _write(root, f"p/f{i}.txt", t.encode())
    pattern = f"{root}/p/*.txt"
    assert _lines_in_splits(spark, pattern, root, size) == _whole_lines(spark, pattern, root)


def test_corrupt_compressed_files_fail_unless_tolerated(spark):
    import gzip

    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from tableflow.schemas import struct_from_fields
    from tableflow.sources.csv import damaged_files, read_csv

    root = tempfile.mkdtemp(prefix="gz-")
    _write(root, "ok.csv.gz", gzip.compress(b"a,b\n1,x\n2,y\n"))
    # Made up for the test: a file named like gzip whose bytes are not gzip data.
    _write(root, "bad.csv.gz", b"\x1f\x8b\x08\x00 this is not deflate data at all")
    # Made up for the test: a file that was cut off after most of its records.
    cut = gzip.compress("".join(f"{i},{i * 7919}\n" for i in range(200_000)).encode())
    _write(root, "cut/cut.csv.gz", cut[: len(cut) * 2 // 3])
    pattern = f"{root}/*.csv.gz"
    fails = (Py4JJavaError, PySparkException)
    with pytest.raises(fails):
        read_lines(spark, pattern).collect()
    got = sorted(r.value for r in read_lines(spark, pattern, ignore_corrupt_files=True).collect())
    assert got == ["1,x", "2,y", "a,b"]
    schema = struct_from_fields([("a", "INTEGER", "NULLABLE"), ("b", "STRING", "NULLABLE")])
    with pytest.raises(fails):
        read_csv(spark, pattern, schema).collect()
    rows = sorted(tuple(r) for r in read_csv(spark, pattern, schema, ignore_corrupt_files=True).collect())
    assert rows == [(1, "x"), (2, "y")]
    assert read_csv(spark, f"{root}/cut", schema, ignore_corrupt_files=True).count() == 0
    damaged = [r.path for name in ("", "/cut") for r in damaged_files(spark, f"{root}{name}/*.gz").collect()]
    assert [path.rpartition("/")[2] for path in damaged] == ["bad.csv.gz", "cut.csv.gz"]


def test_paths_come_back_as_named(spark):
    root = tempfile.mkdtemp(prefix="names ")
    _write(root, "dir/a b+c%41é.csv", b"x\n")
    got = [tuple(r) for r in read_lines(spark, f"{root}/dir/*.csv", root=root).collect()]
    assert got == [("dir/a b+c%41é.csv", 1, "x")]


def test_plain_and_compressed_files_read_alike_at_any_split_size(spark):
    root = tempfile.mkdtemp(prefix="mixed-")
    # Made up for the test: the last line holds a Latin-1 byte.
    body = b"one\r\ntwo\n\ncaf\xe9"
    for name, data in (("a.txt", body), ("b.txt.gz", gzip.compress(b"one\ntwo\n"))):
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    for size in (3, 1 << 20):
        assert _lines_in_splits(spark, f"{root}/*", root, size) == [
            ("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, ""), ("a.txt", 4, "caf\ufffd"),
            ("b.txt.gz", 1, "one"), ("b.txt.gz", 2, "two"),
        ]
