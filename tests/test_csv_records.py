"""Cutting CSV files into records and parts, at split sizes that fall anywhere in a record."""

from __future__ import annotations

import gzip
import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from tableflow.sinks.csv import cut_csv_file
from tableflow.sources.csv import read_csv, read_csv_parts
from tableflow.sources.csv_records import read_records

SCHEMA = T.StructType().add("id", "long").add("text", "string")


def _made_up_records(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    parts = ["a", "é", ",", "\n", '"', "\r\n", "x y", "\r"]
    out = ["id,text"]
    for i in range(n):
        text = "".join(pick.choices(parts, k=pick.randint(0, 30)))
        out.append(f'{i},"' + text.replace('"', '""') + '"')
    return out


def _records(data: bytes) -> list[tuple[int, str]]:
    found, start, quoted = [], 0, False
    for i, byte in enumerate(data):
        quoted ^= byte == ord('"')
        if byte == ord("\n") and not quoted:
            found.append((start, data[start:i].decode()))
            start = i + 1
    return found + ([(start, data[start:].decode())] if start < len(data) else [])


@pytest.fixture(scope="module")
def files():
    """Bytes by name: two plain files, one without a final break, and a compressed one."""
    folder = tempfile.mkdtemp(prefix="records-")
    long = '7,"' + "line of a long field\n" * 2000 + '"'
    texts = {
        "a.csv": "\n".join([*_made_up_records(300, 1), long, *_made_up_records(50, 2)[1:]]) + "\n",
        "b.csv": "\n".join(_made_up_records(2, 3)),
        "c.csv.gz": "\n".join(_made_up_records(300, 4)) + "\n",
    }
    for name, text in texts.items():
        with (gzip.open if name.endswith("gz") else open)(f"{folder}/{name}", "wb") as f:
            f.write(text.encode())
    return folder, {name: text.encode() for name, text in texts.items()}


@pytest.fixture(params=["128m", "300", "5000"])
def split_size(spark, request):
    settings = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": "10"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield request.param
    for key, value in before.items():
        spark.conf.set(key, value)


def test_records_are_the_same_at_every_split_size(spark, files, split_size):
    folder, texts = files
    rows = read_records(spark, f"{folder}/*").collect()
    found = sorted((os.path.basename(r.path), r.record_start, r.record) for r in rows)
    assert found == sorted((name, *record) for name, data in texts.items() for record in _records(data))


def test_many_tasks_read_one_file(spark, files, split_size):
    folder, texts = files
    tasks = read_records(spark, f"{folder}/a.csv").rdd.getNumPartitions()
    assert split_size == "128m" or tasks > len(texts["a.csv"]) / int(split_size)


def test_a_cut_file_loads_like_the_whole_one(spark, files, split_size):
    folder, texts = files
    work = tempfile.mkdtemp(prefix="parts-")
    whole = f"{folder}/a.csv"
    parts = cut_csv_file(spark, whole, f"{work}/parts", 2000)
    rows = read_csv_parts(spark, parts, SCHEMA, keep_empty_strings=True).collect()
    starts = [start for start, _ in _records(texts["a.csv"])[1:]]
    assert sorted((r.part_no, r.record_start) for r in rows) == [(s // 2000, s) for s in starts]
    loaded = read_csv(spark, whole, SCHEMA, keep_empty_strings=True).collect()
    assert sorted((r.id, r.text) for r in rows) == sorted(map(tuple, loaded))
    body = b""
    for number in sorted({s // 2000 for s in starts}):
        part = next(d for d in os.scandir(parts) if d.name == f"part_no={number}")
        (place,) = os.scandir(part.path)
        (name,) = [f for f in os.listdir(place.path) if f.startswith("part-")]
        with open(f"{place.path}/{name}", "rb") as f:
            assert f.readline() == b"id,text\n"
            body += f.read()
    with open(whole, "rb") as f:
        assert f.read() == texts["a.csv"] == b"id,text\n" + body


def test_a_file_of_a_header_only_and_an_empty_file(spark):
    work = tempfile.mkdtemp(prefix="bare-")
    for name, data in (("header", b"id,text\n"), ("empty", b"")):
        with open(f"{work}/{name}.csv", "wb") as f:
            f.write(data)
    assert read_csv(spark, f"{work}/*.csv", SCHEMA).collect() == []
    parts = cut_csv_file(spark, f"{work}/header.csv", f"{work}/parts", 100)
    assert os.listdir(parts)
    with pytest.raises(ValueError, match="no header"):
        cut_csv_file(spark, f"{work}/empty.csv", f"{work}/none", 100)
