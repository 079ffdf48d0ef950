"""CSV exports of a bucket in one table, and later scores merged into the answers."""

from __future__ import annotations

import datetime as dt
import gzip
import tempfile

import pytest

from tableflow.operators.scores import score_text_normalisation
from tableflow.operators.tags import related_tags
from tableflow.plans import jobs
from tableflow.session import run_id
from tableflow.sinks.tables import open_warehouse

HEADER = b"Id,OwnerUserId,CreationDate,Score\n"


@pytest.fixture
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    return open_warehouse(spark, f"exports_{run_id()}".replace("-", "_"), root)


def test_exports_load_whole_or_not_at_all(spark, warehouse):
    # Made-up exports, some of them deliberately corrupted.
    long = b"x" * 200_000
    objects = {
        "data/a.csv": HEADER + b'1,"a, ""b""\r\nc", d,\r\n1,"a, ""b""\r\nc", d,\r\n\r\n',
        "data/deep/b.csv.gz": gzip.compress(HEADER) + gzip.compress(b"-2,,NA,2.50"),
        "data/long.csv": HEADER + b"3," + long + b",,\n",
        "data/empty.csv": b"",
        "data/empty.csv.gz": b"",
        "data/header.csv": HEADER,
        "data/cut.csv.gz": gzip.compress(HEADER + b"4,a,b,c\n")[:-9],
        "data/plain.csv.gz": HEADER,
        "data/short.csv": HEADER + b"5,a,b,1\n6,a,b\n",
        "data/text_id.csv": HEADER + b"7,a,b,1\nx,a,b,1\n",
        "data/large_id.csv": HEADER + b"9999999999999999999,a,b,1\n",
        "data/bytes.csv": HEADER + b"8,\xff,b,1\n",
        "data/_hidden.csv": b"x",
        "data/notes.txt": b"x",
        "other/c.csv": HEADER + b"9,a,b,1\n",
    }
    rows = spark.createDataFrame(
        [(k, bytearray(v)) for k, v in objects.items()], "name string, content binary"
    )
    loaded = jobs.bucket_exports_to_table(spark, rows, warehouse)
    assert sorted(tuple(r) for r in loaded.collect()) == [
        ("data/a.csv", 1, 'a, "b"\r\nc', " d", None),
        ("data/a.csv", 1, 'a, "b"\r\nc', " d", None),
        ("data/deep/b.csv.gz", -2, None, "NA", "2.50"),
        ("data/long.csv", 3, long.decode(), None, None),
    ]
    aside = [r.source_name for r in spark.table(warehouse.table("exports_quarantine")).collect()]
    assert sorted(aside) == [
        "data/bytes.csv", "data/cut.csv.gz", "data/large_id.csv", "data/plain.csv.gz",
        "data/short.csv", "data/text_id.csv",
    ]


def test_latest_usable_scores_are_merged(spark, warehouse):
    answers = spark.createDataFrame(
        [(1, "a", "1"), (1, "b", None), (2, "c", "NA"), (3, "d", "7")], "Id long, Body string, Score string"
    )
    day = [dt.datetime(2018, 1, d) for d in range(1, 4)]
    rows = [
        (1, 1, day[0], "5"), (2, 1, day[1], " +6 "), (3, 1, day[1], "4.0"), (4, 1, day[2], "NA"),
        (5, 2, day[0], "8"), (6, 2, day[1], None), (7, 9, day[0], "1"), (8, 3, day[0], "1x"),
    ]
    updates = spark.createDataFrame(rows, "UpdateId long, AnswerId long, ExportedAt timestamp, Score string")
    want = [(1, "a", "4.0"), (1, "b", "4.0"), (2, "c", "8"), (3, "d", "7")]
    merged = jobs.merge_answer_scores(spark, answers, updates, warehouse)
    assert sorted(tuple(r) for r in merged.collect()) == want
    again = jobs.merge_answer_scores(spark, merged, updates, warehouse)
    assert sorted(tuple(r) for r in again.collect()) == want
    aside = spark.table(warehouse.table("Answers_score_quarantine")).collect()
    assert sorted(r.UpdateId for r in aside) == [4, 6, 7, 8]


def test_score_spellings(spark):
    texts = [" 12 ", "3", "-2", "2.5", "0", "3.0", "+4", "0007", "2.50", "12e0", "-0", "NA", None]
    scores = spark.createDataFrame([(t,) for t in texts], "Score string")
    got = score_text_normalisation({"some": scores, "none": scores.limit(0)}).collect()
    assert [tuple(r) for r in got] == [("some", 11, 6), ("none", 0, 0)]
    with pytest.raises(Exception, match="not a number"):
        score_text_normalisation({"bad": spark.createDataFrame([("1x",)], "Score string")}).collect()


def test_related_tags(spark):
    questions = spark.createDataFrame([(1,), (1,), (2,), (3,)], "Id long")
    rows = [(1, "SQL "), (1, "sql"), (1, "spark"), (2, "Spark"), (2, "sql"), (2, "éa"), (3, "sql"), (9, "éa"), (3, None)]
    tags = spark.createDataFrame(rows, "Id long, Tag string")
    assert sorted(tuple(r) for r in related_tags(questions, tags).collect()) == [
        ("spark", "sql", 2, 2 / 3), ("spark", "éa", 1, 1 / 2), ("sql", "éa", 1, 1 / 3),
    ]


def test_refresh_loads_only_what_changed(spark, warehouse):
    def refresh(run, objects):
        rows = [(name, bytearray(content)) for name, content in objects.items()]
        bucket = spark.createDataFrame(rows, "name string, content binary")
        loaded = jobs.refresh_bucket_exports(spark, bucket, warehouse, run)
        aside = spark.table(warehouse.table("exports_quarantine")).collect()
        return sorted((r.source_name, r.Id, r.loaded_run) for r in loaded.collect()), sorted(r[0] for r in aside)

    # Made-up exports; "bad" ones have a record that does not fit.
    one, two, bad = (HEADER + line for line in (b"1,a,b,1\n1,a,b,1\n", b"2,a,b,1\n", b"x,a,b,1\n"))
    first = {"data/a.csv": one, "data/b.csv": two, "data/c.csv": bad, "data/d.csv": bad, "data/e.csv": two}
    assert refresh(1, first) == (
        [("data/a.csv", 1, 1), ("data/a.csv", 1, 1), ("data/b.csv", 2, 1), ("data/e.csv", 2, 1)],
        ["data/c.csv", "data/d.csv"],
    )
    second = {"data/a.csv": one, "data/b.csv": bad, "data/c.csv": two, "data/d.csv": bad, "data/f.csv": one}
    after = (
        [("data/a.csv", 1, 1), ("data/a.csv", 1, 1), ("data/c.csv", 2, 2), ("data/f.csv", 1, 2), ("data/f.csv", 1, 2)],
        ["data/b.csv", "data/d.csv"],
    )
    assert refresh(2, second) == after
    assert refresh(3, second) == after
    assert refresh(4, {"logs/x.txt": b""}) == ([], [])
