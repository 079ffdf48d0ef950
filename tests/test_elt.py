"""The ELT run end to end on small hand-written CSV files, a failing run and a rerun."""

from __future__ import annotations

import os
import tempfile

import pytest

from tableflow.schemas import struct_from_fields
from tableflow.session import run_id
from tableflow.sinks.delivery import FolderTransport
from tableflow.sinks.tables import open_warehouse
from tableflow.plans.jobs import warehouse_elt
from tableflow.plans.resume import resumable_elt

# Made-up post exports: quoted commas, quoted newlines, doubled quotes, NA and empty values.
QUESTIONS_CSV = b'''Id,OwnerUserId,CreationDate,Score,Body
1,10,2008-08-01T13:57:07Z,4,plain
2,10,2008-12-31T23:59:59Z,-1,"has, comma"
3,10,2009-01-01T00:00:00Z,7,"two
lines"
4,20,2009-05-05T10:00:00Z,NA,"say ""hi"""
5,NA,2010-02-02T08:00:00Z,2,x
6,,2010-03-03T08:00:00Z,6,x
7,40,,3,x
'''
ANSWERS_CSV = b'''Id,OwnerUserId,CreationDate,Score,Body
101,10,2008-09-01T00:00:00Z,10,x
102,10,2008-09-02T00:00:00Z,5,x
103,20,2009-06-01T00:00:00Z,0,x
104,NA,2010-07-01T00:00:00Z,8,x
105,,2010-08-01T00:00:00Z,1,x
106,30,2011-01-01T00:00:00Z,2.5,x
107,30,2011-02-01T00:00:00Z,,x
'''
TAGS_CSV = b"Id,Tag\n1,python\n3,spark\n"

POST_FIELDS = [("Id", "INTEGER", "REQUIRED"), ("OwnerUserId", "STRING", "NULLABLE"),
               ("CreationDate", "STRING", "NULLABLE"), ("Score", "STRING", "NULLABLE"),
               ("Body", "STRING", "NULLABLE")]
SCHEMAS = {
    "Questions": struct_from_fields(POST_FIELDS),
    "Answers": struct_from_fields(POST_FIELDS),
    "Tags": struct_from_fields([("Id", "INTEGER", "NULLABLE"), ("Tag", "STRING", "NULLABLE")]),
}
EXPECTED = sorted(
    [("10", "2008", 7.5, 1.5), ("10", "2009", None, 7.0), ("20", "2009", 0.0, None),
     ("30", "2011", 2.5, None), ("40", None, None, 3.0), ("NA", "2010", 8.0, 2.0),
     (None, "2010", 1.0, None), (None, "2010", None, 6.0)],
    key=lambda r: tuple("\0" if v is None else str(v) for v in r),
)


def _bucket(questions: bytes = QUESTIONS_CSV) -> str:
    root = tempfile.mkdtemp(prefix="bucket-")
    os.makedirs(f"{root}/data")
    for name, data in (("Questions", questions), ("Answers", ANSWERS_CSV), ("Tags", TAGS_CSV)):
        with open(f"{root}/data/{name}.csv", "wb") as f:
            f.write(data)
    with open(f"{root}/data/notes.txt", "wb") as f:
        f.write(b"not delivered")
    return root


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple("\0" if v is None else str(v) for v in r))


def test_elt_run_and_rerun(spark):
    bucket = _bucket()
    work = tempfile.mkdtemp(prefix="elt-")
    wh = open_warehouse(spark, f"elt_{run_id()}".replace("-", "_"), f"{work}/wh")
    transport = FolderTransport(f"{work}/remote")
    steps = []
    out = warehouse_elt(spark, bucket, SCHEMAS, wh, transport, f"{work}/r1", on_step=steps.append)
    assert _sorted(out.collect()) == EXPECTED
    assert steps[-4:] == ["query", "export", "deliver", "done"]
    remote = sorted(os.listdir(f"{work}/remote"))
    assert remote == ["Answers.csv", "Questions.csv", "Tags.csv", "final_grouped.csv"]
    with open(f"{work}/remote/Questions.csv", "rb") as f:
        assert f.read() == QUESTIONS_CSV
    with open(f"{bucket}/data/final_grouped.csv", "rb") as a, open(f"{work}/remote/final_grouped.csv", "rb") as b:
        assert a.read() == b.read()
    assert [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("stage")] == []
    assert spark.table(wh.table("Questions")).count() == 7
    again = warehouse_elt(spark, bucket, SCHEMAS, wh, transport, f"{work}/r2")
    assert _sorted(again.collect()) == EXPECTED
    assert sorted(os.listdir(f"{work}/remote")) == remote


def test_elt_stops_at_a_bad_record_and_delivers_nothing(spark):
    # Made up for the test: an Id that does not fit the INTEGER column.
    bucket = _bucket(QUESTIONS_CSV + b"abc,1,2017-01-01T00:00:00Z,1,x\n")
    work = tempfile.mkdtemp(prefix="eltbad-")
    wh = open_warehouse(spark, f"eltbad_{run_id()}".replace("-", "_"), f"{work}/wh")
    steps = []
    with pytest.raises(Exception):
        warehouse_elt(spark, bucket, SCHEMAS, wh, FolderTransport(f"{work}/remote"), f"{work}/r",
                      on_step=steps.append)
    assert "deliver" not in steps and "query" not in steps
    assert not os.path.exists(f"{work}/remote")
    assert not os.path.exists(f"{bucket}/data/final_grouped.csv")


def test_elt_restart_after_stop_during_export(spark):
    bucket = _bucket()
    work = tempfile.mkdtemp(prefix="eltstop-")
    wh = open_warehouse(spark, f"eltstop_{run_id()}".replace("-", "_"), f"{work}/wh")
    transport = FolderTransport(f"{work}/remote")

    def stop(step: str) -> None:
        if step == "export":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        warehouse_elt(spark, bucket, SCHEMAS, wh, transport, f"{work}/r1", on_step=stop)
    assert [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("stage")] == []
    out = warehouse_elt(spark, bucket, SCHEMAS, wh, transport, f"{work}/r2")
    assert _sorted(out.collect()) == EXPECTED


def test_elt_runs_given_sql_twice_with_the_same_arguments(spark):
    bucket, work = _bucket(), tempfile.mkdtemp(prefix="elt-")
    wh = open_warehouse(spark, f"elt_{run_id()}".replace("-", "_"), f"{work}/wh")
    sql = "SELECT t.Tag, q.Score FROM {Tags} t JOIN {Questions} q ON q.Id = t.Id"
    for _ in range(2):
        out = warehouse_elt(
            spark, f"file:{bucket}", SCHEMAS, wh, FolderTransport(f"{work}/remote"), f"{work}/receipts", sql=sql
        )
        assert sorted(tuple(r) for r in out.collect()) == [("python", "4"), ("spark", "7")]
    assert "final_grouped.csv" in os.listdir(f"{work}/remote")


def test_a_killed_run_is_carried_on_and_changes_are_taken_up(spark):
    bucket, root = _bucket(), tempfile.mkdtemp(prefix="resume-")
    wh = open_warehouse(spark, f"resume_{run_id()}".replace("-", "_"), f"{root}/warehouse")
    transport = FolderTransport(f"{root}/remote")

    def run(killed_at=None):
        steps = []

        def on_step(step):
            steps.append(step)
            # Nothing in the run cleans up after an error, so this leaves what a kill leaves.
            if step == killed_at:
                raise RuntimeError("killed")

        journal = resumable_elt(spark, bucket, SCHEMAS, wh, transport, f"{root}/receipts", on_step=on_step)
        return steps, {r.step: (r.run, r.n_items) for r in journal.collect()}

    def staging():
        return [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("stage_")]

    with pytest.raises(RuntimeError, match="killed"):
        run("load Tags")
    with pytest.raises(RuntimeError, match="killed"):
        run("export")
    assert len(staging()) == 1
    assert not os.path.exists(f"{bucket}/data/final_grouped.csv")
    steps, journal = run()
    assert steps == ["export", "deliver"]
    expected = {"load Questions": (1, 7), "load Answers": (1, 7), "load Tags": (2, 2), "query": (2, 8)}
    assert journal == {**expected, "export": (3, 8), "deliver": (3, 4)}
    assert staging() == []
    assert sorted(os.listdir(f"{root}/remote")) == ["Answers.csv", "Questions.csv", "Tags.csv", "final_grouped.csv"]

    assert run() == ([], journal)
    with open(f"{bucket}/data/Questions.csv", "ab") as f:
        f.write(b"8,50,2012-01-01T00:00:00Z,1,x\n")
    steps, journal = run()
    assert steps == ["load Questions", "query", "export", "deliver"]
    assert journal["load Questions"] == (5, 8) and journal["load Answers"] == (1, 7)
    with open(f"{root}/remote/final_grouped.csv", encoding="utf-8") as f:
        assert "50,2012,,1.0\n" in f.readlines()
