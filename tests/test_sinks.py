"""Table replace, staging, CSV load and export, topics and delivery."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import CapturedException

from tableflow.schemas import declared_schemas, struct_from_fields
from tableflow.session import run_id
from tableflow.sinks.csv import export_csv_file, export_csv_folder
from tableflow.sinks.delivery import FolderTransport, deliver
from tableflow.sinks.parts import join_parts
from tableflow.sinks.tables import open_warehouse, replace_table, sql_to_table, staging_table, table_exists
from tableflow.sinks.topic import publish, read_topic
from tableflow.sources.csv import read_csv
from tableflow.plans.jobs import text_to_topic

FAILS = (CapturedException, PySparkException, Py4JJavaError)


@pytest.fixture
def wh(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    return open_warehouse(spark, f"t_{run_id()}".replace("-", "_"), root)


def test_replace_creates_replaces_and_survives_failure(spark, wh):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, s string")
    replace_table(spark, first, wh, "t")
    assert sorted(spark.table(wh.table("t")).collect()) == sorted(first.collect())
    second = spark.createDataFrame([(3, "c")], "id long, s string")
    replace_table(spark, second, wh, "t")
    assert [tuple(r) for r in spark.table(wh.table("t")).collect()] == [(3, "c")]
    failing = second.select(F.raise_error(F.lit("boom")).cast("long").alias("id"), "s")
    with pytest.raises(FAILS):
        replace_table(spark, failing, wh, "t")
    assert [tuple(r) for r in spark.table(wh.table("t")).collect()] == [(3, "c")]
    # A new column list replaces the entry as well.
    replace_table(spark, spark.createDataFrame([(1.5,)], "x double"), wh, "t")
    assert spark.table(wh.table("t")).columns == ["x"]


def test_staging_table_dropped_on_error(spark, wh):
    df = spark.createDataFrame([(1,)], "id long")
    names = []
    with pytest.raises(RuntimeError):
        with staging_table(spark, df, wh, "stage") as name:
            names.append(name.split(".")[-1].strip("`"))
            assert spark.table(name).count() == 1
            raise RuntimeError("export failed")
    assert names and not table_exists(spark, wh, names[0])


def test_sql_to_table(spark, wh):
    spark.range(5).createOrReplaceTempView("numbers")
    out = sql_to_table(spark, "SELECT id * :k AS v FROM numbers", wh, "tripled", args={"k": 3})
    assert sorted(r.v for r in out.collect()) == [0, 3, 6, 9, 12]


ODD_TEXT = [
    (1, "plain"),
    (2, "has, comma"),
    (3, 'say "hi"'),
    (4, "two\nlines"),
    (5, "cr\rlf\r\n"),
    (6, "  spaces  "),
    (7, ""),
    (8, None),
    (9, "ümlaut ✓"),
    (10, '"'),
]


def test_csv_file_round_trip_keeps_text(spark):
    work = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(ODD_TEXT, "id long, text string")
    path = export_csv_file(spark, df, f"{work}/out.csv")
    assert sorted(os.listdir(work)) == ["out.csv"]
    with open(path, "rb") as f:
        assert f.readline() == b"id,text\n"
    back = read_csv(spark, path, df.schema, keep_empty_strings=True)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    # The default load reads both NULL and '' as NULL.
    plain = {r.id: r.text for r in read_csv(spark, path, df.schema).collect()}
    assert plain[7] is None and plain[8] is None


def test_many_tasks_write_one_csv_file_in_order(spark):
    work = tempfile.mkdtemp(prefix="csvmany-")
    df = spark.range(0, 5000, 1, 7).selectExpr("id", "concat('two\nlines, ', id) AS `a \"text\"`")
    plain = export_csv_folder(df.coalesce(1), f"{work}/plain")
    spark.sparkContext.setJobGroup(work, "export")
    try:
        path = export_csv_file(spark, df, f"{work}/out.csv")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (part,) = [n for n in os.listdir(plain) if n.startswith("part-")]
    with open(path, "rb") as got, open(f"{plain}/{part}", "rb") as want:
        assert got.read() == want.read()
    assert sorted(os.listdir(work)) == ["out.csv", "plain"]
    # The rows are written by their seven tasks; none receives all of them.
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(work) for s in tracker.getJobInfo(j).stageIds]
    assert sorted(s.numTasks for s in stages if s)[-2:] == [7, 7]


def test_tasks_share_a_large_part_of_one_file(spark):
    """No task copies a whole part when one part holds nearly all rows."""
    work = tempfile.mkdtemp(prefix="parts-")
    rows = spark.range(0, 6004, 1, 2).where("id < 3004")
    rows.select(F.col("id").cast("string")).write.text(f"{work}/parts")
    spark.sparkContext.setJobGroup(work, "join")
    try:
        join_parts(spark, f"{work}/parts", f"{work}/all.txt", piece_bytes=1000)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    with open(f"{work}/all.txt", "rb") as f:
        assert f.read() == b"".join(b"%d\n" % i for i in range(3004))
    tracker = spark.sparkContext.statusTracker()
    for _ in range(100):  # Spark lists a job a moment after it ran.
        if jobs := tracker.getJobIdsForGroup(work):
            break
        time.sleep(0.1)
    stages = [tracker.getStageInfo(s) for j in jobs for s in tracker.getJobInfo(j).stageIds]
    # 13,900 bytes in the first part, 10 in the other.
    assert [s.numTasks for s in stages] == [15]


def test_csv_folder_export_has_a_header_per_file(spark):
    work = tempfile.mkdtemp(prefix="csvdir-")
    df = spark.createDataFrame(ODD_TEXT * 3, "id long, text string")
    folder = export_csv_folder(df, f"{work}/parts", num_files=3)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 3
    for p in parts:
        with open(os.path.join(folder, p), "rb") as f:
            assert f.readline() == b"id,text\n"
    back = read_csv(spark, folder, df.schema, keep_empty_strings=True)
    assert sorted(back.collect(), key=lambda r: (r.id,)) == sorted(df.collect(), key=lambda r: (r.id,))
    capped = export_csv_folder(df.coalesce(1), f"{work}/capped", max_rows_per_file=4)
    files = sorted(p for p in os.listdir(capped) if p.startswith("part-"))
    assert len(files) == 8
    for p in files:
        with open(os.path.join(capped, p), "rb") as f:
            assert f.readline() == b"id,text\n"
    back = read_csv(spark, capped, df.schema, keep_empty_strings=True)
    assert sorted(back.collect(), key=lambda r: (r.id,)) == sorted(df.collect(), key=lambda r: (r.id,))


def test_strict_load_rejects_records_that_do_not_fit(spark):
    work = tempfile.mkdtemp(prefix="bad-")
    schema = struct_from_fields([("Id", "INTEGER", "REQUIRED"), ("s", "STRING", "NULLABLE")])
    cases = {"short": b"Id,s\n1,a\n2\n", "long": b"Id,s\n1,a,b\n", "type": b"Id,s\nabc,a\n", "required": b"Id,s\n,a\n"}
    for name, data in cases.items():
        with open(f"{work}/{name}.csv", "wb") as f:
            f.write(data)
        with pytest.raises(FAILS):
            read_csv(spark, f"{work}/{name}.csv", schema).collect()


def test_declared_schema_types(spark):
    fields = spark.createDataFrame(
        [("T", 2, "b", "float64", "NULLABLE"), ("T", 1, "a", "Integer", "REQUIRED"), ("T", 3, "c", "NUMERIC", None)],
        "table_name string, position int, name string, type string, mode string",
    )
    schema = declared_schemas(fields)["T"]
    assert [(f.name, f.dataType, f.nullable) for f in schema.fields] == [
        ("a", T.LongType(), False), ("b", T.DoubleType(), True), ("c", T.DecimalType(38, 9), True)
    ]
    with pytest.raises(ValueError):
        struct_from_fields([("x", "GEOGRAPHY", "NULLABLE")])


def test_topic_publish_and_required_arguments(spark):
    work = tempfile.mkdtemp(prefix="topic-")
    lines = spark.createDataFrame([("a",), ("a",), ("",), ("x,y",)], "value string").repartition(3)
    publish(lines, f"{work}/t")
    assert sorted(r.value for r in read_topic(spark, f"{work}/t").collect()) == sorted(["a", "a", "", "x,y"])
    for pattern, topic in ((None, f"{work}/t2"), (f"{work}/*.csv", None), ("", "")):
        with pytest.raises(ValueError):
            text_to_topic(spark, pattern, topic)
    assert not os.path.exists(f"{work}/t2")


def test_delivery_copies_last_object_per_target(spark):
    work = tempfile.mkdtemp(prefix="deliver-")
    objs = spark.createDataFrame(
        [
            ("data/a.csv", bytearray(b"A")),
            ("data/x.csv/part-0", bytearray(b"first")),
            ("data/x.csv/part-1", bytearray(b"second")),
            ("data/_x.csv", bytearray(b"")),
            ("data/c.CSV", bytearray(b"no")),
            ("logs/d.csv", bytearray(b"no")),
        ],
        "name string, content binary",
    )
    transport = FolderTransport(f"{work}/remote")
    receipts = deliver(spark, objs, transport, f"{work}/receipts")
    got = sorted(tuple(r) for r in receipts.collect())
    assert got == [("_x.csv", "data/_x.csv", 0), ("a.csv", "data/a.csv", 1), ("x.csv", "data/x.csv/part-1", 6)]
    remote = f"{work}/remote"
    assert sorted(os.listdir(remote)) == ["_x.csv", "a.csv", "x.csv"]
    with open(f"{remote}/x.csv", "rb") as f:
        assert f.read() == b"second"
    again = deliver(spark, objs, transport, f"{work}/receipts2")
    assert sorted(tuple(r) for r in again.collect()) == got
    assert sorted(os.listdir(remote)) == ["_x.csv", "a.csv", "x.csv"]


def test_transport_keeps_options_out_of_its_text():
    # Made up for the test: a credential that must never appear in text output.
    t = FolderTransport("/remote", options={"secret_key": "not-a-real-secret"})
    assert "not-a-real-secret" not in repr(t) and "not-a-real-secret" not in str(t)


csv_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('a ,"\r\n\tü✓')), max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(csv_text, csv_text), min_size=1, max_size=12))
def test_csv_export_then_load_is_lossless(spark, rows):
    work = tempfile.mkdtemp(prefix="csvprop-")
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id long, a string, b string")
    path = export_csv_file(spark, df, f"{work}/out.csv")
    back = {r.id: (r.a, r.b) for r in read_csv(spark, path, df.schema, keep_empty_strings=True).collect()}
    assert back == {i: ab for i, ab in enumerate(rows)}
