"""Streams: files processed once across restarts, late files, and the running score report."""

from __future__ import annotations

import gzip
import os
import tempfile
import time

from pyspark.sql import functions as F
from tableflow.operators.scores import user_year_scores
from tableflow.sources import text
from tableflow.streaming import files as sf
from tableflow.streaming import scores as ss
from tableflow.schemas import struct_from_text
from tableflow.session import run_id
from tableflow.sinks.batches import BatchTable
from tableflow.sinks.tables import open_warehouse
from tableflow.sinks.topic import publish, read_topic
from tableflow.streaming.topics import json_topic_to_table_stream


def _warehouse(spark, work):
    return open_warehouse(spark, f"streams_{run_id()}".replace("-", "_"), f"{work}/warehouse")


def _land(folder: str, name: str, data: bytes, mtime: float) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def test_name_files_append_once_across_restart_and_late_files(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, ck, topic = f"{work}/in", f"{work}/ck", f"{work}/topic"
    wh = _warehouse(spark, work)
    now = time.time()

    def run():
        sf.names_to_table_stream(spark, f"{landing}/*.csv", wh, ck, trigger={"availableNow": True}).awaitTermination()
        sf.lines_to_topic_stream(spark, f"{landing}/*.csv", topic, f"{ck}-topic", trigger={"availableNow": True}).awaitTermination()

    header = b"state,gender,year,name,number,created_date\n"
    _land(landing, "a.csv", header + b"KS,F,1923,Dorothy,654,11/28/2016\n", now)
    run()
    # A second file, much older than the first: it still counts.
    _land(landing, "b.csv", header + b'"KS","M","1930","Al","5","x"\r\n\n', now - 90 * 86400)
    run()
    run()
    rows = sorted(tuple(r) for r in spark.table(wh.table("usa_names")).collect())
    assert rows == sorted(
        [("KS", "F", "1923", "Dorothy", "654", "11/28/2016"), ("KS", "M", "1930", "Al", "5", "x"),
         ("", None, None, None, None, None)]
    )
    messages = sorted(r.value for r in read_topic(spark, topic).collect())
    assert messages == sorted(
        [header.decode().strip(), "KS,F,1923,Dorothy,654,11/28/2016", header.decode().strip(),
         '"KS","M","1930","Al","5","x"', ""]
    )


def test_an_append_lists_no_earlier_batches(spark):
    work = tempfile.mkdtemp(prefix="append-")
    os.makedirs(f"{work}/ck")
    with open(f"{work}/ck/metadata", "w") as f:
        f.write('{"id":"made-up-for-the-test"}')
    rows = spark.range(3)
    stored = BatchTable(spark, _warehouse(spark, work), "numbers", rows.schema)
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    spark.conf.set(threshold, "0")  # every listing is a job of its own
    try:
        for batch in range(3):
            assert spark.table(stored.name).count() == 3 * batch
            spark.sparkContext.setJobGroup(f"{work}-{batch}", "append")
            stored.append(rows, batch, f"{work}/ck")
            assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{work}-{batch}")) == 1
    finally:
        spark.conf.unset(threshold)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.table(stored.name).count() == 9


def test_small_files_take_two_jobs_a_batch_and_read_like_large_ones(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="small-")
    # Made up for the test: marks, lone CRs, empty lines and bytes that are not UTF-8.
    files = {"a": b"\xef\xbb\xbfH\r\n\r\nq\rr\nlast", "b": b"\xef\xbb\xbf", "c": b"x\xffy\xe2\x82\n\n", "d": b""}
    for name, data in files.items():
        _land(f"{work}/in", name, data, time.time())
    got = []
    for limit in (sf.WHOLE_FILE_BYTES, 0):
        monkeypatch.setattr(sf, "WHOLE_FILE_BYTES", limit)
        lines = []
        query = sf.stream_file_lines(
            spark, f"{work}/in/*", lambda df, _: lines.extend(map(tuple, df.collect())),
            f"{work}/ck-{limit}", "small", trigger={"availableNow": True},
        )
        query.awaitTermination()
        got.append((sorted(lines), len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))))
    assert got[0][0] == got[1][0] and len(got[0][0]) == 6
    assert got[0][1] == 2


def test_score_stream_matches_batch_report(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="scores-")
    q = spark.read.parquet(f"{sf_dir}/questions.parquet")
    a = spark.read.parquet(f"{sf_dir}/answers.parquet")

    def part(df, i):
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i)

    log, ck, snaps = f"{work}/log", f"{work}/ck", f"{work}/snapshots"
    for i in range(3):
        part(q, i).write.parquet(f"{work}/q/w{i}")
        part(a, i).write.parquet(f"{work}/a/w{i}")
        qs = spark.readStream.schema(q.schema).parquet(f"{work}/q/*/*.parquet")
        as_ = spark.readStream.schema(a.schema).parquet(f"{work}/a/*/*.parquet")
        ss.scores_stream(qs, as_, log, ck, trigger={"availableNow": True}).awaitTermination()
        if i == 1:
            assert ss.compact_scores(spark, log, snaps) is not None
    want = user_year_scores(q, a)
    for got in (ss.current_scores(spark, log), ss.current_scores(spark, log, snaps)):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compressed_files_in_a_stream(spark):
    import gzip

    work = tempfile.mkdtemp(prefix="streamgz-")
    landing, ck, wh = f"{work}/in", f"{work}/ck", _warehouse(spark, work)
    header = b"state,gender,year,name,number,created_date\n"
    _land(landing, "a.csv", header + b"KS,F,1923,Dorothy,654,11/28/2016\n", time.time())
    _land(landing, "b.csv.gz", gzip.compress(header + b"NY,M,1930,Al,5,x\n"), time.time())
    sf.names_to_table_stream(spark, f"{landing}/*", wh, ck, trigger={"availableNow": True}).awaitTermination()
    rows = sorted(tuple(r) for r in spark.table(wh.table("usa_names")).collect())
    assert rows == [("KS", "F", "1923", "Dorothy", "654", "11/28/2016"), ("NY", "M", "1930", "Al", "5", "x")]


def test_a_new_checkpoint_adds_rows_and_any_file_name_loads(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    header = b"state,gender,year,name,number,created_date\n"
    _land(f"{work}/in", "b[1].csv", header + b"KS,F,1923,Dorothy,654,x\n", time.time())
    _land(f"{work}/in", "c[2].csv.gz", gzip.compress(header + b"KS,M,1930,Al,5,y\n"), time.time())
    wh = _warehouse(spark, work)
    for checkpoint in ("first", "second", "second"):
        sf.names_to_table_stream(
            spark, f"{work}/in/*", wh, f"{work}/{checkpoint}", trigger={"availableNow": True}
        ).awaitTermination()
    rows = spark.table(wh.table("usa_names")).groupBy("name").count().collect()
    assert {r["name"]: r["count"] for r in rows} == {"Dorothy": 2, "Al": 2}


def test_json_messages_become_rows_once(spark):
    work = tempfile.mkdtemp(prefix="topic-")
    wh, people = _warehouse(spark, work), struct_from_text("name:STRING,age:STRING")
    # Made-up messages: a missing key, an empty value, quotes, equal messages.
    for messages in (['{"name":"Ann","age":""}', '{"age":"5"}'], [], ['{"name":"\\"É\\" "}'] * 2):
        publish(spark.createDataFrame([(m,) for m in messages], "value string"), f"{work}/topic")
        json_topic_to_table_stream(
            spark, f"{work}/topic", people, wh, "people", f"{work}/ck", trigger={"availableNow": True}
        ).awaitTermination()
    rows = sorted((tuple(r) for r in spark.table(wh.table("people")).collect()), key=str)
    assert rows == [('"É" ', None), ('"É" ', None), ("Ann", ""), (None, "5")]
