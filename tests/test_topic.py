"""Publishing each message once, and receiving lines that were sent more than once."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from tableflow.sinks.tables import open_warehouse
from tableflow.sinks.topic import TopicDataSource, publish, read_topic
from tableflow.streaming.topics import name_lines_topic_to_table_stream, numbered_line_messages


def values(spark, topic):
    return sorted(r.value for r in read_topic(spark, topic).collect())


def test_only_the_attempts_that_count_are_published(spark, tmp_path):
    topic = f"{tmp_path}/topic"
    writer = TopicDataSource({"path": topic}).writer(None, False)

    def attempt(*texts):
        return writer.write(iter([pa.RecordBatch.from_pydict({"value": list(texts)})]))

    attempt("a", "b")  # made up for the test: this attempt's executor is lost after writing
    done = [attempt("a", "b"), attempt("c"), writer.write(iter([])), None]
    assert [f for f in os.listdir(topic) if not f.startswith(".")] == []
    writer.commit(done)
    assert values(spark, topic) == ["a", "b", "c"]
    writer.abort([attempt("d")])
    assert values(spark, topic) == ["a", "b", "c"]


def test_a_failed_job_publishes_nothing(spark, tmp_path):
    rows = spark.range(0, 100, numPartitions=4)
    # Made up for the test: one of four tasks fails.
    broken = rows.selectExpr("if(id = 99, raise_error('stopped'), string(id)) AS value")
    with pytest.raises(Exception, match="stopped"):
        publish(broken, f"{tmp_path}/topic")
    publish(rows.selectExpr("string(id) AS value"), f"{tmp_path}/topic")
    assert values(spark, f"{tmp_path}/topic") == sorted(str(i) for i in range(100))


def test_lines_sent_again_are_stored_once(spark, tmp_path):
    lines = [("a.csv", 2, 'QN,F,1999,"Ana",7,01/02/2020\r'), ("a.csv", 3, "QN,F"), ("b.csv", 2, "QN,F")]
    sent = numbered_line_messages(spark.createDataFrame(lines, "path string, line_no long, line string"))
    wh = open_warehouse(spark, "topic_test", f"{tmp_path}/warehouse")
    topic = f"{tmp_path}/topic"
    for messages in (sent.limit(1), sent.unionByName(sent), sent):
        publish(messages, topic)
        name_lines_topic_to_table_stream(
            spark, topic, wh, "names", f"{tmp_path}/checkpoint", trigger={"availableNow": True}
        ).awaitTermination()
    rows = sorted(tuple(r) for r in spark.table(wh.table("names")).collect())
    assert rows == [
        ("a.csv", 2, "QN", "F", "1999", "Ana", "7", "01/02/2020"),
        ("a.csv", 3, "QN", "F", None, None, None, None),
        ("b.csv", 2, "QN", "F", None, None, None, None),
    ]
