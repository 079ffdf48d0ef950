"""Publishing rows as string messages on a topic.

The sink is a Spark data source (``format("tableflow_topic")``) with a batch and a streaming
writer, so ``df.write`` and ``df.writeStream`` publish the same way. Each task writes its
partition's ``value`` column to one message file under a hidden name. Once all tasks are done,
Spark names the attempts that count, and only their files are renamed into the topic: a task
that fails after writing and is run again leaves each message once, and a job that fails
publishes nothing. Messages carry no attributes and no order.

A job that is started again publishes its messages again; receivers can tell repeats apart by
what the messages hold (see :mod:`tableflow.streaming.topics`). A topic here is a folder reachable by every executor; a broker-backed topic plugs in
through Spark's own ``kafka`` format where that connector is installed (see
:func:`publish`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)

from tableflow.session import exists

FORMAT = "tableflow_topic"
VALUE_SCHEMA = "value string"
HIDDEN = ".publishing-"


@dataclass
class PublishedFile(WriterCommitMessage):
    """What one task attempt wrote: its hidden message file, if any, and the message count."""

    name: str | None
    messages: int


def _publish_batches(topic: str, batches) -> PublishedFile:
    """Write the ``value`` column of Arrow batches to one hidden message file of ``topic``."""
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    fs, root = pafs.FileSystem.from_uri(topic)
    fs.create_dir(root, recursive=True)
    hidden = f"{root}/{HIDDEN}{uuid.uuid4().hex}.parquet"
    schema = pa.schema([("value", pa.string())])
    count = 0
    writer = None
    try:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                writer = pq.ParquetWriter(hidden, schema, filesystem=fs)
            col = batch.column(batch.schema.get_field_index("value"))
            writer.write_table(pa.Table.from_arrays([col.cast(pa.string())], schema=schema))
            count += batch.num_rows
    finally:
        if writer is not None:
            writer.close()
    if writer is None:
        return PublishedFile(None, 0)
    return PublishedFile(hidden, count)


def _show(topic: str, messages: list[PublishedFile | None]) -> None:
    """Rename the files of the attempts that count into the topic."""
    import pyarrow.fs as pafs

    fs, _ = pafs.FileSystem.from_uri(topic)
    for written in messages:
        if written is not None and written.name:
            fs.move(written.name, written.name.replace(f"/{HIDDEN}", "/msg-"))


def _discard(topic: str, messages: list[PublishedFile | None]) -> None:
    """Remove the hidden files that this job's tasks have written."""
    import pyarrow.fs as pafs

    fs, _ = pafs.FileSystem.from_uri(topic)
    for written in messages:
        if written is not None and written.name:
            fs.delete_file(written.name)


class _TopicWriter(DataSourceArrowWriter):
    def __init__(self, topic: str):
        self.topic = topic

    def write(self, iterator: Iterator) -> PublishedFile:
        return _publish_batches(self.topic, iterator)

    def commit(self, messages) -> None:
        _show(self.topic, messages)

    def abort(self, messages) -> None:
        _discard(self.topic, messages)


class _TopicStreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, topic: str):
        self.topic = topic

    def write(self, iterator: Iterator) -> PublishedFile:
        return _publish_batches(self.topic, iterator)

    def commit(self, messages, batchId: int) -> None:
        _show(self.topic, messages)

    def abort(self, messages, batchId: int) -> None:
        _discard(self.topic, messages)


class TopicDataSource(DataSource):
    """Folder-backed topic: option ``path`` is the topic's folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return VALUE_SCHEMA

    def _topic(self) -> str:
        topic = self.options.get("path")
        if not topic:
            raise ValueError("a topic is required")
        return topic.rstrip("/")

    def writer(self, schema, overwrite: bool):
        return _TopicWriter(self._topic())

    def streamWriter(self, schema, overwrite: bool):
        return _TopicStreamWriter(self._topic())


def register(spark: SparkSession) -> None:
    """Make ``format("tableflow_topic")`` available in this session (idempotent)."""
    try:
        spark.dataSource.register(TopicDataSource)
    except AnalysisException as exc:
        if "DATA_SOURCE_ALREADY_EXISTS" not in str(exc):
            raise


def _check_topic(topic: str | None) -> str:
    if not topic or not str(topic).strip():
        raise ValueError("a topic is required")
    return str(topic)


def publish(df: DataFrame, topic: str, *, kafka_servers: str | None = None) -> None:
    """Publish each row's ``value`` as one message on ``topic``.

    With ``kafka_servers`` the rows go through Spark's ``kafka`` sink (that connector must be
    on the classpath); otherwise ``topic`` is a shared folder.
    """
    topic = _check_topic(topic)
    values = df.select(F.col("value").cast("string").alias("value"))
    if kafka_servers:
        values.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option(
            "topic", topic
        ).save()
        return
    register(df.sparkSession)
    values.write.format(FORMAT).mode("append").save(topic)


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Messages currently on a folder-backed topic, one row per message, column ``value``."""
    topic = _check_topic(topic)
    if not exists(spark, topic):
        return spark.createDataFrame([], VALUE_SCHEMA)
    return spark.read.schema(VALUE_SCHEMA).parquet(topic)
