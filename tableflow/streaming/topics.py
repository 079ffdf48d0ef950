"""Streams that read the messages of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableflow.operators.records import NAME_FIELDS, lines_to_records
from tableflow.session import mkdirs
from tableflow.sinks.batches import BatchTable
from tableflow.sinks.tables import Warehouse
from tableflow.sinks.topic import VALUE_SCHEMA
from tableflow.streaming.files import KEEP_FILES_FOR


def stream_topic(spark: SparkSession, topic: str, kafka_servers: str | None = None) -> DataFrame:
    """The topic's messages, past and future, as a stream with the column ``value``.

    With ``kafka_servers`` the topic is one of that broker, else a shared folder.
    """
    if kafka_servers:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        messages = reader.option("subscribe", topic).option("startingOffsets", "earliest").load()
        return messages.select(F.col("value").cast("string"))
    mkdirs(spark, topic)
    return spark.readStream.schema(VALUE_SCHEMA).option("maxFileAge", KEEP_FILES_FOR).parquet(topic)


def json_topic_to_table_stream(
    spark: SparkSession,
    topic: str,
    schema: StructType,
    wh: Warehouse,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Append each JSON message of ``topic`` as one row of ``table``.

    Columns take the values of the keys of their names, NULL where a message lacks one. A
    message that is not JSON stops the stream. Each message is stored once across restarts.
    """
    stored = BatchTable(spark, wh, table, schema)
    record = F.from_json("value", schema, {"mode": "FAILFAST"}).alias("record")
    writer = (
        stream_topic(spark, topic, kafka_servers)
        .select(record)
        .select("record.*")
        .writeStream.foreachBatch(lambda rows, batch_id: stored.append(rows, batch_id, checkpoint))
        .option("checkpointLocation", checkpoint)
        .queryName(f"topic_to_{table}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


NUMBERED_LINE = "path string, line_no bigint, line string"


def numbered_line_messages(lines: DataFrame) -> DataFrame:
    """Lines (path, line_no, line) as JSON messages (column ``value``) that say where they stand."""
    return lines.select(F.to_json(F.struct("path", "line_no", "line")).alias("value"))


def name_lines_topic_to_table_stream(
    spark: SparkSession,
    topic: str,
    wh: Warehouse,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Store each file line on ``topic`` as one name record, however often it was sent.

    Messages come from :func:`numbered_line_messages`. Lines are told apart by path and number,
    whatever lies between two copies, so the stream's state keeps one key per line for good; for
    large feeds use the RocksDB state store. Each record is stored once across restarts.
    """
    fields = StructType.fromDDL(f"path string, line_no bigint, {', '.join(f'{f} string' for f in NAME_FIELDS)}")
    stored = BatchTable(spark, wh, table, fields)
    message = F.from_json("value", NUMBERED_LINE, {"mode": "FAILFAST"}).alias("message")
    lines = stream_topic(spark, topic, kafka_servers).select(message).select("message.*")
    once = lines.dropDuplicates(["path", "line_no"])
    writer = (
        lines_to_records(once, keep=("path", "line_no"))
        .writeStream.foreachBatch(lambda rows, batch_id: stored.append(rows, batch_id, checkpoint))
        .option("checkpointLocation", checkpoint)
        .queryName(f"name_lines_to_{table}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
