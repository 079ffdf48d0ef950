"""Streams of files arriving in a folder: records to a table, lines to a topic, JSON.

The stream itself carries only file names and sizes: Spark's file stream source over
``binaryFile`` with the ``content`` column pruned lists new files and keeps a log of the
files it has processed in the query's checkpoint, so every file is handled once across
stops and restarts. Its ``maxFileAge`` is raised far beyond the one-week default, so a file
that lands late with an old modification time is still processed (the cost is that the
source remembers every file it has seen).

Each micro-batch then reads its files, with exact line numbers, byte-order marks and lone CRs
kept: small files whole, in one scan, and with a larger one among them all in splits
(:func:`tableflow.sources.text.read_lines`). Table outputs are
appended per stream and batch id (:func:`tableflow.sinks.batches.commit_batch`), so a replayed batch
adds nothing; topic outputs publish each batch at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableflow.operators import records as rec
from tableflow.session import exists
from tableflow.sinks.batches import BatchTable, commit_batch, stream_id
from tableflow.sinks.tables import Warehouse
from tableflow.sinks.topic import publish
from tableflow.sources.objects import glob_escape
from tableflow.sources.text import read_lines, whole_file_reader

# Remember files for this long so late files are never skipped.
KEEP_FILES_FOR = "36500d"

# Files of one micro-batch at most; their names pass through the driver.
FILES_PER_BATCH = 10_000

# Files of up to so many bytes are read whole. Finding the lines of larger ones in splits takes
# two more scans, which pay off only where several tasks share a file.
WHOLE_FILE_BYTES = 4 << 20

LinesHandler = Callable[[DataFrame, int], None]

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def arriving_files(
    spark: SparkSession, pattern: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``path, length`` of the files arriving under ``pattern`` (no bytes read)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFileAge", KEEP_FILES_FOR)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(pattern).select("path", "length")


def stream_file_lines(
    spark: SparkSession,
    pattern: str,
    handle: LinesHandler,
    checkpoint: str,
    name: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a stream calling ``handle(lines, batch_id)`` with the lines of each batch's files.

    ``lines`` has ``path, line_no, value``; ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
    """
    read_whole = whole_file_reader()

    def each_batch(files: DataFrame, batch_id: int) -> None:
        # Spark lists a file twice if another one's name holds glob characters.
        lengths = {r.path: r.length for r in files.collect()}
        small = max(lengths.values(), default=0) <= WHOLE_FILE_BYTES
        read = read_whole if small else read_lines
        lines = read(files.sparkSession, [glob_escape(path) for path in lengths])
        handle(lines, batch_id)

    writer = (
        arriving_files(spark, pattern, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def names_to_table_stream(
    spark: SparkSession,
    pattern: str,
    wh: Warehouse,
    checkpoint: str,
    trigger: dict | None = None,
    table: str = "usa_names",
    **kw,
) -> StreamingQuery:
    """Append the six-field records of each new name file (header skipped) to ``table``."""
    fields = T.StructType([T.StructField(name, T.StringType()) for name in rec.NAME_FIELDS])
    stored = BatchTable(spark, wh, table, fields)

    def handle(lines: DataFrame, batch_id: int) -> None:
        records = rec.lines_to_records(lines.where(F.col("line_no") > 1), line_col="value")
        stored.append(records, batch_id, checkpoint)

    return stream_file_lines(spark, pattern, handle, checkpoint, "names_to_table", trigger=trigger, **kw)


def profile_json_stream(
    spark: SparkSession,
    pattern: str,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    **kw,
) -> StreamingQuery:
    """Append ``path, line_no, json`` for every line of each new person file."""
    # Made once: with small batches, making columns takes longer than their rows.
    columns = ["path", "line_no", rec.line_to_json(F.col("value")).alias("json")]

    def handle(lines: DataFrame, batch_id: int) -> None:
        commit_batch(lines.select(*columns), table_dir, batch_id, stream_id(spark, checkpoint))

    return stream_file_lines(spark, pattern, handle, checkpoint, "profile_json", trigger=trigger, **kw)


def lines_to_topic_stream(
    spark: SparkSession,
    pattern: str,
    topic: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    **kw,
) -> StreamingQuery:
    """Publish every line of each new file as one message on a folder-backed topic."""
    if not pattern or not topic:
        raise ValueError("both an input pattern and an output topic are required")

    def handle(lines: DataFrame, batch_id: int) -> None:
        values = lines.select("value")
        publish(transform(values) if transform else values, topic)

    return stream_file_lines(spark, pattern, handle, checkpoint, "lines_to_topic", trigger=trigger, **kw)


def read_stream_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Rows a stream has committed to ``table_dir`` (none yet gives no rows)."""
    empty = spark.createDataFrame([], schema)
    if not exists(spark, table_dir):
        return empty
    return spark.read.schema(schema).parquet(table_dir).select(*empty.columns)
