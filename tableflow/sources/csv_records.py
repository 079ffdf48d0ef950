"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks per file.

Spark reads a file as lines, in splits. A line break ends a record when an even number of
double quotes stands before it, so two running sums over the splits of a file, of bytes and
of quotes, tell each split where its lines stand and whether it begins inside quotes. Each
split then joins its own lines into records. A record that crosses into the next split is put
together from its pieces. Compressed files have one split; everything else is the same.

Quotes may stand around whole fields only, with inner ones doubled. A line ends at LF, and a
CR before a record's last LF belongs to the break; line breaks inside quotes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.sources.text import source_file_path

_PIECES = "path string, record_start long, record string, owner long, block long"


def _split_starts(lines: DataFrame) -> DataFrame:
    """Per split of a file: bytes before it, whether it begins inside quotes, the block of the
    split in which the record that it begins in started, and whether it shares a record."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    odd = quotes % 2 == 1
    splits = lines.groupBy("path", "block").agg(
        F.sum(F.octet_length("value") + F.lit(1).cast("long")).alias("bytes"),
        F.count_if(odd).alias("odd"),
        F.max_by(odd.cast("int"), "at").alias("last_odd"),
    )
    in_order = Window.partitionBy("path").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1
    # A split that begins inside quotes starts a record after its first odd line, if one follows.
    starts_one = ~F.col("inside") | (F.col("odd") > F.col("last_odd"))
    return (
        splits.withColumn("inside", inside)
        .withColumn("start", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
        .withColumn("opener", F.last(F.when(starts_one, F.col("block")), True).over(before))
        .withColumn("shares", F.col("inside") | F.lead("inside", 1, False).over(in_order))
        .select("path", "block", "start", "inside", "opener", "shares")
    )


class _Split:
    """Joins the lines of one split, which come in batches, into records."""

    def __init__(self, path: str, block: int, start: int, inside: bool, opener: int | None):
        self.path, self.block, self.opener = path, block, opener
        self.at, self.inside = start, inside
        self.begun = None if inside else start
        self.waiting: list[pa.Array] = []

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        import numpy as np
        import pyarrow.compute as pc

        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        closed = (np.cumsum(quotes) + self.inside) % 2 == 0
        ends = self.at + np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        self.inside, self.at = not closed[-1], int(ends[-1])
        after = np.flatnonzero(closed) + 1  # each finished record's first line after it
        if not len(after):
            self.waiting.append(lines)
            return
        first = pa.concat_arrays([*self.waiting, lines[: after[0]]])
        self.waiting = [lines[after[-1] :]] if after[-1] < len(lines) else []
        rest = pa.ListArray.from_arrays(pa.array(after - after[0], pa.int32()), lines[after[0] : after[-1]])
        head = pa.ListArray.from_arrays(pa.array([0, len(first)], pa.int32()), first)
        starts = [self.begun, *ends[after[:-1] - 1].tolist()]
        owners = [self.opener if self.begun is None else None] + [None] * (len(after) - 1)
        self.begun = int(ends[after[-1] - 1])
        yield self.rows(starts, pa.concat_arrays([head, rest]), owners)

    def rows(self, starts: list, lines: pa.Array, owners: list) -> pa.RecordBatch:
        import pyarrow.compute as pc

        n = len(starts)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.path] * n, pa.string()),
                pa.array(starts, pa.int64()),
                pc.binary_join(lines, "\n"),
                pa.array(owners, pa.int64()),
                pa.array([self.block] * n, pa.int64()),
            ],
            names=["path", "record_start", "record", "owner", "block"],
        )

    def finish(self) -> Iterator[pa.RecordBatch]:
        """What is left when the split ends inside quotes: a piece of the record begun last."""
        if self.waiting:
            left = pa.concat_arrays(self.waiting)
            owner = self.opener if self.begun is None else self.block
            lines = pa.ListArray.from_arrays(pa.array([0, len(left)], pa.int32()), left)
            yield self.rows([self.begun], lines, [owner])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import numpy as np

    split = None
    for batch in batches:
        if not batch.num_rows:
            continue
        # A split's lines lie together; its number changes where the next one begins.
        number = batch.column("split").to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for low, high in zip(bounds, bounds[1:], strict=False):
            row = {c: batch.column(c)[low].as_py() for c in ("path", "block", "start", "inside", "opener")}
            if split is None or (split.path, split.block) != (row["path"], row["block"]):
                if split is not None:
                    yield from split.finish()
                split = _Split(**row)
            yield from split.add(batch.column("value")[low:high])
    if split is not None:
        yield from split.finish()


def read_records(spark: SparkSession, path: str, *, ignore_corrupt_files: bool = False) -> DataFrame:
    """``path, record_start, record`` of every record of the CSV files at ``path``.

    ``record_start`` is the place of the record's first byte in its (decompressed) file, counted
    from 0, a byte-order mark left out; the header is the record at 0. ``record`` is the text
    up to its final line break. An empty line is a record too, and an unclosed quote makes the
    rest of its file one record.

    The running sums hold one row per split (128 MB by default), which every task receives:
    under 100 MB for 100 TB. Files are read twice, and splits that share a record with another once more.
    """
    reader = spark.read.option("lineSep", "\n")
    reader = reader.option("ignoreCorruptFiles", "true" if ignore_corrupt_files else "false")
    lines = reader.text(path).select(
        source_file_path().alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )
    placed = lines.drop("at").join(F.broadcast(_split_starts(lines)), ["path", "block"])
    placed = placed.withColumn("split", F.xxhash64("path", "block"))
    whole = placed.mapInArrow(_join_lines, _PIECES).where("owner is null")
    pieces = placed.where("shares").mapInArrow(_join_lines, _PIECES).where("owner is not null")
    text = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "record"))), lambda p: p["record"]), "\n"
    )
    crossing = pieces.groupBy("path", "owner").agg(
        F.max("record_start").alias("record_start"), text.alias("record")
    )
    names = ["path", "record_start", "record"]
    return whole.select(*names).unionByName(crossing.select(*names))
