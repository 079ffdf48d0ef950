"""Strict CSV loads against a declared schema.

Files are cut into records by many tasks (see :mod:`tableflow.sources.csv_records`), and
Spark's own parser reads each record. Its options are pinned so that defaults cannot silently
change data:

* ``escape='"'``: an inner quote is written doubled (``""``); Spark's default backslash
  escape would break such fields;
* ``mode=FAILFAST``: a record with the wrong number of fields or a value that does not fit
  its type fails the load;
* leading and trailing spaces and the line breaks inside quoted fields are kept; header names
  are ignored (columns bind by position).

An empty field loads as NULL. With ``keep_empty_strings`` a quoted empty field (``""``)
loads as the empty string instead, so NULL and '' survive a round trip. That mode marks
NULLs with U+FFFF, a Unicode noncharacter, so a field consisting of exactly that character
would also load as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableflow.sources.csv_records import read_records
from tableflow.sources.files import READ_CHUNK, file_system
from tableflow.sources.text import source_file_path

NULL_MARK = "￿"


def csv_record_options(*, keep_empty_strings: bool = False) -> dict:
    """Parser options of a strict load (see the module notes)."""
    opts = {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    if keep_empty_strings:
        opts["nullValue"] = NULL_MARK
    return opts


def parse_records(
    records: DataFrame,
    schema: T.StructType,
    *,
    keep: tuple[str, ...] = (),
    keep_empty_strings: bool = False,
) -> DataFrame:
    """The columns ``keep`` of ``records`` and the fields of ``record``, read by ``schema``.

    Records of headers and empty lines must be gone. Non-nullable fields of the schema are
    checked: a NULL there fails the load when the result is computed.
    """
    options = csv_record_options(keep_empty_strings=keep_empty_strings)
    types = ", ".join(f"_{i} {f.dataType.simpleString()}" for i, f in enumerate(schema.fields))
    parsed = records.select(*keep, F.from_csv("record", types, options).alias("_fields"))
    fields = []
    for i, f in enumerate(schema.fields):
        c = F.col(f"_fields._{i}")
        if not f.nullable:
            missing = F.raise_error(F.lit(f"required field {f.name} is empty"))
            c = F.when(c.isNull(), missing).otherwise(c).cast(f.dataType)
        fields.append(c.alias(f.name))
    return parsed.select(*keep, *fields)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    keep_empty_strings: bool = False,
    ignore_corrupt_files: bool = False,
) -> DataFrame:
    """Load CSV files at ``path`` (file, folder or glob) against ``schema``.

    The first record of every file is its header. ``ignore_corrupt_files`` leaves out
    compressed files that are damaged anywhere, whole, instead of failing;
    :func:`damaged_files` names them. It is off by default because it loses data.
    """
    records = read_records(spark, path, ignore_corrupt_files=ignore_corrupt_files)
    if ignore_corrupt_files:
        records = records.join(damaged_files(spark, path), "path", "left_anti")
    rows = records.where((F.col("record_start") > 0) & ~F.col("record").isin("", "\r"))
    return parse_records(rows, schema, keep_empty_strings=keep_empty_strings)


def read_csv_parts(
    spark: SparkSession, folder: str, schema: T.StructType, *, keep_empty_strings: bool = False
) -> DataFrame:
    """``part_no``, ``record_start`` and the fields of all records of a CSV file that was cut up.

    ``folder`` holds what :func:`tableflow.sinks.csv.cut_csv_file` wrote, and ``record_start``
    is the record's place in the large file.
    """
    records = read_records(spark, f"{folder}/part_no=*/first_start=*/*")
    header = records.where("record_start = 0").first()

    def named(name: str):
        return F.regexp_extract("path", f"/{name}=([0-9]+)/", 1).cast("long")

    begin = len(header["record"].encode()) + 1 if header else 0
    rows = records.where("record_start > 0").select(
        named("part_no").alias("part_no"),
        (named("first_start") + F.col("record_start") - begin).alias("record_start"),
        "record",
    )
    return parse_records(
        rows, schema, keep=("part_no", "record_start"), keep_empty_strings=keep_empty_strings
    )


def damaged_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` of the compressed files (gzip, bzip2, zstd, lz4) that cannot be read to their end."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            damaged = []
            for name in batch.column("path").to_pylist():
                fs, place = file_system(name)
                try:
                    with fs.open_input_stream(place, compression="detect") as stream:
                        while stream.read(READ_CHUNK):
                            pass
                except OSError:
                    damaged.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(damaged, pa.string())], names=["path"])

    files = spark.read.format("binaryFile").load(path).select(source_file_path().alias("path"))
    compressed = files.where(F.col("path").rlike(r"\.(gz|bz2|zst|lz4)\z"))
    return compressed.repartition("path").mapInArrow(check, "path string")
