"""CSV exports: one named file, or a folder of files each with its own header line.

Writer options are pinned: comma, UTF-8, LF line ends, fields holding a comma, quote, CR or
LF in double quotes with inner quotes doubled, leading and trailing spaces kept, NULL as an
empty unquoted field and the empty string as ``""`` so that the two stay apart. Doubles are
printed by Spark (``3.0``, ``1.0E7``); compare them by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.session import is_mounted, list_files, remove_own, run_id
from tableflow.sinks.parts import join_parts
from tableflow.sources.csv_records import read_records

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def export_csv_folder(
    df: DataFrame,
    folder: str,
    num_files: int | None = None,
    max_rows_per_file: int | None = None,
) -> str:
    """Write ``df`` as CSV files into a new folder, every file starting with the header.

    Each task writes whole rows to its own files, so no row is split or written twice.
    ``max_rows_per_file`` starts a new file (with its own header) after that many rows,
    which bounds file sizes without a shuffle; ``num_files`` repartitions first (a
    round-robin shuffle) to fix the number of writing tasks. The folder must not exist yet;
    Spark's commit protocol makes the files appear together.
    """
    out = df.repartition(num_files) if num_files else df
    writer = out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    writer.csv(folder)
    return folder


def export_csv_file(spark: SparkSession, df: DataFrame, path: str, attempt: str | None = None) -> str:
    """Write ``df`` as exactly one CSV file at ``path``, header first.

    Many tasks write their rows to part files in a hidden sibling folder. These are copied to
    their places in one file, again by many tasks, which then replaces ``path`` (in one rename
    where the file system allows), so the folder needs twice the space of the export for a
    while. File systems that cannot write inside a file, such as object stores, get all rows
    from one task; use :func:`export_csv_folder` for large results there. A job that may be
    killed names its ``attempt``: the next call with that name writes over what the killed one
    left.
    """
    parent = path.rpartition("/")[0] if "/" in path else "."
    tmp = f"{parent}/_export-{attempt or run_id()}"
    rows = df if is_mounted(spark, parent) else df.repartition(1)
    try:
        rows.write.mode("overwrite" if attempt else "errorifexists").options(**CSV_WRITE_OPTIONS).csv(tmp)
        header_bytes = 0
        if len([n for n, _ in list_files(spark, tmp) if n.startswith("part-")]) > 1:
            # Every part begins with the header.
            spark.createDataFrame([], df.schema).write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp}/_header")
            header_bytes = sum(size for n, size in list_files(spark, f"{tmp}/_header") if n.startswith("part-"))
        join_parts(spark, tmp, path, header_bytes)
    finally:
        remove_own(spark, tmp)
    return path


def cut_csv_file(spark: SparkSession, path: str, folder: str, part_bytes: int) -> str:
    """Copy the CSV file at ``path`` into part files of about ``part_bytes`` in a new ``folder``.

    A record belongs to the part in whose range of bytes it begins, so parts end at record
    boundaries wherever quoted fields hold line breaks. Each part is a CSV file with the
    header and its records, unchanged and in order, and lies in a folder of its own that
    names the part and its first record's place in the large file
    (``part_no=3/first_start=786460``). The large file is only read. Parts are written by
    many tasks; :func:`tableflow.sources.csv.read_csv_parts` reads them back with their places.
    """
    records = read_records(spark, path).select("record_start", "record")
    header = records.where("record_start = 0").first()
    if header is None:
        raise ValueError(f"{path} has no header")
    part = Window.partitionBy("part_no")
    with_header = F.concat(F.lit(header["record"] + "\n"), "record")
    parts = (
        records.where("record_start > 0")
        .withColumn("part_no", F.floor(F.col("record_start") / part_bytes))
        .withColumn("first_start", F.min("record_start").over(part))
        .sortWithinPartitions("part_no", "first_start", "record_start")
    )
    first = F.col("record_start") == F.col("first_start")
    parts.select(
        "part_no", "first_start", F.when(first, with_header).otherwise(F.col("record")).alias("value")
    ).write.partitionBy("part_no", "first_start").option("lineSep", "\n").text(folder)
    return folder
