"""Text files as lines: one row per line with the file's path and the line's number.

Lines keep everything but their break - byte-order marks, quotes, a lone CR inside a line;
a line ends at LF and a CR right before the LF belongs to the break; a final break adds no
empty line. Bytes that are not UTF-8 become replacement characters.

Spark's own line reader reads plain files in splits, so many tasks share a large file. It
gives neither line numbers nor a file's leading byte-order mark; both come from one row of
sums per split. Compressed files cannot be split, so Spark's codecs read them whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.operators.objects import text_lines

# A line ends at LF; a CR right before the LF belongs to the break.
LF_OR_CRLF = "\r?\n"
# A line ends at LF only; a CR before it stays.
LF = "\n"
BYTE_ORDER_MARK = "\ufeff"

# File name endings of compressed files, which Spark decompresses and cannot split.
COMPRESSED_SUFFIX = r"\.(gz|bz2|deflate|zst|lz4|snappy|xz)\z"
COMPRESSED_NAMES = "*.{gz,bz2,deflate,zst,lz4,snappy,xz}"


def source_file_path() -> Column:
    """The scanned file's path as plain text.

    ``_metadata.file_path`` is a percent-encoded URI (a space reads ``%20``); decoding it
    with a literal '+' protected gives the path exactly as the file system names it.
    """
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded)


def _with_relative_path(df: DataFrame, root: str | None) -> DataFrame:
    if root is None:
        return df
    prefix = root.rstrip("/") + "/"
    p = F.col("path")
    rel = F.expr("substr(path, instr(path, {}) + {})".format(_sql_str(prefix), len(prefix)))
    return df.withColumn("path", F.when(p.contains(prefix), rel).otherwise(p))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_lines(
    spark: SparkSession,
    pattern: str | list[str],
    *,
    breaks: str = LF_OR_CRLF,
    root: str | None = None,
    ignore_corrupt_files: bool = False,
) -> DataFrame:
    """Lines of every file matching ``pattern``: ``path``, ``line_no`` (from 1), ``value``.

    A file that is empty, or holds a byte-order mark alone, gives no line. ``root`` turns paths
    into names relative to it. Compressed files (``.gz`` ...) are decompressed by Spark's codecs;
    ``ignore_corrupt_files`` skips those that cannot be read instead of failing. ``breaks``
    is ``LF_OR_CRLF`` or ``LF``.
    """
    compressed = whole_file_lines(
        spark, pattern, breaks=breaks, ignore_corrupt_files=ignore_corrupt_files, names=COMPRESSED_NAMES
    )
    return _with_relative_path(_plain_lines(spark, pattern, breaks).unionByName(compressed), root)


def whole_file_lines(
    spark: SparkSession,
    paths: str | list[str],
    *,
    breaks: str = LF_OR_CRLF,
    ignore_corrupt_files: bool = False,
    names: str = "*",
) -> DataFrame:
    """``path, line_no, value`` of files read whole (compressed ones decompressed).

    ``names`` is a glob that file names must match too.
    """
    return whole_file_reader(breaks, ignore_corrupt_files=ignore_corrupt_files, names=names)(spark, paths)


def whole_file_reader(
    breaks: str = LF_OR_CRLF, *, ignore_corrupt_files: bool = False, names: str = "*"
) -> Callable[[SparkSession, str | list[str]], DataFrame]:
    """:func:`whole_file_lines` for many calls: its columns are made once, here.

    Making them takes longer than reading a few small files.
    """
    corrupt = "true" if ignore_corrupt_files else "false"
    text = F.col("value")
    filled = text != BYTE_ORDER_MARK
    lines = [source_file_path().alias("path"), F.posexplode(text_lines(text, breaks)).alias("pos", "value")]
    numbered = ["path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"]

    def read(spark: SparkSession, paths: str | list[str]) -> DataFrame:
        reader = spark.read.option("ignoreCorruptFiles", corrupt).option("pathGlobFilter", names)
        return reader.text(paths, wholetext=True).where(filled).select(*lines).select(*numbered)

    return read


def _split_sums(lines: DataFrame) -> DataFrame:
    """Per split of a file: the row id before its first line less the lines of earlier splits,
    whether the file begins with a byte-order mark, and the number of an unfinished last line."""
    splits = lines.groupBy("path", "block").agg(
        F.count("*").alias("lines"),
        F.min("at").alias("at"),
        F.sum(F.octet_length("value") + F.lit(1).cast("long")).alias("bytes"),
        F.max("size").alias("size"),
    )
    file = Window.partitionBy("path")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a mark's 3 bytes, and a last line without a break counts 1 too many.
    unseen = F.col("size") - F.sum("bytes").over(file)
    return splits.select(
        "path",
        "block",
        (F.col("at") - 1 - F.coalesce(F.sum("lines").over(earlier), F.lit(0))).alias("base"),
        (unseen >= 2).alias("marked"),
        F.when(unseen.isin(-1, 2), F.sum("lines").over(file)).alias("unfinished"),
    )


def _plain_lines(spark: SparkSession, paths: str | list[str], breaks: str) -> DataFrame:
    """``path, line_no, value`` of the files that are not compressed.

    They are read twice, first for the sums. Every task receives the sums, one row per split:
    less than Spark's driver holds anyway to plan the scan.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .where(~F.col("_metadata.file_name").rlike(COMPRESSED_SUFFIX))
        .select(
            source_file_path().alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_size").alias("size"),
            # Both reads have the same splits in the same tasks, so a line keeps its id.
            F.monotonically_increasing_id().alias("at"),
            "value",
        )
    )
    numbered = lines.join(F.broadcast(_split_sums(lines)), ["path", "block"]).withColumn(
        "line_no", F.col("at") - F.col("base")
    )
    value = F.make_valid_utf8("value")
    if breaks == LF_OR_CRLF:
        finished = ~F.col("line_no").eqNullSafe(F.col("unfinished"))
        ends_in_cr = F.endswith(value, F.lit("\r"))
        value = F.when(finished & ends_in_cr, F.left(value, F.length(value) - 1)).otherwise(value)
    marked = F.col("marked") & (F.col("line_no") == 1)
    value = F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), value)).otherwise(value)
    return numbered.select("path", "line_no", value.alias("value"))


def skip_first_line(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file, by position only; later lines equal to it stay."""
    return lines.where(F.col("line_no") > 1)
