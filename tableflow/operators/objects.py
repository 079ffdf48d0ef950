"""Object listings: which objects delivery selects, under which names, and their contents.

An object listing is a frame with at least ``name`` (the full object name, '/' separating
folders) and, where contents matter, ``content`` (the bytes). A bucket listing table and
Spark's ``binaryFile`` reader (with ``path`` renamed to ``name``) both have this shape.

Delivery rules: an object is listed when its name starts with a prefix as plain text (so
``data2/`` matches ``data``); its target name is the second '/'-separated segment; it is
selected when that target name contains ``.csv`` case-sensitively. Several selected objects
may share a target name (nested files, sharded exports); sequential copies leave the bytes
of the last of them in ascending name order.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableflow.functions.time import DEFAULT_ZONE, local_date_stamp

DEFAULT_PREFIX = "data"
CSV_MARK = ".csv"


def target_name(name: Column | str = "name") -> Column:
    """Second '/'-separated segment of an object name; NULL when the name has no '/'."""
    n = F.col(name) if isinstance(name, str) else name
    return F.get(F.split(n, "/", -1), 1)


def object_manifest(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Objects under ``prefix`` with target name, whether delivery selects them, and size."""
    t = target_name("name")
    return objects.where(F.col("name").startswith(prefix)).select(
        "name",
        t.alias("target_name"),
        F.coalesce(t.contains(CSV_MARK), F.lit(False)).alias("selected"),
        "size",
    )


def selected_objects(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Listing rows that delivery copies, with their ``target_name``."""
    t = target_name("name")
    return (
        objects.where(F.col("name").startswith(prefix))
        .withColumn("target_name", t)
        .where(F.col("target_name").contains(CSV_MARK))
    )


def delivery_targets(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per target name: how many objects map to it and which one's bytes win."""
    return (
        selected_objects(objects.select("name"), prefix)
        .groupBy("target_name")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.min("name").alias("first_name"),
            F.max("name").alias("last_name"),
        )
    )


def delivery_name_collisions(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Target names that two or more selected objects would be delivered under."""
    return delivery_targets(objects, prefix).where(F.col("n_objects") >= 2)


def object_local_date_stamp(objects: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each object's modification time as its local ``YYYYMMDD`` date in ``zone``."""
    return objects.select("name", local_date_stamp("updated", zone).alias("stamp"))


# --- gzip contents -------------------------------------------------------------------------

_CHUNK = 1 << 20
_SLICE = 16 << 10


def _gunzip_chunks(data: bytes) -> Iterator[bytes]:
    """Decompressed chunks of a complete gzip stream (several members allowed).

    Raises ``zlib.error`` or ``EOFError`` when the data is not whole, valid gzip.
    """
    if not data:
        raise EOFError("empty gzip data")
    view, at = memoryview(data), 0
    while at < len(data):
        d = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        while not d.eof and at < len(data):
            # Small slices, so that what is left of one is never copied more than briefly.
            buf = view[at : at + _SLICE]
            at += len(buf)
            while len(buf) and not d.eof:
                out = d.decompress(buf, _CHUNK)
                if out:
                    yield out
                buf = d.unconsumed_tail
        tail = d.flush()
        if tail:
            yield tail
        if not d.eof:
            raise EOFError("truncated gzip data")
        at -= len(d.unused_data)
        # Trailing zero padding after the last member is tolerated by gzip readers.
        if at < len(data) and data[at] == 0 and not bytes(view[at:]).strip(b"\x00"):
            break


def _gzip_line_count(data: bytes | None) -> int | None:
    """Lines of the decompressed text (LF-terminated, last line may lack LF); None if invalid."""
    if data is None:
        return None
    try:
        count = 0
        last = b""
        for chunk in _gunzip_chunks(bytes(data)):
            count += chunk.count(b"\n")
            last = chunk
        if last and not last.endswith(b"\n"):
            count += 1
        return count
    except (zlib.error, EOFError):
        return None


@F.pandas_udf(T.LongType())
def _gzip_lines_udf(content: pd.Series) -> pd.Series:
    return pd.Series([_gzip_line_count(v) for v in content], dtype="Int64")


def compressed_object_check(objects: DataFrame, suffix: str = ".gz") -> DataFrame:
    """For each object whose name ends in ``suffix``: whether it is whole gzip, and its lines.

    Decompression streams in 1 MiB chunks inside an Arrow-batched pandas UDF, so memory per
    object stays bounded by its compressed size.
    """
    gz = objects.where(F.col("name").endswith(suffix))
    lines = _gzip_lines_udf(F.col("content"))
    return gz.select("name", "size", lines.alias("lines")).select(
        "name", "size", F.col("lines").isNotNull().alias("readable"), "lines"
    )


_BREAK = re.compile("\r\n|\r|\n")
_LINES_PER_BATCH = 8192


def _text_lines_of(chunks: Iterator[bytes]) -> Iterator[str]:
    """Lines of UTF-8 text arriving in byte chunks, split at CR LF, LF or a lone CR.

    A final break adds no empty line and empty text gives no line; a CR at the end of a
    chunk waits for the next chunk in case it starts the CR LF pair.
    """
    dec = codecs.getincrementaldecoder("utf-8")()
    carry = ""
    for chunk in chunks:
        text = carry + dec.decode(chunk)
        tail = ""
        if text.endswith("\r"):
            text, tail = text[:-1], "\r"
        parts = _BREAK.split(text)
        carry = parts.pop() + tail
        yield from parts
    parts = _BREAK.split(carry + dec.decode(b"", final=True))
    if parts[-1] == "":
        parts.pop()
    yield from parts


def _gzip_is_readable(data: bytes) -> bool:
    """Whether the data is whole gzip holding valid UTF-8 text (checked in one streaming pass)."""
    dec = codecs.getincrementaldecoder("utf-8")()
    try:
        for chunk in _gunzip_chunks(data):
            dec.decode(chunk)
        dec.decode(b"", final=True)
        return True
    except (zlib.error, EOFError, UnicodeDecodeError):
        return False


def _gzip_line_batches(tolerant: bool):
    """``mapInArrow`` body: (name, content) batches of gzip objects to (name, value) lines.

    Lines leave in batches of at most 8,192, so memory stays bounded however large an
    object decompresses. With ``tolerant`` each object is first checked in a streaming pass
    and skipped whole when it is not valid gzip or not UTF-8 text; otherwise such an object
    fails the task.
    """
    import pyarrow as pa

    schema = pa.schema([("name", pa.string()), ("value", pa.string())])

    def emit(name: str, lines: list[str]):
        names = pa.array([name] * len(lines), pa.string())
        return pa.RecordBatch.from_arrays([names, pa.array(lines, pa.string())], schema=schema)

    def run(batches):
        for batch in batches:
            names = batch.column("name").to_pylist()
            contents = batch.column("content")
            for i, name in enumerate(names):
                data = contents[i].as_py()
                if data is None:
                    continue
                if tolerant and not _gzip_is_readable(data):
                    continue
                lines: list[str] = []
                try:
                    for line in _text_lines_of(_gunzip_chunks(data)):
                        lines.append(line)
                        if len(lines) >= _LINES_PER_BATCH:
                            yield emit(name, lines)
                            lines = []
                except (zlib.error, EOFError) as exc:
                    raise ValueError(f"object {name} is not valid gzip data") from exc
                if lines:
                    yield emit(name, lines)

    return run


# Line breaks of object text: CR LF, a lone LF or a lone CR.
ANY_LINE_BREAK = "\r\n|\r|\n"


def text_lines(text: Column, breaks: str = ANY_LINE_BREAK) -> Column:
    """Lines of a text as an array: a final break adds no empty line; '' gives no line."""
    parts = F.split(text, breaks, -1)
    n = F.size(parts)
    return F.when(F.get(parts, n - 1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)


def data_objects(
    objects: DataFrame, folder: str = "data/", suffixes: tuple[str, ...] = (".csv", ".csv.gz")
) -> DataFrame:
    """Data files under ``folder``, any depth: last segments starting with '_' or '.' are not data."""
    name = F.col("name")
    last = F.element_at(F.split(name, "/", -1), -1)
    ends = reduce(Column.__or__, [name.endswith(s) for s in suffixes])
    return objects.where(name.startswith(folder) & ~last.startswith("_") & ~last.startswith(".") & ends)


def data_object_lines(
    objects: DataFrame,
    *,
    tolerant: bool = False,
    folder: str = "data/",
    suffixes: tuple[str, ...] = (".csv", ".csv.gz"),
) -> DataFrame:
    """Lines of the data CSV and gzip-compressed CSV objects (see :func:`data_objects`).

    ``.gz`` objects are decompressed. With ``tolerant`` an object that cannot be decoded - not valid gzip, or
    not valid UTF-8 - is skipped whole; otherwise the job fails on it. Text is split at
    CR LF, LF or a lone CR.
    """
    name = F.col("name")
    picked = data_objects(objects, folder, suffixes)
    is_gz = name.endswith(".gz")
    # Plain objects are split in the JVM; only compressed ones cross into Python.
    raw_text = F.col("content").cast("string")
    plain = picked.where(~is_gz & F.col("content").isNotNull())
    if tolerant:
        plain = plain.where(F.is_valid_utf8(raw_text))
        text = raw_text
    else:
        text = F.validate_utf8(raw_text)
    plain = plain.select("name", F.explode(text_lines(text)).alias("value"))
    unzipped = picked.where(is_gz).select("name", "content").mapInArrow(
        _gzip_line_batches(tolerant), "name string, value string"
    )
    return plain.unionByName(unzipped)
