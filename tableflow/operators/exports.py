"""Records of the CSV exports in a bucket, plain and gzip.

An export has one header line and four fields by position: an integer Id, OwnerUserId,
CreationDate and Score. It loads whole or not at all: one that is not valid gzip or UTF-8,
or holds a record with another number of fields or without an integer Id, is set aside.
Empty exports, headers alone and blank lines give no rows.

Exports are parsed as streams. Each is checked in a first pass and its rows leave in batches
in a second, so memory does not grow with what an export expands to.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame

from tableflow.operators.objects import data_objects

RECORD_SCHEMA = "source_name string, Id bigint, OwnerUserId string, CreationDate string, Score string"
N_FIELDS = 4
ROWS_PER_BATCH = 8192
# The longest field that Python's parser can be told to accept.
LONGEST_FIELD = 2**31 - 1


def _records(name: str, content: bytes) -> Iterator[tuple]:
    """The typed records of one export; raises when one does not fit."""
    csv.field_size_limit(LONGEST_FIELD)
    raw = io.BytesIO(content)
    data = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
    rows = csv.reader(io.TextIOWrapper(data, encoding="utf-8", newline=""))
    next(rows, None)
    for row in rows:
        if not row:
            continue
        if len(row) != N_FIELDS or not re.fullmatch("[+-]?[0-9]{1,19}", row[0]):
            raise ValueError(f"unexpected record in {name}")
        number = int(row[0])
        if not -(2**63) <= number < 2**63:
            raise ValueError(f"Id out of range in {name}")
        yield (name, number, *(value or None for value in row[1:]))


def _loads(name: str, content: bytes) -> bool:
    try:
        for _ in _records(name, content):
            pass
    except (OSError, EOFError, zlib.error, ValueError, csv.Error):
        return False
    return True


def _objects(batches) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for name, content in zip(batch.column("name"), batch.column("content")):
            yield name.as_py(), content.as_py() or b""


def _rows(batches):
    import pyarrow as pa

    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["source_name", "Id", "OwnerUserId", "CreationDate", "Score"]
    for name, content in _objects(batches):
        if _loads(name, content):
            for rows in batched(_records(name, content), ROWS_PER_BATCH):
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)


def _unreadable(batches):
    import pyarrow as pa

    for name, content in _objects(batches):
        if not _loads(name, content):
            yield pa.RecordBatch.from_pydict({"source_name": [name]})


def export_records(objects: DataFrame) -> DataFrame:
    """One row per record of the readable exports, with the export's name."""
    return data_objects(objects).select("name", "content").mapInArrow(_rows, RECORD_SCHEMA)


def unreadable_exports(objects: DataFrame) -> DataFrame:
    """Names of the exports that are set aside."""
    return data_objects(objects).select("name", "content").mapInArrow(_unreadable, "source_name string")
