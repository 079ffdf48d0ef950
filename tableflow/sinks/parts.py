"""Single files written by many tasks, each of which copies one piece to its place."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession

from tableflow.session import replace_file, walk_files
from tableflow.sources.files import READ_CHUNK, file_system, open_input

PIECE_BYTES = 128 << 20
_PIECE = "source string, skip long, length long, target string, at long"


def _copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pieces in batches:
        for source, skip, length, target, at in pieces.itertuples(index=False):
            place = file_system(target)[1]
            os.makedirs(os.path.dirname(place), exist_ok=True)
            # Tasks share the file, so none may cut it off when opening it.
            whole = os.open(place, os.O_WRONLY | os.O_CREAT, 0o644)
            with open(whole, "wb") as out, open_input(source) as piece:
                piece.seek(skip)
                out.seek(at)
                while length:
                    chunk = piece.read(min(length, READ_CHUNK))
                    if not chunk:
                        raise EOFError(f"{source} ends {length} bytes early")
                    out.write(chunk)
                    length -= len(chunk)
        yield pieces[["target"]]


def copy_pieces(
    spark: SparkSession, pieces: list[tuple[str, int, int, str, int]], piece_bytes: int = PIECE_BYTES
) -> None:
    """Copy pieces of files to their places in other files, at most ``piece_bytes`` in one task.

    A piece is ``(source, skip, length, target, at)``: ``length`` bytes of ``source`` after the
    first ``skip`` go to position ``at`` of ``target``. Targets must be on a file system that
    can write inside a file: a local or mounted disk.
    """
    cut = [
        (source, skip + done, min(piece_bytes, length - done), target, at + done)
        for source, skip, length, target, at in pieces
        for done in range(0, max(length, 1), piece_bytes)
    ]
    each = spark.sparkContext.parallelize(cut, len(cut))
    copied = spark.createDataFrame(each, _PIECE).mapInPandas(_copy, "target string")
    copied.write.format("noop").mode("overwrite").save()


def join_parts(
    spark: SparkSession, folder: str, path: str, header_bytes: int = 0, piece_bytes: int = PIECE_BYTES
) -> None:
    """Replace ``path`` with the part files in ``folder``, one after the other.

    The first ``header_bytes`` of all parts but the first are left out. One part is renamed.
    Several are copied to their places by many tasks, each at most ``piece_bytes`` however large
    a part is, which takes a file system that can write inside a file: a local or mounted disk
    (:func:`tableflow.session.is_mounted`).
    """
    parts = sorted(
        (int(name.split("-")[1]), name, size, location)
        for name, size, location in walk_files(spark, folder)
        if name.startswith("part-")
    )
    if not parts:
        raise RuntimeError(f"no part files in {folder}")
    whole = parts[0][3]
    if len(parts) > 1:
        whole = f"{whole.rpartition('/')[0]}/whole"
        pieces, at = [], 0
        for _, _, size, location in parts:
            skip = header_bytes if pieces else 0
            pieces.append((location, skip, size - skip, whole, at))
            at += size - skip
        copy_pieces(spark, pieces, piece_bytes)
    replace_file(spark, whole, path)
