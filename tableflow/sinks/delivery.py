"""Delivering selected objects, bytes unchanged, into one flat remote folder.

Selection and target names follow :mod:`tableflow.operators.objects`. When several selected
objects share a target name only the last of them in ascending name order is copied - the
bytes sequential copies would leave - so each remote file is written once per run.

Copies run on the executors, one transport connection per partition. Every file is
streamed to a hidden temporary name in the remote folder and renamed onto its target name
when complete, so a target name never holds a partial file, and a retried or repeated copy
rewrites identical bytes. Many tasks share a large file where the remote folder is a local or
mounted disk; other file systems take a file from one task, a few MB at a time. Receipts
(target name, source object, size) are written to a folder once, which cuts the lineage:
reading them again never repeats the copies.

Credentials belong to the transport object; they are never part of receipts, plans or log
messages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.operators.objects import DEFAULT_PREFIX, delivery_targets, selected_objects
from tableflow.session import run_id
from tableflow.sinks.parts import PIECE_BYTES, copy_pieces
from tableflow.sources.files import file_system, open_input

RECEIPT_SCHEMA = "target_name string, source_name string, size bigint"
_COPY_CHUNK = 8 << 20


class FolderTransport:
    """Writes files into a folder reachable through pyarrow's file systems.

    ``remote`` is a path or URI (local disk, HDFS, S3, GCS...). ``options`` are passed to the
    file system (for example keys of an object store) and are kept out of ``repr``.
    """

    def __init__(self, remote: str, options: dict | None = None):
        self.remote = remote.rstrip("/")
        self._options = dict(options or {})

    def __repr__(self) -> str:
        return f"FolderTransport({self.remote!r}, options=<{len(self._options)} hidden>)"

    def connect(self):
        """Open the remote folder (created when missing); returns (file system, root)."""
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(self.remote)
        if self._options:
            # Same file system type, opened with the caller's settings (keys, endpoint...).
            fs = type(fs)(**self._options)
        fs.create_dir(root, recursive=True)
        return fs, root

    @staticmethod
    def put(conn, target_name: str, chunks: Iterator[bytes]) -> int:
        """Stream ``chunks`` into ``target_name``: temporary name first, then one rename."""
        fs, root = conn
        tmp = f"{root}/.{target_name}.part-{uuid.uuid4().hex}"
        size = 0
        with fs.open_output_stream(tmp) as out:
            for chunk in chunks:
                out.write(chunk)
                size += len(chunk)
        fs.move(tmp, f"{root}/{target_name}")
        return size

    def shares_files(self) -> bool:
        """Whether many tasks can write one file together."""
        return file_system(self.remote)[0].type_name == "local"

    def part_path(self, target_name: str, run: str) -> str:
        """Where the tasks of a run write ``target_name`` together."""
        return f"{self.remote}/.{target_name}.part-{run}"

    def finish(self, conn, target_name: str, run: str, size: int) -> int:
        """Rename the file that the tasks of a run have written together onto its target name."""
        fs, root = conn
        part, target = file_system(self.part_path(target_name, run))[1], f"{root}/{target_name}"
        written, there = fs.get_file_info([part, target])
        if written.is_file:
            fs.move(part, target)
        elif there.size != size:  # else an earlier attempt of this task has renamed it
            raise FileNotFoundError(f"{target_name} was not copied")
        return size


def _source_chunks(row) -> Iterator[bytes]:
    """Bytes of one object: from its ``content`` value, or streamed from its ``path``."""
    content = row.get("content")
    if content is not None:
        yield bytes(content)
        return
    with open_input(row["path"]) as src:
        while True:
            chunk = src.read(_COPY_CHUNK)
            if not chunk:
                break
            yield chunk


def _copier(transport: FolderTransport, run: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conn = None
        for pdf in batches:
            if pdf.empty:
                continue
            if conn is None:
                conn = transport.connect()
            out = []
            for row in pdf.to_dict("records"):
                if row.get("in_pieces"):
                    size = transport.finish(conn, row["target_name"], run, row["size"])
                else:
                    size = transport.put(conn, row["target_name"], _source_chunks(row))
                out.append((row["target_name"], row["name"], size))
            yield pd.DataFrame(out, columns=["target_name", "source_name", "size"])

    return copy


def _copy_large_files(
    spark: SparkSession, files: DataFrame, transport: FolderTransport, run: str, piece_bytes: int
) -> None:
    """Copy the files marked ``in_pieces`` to their temporary names, each piece by its own task."""
    large = files.where("in_pieces").collect()
    if large:
        whole = [(f.path, 0, f.size, transport.part_path(f.target_name, run), 0) for f in large]
        copy_pieces(spark, whole, piece_bytes)


def deliver(
    spark: SparkSession,
    objects: DataFrame,
    transport: FolderTransport,
    receipts_dir: str,
    prefix: str = DEFAULT_PREFIX,
    partitions: int | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Copy the selected objects to the transport's folder; return one receipt per file.

    ``objects`` has ``name`` and either ``content`` (the bytes) or ``path`` (where to read
    them). Of objects with one target name only the last in name order is copied. With ``path``
    and ``size`` (see :func:`tableflow.sources.objects.list_objects`) a task copies about
    ``piece_bytes``: tasks share larger files if the transport allows, and smaller ones are
    dealt out. The copies happen during this call; the returned receipts are read back from a
    new folder of this run in ``receipts_dir``.
    """
    chosen = selected_objects(objects, prefix)
    names = chosen.select("target_name", "name")
    shared = delivery_targets(objects.select("name"), prefix).where("n_objects > 1")
    losers = names.join(shared, "target_name").where("name <> last_name").select("name")
    source_cols = [c for c in ("content", "path", "size") if c in objects.columns]
    if source_cols in ([], ["size"]):
        raise ValueError("objects need a content or a path column")
    picked = chosen.select("target_name", "name", *source_cols).join(losers, "name", "left_anti")
    run = run_id()
    if source_cols == ["path", "size"]:
        shared_out = F.lit(transport.shares_files()) & (F.col("size") > piece_bytes)
        picked = picked.withColumn("in_pieces", shared_out)
        _copy_large_files(spark, picked, transport, run, piece_bytes)
        files, size = picked.agg(F.count("*"), F.sum(F.when(~F.col("in_pieces"), F.col("size")))).first()
        partitions = partitions or max(1, min(files, -(-(size or 0) // piece_bytes)))
    picked = picked.repartition(partitions) if partitions else picked
    receipts = picked.mapInPandas(_copier(transport, run), RECEIPT_SCHEMA)
    receipts.write.mode("errorifexists").parquet(own := f"{receipts_dir}/run={run}")
    return spark.read.parquet(own)
