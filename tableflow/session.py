"""Session-level helpers: the shared work folder and file-system operations on it.

Jobs that write tables, exports or topics need a folder every executor can reach. It is
taken from the session's ``spark.checkpoint.dir`` (the cluster's shared folder); only a
local-mode session without that setting gets a temporary folder of its own. File-system
operations go through Hadoop's ``FileSystem`` API on the driver, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder, which is then
    also set as the session's checkpoint folder. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_id() -> str:
    """A name part unique to one run: UTC time plus a random suffix."""
    return time.strftime("%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/tableflow/{purpose}/{run_id()}"
    mkdirs(spark, path)
    return path


# --- Hadoop file-system operations -------------------------------------------------------

def _path(spark: SparkSession, p: str):
    # Named in full: spark._jvm asks Spark about each part of the name, on every call.
    return JavaClass("org.apache.hadoop.fs.Path", spark._sc._gateway._gateway_client)(p)


def _fs(spark: SparkSession, p: str):
    return _path(spark, p).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, p: str) -> bool:
    """Whether a file or folder exists."""
    return bool(_fs(spark, p).exists(_path(spark, p)))


def is_mounted(spark: SparkSession, p: str) -> bool:
    """Whether a path lies on a local or mounted disk, which can write inside a file."""
    return _fs(spark, p).getUri().getScheme() == "file"


def file_version(spark: SparkSession, p: str) -> str:
    """Length and modification time of a file: what changes when it is written anew."""
    status = _fs(spark, p).getFileStatus(_path(spark, p))
    return f"{status.getLen()}-{status.getModificationTime()}"


def read_text(spark: SparkSession, p: str) -> str:
    """The text of a small file."""
    stream = _fs(spark, p).open(_path(spark, p))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mkdirs(spark: SparkSession, p: str) -> None:
    """Create a folder and its parents when missing."""
    _fs(spark, p).mkdirs(_path(spark, p))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Names and lengths of the plain files directly inside ``folder``."""
    out = []
    for st in _fs(spark, folder).listStatus(_path(spark, folder)):
        if st.isFile():
            out.append((st.getPath().getName(), int(st.getLen())))
    return out


def walk_files(spark: SparkSession, folder: str) -> list[tuple[str, int, str]]:
    """Relative name, length and location of every file below ``folder``."""
    fs, root = _fs(spark, folder), _path(spark, folder)
    base = fs.makeQualified(root).toString().rstrip("/") + "/"
    found = fs.listFiles(root, True)
    out = []
    while found.hasNext():
        status = found.next()
        location = status.getPath().toString()
        out.append((location[len(base) :], int(status.getLen()), location))
    return out


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``."""
    return [
        st.getPath().getName()
        for st in _fs(spark, folder).listStatus(_path(spark, folder))
        if st.isDirectory()
    ]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` when ``dst`` does not exist; False otherwise."""
    return bool(_fs(spark, src).rename(_path(spark, src), _path(spark, dst)))


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move file ``src`` onto ``dst``, replacing ``dst`` in one rename where supported."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src_p, dst_p = _path(spark, src), _path(spark, dst)
    fs = _fs(spark, dst)
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    if checksummed.isInstance(fs) and fs.getUri().getScheme() == "file":
        # On local disks rename(2) replaces atomically; the raw file system also keeps
        # checksum side files out of the destination folder.
        if fs.getRawFileSystem().rename(src_p, dst_p):
            return
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    opts = spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.rename(src_p, dst_p, opts)


def remove_own(spark: SparkSession, p: str) -> None:
    """Remove a file or folder that the calling job created itself during this run."""
    _fs(spark, p).delete(_path(spark, p), True)
