"""Web archives (WARC 1.1): writing pages as records and reading them as a data source.

``write_pages`` stores each page as an HTTP response record, or as a revisit of an equal
page. ``spark.read.format("warc")`` reads archives: every file is a partition, and filters on
a record's type, url or payload digest reach the reader, which looks at a record's headers
first and steps over the content of records that they rule out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from tableflow.session import list_files
from tableflow.sources.files import open_input

# Equal payloads shorter than this are stored again instead of as revisits.
REVISIT_BYTES = 1000
FETCHED = "1970-01-01T00:00:00Z"
RECORD_NAME = "urn:page:"
SCHEMA = (
    "record_type string, record_id string, url string, payload_digest string, "
    "refers_to string, content_length long, http_length long, payload binary"
)
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_BATCH_BYTES = 8 << 20
_END = b"\r\n\r\n"


def _line(name: str, value: Column) -> Column:
    """A header line, left out if its value is null."""
    return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))


def write_pages(
    pages: DataFrame,
    folder: str,
    work: str,
    key: str = "page_id",
    url: str = "url",
    page: str = "html",
    fetched: str = FETCHED,
) -> None:
    """Write one record per page into new archives in ``folder``.

    The payload is the page in UTF-8, empty for null. Of pages with equal payloads of at
    least 1000 bytes, the one with the largest ``key`` is a response and the others revisit
    it; all others are responses. Line breaks in urls are percent-encoded. ``key`` must be
    unique; ``work`` is a shared folder for the table of revisits.

    Only digests are compared across tasks. The revisits are written first, so Spark knows
    their size when it joins them with the pages.
    """
    body = F.coalesce(F.col(page), F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"),
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        body.alias("body"),
        F.octet_length(body).alias("length"),
        F.sha1(F.encode(body, "UTF-8")).alias("digest"),
    )
    large = rows.where(F.col("length") >= REVISIT_BYTES).select("key", "digest")
    kept = large.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n"))
    revisits = large.join(kept.where("n > 1"), "digest").where("key <> refers_to")
    revisits.select("key", "refers_to").write.parquet(f"{work}/revisits")
    found = pages.sparkSession.read.parquet(f"{work}/revisits")

    again = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("length").cast("string"),
        F.lit("\r\n\r\n"),
    )
    content = F.when(again, http).otherwise(F.concat(http, "body"))
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")

    def name(of: str) -> Column:
        return F.concat(F.lit("<" + RECORD_NAME), F.col(of).cast("string"), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name("key")),
        _line("WARC-Date", F.lit(fetched)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", name("refers_to")),
        _line("WARC-Profile", F.when(again, profile)),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", F.octet_length("content").cast("string")),
        F.lit("\r\n"),
        F.col("content"),
    )
    # Every record ends with two line breaks, as the lines of a text file end with one.
    (
        rows.join(found, "key", "left")
        .withColumn("content", content)
        .select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .text(folder)
    )


def _headers(block: bytes) -> dict[str, str]:
    """Header names in lower case with their values; folded lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", block.decode("utf-8", "replace")).splitlines()[1:]
    return {n.strip().lower(): v.strip() for n, _, v in (x.partition(":") for x in lines)}


class _Input:
    """Buffered reading of a stream that knows how to step over bytes."""

    def __init__(self, stream):
        self.stream, self.ahead = stream, b""

    def until(self, mark: bytes) -> bytes:
        """Bytes up to ``mark``, which is passed; empty at the end of the stream."""
        parts = bytearray(self.ahead)
        at = parts.find(mark)
        while at < 0:
            more = self.stream.read(1 << 16)
            if not more:
                self.ahead = b""
                return b""
            start = max(len(parts) - len(mark), 0)
            parts += more
            at = parts.find(mark, start)
        self.ahead = bytes(parts[at + len(mark) :])
        return bytes(parts[:at])

    def take(self, size: int) -> bytes:
        out = self.ahead[:size]
        self.ahead = self.ahead[size:]
        while len(out) < size:
            more = self.stream.read(size - len(out))
            if not more:
                raise EOFError("archive ends inside a record")
            out += more
        return out

    def skip(self, size: int) -> None:
        held = min(size, len(self.ahead))
        self.ahead = self.ahead[held:]
        if size > held:
            self.stream.seek(size - held, 1)


class WarcSource(DataSource):
    """Records of WARC archives.

    Options: ``files``, the archives' locations, one per line; ``payload``, false to leave
    every payload null without reading it.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    """Reads one archive per partition, headers first."""

    def __init__(self, options: dict[str, str]):
        self.files = [f for f in options.get("files", "").split("\n") if f]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality filters on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(f) for f in self.files]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.int64(), pa.binary()]
        names = [*_HEADERS, "content_length", "http_length", "payload"]
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
            )

        if partition is None:
            return
        with open_input(partition.value) as stream:
            for row in self._records(_Input(stream)):
                rows.append(row)
                held += len(row[-1] or b"") + 500
                if held >= _BATCH_BYTES:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()

    def _records(self, stream: _Input) -> Iterator[tuple]:
        while block := stream.until(_END):
            headers = _headers(block.lstrip())
            size = int(headers["content-length"])
            values = {column: headers.get(name) for column, name in _HEADERS.items()}
            for column in ("record_id", "refers_to"):
                values[column] = values[column] and values[column].strip("<>")
            values["payload_digest"] = (values["payload_digest"] or "").rpartition(":")[2] or None
            if any(values[column] not in allowed for column, allowed in self.wanted.items()):
                stream.skip(size + len(_END))
                continue
            http, payload = None, None
            if headers.get("content-type", "").startswith("application/http"):
                content = stream.take(size)
                head, _, payload = content.partition(_END)
                length = _headers(head).get("content-length", "")
                http = int(length) if length.isdigit() else None
                stream.skip(len(_END))
                payload = payload if self.with_payload and values["record_type"] != "revisit" else None
            elif self.with_payload:
                payload = stream.take(size)
                stream.skip(len(_END))
            else:
                stream.skip(size + len(_END))
            yield (*values.values(), size, http, payload)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of all archives directly inside ``folder``.

    Turns on filter pushdown for Python data sources in the session, which the reader needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    files = [f"{folder}/{name}" for name, size in list_files(spark, folder) if size and name[0] not in "._"]
    options = {"files": "\n".join(files), "payload": str(payload).lower()}
    return spark.read.format("warc").options(**options).load()
