"""Dropping lines that other documents hold already, one batch of documents after the other.

Keys of known lines lie in runs: bucketed tables sorted by the hash of the key. A new batch
looks its own keys up in the runs by merge joins, which read the runs in place without moving
them, and adds the keys that none of them holds as a run of its own. Whenever ``FANOUT`` runs
of one level have come together they are merged into one of the next level, so the number of
runs grows with the logarithm of the number of batches.

Everything here is a DataFrame expression; texts never leave the JVM.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.session import exists, list_dirs

FANOUT = 3
LEAST_CHARS = 10
# A key outside the FREQUENT most frequent ones has less than a thousandth of all lines.
FREQUENT = 1000

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["_h", "_g"]


@dataclass(frozen=True)
class Run:
    """The keys that batches ``first`` to ``last`` brought in, as a bucketed table."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"run-{self.first:06d}-{self.last:06d}-{self.buckets}"

    def table(self, spark: SparkSession, folder: str) -> DataFrame:
        """The run's table, entered in this session's catalog where it is unknown."""
        name = _table_name(folder, self)
        if not spark.catalog.tableExists(name):
            columns = "_h BIGINT, _g BIGINT, _first STRING, _shared BOOLEAN, _n BIGINT, _seen BOOLEAN"
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (_seen) "
                f"CLUSTERED BY (_h, _g) SORTED BY (_h, _g) INTO {self.buckets} BUCKETS "
                f"LOCATION '{folder}/{self.name}'"
            )
            spark.sql(f"MSCK REPAIR TABLE {name}")
        return spark.table(name)


def _table_name(folder: str, run: Run) -> str:
    place = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return f"lines_{place}_{run.name.replace('-', '_')}"


def live_runs(spark: SparkSession, folder: str) -> list[Run]:
    """The complete runs below ``folder`` that no merged run has taken the place of."""
    if not exists(spark, folder):
        return []
    runs = [
        Run(*map(int, name.split("-")[1:]))
        for name in list_dirs(spark, folder)
        if name.startswith("run-") and exists(spark, f"{folder}/{name}/_SUCCESS")
    ]
    runs.sort(key=lambda r: (r.first, -r.last))
    live: list[Run] = []
    for run in runs:
        if not live or run.last > live[-1].last:
            live.append(run)
    return live


def _write_run(keys: DataFrame, folder: str, run: Run) -> None:
    (
        keys.write.format("parquet")
        .partitionBy("_seen")
        .bucketBy(run.buckets, *_KEY)
        .sortBy(*_KEY)
        .option("path", f"{folder}/{run.name}")
        .saveAsTable(_table_name(folder, run))
    )


def _merge_full_levels(spark: SparkSession, folder: str) -> None:
    """Merge the newest runs as long as ``FANOUT`` of them cover equally many batches."""
    while True:
        newest = live_runs(spark, folder)[-FANOUT:]
        if len(newest) < FANOUT or len({r.last - r.first for r in newest}) > 1:
            return
        merged = newest[0].table(spark, folder).where("not _seen")
        for run in newest[1:]:
            merged = merged.unionByName(run.table(spark, folder).where("not _seen"))
        run = Run(newest[0].first, newest[-1].last, max(r.buckets for r in newest))
        _write_run(merged.repartition(run.buckets, *_KEY), folder, run)


def _keyed_lines(rows: DataFrame) -> DataFrame:
    """Place and key hashes of every line whose key is long enough to count."""
    lines = rows.select("_doc", "_text", F.posexplode("_lines").alias("_at", "_line"))
    bare = F.trim("_line", F.lit(_SPACE))
    key = F.translate(bare, _UPPER, _LOWER)
    return lines.where(F.char_length(bare) >= LEAST_CHARS).select(
        "_doc", "_text", "_at", F.xxhash64(key).alias("_h"), F.xxhash64(F.lit(1), key).alias("_g")
    )


def drop_known_lines(
    docs: DataFrame,
    folder: str,
    keep: tuple[str, ...] = ("doc_id",),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` as one batch, without the lines that earlier documents hold.

    A line's key is the line without white space at its ends, A-Z in lower case. Lines whose
    key has ``LEAST_CHARS`` characters or more go if a document of an earlier batch has the
    key, or one of this batch with a smaller id. Shorter lines, and repeats within the first
    document, stay. Returns the columns ``keep`` with n_lines (lines before), n_dropped and
    kept_text (the other lines, joined by line breaks); these replace kept columns of the
    same names.

    The batch's keys are written to ``folder`` at once; the returned rows may be read at any
    later time and do not change. Start with a new folder, and pass every batch once. Runs are
    external tables of the default database, merged ones included; they are never removed.

    A null text is empty and has one empty line. Rows with one id count as one document; rows
    without an id count as one too, which comes last. An empty table gives no rows. Keys are
    compared by two 64-bit hashes.
    """
    spark = docs.sparkSession
    keep = tuple(dict.fromkeys(keep))
    kept = {name: f"_in{i}" for i, name in enumerate(keep)}
    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        *(docs[name].alias(at) for name, at in kept.items()),
        docs[doc_id].alias("_doc"),
        F.xxhash64(docs[text]).alias("_text"),
        F.split(whole, "\n", -1).alias("_lines"),
    )
    lines = _keyed_lines(rows)
    repeats = _add_run(spark, lines, folder).where("_seen or _shared")

    # A key that a large part of all lines shares would land in one task: the most frequent
    # ones are sent to the lines, and the lines that they settle are spread by their place.
    first = F.col("_first").cast(docs.schema[doc_id].dataType)
    repeats = repeats.select(*_KEY, "_seen", first.alias("_first"), "_n")
    frequent = repeats.orderBy(F.desc("_n"), *_KEY).limit(FREQUENT)
    frequent = frequent.select(*_KEY, F.struct("_seen", "_first").alias("_often"))
    tagged = lines.join(F.broadcast(frequent), _KEY, "left")
    spread = F.when(F.col("_often").isNull(), F.col("_h")).otherwise(
        F.xxhash64("_doc", "_text", "_at")
    )
    others = repeats.select(
        F.col("_h").alias("_to"), "_g", F.struct("_seen", "_first").alias("_rare")
    )
    found = tagged.withColumn("_to", spread).join(others, ["_to", "_g"], "left")
    holder = F.coalesce("_often", "_rare")
    elsewhere = holder["_seen"] | ~holder["_first"].eqNullSafe(F.col("_doc"))
    gone = (
        found.where(holder.isNotNull() & elsewhere)
        .groupBy(F.col("_doc").alias("_of"), F.col("_text").alias("_of_text"))
        .agg(F.collect_set("_at").alias("_gone"))
    )
    same = F.col("_doc").eqNullSafe(F.col("_of")) & (F.col("_text") == F.col("_of_text"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    text_left = F.when(F.col("_gone").isNull(), F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n")
    )
    results = {
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
        "kept_text": text_left,
    }
    return rows.join(gone, same, "left").select(
        *(F.col(at).alias(name) for name, at in kept.items() if name not in results),
        *(value.alias(name) for name, value in results.items()),
    )


def _add_run(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write the batch's keys as a run and return it.

    ``_seen`` tells the keys of earlier runs from new ones, ``_shared`` whether several
    documents of the batch hold the key, ``_first`` is the smallest of their ids.
    """
    runs = live_runs(spark, folder)
    keys = lines.groupBy(*_KEY).agg(
        F.min("_doc").alias("_first"),
        (
            (F.min("_doc") != F.max("_doc"))
            | (F.min("_doc").isNotNull() & F.bool_or(F.col("_doc").isNull()))
        ).alias("_shared"),
        F.count("*").alias("_n"),
    )
    flags = []
    for i, run in enumerate(runs):
        known = run.table(spark, folder).where("not _seen").select(*_KEY, F.lit(True).alias(f"_{i}"))
        keys = keys.join(known, _KEY, "left")
        flags.append(F.col(f"_{i}"))
    number = runs[-1].last + 1 if runs else 0
    run = Run(number, number, int(spark.conf.get("spark.sql.shuffle.partitions")))
    new = keys.select(
        *_KEY,
        F.col("_first").cast("string").alias("_first"),
        F.coalesce("_shared", F.lit(False)).alias("_shared"),
        "_n",
        F.coalesce(*flags, F.lit(False)).alias("_seen"),
    )
    _write_run(new, folder, run)
    _merge_full_levels(spark, folder)
    return run.table(spark, folder)


def in_id_order(docs: DataFrame, doc_id: str = "doc_id", batches: int = 4) -> list[DataFrame]:
    """``docs`` as batches of about equal size with ascending numeric ids, null ids last."""
    cuts = docs.approxQuantile(doc_id, [i / batches for i in range(1, batches)], 0.01)
    cuts = sorted(set(cuts))
    at = F.col(doc_id)
    bounds = [None, *cuts, None]
    out = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        inside = F.lit(True) if low is None else at > low
        inside = inside & (at <= high) if high is not None else inside | at.isNull()
        out.append(docs.where(inside))
    return out
