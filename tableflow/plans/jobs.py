"""Jobs with side effects: loads, table replaces, exports, topics, delivery and the ELT run.

Each job is a plain function of a ``SparkSession`` and explicit locations. Jobs stop at the
first failure, clean up what they created in the same run, and can be run again with the
same arguments to reach the same end state (tables replaced whole, exports and remote files
renamed into place).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableflow.operators import records as rec
from tableflow.operators.dates import dates_by_file, unclear_files
from tableflow.operators.exports import export_records, unreadable_exports
from tableflow.operators.objects import data_objects
from tableflow.operators.posts import row_digest
from tableflow.operators.scores import split_updates, user_year_scores, with_latest_scores
from tableflow.sinks.csv import export_csv_file, export_csv_folder
from tableflow.sinks.delivery import FolderTransport, deliver
from tableflow.sinks.tables import Warehouse, replace_table, staging_table, table_exists
from tableflow.sinks.topic import publish, read_topic
from tableflow.sources.csv import read_csv
from tableflow.sources.objects import list_objects
from tableflow.sources.text import read_lines, skip_first_line

# Result schema of the user-year report, used to read its CSV exports back.
USER_YEAR_SCHEMA = T.StructType(
    [
        T.StructField("USERID", T.StringType()),
        T.StructField("YEAR", T.StringType()),
        T.StructField("scoring_avg_preguntas", T.DoubleType()),
        T.StructField("scoring_avg_respuestas", T.DoubleType()),
    ]
)

Step = Callable[[str], None]


def _no_step(_: str) -> None:
    return None


# --- loads ---------------------------------------------------------------------------------

def load_csv_tables(
    spark: SparkSession,
    wh: Warehouse,
    files: dict[str, str],
    schemas: dict[str, T.StructType],
    *,
    on_step: Step = _no_step,
) -> None:
    """Replace each table ``name`` with the CSV file ``files[name]`` loaded by its schema.

    Many tasks share a large file, and ``files[name]`` can also be a folder or pattern of many
    files. Loads run concurrently. A load that fails leaves its previous table in place; the
    first failure is raised once all have finished.
    """
    def load(name: str) -> None:
        on_step(f"load:{name}")
        replace_table(spark, read_csv(spark, files[name], schemas[name]), wh, name)

    with ThreadPoolExecutor(max_workers=max(1, len(files))) as pool:
        futures = [pool.submit(load, name) for name in files]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def table_row_counts(spark: SparkSession, wh: Warehouse, names: list[str]) -> DataFrame:
    """``table_name, row_count`` of each named table, counted by Spark."""
    parts = [
        spark.table(wh.table(n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- line feeds ----------------------------------------------------------------------------

def text_to_table(
    spark: SparkSession,
    lines: DataFrame,
    wh: Warehouse,
    table: str = "usa_names",
    line_col: str = "line",
) -> DataFrame:
    """Replace ``table`` with six-field name records parsed from ``lines``.

    ``lines`` has ``line_no``; line 1 of each file is the header and is dropped by position.
    Returns the table as stored.
    """
    records = rec.lines_to_records(skip_first_line(lines), line_col=line_col)
    replace_table(spark, records, wh, table)
    return spark.table(wh.table(table))


def quarantine_split(
    spark: SparkSession,
    checked: DataFrame,
    wh: Warehouse,
    quarantine_table: str,
    good: Callable[[DataFrame], DataFrame] | None = None,
    good_table: str | None = None,
) -> DataFrame:
    """Write lines flagged ``bad`` to ``quarantine_table`` and, optionally, load the rest.

    ``checked`` comes from :func:`tableflow.operators.records.field_count_check`; ``good``
    turns the remaining lines into records for ``good_table``. Returns the quarantine table.
    """
    replace_table(spark, checked.where("bad").drop("bad"), wh, quarantine_table)
    if good is not None and good_table:
        replace_table(spark, good(checked.where("NOT bad").drop("bad", "n_fields")), wh, good_table)
    return spark.table(wh.table(quarantine_table))


def text_to_topic(
    spark: SparkSession,
    pattern: str | None,
    topic: str | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    kafka_servers: str | None = None,
) -> None:
    """Publish every line of the files matching ``pattern`` as one message on ``topic``.

    Both arguments are required and checked before anything is read or sent. ``transform``
    maps the line frame (column ``value``) to the messages to send (column ``value``).
    With ``kafka_servers`` the topic is one of that broker, else a shared folder.
    """
    if not pattern or not str(pattern).strip():
        raise ValueError("an input file pattern is required")
    if not topic or not str(topic).strip():
        raise ValueError("an output topic is required")
    lines = read_lines(spark, pattern).select("value")
    publish(transform(lines) if transform else lines, topic, kafka_servers=kafka_servers)


def json_messages(lines: DataFrame) -> DataFrame:
    """Person lines (column ``value``) as JSON messages (column ``value``)."""
    return lines.select(rec.line_to_json(F.col("value")).alias("value"))


# --- user-year report sinks ----------------------------------------------------------------

def scores_to_table(
    spark: SparkSession, questions: DataFrame, answers: DataFrame, wh: Warehouse, target: str
) -> DataFrame:
    """Replace ``target`` with the user-year report; the old table survives a failed query."""
    replace_table(spark, user_year_scores(questions, answers), wh, target)
    return spark.table(wh.table(target))


def read_scores_csv(spark: SparkSession, path: str, *, keep_empty_strings: bool = False) -> DataFrame:
    """A user-year report exported as CSV (file or folder), read back with its types.

    With ``keep_empty_strings`` a quoted empty field reads as '' rather than NULL.
    """
    return read_csv(spark, path, USER_YEAR_SCHEMA, keep_empty_strings=keep_empty_strings)


def staged_export(
    spark: SparkSession, result: DataFrame, wh: Warehouse, export_path: str
) -> DataFrame:
    """Store ``result`` in a run-unique staging table, export it as one CSV file, drop it.

    The staging table is dropped whether or not the export worked. Returns one row:
    ``staging_left`` (staging tables of this run still present), ``export_ok`` and
    ``exported_rows`` (rows in the exported file, NULL when the export failed).
    """
    ok = True
    staged_name = None
    try:
        with staging_table(spark, result, wh, "stage") as staged:
            staged_name = staged.split(".")[-1].strip("`")
            export_csv_file(spark, spark.table(staged), export_path)
    except Exception:
        ok = False
    left = 1 if staged_name and table_exists(spark, wh, staged_name) else 0
    status = [F.lit(left).cast("bigint").alias("staging_left"), F.lit(ok).alias("export_ok")]
    if not ok:
        return spark.range(1).select(*status, F.lit(None).cast("bigint").alias("exported_rows"))
    exported = read_scores_csv(spark, export_path).agg(F.count(F.lit(1)).alias("exported_rows"))
    return exported.select(*status, "exported_rows")


def merge_answer_scores(
    spark: SparkSession, answers: DataFrame, updates: DataFrame, wh: Warehouse, target: str = "Answers"
) -> DataFrame:
    """Replace ``target`` with ``answers`` carrying their latest usable scores.

    Unusable updates replace the table ``<target>_score_quarantine`` first. A failure leaves
    the previous answers in place. Returns the table as stored.
    """
    usable, unusable = split_updates(updates, answers)
    replace_table(spark, unusable, wh, f"{target}_score_quarantine")
    replace_table(spark, with_latest_scores(answers, usable), wh, target)
    return spark.table(wh.table(target))


def bucket_exports_to_table(
    spark: SparkSession, objects: DataFrame, wh: Warehouse, target: str = "exports"
) -> DataFrame:
    """Replace ``target`` with the records of all readable CSV exports in a bucket.

    Names of the exports set aside replace the table ``<target>_quarantine``.
    """
    replace_table(spark, unreadable_exports(objects), wh, f"{target}_quarantine")
    replace_table(spark, export_records(objects), wh, target)
    return spark.table(wh.table(target))


def refresh_bucket_exports(
    spark: SparkSession, objects: DataFrame, wh: Warehouse, run: int, target: str = "exports"
) -> DataFrame:
    """Bring ``target`` up to date with a bucket, loading only new and changed exports.

    The rows equal those of :func:`bucket_exports_to_table`, with ``loaded_run``, the number of
    the run that loaded them; so does the quarantine. ``<target>_listing`` keeps name and digest
    of every export of the last run. It is replaced last, so a run that stops before is repeated
    in full by the next one. Without changes no table is written.
    """
    listing, quarantine = f"{target}_listing", f"{target}_quarantine"
    digest = F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("digest")
    found = data_objects(objects).select("name", "content", digest)
    if table_exists(spark, wh, listing):
        listed = spark.table(wh.table(listing))
        new = found.join(listed, ["name", "digest"], "left_anti")
        same = listed.join(found, ["name", "digest"], "left_semi").select(F.col("name").alias("source_name"))
        if new.isEmpty() and same.count() == listed.count():
            return spark.table(wh.table(target))
    else:
        new, same = found, None

    def update(table: str, rows: DataFrame) -> None:
        if same is not None:
            rows = spark.table(wh.table(table)).join(same, "source_name", "left_semi").unionByName(rows)
        replace_table(spark, rows, wh, table)

    update(quarantine, unreadable_exports(new))
    update(target, export_records(new).withColumn("loaded_run", F.lit(run)))
    replace_table(spark, found.select("name", "digest"), wh, listing)
    return spark.table(wh.table(target))


def mixed_dates_to_table(
    spark: SparkSession, rows: DataFrame, wh: Warehouse, target: str = "file_dates"
) -> DataFrame:
    """Replace ``target`` with the dates of ``rows``, and ``<target>_unclear`` with the files
    whose dates fit both orders (see :mod:`tableflow.operators.dates`)."""
    replace_table(spark, dates_by_file(rows), wh, target)
    dates = spark.table(wh.table(target))
    replace_table(spark, unclear_files(dates), wh, f"{target}_unclear")
    return dates


# --- round trips ---------------------------------------------------------------------------

def csv_round_trip(
    spark: SparkSession,
    df: DataFrame,
    schema: T.StructType,
    folder: str,
    *,
    keep_empty_strings: bool = False,
) -> DataFrame:
    """Write ``df`` as CSV files into ``folder`` and load them back against ``schema``."""
    export_csv_folder(df, folder)
    return read_csv(spark, folder, schema, keep_empty_strings=keep_empty_strings)


def round_trip_report(source: DataFrame, loaded: DataFrame, table_name: str) -> DataFrame:
    """Rows written, rows loaded and source rows without an equal loaded row.

    Rows compare by a 96-bit digest of all columns (see
    :func:`tableflow.operators.posts.row_digest`) with the empty string taken as NULL;
    counts are matched per digest, so repeated rows must come back as often as they were
    written.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        norm = df.select(
            [F.when(F.col(c).cast("string") == "", None).otherwise(F.col(c)).alias(c) for c in df.columns]
        )
        return norm.select(row_digest(norm).alias("d")).groupBy("d").agg(F.count(F.lit(1)).alias(name))

    matched = counts(source, "ns").join(counts(loaded, "nl"), "d", "full").na.fill(0, ["ns", "nl"])
    return matched.agg(
        F.sum("ns").alias("rows_written"),
        F.sum("nl").alias("rows_loaded"),
        F.sum(F.greatest(F.col("ns") - F.col("nl"), F.lit(0))).alias("rows_differing"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.col(c).cast("bigint").alias(c) for c in ("rows_written", "rows_loaded", "rows_differing")],
    )


# --- the ELT run ---------------------------------------------------------------------------

ELT_TABLES = ("Questions", "Answers", "Tags")


def warehouse_elt(
    spark: SparkSession,
    bucket: str,
    schemas: dict[str, T.StructType],
    wh: Warehouse,
    transport: FolderTransport,
    receipts_dir: str,
    *,
    tables: tuple[str, ...] = ELT_TABLES,
    data_prefix: str = "data",
    export_name: str = "final_grouped.csv",
    on_step: Step = _no_step,
    sql: str | None = None,
) -> DataFrame:
    """Load, query, stage, export, clean up and deliver, stopping at the first failure.

    1. each ``<bucket>/<data_prefix>/<table>.csv`` replaces the table of that name;
    2. the result of ``sql``, which names loaded tables in braces (``{Tags}``), or without it
       the user-year report over ``Questions`` and ``Answers`` goes to a run-unique staging
       table, which is exported with a header as ``<data_prefix>/<export_name>`` and then
       dropped, also when the export fails;
    3. only after a successful export, the selected objects under ``data_prefix`` - inputs
       and export alike - are copied to the transport's folder.

    Every step replaces its output whole, so running the job again after a stop at any
    point, with the same arguments, ends in the same tables, export and remote files.
    ``on_step`` is called with the name of each step as it starts. A run that finds no object
    to deliver fails. Returns the exported file read back.
    """
    files = {t: f"{bucket}/{data_prefix}/{t}.csv" for t in tables}
    load_csv_tables(spark, wh, files, schemas, on_step=on_step)
    on_step("query")
    loaded = {t: spark.table(wh.table(t)) for t in tables}
    if sql:
        result = spark.sql(sql, **loaded)
    else:
        result = user_year_scores(loaded["Questions"], loaded["Answers"])
    export_path = f"{bucket}/{data_prefix}/{export_name}"
    with staging_table(spark, result, wh, "stage") as staged:
        on_step("export")
        export_csv_file(spark, spark.table(staged), export_path)
    on_step("deliver")
    objects = list_objects(spark, bucket, prefix=data_prefix)
    receipts = deliver(spark, objects, transport, receipts_dir, prefix=data_prefix)
    if receipts.isEmpty():
        raise RuntimeError(f"no object under {bucket}/{data_prefix} was delivered")
    on_step("done")
    return read_csv(spark, export_path, result.schema)
