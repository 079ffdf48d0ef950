"""Named runs over a folder of tables that write tables, exports, topics or remote files.

Each run takes a ``SparkSession`` and the folder holding the input tables, writes its
outputs into a fresh folder under the session's shared work folder (see
:func:`tableflow.session.new_work_dir`) and returns what it wrote, read back by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow import schemas
from tableflow.functions import DECIMAL_NUMBER_PATTERN
from tableflow.operators import posts
from tableflow.operators import records as rec
from tableflow.plans import jobs
from tableflow.session import new_work_dir, run_id
from tableflow.sinks.csv import export_csv_file, export_csv_folder
from tableflow.sinks.delivery import FolderTransport, deliver
from tableflow.sinks.tables import Warehouse, open_warehouse, replace_table, sql_to_table as run_sql_to_table
from tableflow.operators.scores import user_year_scores as scores_of
from tableflow.sources.tables import read_table

# Use and mean question score of every tag, over the tables named in braces.
TAG_ACTIVITY_SQL = """
SELECT t.tag,
       count(*) AS tagged_questions,
       sum(coalesce(n.answer_rows, 0)) AS answer_rows,
       avg(try_cast(q.Score AS DOUBLE)) AS mean_question_score
FROM (SELECT DISTINCT Id, lower(trim(Tag)) AS tag FROM {post_tags} WHERE trim(Tag) <> '') t
JOIN (SELECT Id, max(Score) AS Score FROM {questions} GROUP BY Id) q ON q.Id = t.Id
LEFT JOIN (SELECT ParentId, count(*) AS answer_rows FROM {answers} GROUP BY ParentId) n
       ON n.ParentId = t.Id
GROUP BY t.tag
"""

# Questions and answers of every tag, over the loaded tables: distinct ones, and the mean of all
# scores that hold a digit. Scores that are not numbers fail the query.
TAG_ANSWERS_SQL = rf"""
WITH tagged AS (
  SELECT DISTINCT Id, lower(regexp_replace(Tag, r'(?U)^\s+|\s+\z', '')) AS tag
  FROM {{Tags}} LEFT SEMI JOIN {{Questions}} USING (Id)
), scored AS (
  SELECT ParentId, Id, CASE
           WHEN (Score RLIKE '[0-9]') IS NOT TRUE THEN NULL
           WHEN Score RLIKE r'{DECIMAL_NUMBER_PATTERN}' THEN CAST(Score AS DOUBLE)
           ELSE raise_error('Score is not a number: ' || Score)
         END AS score
  FROM {{Answers}}
), replies AS (
  SELECT ParentId, Id, sum(score) AS total, count(score) AS n FROM scored GROUP BY ParentId, Id
)
SELECT tag,
       count(DISTINCT tagged.Id) AS n_questions,
       count(DISTINCT replies.Id) AS n_answers,
       try_divide(sum(total), sum(n)) AS avg_answer_score
FROM tagged LEFT JOIN replies ON replies.ParentId = tagged.Id
WHERE tag <> ''
GROUP BY tag
"""

# Files of the sharded export, and rows per file at most.
SHARDS = 8
SHARD_ROWS = 1_000_000


def _warehouse(spark: SparkSession, purpose: str) -> tuple[Warehouse, str]:
    work = new_work_dir(spark, purpose)
    db = f"tableflow_{purpose}_{run_id()}".replace("-", "_")
    return open_warehouse(spark, db, f"{work}/warehouse"), work


def _posts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "questions"), read_table(spark, folder, "answers")


def user_year_scores_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a table with the user-year report and read it back."""
    wh, _ = _warehouse(spark, "user_year_scores_to_table")
    return jobs.scores_to_table(spark, *_posts(spark, folder), wh, "user_year_scores")


def user_year_scores_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the user-year report as one CSV file and read the file back."""
    work = new_work_dir(spark, "user_year_scores_csv_export")
    path = export_csv_file(spark, scores_of(*_posts(spark, folder)), f"{work}/final_grouped.csv")
    return jobs.read_scores_csv(spark, path, keep_empty_strings=True)


def csv_export_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Export the user-year report as a folder of CSV files and read them back together."""
    work = new_work_dir(spark, "csv_export_sharded")
    out = export_csv_folder(
        scores_of(*_posts(spark, folder)).repartition(SHARDS),
        f"{work}/user_year_scores",
        max_rows_per_file=SHARD_ROWS,
    )
    return jobs.read_scores_csv(spark, out, keep_empty_strings=True)


def staging_table_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the user-year report, export it, drop the stage; report what is left."""
    wh, work = _warehouse(spark, "staging_table_cleanup")
    result = scores_of(*_posts(spark, folder))
    return jobs.staged_export(spark, result, wh, f"{work}/final_grouped.csv")


def sql_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the configured SQL over the post tables and replace a table with its result."""
    wh, _ = _warehouse(spark, "sql_to_table")
    tables = {t: read_table(spark, folder, t) for t in ("questions", "answers", "post_tags")}
    return run_sql_to_table(spark, TAG_ACTIVITY_SQL, wh, "tag_activity", tables=tables)


def orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the answer rows whose ParentId matches no question."""
    wh, _ = _warehouse(spark, "orphan_answers")
    questions, answers = _posts(spark, folder)
    replace_table(spark, posts.orphan_answers(answers, questions), wh, "orphan_answers")
    return spark.table(wh.table("orphan_answers"))


def load_schema_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed load schema columns from the declared field lists."""
    return schemas.load_schema_types(read_table(spark, folder, "schema_fields"))


def documents_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents exported to CSV and loaded back, NULL and '' kept apart."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "documents_csv_round_trip")
    return jobs.csv_round_trip(spark, docs, docs.schema, f"{work}/documents", keep_empty_strings=True)


def posts_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and answers through CSV and back against their declared schemas."""
    declared = schemas.declared_schemas(read_table(spark, folder, "schema_fields"))
    work = new_work_dir(spark, "posts_csv_round_trip")
    reports = []
    for table, schema_name in (("questions", "Questions"), ("answers", "Answers")):
        src = read_table(spark, folder, table)
        schema = declared[schema_name]
        typed = src.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        loaded = jobs.csv_round_trip(spark, typed, schema, f"{work}/{table}")
        reports.append(jobs.round_trip_report(typed, loaded, table))
    return reports[0].unionByName(reports[1])


def names_text_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace usa_names with the records of the name files (headers skipped)."""
    wh, _ = _warehouse(spark, "names_text_to_table")
    return jobs.text_to_table(spark, read_table(spark, folder, "name_lines"), wh, "usa_names")


def name_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine name-file data lines without six fields; load the rest as records."""
    wh, _ = _warehouse(spark, "name_lines_quarantine")
    lines = read_table(spark, folder, "name_lines").where(F.col("line_no") > 1)
    checked = rec.field_count_check(lines, len(rec.NAME_FIELDS), rec.name_line_parts("line"))
    return jobs.quarantine_split(
        spark, checked, wh, "name_lines_quarantine",
        good=lambda df: rec.lines_to_records(df), good_table="usa_names",
    )


def name_records_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Load name records, those that a comma in the name had shifted put right."""
    wh, _ = _warehouse(spark, "name_records_repair")
    lines = read_table(spark, folder, "name_lines").where("line_no > 1")
    loaded, unclear = rec.repaired_name_records(lines)
    replace_table(spark, unclear, wh, "name_lines_quarantine")
    replace_table(spark, loaded, wh, "usa_names")
    return spark.table(wh.table("usa_names"))


def profile_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine person lines without five fields before they become JSON."""
    wh, _ = _warehouse(spark, "profile_lines_quarantine")
    lines = read_table(spark, folder, "profile_lines")
    checked = rec.field_count_check(lines, len(rec.PERSON_FIELDS), rec.person_line_parts("line"))
    return jobs.quarantine_split(
        spark, checked, wh, "profile_lines_quarantine",
        good=lambda df: rec.lines_to_json(df, keep=("path", "line_no")), good_table="profiles_json",
    )


def export_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the selected bucket objects into a remote folder; one receipt per remote file."""
    work = new_work_dir(spark, "export_delivery")
    objects = read_table(spark, folder, "bucket_objects").select("name", "content")
    transport = FolderTransport(f"{work}/remote")
    return deliver(spark, objects, transport, f"{work}/receipts")


def answer_scores_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Give answers their latest exported scores and set unusable updates aside."""
    wh, _ = _warehouse(spark, "answer_scores_merge")
    answers, updates = (read_table(spark, folder, t) for t in ("answers", "score_updates"))
    return jobs.merge_answer_scores(spark, answers, updates, wh)


def bucket_exports_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bucket's CSV exports into one table and set unreadable ones aside."""
    wh, _ = _warehouse(spark, "bucket_exports_to_table")
    return jobs.bucket_exports_to_table(spark, read_table(spark, folder, "bucket_objects"), wh)
