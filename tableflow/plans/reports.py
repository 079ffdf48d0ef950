"""Named reports over a folder of post, line and object tables.

Each function takes a ``SparkSession`` and the folder holding the tables (one Parquet file
per table, ``<folder>/<table>.parquet``) and returns a lazy ``DataFrame``; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.time import local_date_stamp, local_date_stamp_of_utc_wall
from tableflow.operators import objects, posts, records, scores, scripts, tags
from tableflow.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "questions"), read_table(spark, folder, "answers")


# --- user-year scores and other score reports ---------------------------------------------

def user_year_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and creation year, mean answer score and mean question score side by side."""
    return scores.user_year_scores(*_posts(spark, folder))


def user_year_scores_relabeled(spark: SparkSession, folder: str) -> DataFrame:
    """The user-year report with value columns named for their source table."""
    return scores.relabel_user_year_scores(scores.user_year_scores(*_posts(spark, folder)))


def user_year_scores_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """The user-year report plus flags for the presence of each side."""
    return scores.user_year_scores(*_posts(spark, folder), flags=True)


def user_year_scores_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The user-year report counting unreadable digit-holding scores as NULL."""
    return scores.user_year_scores(*_posts(spark, folder), lenient=True)


def year_score_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean question and answer score per creation year over all users."""
    return scores.year_score_averages(*_posts(spark, folder))


def user_score_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean question and answer score per user over all years."""
    return scores.user_score_averages(*_posts(spark, folder))


def score_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table and score-text class."""
    return scores.score_quality_report(*_posts(spark, folder))


def score_quantiles_by_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of kept scores per year and side."""
    return scores.score_quantiles_by_year(*_posts(spark, folder))


# --- post counts and checks ----------------------------------------------------------------

def posts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Question and answer rows per creation-year text."""
    return posts.posts_per_year(*_posts(spark, folder))


def active_users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct asking, answering and both-sides users per creation year."""
    return posts.active_users_per_year(*_posts(spark, folder))


def distinct_users_per_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct asking and answering users per creation year."""
    return posts.distinct_users_per_year_approx(*_posts(spark, folder))


def answers_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct answers and earliest answer Id per question."""
    return posts.answers_per_question(*_posts(spark, folder))


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Question Ids that no answer points to."""
    return posts.unanswered_questions(*_posts(spark, folder))


def duplicate_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Post Ids repeated within a table, with the number of distinct versions."""
    return posts.duplicate_post_ids(*_posts(spark, folder))


def posts_per_local_day(spark: SparkSession, folder: str) -> DataFrame:
    """Question and answer rows per local calendar day in America/Santiago."""
    return posts.posts_per_local_day(*_posts(spark, folder))


def answer_latency_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from question to answer per answer creation year."""
    q, a = _posts(spark, folder)
    return posts.answer_latency_by_year(a, q)


def top_answerers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten owners with the most answer rows per creation year."""
    return posts.top_answerers_per_year(read_table(spark, folder, "answers"))


# --- tags ----------------------------------------------------------------------------------

def question_tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean (question Id, normalised tag) pairs with their source row counts."""
    return tags.question_tag_pairs(read_table(spark, folder, "post_tags"))


def tag_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct questions per normalised tag, orphan tag Ids counted apart."""
    return tags.tag_usage_counts(
        read_table(spark, folder, "post_tags"), read_table(spark, folder, "questions")
    )


def tag_year_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean question score per normalised tag and creation year."""
    return tags.tag_year_scores(
        read_table(spark, folder, "questions"), read_table(spark, folder, "post_tags")
    )


def tag_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Tag rows with an empty tag or an Id that matches no question."""
    return tags.tag_quarantine(
        read_table(spark, folder, "post_tags"), read_table(spark, folder, "questions")
    )


# --- line feeds ----------------------------------------------------------------------------

def _data_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Lines of a line table without line 1 of each file (the header, dropped by position)."""
    return read_table(spark, folder, table).where(F.col("line_no") > 1)


def name_records(spark: SparkSession, folder: str) -> DataFrame:
    """Six-field string records of the name files, headers skipped by position."""
    return records.lines_to_records(_data_lines(spark, folder, "name_lines"))


def name_number_avg_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean name count per (state, year) over the parsed name records."""
    return records.name_number_avg_by_state_year(name_records(spark, folder))


def profile_lines_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each person line, header lines included, as a flat JSON object."""
    lines = read_table(spark, folder, "profile_lines")
    return records.lines_to_json(lines, keep=("path", "line_no"))


def script_episode_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Spoken lines per season, episode and speaker across all script files."""
    return scripts.episode_line_counts(read_table(spark, folder, "script_lines"))


def script_first_episode_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Season 1 episode 1 lines of the first top-level script file whose name holds 'Rick'."""
    return scripts.episode_lines(read_table(spark, folder, "script_lines"), word="Rick")


# --- objects and events --------------------------------------------------------------------

def object_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Objects under the data prefix with target name and selection flag."""
    return objects.object_manifest(read_table(spark, folder, "bucket_objects"))


def delivery_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Target names shared by two or more selected objects."""
    return objects.delivery_name_collisions(read_table(spark, folder, "bucket_objects"))


def compressed_object_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each gzip object decompresses, and its line count."""
    return objects.compressed_object_check(read_table(spark, folder, "bucket_objects"))


def object_local_date_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's modification date in America/Santiago as YYYYMMDD."""
    return objects.object_local_date_stamp(read_table(spark, folder, "bucket_objects"))


def tolerant_object_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the data CSV and gzip objects, skipping objects that do not decompress."""
    return objects.data_object_lines(read_table(spark, folder, "bucket_objects"), tolerant=True)


def event_local_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's UTC time stamped with its America/Santiago calendar date."""
    events = read_table(spark, folder, "events")
    ts_type = events.schema["ts"].dataType.typeName()
    if ts_type == "timestamp_ntz":
        stamp = local_date_stamp_of_utc_wall("ts")
    else:
        stamp = local_date_stamp("ts")
    return events.select("event_id", stamp.alias("stamp"))



def top_names_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent names per year and gender in the parsed name records."""
    return records.top_names_by_year(name_records(spark, folder))


def user_return_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each first year posted again in later years."""
    return posts.user_return_by_cohort(*_posts(spark, folder))


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags used together on questions and how strongly they overlap."""
    return tags.related_tags(read_table(spark, folder, "questions"), read_table(spark, folder, "post_tags"))


def score_text_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    """How many score texts of each table are not spelled as plain numbers."""
    names = ("questions", "answers", "score_updates")
    return scores.score_text_normalisation({n: read_table(spark, folder, n) for n in names})


def answer_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """The scores that each answer has had, with the times from and to which they held."""
    return scores.score_history(read_table(spark, folder, "answers"), read_table(spark, folder, "score_updates"))
