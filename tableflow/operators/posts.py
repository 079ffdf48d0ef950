"""Counts, links and data-quality checks over exported question and answer posts.

All reports here are plain aggregations and equi-joins. Where a key may be hot (one user
or one question owning a large share of the rows) the plans aggregate before they shuffle:
partial hash aggregation collapses the hot key on each map task, and distinct counts are
two-level aggregations keyed first by (key, value) so a hot key's rows spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableflow.functions import (
    has_digit,
    iso_utc_text_to_utc_wall,
    lenient_double,
    local_date_stamp_of_utc_wall,
    year_text,
)
from tableflow.functions.time import DEFAULT_ZONE


def _side_union(questions: DataFrame, answers: DataFrame, *cols: Column) -> DataFrame:
    """Question and answer rows in one frame with ``is_question`` and the given columns."""
    return questions.select(F.lit(True).alias("is_question"), *cols).unionByName(
        answers.select(F.lit(False).alias("is_question"), *cols)
    )


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def posts_per_year(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Question rows and answer rows per creation-year text, repeats counted."""
    q = F.col("is_question")
    return (
        _side_union(questions, answers, year_text("CreationDate").alias("year"))
        .groupBy("year")
        .agg(_count_if(q).alias("n_questions"), _count_if(~q).alias("n_answers"))
    )


def active_users_per_year(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct asking, answering and both-sides users per creation year.

    First one row per (year, owner) with a flag per side, then a count per year. NULL owners
    keep their year present but are not counted as users.
    """
    q = F.col("is_question")
    per_user = (
        _side_union(
            questions,
            answers,
            year_text("CreationDate").alias("year"),
            F.col("OwnerUserId").alias("owner"),
        )
        .groupBy("year", "owner")
        .agg(F.max(q).alias("asked"), F.max(~q).alias("answered"))
    )
    known = F.col("owner").isNotNull()
    return per_user.groupBy("year").agg(
        _count_if(known & F.col("asked")).alias("question_users"),
        _count_if(known & F.col("answered")).alias("answer_users"),
        _count_if(known & F.col("asked") & F.col("answered")).alias("both_users"),
    )


def distinct_users_per_year_approx(
    questions: DataFrame, answers: DataFrame, rsd: float = 0.02
) -> DataFrame:
    """Estimated distinct asking and answering users per creation year.

    HyperLogLog++ sketches (``approx_count_distinct``) are built per map task and merged
    after the shuffle, so memory per group is fixed whatever the number of users. A relative
    standard deviation of 2% puts 5% at two and a half standard deviations, so about 99% of
    estimates fall within 5% of the exact count.
    """
    q = F.col("is_question")
    owner = F.col("owner")
    return (
        _side_union(
            questions,
            answers,
            year_text("CreationDate").alias("year"),
            F.col("OwnerUserId").alias("owner"),
        )
        .groupBy("year")
        .agg(
            F.approx_count_distinct(F.when(q, owner), rsd).alias("question_users"),
            F.approx_count_distinct(F.when(~q, owner), rsd).alias("answer_users"),
        )
    )


def answers_per_question(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct answers and the smallest answer Id per distinct question Id.

    Answer pairs are de-duplicated on (ParentId, Id) before they are counted per ParentId,
    so a question with a huge number of answers spreads over many tasks. Both aggregates
    end hash-partitioned on the question Id, so the final join needs no further exchange.
    """
    question_ids = questions.select(F.col("Id").alias("question_id")).distinct()
    per_parent = (
        answers.select(F.col("ParentId").alias("question_id"), F.col("Id").alias("answer_id"))
        .distinct()
        .groupBy("question_id")
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.min("answer_id").alias("first_answer_id"),
        )
    )
    return question_ids.join(per_parent, "question_id", "left").select(
        "question_id",
        F.coalesce(F.col("n_answers"), F.lit(0)).cast("bigint").alias("n_answers"),
        "first_answer_id",
    )


def unanswered_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct question Ids that no answer points to, with their row counts."""
    per_question = questions.groupBy(F.col("Id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    parents = answers.select(F.col("ParentId").alias("question_id")).distinct()
    return per_question.join(parents, "question_id", "left_anti")


def orphan_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer rows whose ParentId equals no question Id; repeated rows stay repeated.

    The join is a left anti join; adaptive execution splits a skewed ParentId partition of
    the answers side across tasks.
    """
    question_ids = questions.select(F.col("Id").alias("ParentId")).distinct()
    return answers.join(question_ids, "ParentId", "left_anti").select(
        F.col("Id").alias("answer_id"),
        F.col("ParentId").alias("parent_id"),
        F.col("OwnerUserId").alias("owner_user_id"),
        F.col("CreationDate").alias("creation_date"),
    )


def row_digest(df: DataFrame) -> Column:
    """A 96-bit digest of every column of a row: xxhash64 and murmur3 over all values.

    Each value is hashed natively (no concatenated copy of the row), next to a flag telling
    whether it is NULL, so NULL equals NULL and its position matters. The digest is used
    to tell apart the versions of one key, where a collision among 2**96 values is not a
    practical concern.
    """
    parts = []
    for name in df.columns:
        parts += [F.col(name), F.col(name).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def duplicate_ids(df: DataFrame, table_name: str, id_col: str = "Id") -> DataFrame:
    """Ids occurring in two or more rows, with row and distinct-version counts."""
    return (
        df.select(F.col(id_col).alias("post_id"), row_digest(df).alias("digest"))
        .groupBy("post_id", "digest")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("post_id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), "post_id", "n_rows", "n_versions")
    )


def duplicate_post_ids(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Repeated post Ids of both tables, each table checked on its own."""
    return duplicate_ids(questions, "questions").unionByName(duplicate_ids(answers, "answers"))


def posts_per_local_day(
    questions: DataFrame, answers: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Question and answer rows per local calendar day in ``zone``.

    Only creation dates written exactly as ``YYYY-MM-DDTHH:MM:SSZ`` count; other forms are
    ignored.
    """
    day = local_date_stamp_of_utc_wall(iso_utc_text_to_utc_wall(F.col("CreationDate")), zone)
    q = F.col("is_question")
    return (
        _side_union(questions, answers, day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(_count_if(q).alias("n_questions"), _count_if(~q).alias("n_answers"))
    )


def top_answerers_per_year(answers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` owners with the most answer rows per creation year, with their mean score.

    Rows with a NULL owner are not ranked; repeated rows count. Owners rank by answer rows,
    most first, ties by owner text; ``avg_score`` is the mean of the owner's digit-holding
    scores that read as numbers (others are left out, NULL when none). The per-(year,
    owner) counts are partial-aggregated before the shuffle, and each task keeps only its own
    first ``k`` owners of a year for the final ranking.
    """
    score = F.when(has_digit("Score"), lenient_double("Score"))
    counts = (
        answers.where(F.col("OwnerUserId").isNotNull())
        .groupBy(year_text("CreationDate").alias("year"), F.col("OwnerUserId").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("n_answers"), F.avg(score).alias("avg_score"))
    )
    order = Window.partitionBy("year").orderBy(F.col("n_answers").desc(), F.col("user_id").asc())
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("year", "rank", "user_id", "n_answers", "avg_score")


def answer_latency_by_year(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Hours from question to answer, per creation-year text of the answer.

    Only answers and questions whose CreationDate is exactly ``YYYY-MM-DDTHH:MM:SSZ`` take
    part; a question Id with several rows counts from its earliest instant. Answers whose
    ParentId matches no such question are left out. Per answer year: ``n_answers`` (answer
    rows, repeats counted), ``n_before_question`` (answers dated before their question),
    ``avg_lag_hours`` and ``max_lag_hours``. Questions are reduced to one row per Id
    before the join, so the join key is unique on that side.
    """
    asked = (
        questions.select(
            F.col("Id").alias("ParentId"),
            iso_utc_text_to_utc_wall(F.col("CreationDate")).alias("q_at"),
        )
        .where(F.col("q_at").isNotNull())
        .groupBy("ParentId")
        .agg(F.min("q_at").alias("q_at"))
    )
    answered = answers.select(
        "ParentId",
        year_text("CreationDate").alias("year"),
        iso_utc_text_to_utc_wall(F.col("CreationDate")).alias("a_at"),
    ).where(F.col("a_at").isNotNull())
    lag = F.timestamp_diff("SECOND", F.col("q_at"), F.col("a_at")) / F.lit(3600.0)
    return (
        answered.join(asked, "ParentId")
        .select("year", lag.alias("lag"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("n_before_question"),
            F.avg("lag").alias("avg_lag_hours"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def user_return_by_cohort(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Users by the year of their first post, and how many of them posted in each year.

    Rows without an owner (NULL, '' or 'NA') or without a four-digit year do not count. Each
    user leaves one row per year before anything is joined, so busy users weigh no more.
    """
    posts = questions.select("OwnerUserId", "CreationDate").unionByName(
        answers.select("OwnerUserId", "CreationDate")
    )
    seen = (
        posts.select(F.col("OwnerUserId").alias("user_id"), year_text("CreationDate").alias("year"))
        .where(~F.col("user_id").isin("", "NA") & F.col("year").rlike(r"^[0-9]{4}\z"))
        .distinct()
    )
    first = seen.groupBy("user_id").agg(F.min("year").alias("cohort_year"))
    active = (
        seen.join(first, "user_id")
        .groupBy("cohort_year", "year")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user of a cohort posted in its first year.
    size = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("active_users")))
    users = size.over(Window.partitionBy("cohort_year"))
    return active.select(
        "cohort_year",
        "year",
        users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / users).alias("active_share"),
    )
