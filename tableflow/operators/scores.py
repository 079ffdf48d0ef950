"""Score averages over exported question and answer posts.

The central report compares, per user and creation year, the mean score of a user's answers
with the mean score of their questions. Each side is filtered and aggregated on its own
(partial then final hash aggregation, so a user owning a large share of the rows collapses
to one row per map task before the shuffle) and the two aggregates are matched with a full
outer join that reuses the aggregates' hash partitioning: two exchanges in all.

Rules shared by every report here:

* a row is kept when its ``Score`` text holds a digit anywhere (``NA``, ``''`` and NULL
  drop out, ``-3`` and ``2.5`` stay);
* a kept score is read as a double, and a kept text that is not a number fails the job
  (the lenient variant counts it as NULL instead);
* the year is the ``CreationDate`` text before its first ``-`` (see
  :func:`tableflow.functions.year_text`); owners and years compare as exact text, NULL
  forming its own group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableflow.functions import (
    has_digit,
    is_decimal_number,
    lenient_double,
    plain_number,
    strict_double,
    year_text,
)

# Output column names of the user-year report. The answers side feeds
# ``scoring_avg_preguntas`` and the questions side ``scoring_avg_respuestas``: the labels are
# swapped with respect to their Spanish meaning and kept that way for compatibility with
# existing consumers of the report.
USER_COL = "USERID"
YEAR_COL = "YEAR"
ANSWERS_MEAN_COL = "scoring_avg_preguntas"
QUESTIONS_MEAN_COL = "scoring_avg_respuestas"


def score_value(score: Column | str = "Score", *, lenient: bool = False) -> Column:
    """The numeric value of a kept score text: strict (fails on non-numbers) or lenient."""
    return lenient_double(score) if lenient else strict_double(score, "Score")


def user_year_means(posts: DataFrame, value_name: str, *, lenient: bool = False) -> DataFrame:
    """Mean kept score per (owner, year); a group with no kept row does not exist."""
    return (
        posts.where(has_digit("Score"))
        .groupBy(F.col("OwnerUserId").alias(USER_COL), year_text("CreationDate").alias(YEAR_COL))
        .agg(F.avg(score_value("Score", lenient=lenient)).alias(value_name))
    )


def compare_user_year_means(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    *,
    with_flags: tuple[str, str] | None = None,
) -> DataFrame:
    """Full outer match of two per-(user, year) aggregates on equal user and equal year.

    NULL equals nothing, so a NULL-keyed group always stands alone. Keys come from whichever
    side exists; a missing side gives NULL. ``with_flags`` names two boolean columns telling
    whether the left and the right group exist.
    """
    cols = [USER_COL, YEAR_COL, left_name, right_name]
    if not with_flags:
        return left.join(right, on=[USER_COL, YEAR_COL], how="full").select(*cols)
    lhs = left.select(USER_COL, YEAR_COL, left_name, F.lit(True).alias("_left"))
    rhs = right.select(USER_COL, YEAR_COL, right_name, F.lit(True).alias("_right"))
    joined = lhs.join(rhs, on=[USER_COL, YEAR_COL], how="full")
    if with_flags:
        cols += [
            F.coalesce(F.col("_left"), F.lit(False)).alias(with_flags[0]),
            F.coalesce(F.col("_right"), F.lit(False)).alias(with_flags[1]),
        ]
    return joined.select(*cols)


def user_year_scores(
    questions: DataFrame,
    answers: DataFrame,
    *,
    lenient: bool = False,
    flags: bool = False,
) -> DataFrame:
    """Per user and creation year, mean answer score and mean question score side by side.

    Columns ``USERID, YEAR, scoring_avg_preguntas, scoring_avg_respuestas``; the first mean
    comes from ``answers`` and the second from ``questions``. Users seen on one side only
    keep their row with NULL on the other side. ``lenient`` counts digit-holding scores that
    are not numbers as NULL instead of failing; ``flags`` adds ``has_answers`` and
    ``has_questions``.
    """
    answer_means = user_year_means(answers, ANSWERS_MEAN_COL, lenient=lenient)
    question_means = user_year_means(questions, QUESTIONS_MEAN_COL, lenient=lenient)
    return compare_user_year_means(
        answer_means,
        question_means,
        ANSWERS_MEAN_COL,
        QUESTIONS_MEAN_COL,
        with_flags=("has_answers", "has_questions") if flags else None,
    )


def relabel_user_year_scores(scores: DataFrame) -> DataFrame:
    """The user-year report with value columns named for the table they come from."""
    return scores.select(
        F.col(USER_COL).alias("user_id"),
        F.col(YEAR_COL).alias("year"),
        F.col(QUESTIONS_MEAN_COL).alias("avg_question_score"),
        F.col(ANSWERS_MEAN_COL).alias("avg_answer_score"),
    )


def _tagged_kept(questions: DataFrame, answers: DataFrame, key: Column) -> DataFrame:
    """Kept question and answer rows in one frame, with a side flag, a key and a score."""
    def side(df: DataFrame, is_question: bool) -> DataFrame:
        return df.where(has_digit("Score")).select(
            key.alias("key"),
            F.lit(is_question).alias("is_question"),
            score_value("Score").alias("score"),
        )
    return side(questions, True).unionByName(side(answers, False))


def _side_means(tagged: DataFrame, key_name: str) -> DataFrame:
    q = F.col("is_question")
    return tagged.groupBy(F.col("key").alias(key_name)).agg(
        F.avg(F.when(q, F.col("score"))).alias("avg_question_score"),
        F.avg(F.when(~q, F.col("score"))).alias("avg_answer_score"),
        F.count(F.when(q, F.lit(1))).alias("n_questions"),
        F.count(F.when(~q, F.lit(1))).alias("n_answers"),
    )


def year_score_averages(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Mean question score and mean answer score per creation year over all users.

    Both sides go through one aggregation over their union, so the plan has a single
    exchange; the NULL year is one row for both sides.
    """
    tagged = _tagged_kept(questions, answers, year_text("CreationDate"))
    return _side_means(tagged, "year").select(
        "year", "avg_question_score", "avg_answer_score", "n_questions", "n_answers"
    )


def user_score_averages(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Mean question score and mean answer score per owner text over all years."""
    tagged = _tagged_kept(questions, answers, F.col("OwnerUserId"))
    return _side_means(tagged, "user_id").select(
        "user_id", "avg_question_score", "avg_answer_score", "n_questions", "n_answers"
    )


def score_quantiles_by_year(
    questions: DataFrame, answers: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of kept scores per year and side.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the shuffle carries
    sketches rather than scores; the rank error is at most ``n / accuracy``.
    """
    tagged = _tagged_kept(questions, answers, year_text("CreationDate"))
    q = F.col("is_question")
    pct = [0.5, 0.9]
    agg = tagged.groupBy(F.col("key").alias("year")).agg(
        F.percentile_approx(F.when(q, F.col("score")), pct, accuracy).alias("qp"),
        F.percentile_approx(F.when(~q, F.col("score")), pct, accuracy).alias("ap"),
    )
    return agg.select(
        "year",
        F.get("qp", 0).alias("q_median"),
        F.get("qp", 1).alias("q_p90"),
        F.get("ap", 0).alias("a_median"),
        F.get("ap", 1).alias("a_p90"),
    )


def score_class(score: Column | str = "Score") -> Column:
    """Class of a score text, tested in this order: 'null' (NULL), 'no_digit', 'number'
    (a decimal number, spaces allowed around it) or 'invalid' (a digit but no number)."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(~has_digit(s), F.lit("no_digit"))
        .when(is_decimal_number(s), F.lit("number"))
        .otherwise(F.lit("invalid"))
    )


def score_quality_report(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Rows per table and score class, counted before the strict score query runs."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), score_class("Score").alias("score_class"))
    return (
        side(questions, "questions")
        .unionByName(side(answers, "answers"))
        .groupBy("table_name", "score_class")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def score_text_normalisation(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, the score texts holding a digit and how many are not spelled plainly.

    Spaces around a score are ignored; :func:`tableflow.functions.plain_number` gives the
    plain spelling. A table without such scores has a row of zeros, and a score with a digit
    that is not a number fails the job.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        text = F.regexp_replace("Score", r"^\s+|\s+\z", "")
        changed = ~text.eqNullSafe(plain_number(strict_double("Score", "Score")))
        return df.where(has_digit("Score")).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_scores"),
            F.count_if(changed).alias("n_changed"),
        )

    return reduce(DataFrame.unionByName, [counts(df, name) for name, df in tables.items()])


def split_updates(updates: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score updates that can be applied, and the others.

    An update is usable when its ``AnswerId`` is an answer's and its ``Score`` is a number.
    """
    known = answers.select(F.col("Id").alias("AnswerId")).distinct()
    is_number = F.coalesce(is_decimal_number("Score"), F.lit(False))
    usable = updates.where(is_number).join(known, "AnswerId", "left_semi")
    unknown = updates.where(is_number).join(known, "AnswerId", "left_anti")
    return usable, updates.where(~is_number).unionByName(unknown.select(*updates.columns))


def with_latest_scores(answers: DataFrame, usable: DataFrame) -> DataFrame:
    """``answers`` with the score text of each answer's latest usable update.

    Of updates exported at the same time the one with the largest ``UpdateId`` counts. There
    is one score per answer, so the join adds no rows, and applying it twice changes nothing.
    """
    latest = usable.groupBy(F.col("AnswerId").alias("Id")).agg(
        F.max_by("Score", F.struct("ExportedAt", "UpdateId")).alias("_latest")
    )
    score = F.coalesce("_latest", "Score").alias("Score")
    return answers.join(latest, "Id", "left").select(*(score if c == "Score" else c for c in answers.columns))


def score_history(answers: DataFrame, updates: DataFrame) -> DataFrame:
    """Periods of equal score of each answer: answer_id, score, valid_from and valid_to.

    Usable updates make the history, one per export (the largest ``UpdateId``). A period ends
    where the next one begins, the last one is open. Scores compare as numbers, and -0 is 0.
    """
    usable, _ = split_updates(updates, answers)
    exported = usable.groupBy("AnswerId", "ExportedAt").agg(
        # Adding 0 takes the sign from a negative zero.
        (F.max_by("Score", "UpdateId").cast("double") + F.lit(0.0)).alias("score")
    )
    over_time = Window.partitionBy("AnswerId").orderBy("ExportedAt")
    before = F.lag("score").over(over_time)
    periods = exported.withColumn("before", before).where("before IS NULL OR before <> score")
    return periods.select(
        F.col("AnswerId").alias("answer_id"),
        "score",
        F.col("ExportedAt").alias("valid_from"),
        F.lead("ExportedAt").over(over_time).alias("valid_to"),
    )
