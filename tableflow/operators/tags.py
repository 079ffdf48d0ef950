"""Question tags: clean (question, tag) pairs, tag usage and per-tag yearly scores.

Tags are compared after removing surrounding white space and lower-casing, so ``Python``,
``python`` and ``python `` are one tag. Pairs are de-duplicated with a (question, tag)
aggregation before any join, so a question carrying the same tag many times, or a tag used
by a large share of the rows, is collapsed on the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.functions import has_digit, normalized_tag, strict_double, year_text


def normalized_pairs(post_tags: DataFrame) -> DataFrame:
    """``(question_id, tag)`` with the tag normalised; NULL and empty tags dropped."""
    return post_tags.select(
        F.col("Id").alias("question_id"), normalized_tag("Tag").alias("tag")
    ).where(F.col("tag").isNotNull())


def question_tag_pairs(post_tags: DataFrame) -> DataFrame:
    """One row per distinct (question Id, normalised tag) with its number of source rows."""
    return (
        normalized_pairs(post_tags)
        .groupBy("question_id", "tag")
        .agg(F.count(F.lit(1)).alias("n_source_rows"))
    )


def tag_usage_counts(post_tags: DataFrame, questions: DataFrame) -> DataFrame:
    """Distinct questions per tag, with tag Ids that match no question counted apart."""
    pairs = normalized_pairs(post_tags).distinct()
    known = questions.select(F.col("Id").alias("question_id")).distinct().withColumn(
        "known", F.lit(True)
    )
    marked = pairs.join(known, "question_id", "left")
    is_known = F.col("known").isNotNull()
    return marked.groupBy("tag").agg(
        F.count(F.when(is_known, F.lit(1))).alias("n_questions"),
        F.count(F.when(~is_known, F.lit(1))).alias("n_orphan_ids"),
    )


def tag_year_scores(questions: DataFrame, post_tags: DataFrame) -> DataFrame:
    """Mean kept question score per (tag, creation year).

    Questions are first reduced to one row per (Id, year) holding the sum and count of their
    kept scores, so repeated question rows and hot Ids shrink before the join; the join to the
    de-duplicated pairs then multiplies each partial sum by the tags of its question.
    """
    kept = questions.where(has_digit("Score")).select(
        F.col("Id").alias("question_id"),
        year_text("CreationDate").alias("year"),
        strict_double("Score", "Score").alias("score"),
    )
    per_question = kept.groupBy("question_id", "year").agg(
        F.sum("score").alias("s"), F.count(F.lit(1)).alias("n")
    )
    pairs = normalized_pairs(post_tags).distinct()
    return (
        per_question.join(pairs, "question_id")
        .groupBy("tag", "year")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n_rows"))
        .select("tag", "year", (F.col("s") / F.col("n_rows")).alias("avg_score"), "n_rows")
    )


def tag_quarantine(post_tags: DataFrame, questions: DataFrame) -> DataFrame:
    """Tag rows that cannot be used: an empty tag, or an Id that matches no question.

    One row per offending post_tags row (repeats stay repeated): ``question_id``, ``tag``
    as given, and ``reason`` - 'empty_tag' when the normalised tag is NULL or empty
    (checked first), otherwise 'unknown_question'.
    """
    known = questions.select(F.col("Id").alias("question_id")).distinct().withColumn("known", F.lit(True))
    rows = post_tags.select(
        F.col("Id").alias("question_id"), F.col("Tag").alias("tag"), normalized_tag("Tag").alias("norm")
    )
    marked = rows.join(known, "question_id", "left")
    reason = (
        F.when(F.col("norm").isNull(), F.lit("empty_tag"))
        .when(F.col("known").isNull(), F.lit("unknown_question"))
    )
    return marked.select("question_id", "tag", reason.alias("reason")).where(F.col("reason").isNotNull())


def related_tags(questions: DataFrame, post_tags: DataFrame) -> DataFrame:
    """Tags used together: how many questions carry both, and their share of those with either.

    One row per two different tags that a question carries together, the smaller first in
    byte order. Each question's tags are made distinct before they are paired.
    """
    known = questions.select(F.col("Id").alias("question_id")).distinct()
    pairs = normalized_pairs(post_tags).distinct().join(known, "question_id", "left_semi")
    both = (
        pairs.withColumnRenamed("tag", "tag_a")
        .join(pairs.withColumnRenamed("tag", "tag_b"), "question_id")
        .where("tag_a < tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    uses = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return (
        both.join(uses.toDF("tag_a", "n_a"), "tag_a")
        .join(uses.toDF("tag_b", "n_b"), "tag_b")
        .select("tag_a", "tag_b", "n_both", F.expr("n_both / (n_a + n_b - n_both)").alias("overlap"))
    )
