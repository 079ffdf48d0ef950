"""Reports over a handful of posts made up for the test, with results worked out by hand."""

from __future__ import annotations

import pytest
from tableflow.plans import reports, runs

POST = "Id long, OwnerUserId string, CreationDate string, Score string"
QUESTIONS = [
    (1, "ann", "2010-01-01T02:00:00Z", "4"),
    (2, "ann", "2010-06-01T12:00:00Z", "x"),
    (3, "bob", "2011-01-01T12:00:00Z", "-2"),
    (3, "bob", "2011-01-01T12:00:00Z", "-2"),
]
ANSWERS = [
    (10, "bob", "2010-02-01T12:00:00Z", "3", 1),
    (11, "bob", "2010-03-01T12:00:00Z", "6", 1),
    (12, "cat", "2010-04-01T12:00:00Z", None, 2),
    (13, "ann", "2011-02-01T12:00:00Z", "1", 9),
]
TAGS = [(1, "SQL "), (1, "sql"), (2, "sql"), (3, "Spark"), (9, "spark"), (2, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("posts"))
    spark.createDataFrame(QUESTIONS, POST).write.parquet(f"{path}/questions.parquet")
    spark.createDataFrame(ANSWERS, POST + ", ParentId long").write.parquet(f"{path}/answers.parquet")
    spark.createDataFrame(TAGS, "Id long, Tag string").write.parquet(f"{path}/post_tags.parquet")
    return path


EXPECTED = {
    reports.posts_per_year: [("2010", 2, 3), ("2011", 2, 1)],
    # Santiago is behind UTC, so question 1 belongs to the day before.
    reports.posts_per_local_day: [
        ("20091231", 1, 0), ("20100201", 0, 1), ("20100301", 0, 1), ("20100401", 0, 1),
        ("20100601", 1, 0), ("20110101", 2, 0), ("20110201", 0, 1),
    ],
    reports.active_users_per_year: [("2010", 1, 2, 0), ("2011", 1, 1, 0)],
    reports.year_score_averages: [("2010", 4.0, 4.5, 1, 2), ("2011", -2.0, 1.0, 2, 1)],
    reports.user_score_averages: [("ann", 4.0, 1.0, 1, 1), ("bob", -2.0, 4.5, 2, 2)],
    reports.user_return_by_cohort: [
        ("2010", "2010", 3, 3, 1.0), ("2010", "2011", 3, 2, 2 / 3),
    ],
    reports.question_tag_pairs: [(1, "sql", 2), (2, "sql", 1), (3, "spark", 1), (9, "spark", 1)],
    reports.tag_usage_counts: [("spark", 1, 1), ("sql", 2, 0)],
    reports.tag_year_scores: [("spark", "2011", -2.0, 2), ("sql", "2010", 4.0, 1)],
    reports.tag_quarantine: [(2, None, "empty_tag"), (9, "spark", "unknown_question")],
    reports.top_answerers_per_year: [
        ("2010", 1, "bob", 2, 4.5), ("2010", 2, "cat", 1, None), ("2011", 1, "ann", 1, 1.0),
    ],
    runs.sql_to_table: [("spark", 1, 0, -2.0), ("sql", 2, 3, 4.0)],
    runs.orphan_answers: [(13, 9, "ann", "2011-02-01T12:00:00Z")],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report_on_hand_worked_rows(spark, folder, report):
    rows = [tuple(r) for r in report(spark, folder).collect()]
    assert sorted(rows, key=str) == sorted(EXPECTED[report], key=str)


def test_tag_answers(spark, folder):
    names = {"Questions": "questions", "Answers": "answers", "Tags": "post_tags"}
    tables = {name: spark.read.parquet(f"{folder}/{table}.parquet") for name, table in names.items()}
    got = [tuple(r) for r in spark.sql(runs.TAG_ANSWERS_SQL, **tables).collect()]
    assert sorted(got) == [("spark", 1, 0, None), ("sql", 2, 3, 4.5)]
