"""Post reports on small hand-worked rows: latency, duplicates, answers per question."""

from __future__ import annotations

from tableflow.operators import posts

Q = "Id long, OwnerUserId string, CreationDate string, Score string"
A = "Id long, OwnerUserId string, CreationDate string, ParentId long, Score string"


def test_answer_latency(spark):
    # Made-up posts: question 1 has two rows, the earlier instant counts.
    questions = spark.createDataFrame(
        [(1, "u", "2020-01-01T10:00:00Z", "1"), (1, "u", "2020-01-01T12:00:00Z", "1"),
         (2, "u", "2020-02-30T00:00:00Z", "1"), (3, "u", "2020-03-01 00:00:00", "1"),
         (4, "u", "2020-05-01T00:00:00Z", "1")],
        Q,
    )
    answers = spark.createDataFrame(
        [(10, "v", "2020-01-01T13:00:00Z", 1, "1"), (11, "v", "2020-01-01T13:00:00Z", 1, "1"),
         (12, "v", "2020-01-02T10:00:00Z", 1, "1"), (13, "v", "2020-03-02T00:00:00Z", 2, "1"),
         (14, "v", "2020-03-02T00:00:00Z", 3, "1"), (15, "v", "2020-04-30T00:00:00Z", 4, "1"),
         (16, "v", "2021-01-01T00:00:00Z", 99, "1"), (17, "v", "NA", 1, "1")],
        A,
    )
    got = {r.year: tuple(r)[1:] for r in posts.answer_latency_by_year(answers, questions).collect()}
    assert got == {"2020": (4, 1, (3 + 3 + 24 - 24) / 4, 24.0)}


def test_duplicates_and_answer_counts(spark):
    questions = spark.createDataFrame(
        [(1, "u", "d", "1"), (1, "u", "d", "1"), (2, "u", "d", "1"), (2, "u", "d", "2"), (3, None, None, None),
         (3, None, None, None)],
        Q,
    )
    answers = spark.createDataFrame(
        [(10, "v", "d", 1, "1"), (10, "v", "d", 1, "1"), (11, "v", "d", 1, "1"), (12, "v", "d", 9, "1")], A
    )
    dups = {(r.table_name, r.post_id): (r.n_rows, r.n_versions) for r in posts.duplicate_post_ids(questions, answers).collect()}
    assert dups == {("questions", 1): (2, 1), ("questions", 2): (2, 2), ("questions", 3): (2, 1), ("answers", 10): (2, 1)}
    per_q = {r.question_id: (r.n_answers, r.first_answer_id) for r in posts.answers_per_question(questions, answers).collect()}
    assert per_q == {1: (2, 10), 2: (0, None), 3: (0, None)}
    assert {r.question_id: r.n_rows for r in posts.unanswered_questions(questions, answers).collect()} == {2: 2, 3: 2}
    assert [r.answer_id for r in posts.orphan_answers(answers, questions).collect()] == [12]
