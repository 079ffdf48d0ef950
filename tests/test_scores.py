"""User-year scores on a small hand-worked example, strictness, variants and plan shape."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tableflow.operators import scores

POST_SCHEMA = "Id long, OwnerUserId string, CreationDate string, Score string"

# Made-up posts: every string column as exported, with NA, empty, NULL and decimal scores.
QUESTIONS = [
    (1, "10", "2008-08-01T13:57:07Z", "4"),
    (2, "10", "2008-12-31T23:59:59Z", "-1"),
    (3, "10", "2009-01-01T00:00:00Z", "7"),
    (4, "20", "2009-05-05T10:00:00Z", "NA"),
    (5, "NA", "2010-02-02T08:00:00Z", "2"),
    (6, None, "2010-03-03T08:00:00Z", "6"),
    (7, "40", None, "3"),
]
ANSWERS = [
    (101, "10", "2008-09-01T00:00:00Z", "10"),
    (102, "10", "2008-09-02T00:00:00Z", "5"),
    (103, "20", "2009-06-01T00:00:00Z", "0"),
    (104, "NA", "2010-07-01T00:00:00Z", "8"),
    (105, None, "2010-08-01T00:00:00Z", "1"),
    (106, "30", "2011-01-01T00:00:00Z", "2.5"),
    (107, "30", "2011-02-01T00:00:00Z", None),
]
EXPECTED = [
    ("10", "2008", 7.5, 1.5),
    ("10", "2009", None, 7.0),
    ("20", "2009", 0.0, None),
    ("30", "2011", 2.5, None),
    ("40", None, None, 3.0),
    ("NA", "2010", 8.0, 2.0),
    (None, "2010", 1.0, None),
    (None, "2010", None, 6.0),
]


def _key(r):
    return tuple("\0" if v is None else str(v) for v in r)


@pytest.fixture
def posts(spark):
    q = spark.createDataFrame(QUESTIONS, POST_SCHEMA)
    a = spark.createDataFrame(ANSWERS, POST_SCHEMA)
    return q, a


def test_golden_user_year_scores(posts):
    out = scores.user_year_scores(*posts)
    assert out.columns == ["USERID", "YEAR", "scoring_avg_preguntas", "scoring_avg_respuestas"]
    assert sorted(map(tuple, out.collect()), key=_key) == sorted(EXPECTED, key=_key)


def test_flags_mark_present_sides(posts):
    rows = scores.user_year_scores(*posts, flags=True).collect()
    for r in rows:
        assert r.has_answers == (r.scoring_avg_preguntas is not None)
        assert r.has_questions == (r.scoring_avg_respuestas is not None)
        assert r.has_answers or r.has_questions


def test_relabeled_maps_columns(posts):
    out = scores.relabel_user_year_scores(scores.user_year_scores(*posts))
    assert out.columns == ["user_id", "year", "avg_question_score", "avg_answer_score"]
    got = sorted(map(tuple, out.collect()), key=_key)
    want = sorted(((u, y, q, a) for u, y, a, q in EXPECTED), key=_key)
    assert got == want


def test_strict_score_fails_on_digit_text_that_is_no_number(spark, posts):
    q, a = posts
    bad = q.unionByName(spark.createDataFrame([(8, "50", "2012-01-01", "abc1")], POST_SCHEMA))
    with pytest.raises((CapturedException, PySparkException)):
        scores.user_year_scores(bad, a).collect()


def test_lenient_counts_bad_digit_text_as_null(spark, posts):
    q, a = posts
    bad = q.unionByName(spark.createDataFrame([(8, "50", "2012-01-01", "abc1")], POST_SCHEMA))
    rows = {(_key(r[:2])): r for r in scores.user_year_scores(bad, a, lenient=True).collect()}
    assert rows[_key(("50", "2012"))].scoring_avg_respuestas is None
    same = scores.user_year_scores(q, a, lenient=True).collect()
    assert sorted(map(tuple, same), key=_key) == sorted(EXPECTED, key=_key)


def test_score_classes(spark):
    df = spark.createDataFrame(
        [(1, "u", "2010", s) for s in [None, "NA", "", "3", " -2.5 ", "1e3", "abc1", "1.2.3", "7x"]],
        POST_SCHEMA,
    )
    got = {
        r.score_class: r.n_rows
        for r in scores.score_quality_report(df, df.limit(0)).collect()
    }
    assert got == {"null": 1, "no_digit": 2, "number": 3, "invalid": 3}


def test_plan_has_two_exchanges_and_no_python(posts):
    plan = scores.user_year_scores(*posts)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Adaptive plans show the exchanges inside the initial plan.
    assert plan.count("Exchange hashpartitioning") == 2
