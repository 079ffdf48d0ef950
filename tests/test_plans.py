"""Plan shapes of the reports as large inputs get them (no broadcast joins).

Exchanges are the shuffles a report pays; these checks keep them from creeping up and keep
the reports free of Python evaluation.
"""

from __future__ import annotations

import re

import pytest

from tableflow.plans import reports

# Report -> number of shuffle exchanges with broadcasting disabled.
EXCHANGES = {
    "user_year_scores": 2,
    "year_score_averages": 1,
    "user_score_averages": 1,
    "posts_per_year": 1,
    "posts_per_local_day": 1,
    "score_quality_report": 1,
    "distinct_users_per_year_approx": 1,
    "score_quantiles_by_year_approx": 1,
    "active_users_per_year": 2,
    "answers_per_question": 3,
    "unanswered_questions": 2,
    "question_tag_pairs": 1,
    "name_number_avg_by_state_year": 1,
    "script_episode_line_counts": 1,
    "top_answerers_per_year": 2,
    "tag_quarantine": 2,
    "answer_latency_by_year": 3,
    # Both sides aggregate before the join so hot Ids collapse on the map side.
    "tag_usage_counts": 4,
    "tag_year_scores": 5,
    "duplicate_post_ids": 4,
}

JVM_ONLY = sorted(set(EXCHANGES) | {"object_manifest", "event_local_dates", "profile_lines_to_json",
                                     "script_first_episode_lines", "delivery_name_collisions"})


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _plan(spark, sf_dir, name) -> str:
    return getattr(reports, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(EXCHANGES))
def test_exchange_count(spark, sf_dir, no_broadcast, name):
    plan = _plan(spark, sf_dir, name)
    assert len(re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning)", plan)) == EXCHANGES[name]
    assert "BroadcastExchange" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf_dir, name):
    plan = _plan(spark, sf_dir, name)
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonMapInArrow" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf_dir):
    df = reports.user_year_scores(spark, sf_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(s == "OwnerUserId:string,CreationDate:string,Score:string" for s in schemas)
    assert "IsNotNull(Score)" in text
