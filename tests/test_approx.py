"""Approximate reports against exact, brute-force answers computed from the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from tableflow.operators import posts, scores
from tableflow.plans import reports


def _year(s):
    return None if s is None else s.split("-", 1)[0]


def test_distinct_users_within_five_percent(spark, sf_dir):
    approx = {r.year: r for r in reports.distinct_users_per_year_approx(spark, sf_dir).collect()}
    exact = {r.year: r for r in reports.active_users_per_year(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    for year, e in exact.items():
        for side in ("question_users", "answer_users"):
            want, got = getattr(e, side), getattr(approx[year], side)
            if want == 0:
                assert got == 0
            else:
                assert abs(got - want) <= 0.05 * want, (year, side, got, want)


def test_distinct_users_on_many_users(spark):
    rows = [(f"u{i}", "2020-01-01", "1") for i in range(50000)]
    df = spark.createDataFrame(rows, "OwnerUserId string, CreationDate string, Score string")
    got = posts.distinct_users_per_year_approx(df, df.limit(0)).collect()
    assert len(got) == 1 and abs(got[0].question_users - 50000) <= 2500 and got[0].answer_users == 0


def test_quantile_ranks_within_bound(spark, sf_dir):
    q = spark.read.parquet(f"{sf_dir}/questions.parquet")
    a = spark.read.parquet(f"{sf_dir}/answers.parquet")
    groups = defaultdict(lambda: ([], []))
    for side, df in ((0, q), (1, a)):
        for r in df.select("CreationDate", "Score").collect():
            s = r.Score
            if s is not None and any(ch.isdigit() for ch in s):
                groups[_year(r.CreationDate)][side].append(float(s))
    got = {r.year: r for r in scores.score_quantiles_by_year(q, a).collect()}
    assert set(got) == set(groups)
    for year, sides in groups.items():
        for side, (med, p90) in ((0, ("q_median", "q_p90")), (1, ("a_median", "a_p90"))):
            values = sorted(sides[side])
            for p, col in ((0.5, med), (0.9, p90)):
                v = getattr(got[year], col)
                if not values:
                    assert v is None
                    continue
                n = len(values)
                target = math.ceil(p * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks, (year, col, v)
                assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (year, col)
