"""Script files: first matching top-level file, season and episode filters, line counts."""

from __future__ import annotations

from tableflow.operators import scripts

HEADER = "index,season,episode,episode_name,actor_name,line"

# Made-up script lines in several files; only top-level names containing "Rick" qualify.
LINES = [
    ("Rick_b.csv", 1, HEADER), ("Rick_b.csv", 2, "0,1,1,Pilot,Ann,from b"),
    ("Rick_a.csv", 1, HEADER),
    ("Rick_a.csv", 2, "0,1,1,Pilot,Ann,hello, there"),
    ("Rick_a.csv", 3, "1,01,1,Pilot,Bob,\"quoted\"\r"),
    ("Rick_a.csv", 4, "2,1,2,Next,Ann,later"),
    ("Rick_a.csv", 5, "3,x,1,Pilot,Cy,bad season"),
    ("Rick_a.csv", 6, ""),
    ("dir/Rick_0.csv", 1, "0,1,1,Pilot,Zed,nested"),
    ("rick_lower.csv", 1, "0,1,1,Pilot,Zed,lower"),
]


def test_first_episode_of_first_matching_file(spark):
    df = spark.createDataFrame(LINES, "path string, line_no long, line string")
    got = sorted(tuple(r) for r in scripts.episode_lines(df, word="Rick").collect())
    assert got == [
        ("0", "1", "1", "Pilot", "Ann", "hello"),
        ("1", "01", "1", "Pilot", "Bob", '"quoted"\r'),
    ]
    assert scripts.episode_lines(df, word="Morty").count() == 0


def test_episode_line_counts(spark):
    df = spark.createDataFrame(LINES, "path string, line_no long, line string")
    got = {(r.season, r.episode, r.actor_name): r.n_lines for r in scripts.episode_line_counts(df).collect()}
    assert got == {(1, 1, "Ann"): 2, (1, 1, "Bob"): 1, (1, 2, "Ann"): 1, (1, 1, "Zed"): 2}
