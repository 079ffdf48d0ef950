"""The score report under streamed corrections, against a report computed anew."""

from __future__ import annotations

import datetime as dt
import random

from tableflow.operators.scores import split_updates, user_year_scores, with_latest_scores
from tableflow.sinks import versions
from tableflow.streaming.corrections import CorrectedScores

POSTS = "Id long, OwnerUserId string, CreationDate string, Score string"
UPDATES = "UpdateId long, AnswerId long, ExportedAt timestamp, Score string"


def _rows(frame, n=4):
    return sorted((tuple(r)[:n] for r in frame.collect()), key=repr)


def test_batches_in_any_order_agree_with_a_new_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "SNAPSHOT_EVERY", 2)
    pick = random.Random(5)
    owners, scores = ["1", "2", "NA", None], ["3", "-1", "2.5", "NA", None, ""]
    answers = [(i, pick.choice(owners), pick.choice(["2015-01", "2016-02", None]), pick.choice(scores)) for i in range(40)]
    questions = [(100 + i, pick.choice(owners), "2015-03", pick.choice(scores)) for i in range(10)]
    answers += answers[:5]
    updates = [
        (i, pick.randint(0, 44), dt.datetime(2018, 1, pick.randint(1, 9)), pick.choice(["3.0", " 7 ", "12e0", "-0", "NA", None]))
        for i in range(120)
    ]
    q, a = spark.createDataFrame(questions, POSTS), spark.createDataFrame(answers, POSTS)
    kept = CorrectedScores(q, a, f"{tmp_path}/report")
    assert _rows(kept.report()) == _rows(user_year_scores(q, a))
    for batch in range(5):
        part = spark.createDataFrame(updates[batch * 24 : batch * 24 + 24], UPDATES)
        kept.correct(part, batch)
        kept.correct(part, batch)  # a batch that runs again after a stop
    usable, unusable = split_updates(spark.createDataFrame(updates, UPDATES), a)
    assert _rows(kept.report()) == _rows(user_year_scores(q, with_latest_scores(a, usable)))
    assert kept.quarantine().count() == unusable.count()


def test_only_changed_groups_are_written_and_revised_rows_counted(spark, tmp_path):
    answers = [(1, "a", "2015-1", "3"), (1, "a", "2015-1", "3"), (2, "a", "2015-1", "4"), (3, "b", "2016-1", "NA"), (4, "c", "2015-1", "1")]
    q = spark.createDataFrame([(9, "c", "2017-1", "5")], POSTS)
    kept = CorrectedScores(q, spark.createDataFrame(answers, POSTS), f"{tmp_path}/report")
    first, later = dt.datetime(2018, 1, 1), dt.datetime(2018, 2, 1)

    def correct(batch, *rows):
        kept.correct(spark.createDataFrame(list(rows), UPDATES), batch)
        return spark.read.parquet(f"{tmp_path}/report/groups/changes/batch_id={batch}").count()

    assert correct(0, (1, 1, later, "6"), (2, 3, first, "8"), (3, 4, first, "1.0")) == 2
    assert correct(1, (4, 1, first, "100")) == 0
    assert _rows(kept.report(), 5) == [
        ("a", "2015", 16 / 3, None, 2),
        ("b", "2016", 8.0, None, 1),
        ("c", "2015", 1.0, None, 0),
        ("c", "2017", None, 5.0, 0),
    ]
    assert correct(2, (5, 1, dt.datetime(2018, 3, 1), "3")) == 1
    assert _rows(kept.report(), 5)[0] == ("a", "2015", 10 / 3, None, 0)
