"""Dates in mixed orders and periods of answer scores on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from tableflow.operators.dates import dates_by_file, unclear_files
from tableflow.operators.scores import score_history


def test_each_file_is_read_in_the_order_that_all_its_dates_allow(spark):
    rows = {
        ("month", "11/28/2016"): (True, dt.date(2016, 11, 28), 1),
        ("month", "02/03/2016"): (True, dt.date(2016, 2, 3), 2),
        ("month", "2016-02-30"): (True, None, 1),
        ("day", "28/11/2016"): (True, dt.date(2016, 11, 28), 1),
        ("day", "02/03/2016"): (True, dt.date(2016, 3, 2), 1),
        ("both", "02/03/2016"): (False, None, 3),
        ("both", "03/03/2016"): (False, dt.date(2016, 3, 3), 1),
        ("both", "2016-11-28"): (False, dt.date(2016, 11, 28), 1),
        ("neither", "28/11/2016"): (False, None, 1),
        ("neither", "11/28/2016"): (False, None, 1),
        ("neither", None): (False, None, 1),
        (None, "2016-01-01"): (False, dt.date(2016, 1, 1), 1),
    }
    texts = [key for key, (_, _, n) in rows.items() for _ in range(n)]
    found = dates_by_file(spark.createDataFrame(texts, "source_file string, date_text string"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == rows
    unclear = {tuple(r) for r in unclear_files(found).collect()}
    assert unclear == {("both", 2, 3), ("neither", 2, 2)}


def test_periods_of_equal_scores(spark):
    def day(n):
        return dt.datetime(2018, 1, n)

    answers = spark.createDataFrame([(1, "9"), (1, "9"), (2, "1"), (3, "1")], "Id long, Score string")
    updates = [
        (1, 1, day(3), "3.0"), (2, 1, day(1), "3"), (3, 1, day(5), "4"), (4, 1, day(5), "-0"),
        (5, 1, day(6), "0"), (6, 1, day(7), "3"), (7, 1, day(4), "NA"), (8, 2, day(2), " 5 "), (9, 8, day(2), "5"),
    ]
    frame = spark.createDataFrame(updates, "UpdateId long, AnswerId long, ExportedAt timestamp, Score string")
    assert sorted(map(tuple, score_history(answers, frame).collect())) == [
        (1, 0.0, day(5), day(7)),
        (1, 3.0, day(1), day(5)),
        (1, 3.0, day(7), None),
        (2, 5.0, day(2), None),
    ]
