"""Scalar expressions: year text, number reading, ISO instants and local date stamps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tableflow import functions as tf


def test_year_text(spark):
    df = spark.createDataFrame(
        [("2008-08-01T13:57:07Z",), ("NA",), ("",), ("08/01/2008 10:00",), (None,), ("-5",)], "d string"
    )
    assert [r.y for r in df.select(tf.year_text("d").alias("y")).collect()] == [
        "2008", "NA", "", "08/01/2008 10:00", None, ""
    ]


def test_number_reading(spark):
    texts = ["1", "-3", "2.5", " 4 ", "1e3", ".5", "5.", "+7", "abc1", "1d", "0x10", "1.2.3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [tuple(r) for r in df.select(tf.has_digit("s"), tf.lenient_double("s")).collect()]
    assert got == [
        (True, 1.0), (True, -3.0), (True, 2.5), (True, 4.0), (True, 1000.0), (True, 0.5),
        (True, 5.0), (True, 7.0), (True, None), (True, None), (True, None), (True, None),
        (False, None), (None, None),
    ]


def test_iso_instants_and_local_days(spark):
    df = spark.createDataFrame(
        [("2020-05-07T03:30:00Z",), ("2020-01-07T03:30:00Z",), ("2020-02-30T00:00:00Z",),
         ("2020-05-07 03:30:00",), ("NA",), (None,)],
        "c string",
    )
    day = tf.local_date_stamp_of_utc_wall(tf.iso_utc_text_to_utc_wall(F.col("c")))
    assert [r.d for r in df.select(day.alias("d")).collect()] == ["20200506", "20200107", None, None, None, None]


def test_stamp_of_wall_clock_times(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 5, 7, 3, 30),), (dt.datetime(2020, 1, 7, 3, 30),), (None,)], "ts timestamp_ntz"
    )
    assert [r.d for r in df.select(tf.local_date_stamp_of_utc_wall("ts").alias("d")).collect()] == [
        "20200506", "20200107", None
    ]


def test_normalized_tag(spark):
    df = spark.createDataFrame([("Python ",), ("  SPARK",), ("",), ("   ",), (None,), ("ÄB",)], "t string")
    assert [r.n for r in df.select(tf.normalized_tag("t").alias("n")).collect()] == [
        "python", "spark", None, None, None, "äb"
    ]


def test_today_stamp_is_eight_digits(spark):
    got = spark.range(1).select(tf.today_stamp().alias("d")).first().d
    assert len(got) == 8 and got.isdigit()


def test_plain_number_is_the_shortest_spelling(spark):
    numbers = [
        0.0, -0.0, 3.0, -2.0, 2.5, 0.5, 1000.0, 1e21, 1.5e-7, -123456.789, 0.1 + 0.2, 2e-3, 2.0**-44, 1e23,
        1.7976931348623157e308, 9007199254740993.0, 1 / 3,
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(numbers)], "i int, x double")
    got = [r.t for r in df.orderBy("i").select(tf.plain_number(F.col("x")).alias("t")).collect()]
    # Python's repr is the shortest text that reads back; adding 0.0 drops the sign of zero.
    assert got == [format(Decimal(repr(x + 0.0)), "f").removesuffix(".0") for x in numbers]
    odd = spark.createDataFrame([(None,), (float("inf"),), (float("nan"),)], "x double")
    assert [r.t for r in odd.select(tf.plain_number(F.col("x")).alias("t")).collect()] == [None] * 3
