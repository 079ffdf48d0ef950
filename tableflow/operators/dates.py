"""Dates written day first, month first or year first, read by what each source file shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dates_by_file(rows: DataFrame) -> DataFrame:
    """One row per source_file and date_text of ``rows``: order_known, date and n_rows.

    Texts like 2016-11-28 are always read. Texts like 11/28/2016 are read in the order, day or
    month first, in which all of their file's texts of this kind are real dates. If both orders
    fit a file, or neither does, order_known is false, and a text is read only where both orders
    give the same date. Other texts are not read.

    Rows are counted per file and text first, so a large file is no more than its different dates.
    """
    texts = rows.groupBy("source_file", "date_text").agg(F.count("*").alias("n_rows"))
    text = F.col("date_text")

    def read(pattern: str):
        return F.try_to_timestamp(text, F.lit(pattern)).cast("date")

    slashed = F.coalesce(text.contains("/"), F.lit(False))
    day_first, month_first = F.col("day_first"), F.col("month_first")
    parsed = texts.select(
        "*",
        slashed.alias("slashed"),
        F.when(slashed, read("dd/MM/yyyy")).alias("day_first"),
        F.when(slashed, read("MM/dd/yyyy")).alias("month_first"),
        F.when(~slashed, read("yyyy-MM-dd")).alias("year_first"),
    )
    file = Window.partitionBy("source_file")
    by_day = F.bool_and(~F.col("slashed") | day_first.isNotNull()).over(file)
    by_month = F.bool_and(~F.col("slashed") | month_first.isNotNull()).over(file)
    known = parsed.withColumns({"by_day": by_day, "by_month": by_month})
    one_order = F.col("by_day") != F.col("by_month")
    date = (
        F.when(~F.col("slashed"), F.col("year_first"))
        .when(one_order, F.when(F.col("by_day"), day_first).otherwise(month_first))
        .when(day_first == month_first, day_first)
    )
    return known.select("source_file", "date_text", one_order.alias("order_known"), date.alias("date"), "n_rows")


def unclear_files(dates: DataFrame) -> DataFrame:
    """Per file whose order stays unknown: its slash dates, and how many rows went unread."""
    return (
        dates.where("NOT order_known AND contains(date_text, '/')")
        .groupBy("source_file")
        .agg(F.count("*").alias("n_texts"), F.sum(F.when(F.col("date").isNull(), F.col("n_rows")).otherwise(0)).alias("n_unread"))
    )
