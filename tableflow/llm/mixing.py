"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Each of its documents is expected to be taken
target / size times: the whole copies in that number are certain, and the rest is the
document's inclusion probability. Documents are ranked by the odds of a random number
divided by their inclusion odds, and further copies are taken in rank order until the
source's target is reached, so the words taken miss it by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
# Rank intervals per source; each is sorted by itself, so a large source is sorted in parts.
INTERVALS = 4096


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Columns source, place, source_size and target of every source in ``sizes``.

    ``sizes`` has the columns source and size; place numbers the sources from 0.

    Sources in code point order, null last, weigh 3, 1, 2, repeating, and share 1.5 times all
    sizes. A target stops at twice its source's size, and the excess goes to the others by
    weight until none is above. That ends at the one level at which the capped targets use up
    the share: sources are passed in the order in which a rising level meets their caps.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, WEIGHTS))[F.col("place") % len(WEIGHTS)]
    ranked = (
        totals.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * MOST_COPIES)
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    filled = ranked.select(
        "*",
        (F.sum("source_size").over(everything) * SHARE).alias("share"),
        (F.sum("cap").over(order) - F.col("cap")).alias("full"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("open"),
    )
    # The level if this source and all later ones stay below their caps.
    level = (F.col("share") - F.col("full")) / F.col("open")
    first = F.struct(F.col("cap") / F.col("weight"), "place", level.alias("level"))
    fits = F.when(level * F.col("weight") <= F.col("cap"), first)
    return filled.withColumn("level", F.min(fits).over(everything)["level"]).select(
        "source",
        "place",
        "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"),
    )


def mix_sources(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17
) -> DataFrame:
    """One row per document: ``key``, size, source_size, target and copies, the times taken.

    No document is taken more than twice. Reruns agree: random numbers are hashes of ``key``,
    the text and ``seed``. Documents without words are never taken, repeated rows are ranked
    one after the other, and null sources form a source of their own.
    """
    # One narrow row per document, written once, so texts are read a single time.
    sized = docs.select(
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), key, text).alias("draw"),
    ).checkpoint()
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    rates = (
        source_targets(sized)
        .withColumn("certain", F.floor(rate))
        .withColumn("chance", rate - F.col("certain"))
        .withColumn("wanted", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    number = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = number * (1 - F.col("chance")) / ((1 - number) * F.col("chance"))
    drawn = (
        sized.join(rates, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(number))
        .withColumn("part", F.floor(F.col("rank") * INTERVALS))
    )
    # Words of all documents up to this one in rank order: earlier intervals, then its own.
    within = Window.partitionBy("place", "part").orderBy("rank", "key", "size")
    within = within.rowsBetween(Window.unboundedPreceding, 0)
    before = (
        drawn.groupBy("place", "part")
        .agg(F.sum("size").alias("words"))
        .withColumn("through", F.sum("words").over(Window.partitionBy("place").orderBy("part")))
        .select("place", "part", (F.col("through") - F.col("words")).alias("before"))
    )
    middle = F.col("before") + F.col("within") - F.col("size") / 2
    again = (F.col("size") > 0) & (F.col("chance") > 0) & (middle <= F.col("wanted"))
    taken = F.when(F.col("size") > 0, F.col("certain") + again.cast("long")).otherwise(0)
    return (
        drawn.withColumn("within", F.sum("size").over(within))
        .join(before, ["place", "part"])
        .select(
            F.col("key").alias(key), "size", "source_size", "target", taken.alias("copies")
        )
    )
