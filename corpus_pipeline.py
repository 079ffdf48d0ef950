"""Preparing a text corpus for training: five stages over the documents table.

Stages run in order, and each works on all documents that the one before it kept. ``run``
writes every stage's documents as Parquet in a new work folder and reads them back, so a lost
executor costs at most one stage. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm import decontamination, languages, mixing, near_duplicates, substrings
from tableflow.session import new_work_dir
from tableflow.sources.tables import read_table

# Documents in which no language holds this share of the text are rejected.
LEAST_LANGUAGE_SHARE = 0.5


def _sealed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under neutral column names, which no operator uses, and the names by column."""
    names = {column: f"_in{i}" for i, column in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a main language.

    The network learns from the documents that name their language; without any such
    document nothing can be told, and only documents without letters go.
    """
    rows, at = _sealed(docs)
    network = languages.train(rows, at["text"], at["lang"])
    if network is None:
        return docs.where(languages.has_letters("text"))
    found = languages.identify(rows, network, tuple(rows.columns), at["text"])
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return found.where(known).select(*rows.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every class of near copies, once."""
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"))
    kept = classes.where("class_id <=> doc_id").select(F.col("doc_id").alias("_kept"))
    same = docs["doc_id"].eqNullSafe(F.col("_kept"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand elsewhere too, and drop documents of which nothing is left."""
    rows, at = _sealed(docs)
    cut = substrings.remove_repeats(rows, tuple(rows.columns), at["doc_id"], at["text"])
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(at["text"]))
    changed = cut.where("n_removed = 0 or n_removed < n_words").withColumn(at["text"], text)
    if "n_chars" in at:
        changed = changed.withColumn(at["n_chars"], F.length(at["text"]).cast("long"))
    return changed.select(*rows.columns).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    rows, at = _sealed(docs)
    benchmark = read_table(spark, folder, "benchmark")
    found = decontamination.find_benchmark_words(
        rows, benchmark, tuple(rows.columns), at["text"]
    )
    clean = found.where(~decontamination.is_contaminated())
    return clean.select(*rows.columns).toDF(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks: one row per copy."""
    rows, at = _sealed(docs)
    rows = rows.withColumn("_row", F.xxhash64(*rows.columns))
    taken = (
        mixing.mix_sources(rows, "_row", at["source"], at["text"])
        .groupBy("_row")
        .agg(F.sum("copies").cast("int").alias("copies"))
        .where("copies > 0")
    )
    copies = rows.dropDuplicates(["_row"]).join(taken, "_row")
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select(*at.values()).toDF(*docs.columns)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("substring deduplication", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
