"""Reports of the corpus operators over a folder of tables, one row per input row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm import (
    conversations,
    decontamination,
    languages,
    licenses,
    lines,
    main_text,
    mixing,
    near_duplicates,
    nearest,
    substrings,
    url_filters,
    warc,
    whitening,
)
from tableflow.session import new_work_dir
from tableflow.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark items."""
    found = decontamination.find_benchmark_words(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    items = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words in passages that stand elsewhere too, and a digest of the rest."""
    left = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its class of near copies and its number of links."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that the mix of all sources takes from it."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def held_out() -> Column:
    """Whether a document is kept from training: a fixed fifth by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language as a network trained on the other four fifths reads it."""
    docs = read_table(spark, folder, "documents")
    network = languages.train(docs.where(~held_out()).select("text", "lang"))
    found = languages.identify(docs, network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences it states and where three fixed phrases stand."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, its article without the parts around it."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, whether its url is allowed or blocked, and by which rule."""
    return url_filters.judge_urls(read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, its record as read back from archives written into a new work folder."""
    work = new_work_dir(spark, "warc")
    warc.write_pages(read_table(spark, folder, "pages"), f"{work}/archives", work)
    records = warc.read_archives(spark, f"{work}/archives").where(
        F.col("record_type").isin("response", "revisit")
    )

    def page_id(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long")

    return records.select(
        page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "http_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines that documents with smaller ids hold, and a digest of the rest."""
    runs = f"{new_work_dir(spark, 'lines')}/runs"
    batches = lines.in_id_order(read_table(spark, folder, "documents"))
    parts = [lines.drop_known_lines(batch, runs) for batch in batches]
    return reduce(DataFrame.unionByName, parts).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations that begin like the first of their group of five.

    A conversation takes its first turns, 0 to 8 by a checksum of its id, from the one whose id
    is the next multiple of five below, and continues with its own turns after as many.
    """
    lists = conversations.turn_lists(read_table(spark, folder, "conversations"))
    own = lists.withColumn("first_id", F.expr("conv_id - conv_id % 5"))
    firsts = lists.select(F.col("conv_id").alias("first_id"), F.col("turns").alias("first_turns"))
    shared = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    begin = F.coalesce(F.slice("first_turns", 1, shared), F.array().cast("array<string>"))
    rest = F.slice("turns", shared + 1, F.greatest(F.size("turns"), F.lit(1)))
    rebuilt = own.join(firsts, "first_id", "left")
    return conversations.prefix_trie(rebuilt.select("conv_id", F.concat(begin, rest).alias("turns")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first 16 principal components, scaled to unit variance.

    A deviation beyond the range of a long is null.
    """
    rows = whitening.whole_vectors(read_table(spark, folder, "embeddings"))
    found = whitening.fit(rows)
    shares = found.variances / found.total_variance if found else []
    explained = F.get(F.array(*(F.lit(float(x)) for x in shares)).cast("array<double>"), F.col("component") - 1)
    return whitening.whiten(rows, found).select(
        "vec_id",
        "component",
        F.lit(found.n if found else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained.alias("explained"),
        F.lit(found.identity_error if found else 0.0).alias("identity_error"),
    )
