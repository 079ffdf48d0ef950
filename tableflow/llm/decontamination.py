"""Finding benchmark passages in training documents by winnowing.

A benchmark item is cut into windows of consecutive words; each window keeps the least of
its k-gram hashes as its fingerprint. A document window equal to an item window has the
same fingerprint, so a join of the fingerprints of both sides finds every shared window, and
a hash of the whole window confirms the hit. Hits that overlap or touch merge into longer
passages. A filter of fixed size in front of the join keeps most other windows out of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.llm.texts import add_text_columns
from tableflow.llm.words import (
    LETTER_WORDS,
    find_words,
    gram_hashes,
    grams_at,
    mix,
    sliding_min,
    text_bytes,
)
from tableflow.session import new_work_dir

WINDOW_WORDS = 13
GRAM_WORDS = 5
# Bits of the filter that every task receives (8 MB), whatever the size of the benchmark.
FILTER_BITS = 1 << 26
# Bytes of one row of Spark's bitmap aggregation.
_BITMAP_BYTES = 4096


def _fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the window of ``length`` words from each position on."""
    k = min(GRAM_WORDS, length)
    return sliding_min(gram_hashes(hashes, k), length - k + 1)


def _filter_bits(prints: np.ndarray, length: int) -> np.ndarray:
    """The filter's bit for each fingerprint of a window of ``length`` words."""
    return (mix(prints + np.uint64(length)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per distinct window: length, fingerprint, window (its hash), bit and item_ids."""

    def windows(part: pa.RecordBatch) -> list[pa.Array]:
        words = find_words(*text_bytes(part.column("text")), LETTER_WORDS)
        rows = []
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            own, length = words.hashes[low:high], int(min(WINDOW_WORDS, high - low))
            if not length:
                rows.append([])
                continue
            n = len(own) - length + 1
            prints = _fingerprints(own, length)[:n]
            columns = prints.view(np.int64), gram_hashes(own, length)[:n].view(np.int64), _filter_bits(prints, length)
            rows.append(
                [
                    {"length": length, "fingerprint": int(f), "window": int(w), "bit": int(b)}
                    for f, w, b in zip(*columns, strict=True)
                ]
            )
        names = ("fingerprint", "window", "bit")
        kind = pa.struct([("length", pa.int32()), *((name, pa.int64()) for name in names)])
        return [pa.array(rows, pa.list_(kind))]

    kind = "windows array<struct<length: int, fingerprint: long, window: long, bit: long>>"
    found = add_text_columns(benchmark, "text", ["item_id"], kind, windows)
    return (
        found.select("item_id", F.inline("windows"))
        .groupBy("length", "fingerprint", "window", "bit")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _window_filter(windows: DataFrame) -> np.ndarray:
    """The filter's bytes, with the bits of all benchmark windows set."""
    place = F.col("bit") + 1
    rows = windows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():
        at = (row["bucket"] - 1) * _BITMAP_BYTES
        out[at : at + _BITMAP_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return out


def _possible_windows(texts: pa.Array, bits: np.ndarray, lengths: list[int]) -> pa.Array:
    """Per text, its distinct windows that pass the filter, with the words they start at."""
    words = find_words(*text_bytes(texts), LETTER_WORDS)
    text_of = words.text_of_word()
    found = [np.zeros((5, 0), np.int64)]
    for length in lengths:
        prints = _fingerprints(words.hashes, length)
        bit = _filter_bits(prints, length)
        at = np.flatnonzero((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 & words.room(length))
        windows = grams_at(words.hashes, at, length).view(np.int64)
        size = np.full(len(at), length)
        found.append(np.stack([text_of[at], size, prints[at].view(np.int64), windows, at]))
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort(rows[::-1])]
    text, length, fingerprint, window, at = rows
    new = np.flatnonzero(np.any(rows[:4, 1:] != rows[:4, :-1], axis=0)) + 1
    first = np.concatenate([[0], new])[: len(at)].astype(np.int64)
    starts = pa.ListArray.from_arrays(
        pa.array(np.append(first, len(at)), pa.int32()), pa.array(at - words.first[text], pa.int32())
    )
    columns = [
        pa.array(length[first], pa.int32()), pa.array(fingerprint[first]), pa.array(window[first]), starts
    ]
    each = pa.StructArray.from_arrays(columns, ["length", "fingerprint", "window", "starts"])
    bounds = np.searchsorted(text[first], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), each)


def _hits(docs: DataFrame, text: str, windows: DataFrame) -> DataFrame:
    """``_text_a, _text_b, hit_words, item_ids`` of every distinct text that holds item windows."""
    bits = _window_filter(windows)
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    key = ["_text_a", "_text_b"]
    kind = "windows array<struct<length: int, fingerprint: long, window: long, starts: array<int>>>"
    possible = add_text_columns(
        docs, text, key, kind, lambda part: [_possible_windows(part.column(text), bits, lengths)]
    )
    # Copies of a text are looked up once.
    texts = possible.where(F.size("windows") > 0).groupBy(*key).agg(F.first("windows").alias("windows"))
    found = texts.select(*key, F.inline("windows")).join(
        windows.drop("bit"), ["length", "fingerprint", "window"]
    )
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1)))
    return found.groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(covered)))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    )


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Columns ``keep`` of every document with the words it shares with benchmark items.

    ``benchmark`` has the columns item_id and text. Added are n_words, hit_words (positions
    of words inside an occurrence of an item window, ascending) and item_ids (the items with
    such windows, ascending). Letter case and punctuation do not count. An item of fewer
    than 13 words is one window; texts that are null or hold no word have no hits, and such
    items match nothing. Words of an item without an id count as hit, but name no item.
    Repeated rows are each reported.

    The item windows and the hits of each text are written to the shared work folder, so Spark
    knows their size when it chooses how to join them. Documents are read twice: for their
    fingerprints, and to add the hits.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "benchmark")
    _benchmark_windows(benchmark).write.parquet(f"{work}/windows")
    # Two hashes stand for a text.
    named = docs.withColumns({"_text_a": F.xxhash64(text), "_text_b": F.xxhash64(F.lit(1), text)})
    _hits(named, text, spark.read.parquet(f"{work}/windows")).write.parquet(f"{work}/hits")
    hits = spark.read.parquet(f"{work}/hits")

    def count(part: pa.RecordBatch) -> list[pa.Array]:
        words = find_words(*text_bytes(part.column(text)), LETTER_WORDS)
        return [pa.array(words.counts(), pa.int64())]

    kept = [c for c in dict.fromkeys(keep) if c not in ("n_words", "hit_words", "item_ids")]
    counted = add_text_columns(named, text, [*kept, "_text_a", "_text_b"], "n_words long", count)
    none = F.array()
    return counted.join(hits, ["_text_a", "_text_b"], "left").select(
        *kept,
        "n_words",
        F.coalesce("hit_words", none.cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", none.cast(hits.schema["item_ids"].dataType)).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """Whether hits make up at least a twentieth of a document's words."""
    hit = F.size("hit_words")
    return (hit > 0) & (20 * hit >= F.col("n_words"))
