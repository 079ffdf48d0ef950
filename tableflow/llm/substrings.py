"""Removing repeated passages by parsing documents against the whole corpus.

The parse follows relative Lempel-Ziv factoring: a document is covered greedily by factors,
long runs of words that also occur in a reference, here all documents. So that no task holds
the reference, it is indexed in blocks by content. Every window of words names an anchor,
its word k-gram with the least hash, and consecutive windows that share an anchor form a
phrase. Equal windows name equal anchors, so a phrase need only be looked up in the block of
its anchor to be compared with every document.

* A phrase that occurs twice is covered by one factor.
* A phrase without an equal copy may still hold the end of a longer factor. If its anchor
  occurs elsewhere, each of its windows is looked up by itself; this is the check at factor
  boundaries, and it makes the result exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.texts import add_text_columns, map_slices
from tableflow.llm.words import (
    SPACE_WORDS,
    Words,
    find_words,
    gram_hashes,
    sliding_min,
    span_hashes,
    text_bytes,
)
from tableflow.session import new_work_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
_PLACE = np.uint64((1 << 28) - 1)


def _phrases(part: pa.RecordBatch) -> list[pa.Array]:
    """Per text, its phrases: anchor, phrase hash, first window and number of windows."""
    words = find_words(*text_bytes(part.column("text")), SPACE_WORDS)
    h = words.hashes
    grams = gram_hashes(h, ANCHOR_WORDS)
    ranked = (grams & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
    windows = np.flatnonzero(words.room(WINDOW_WORDS))
    # The earliest k-gram with the least hash in each window.
    anchor = (sliding_min(ranked, WINDOW_WORDS - ANCHOR_WORDS + 1)[windows] & _PLACE).astype(int)
    new = np.ones(len(windows), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(windows)))
    start = windows[first]
    phrase = span_hashes(h, start, start + size + WINDOW_WORDS - 1)
    text_of = words.text_of_word()[start]
    rows = pa.StructArray.from_arrays(
        [
            pa.array(grams[anchor[first]].view(np.int64)),
            pa.array(phrase.view(np.int64)),
            pa.array(start - words.first[text_of], pa.int32()),
            pa.array(size, pa.int32()),
        ],
        names=["anchor", "phrase", "start", "size"],
    )
    bounds = np.searchsorted(text_of, np.arange(part.num_rows + 1))
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)]


def _positions(spans: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per span of windows: its first word, the end of its last window, and its text."""
    text_of = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    flat = spans.flatten()
    start = words.first[text_of] + flat.field("start").to_numpy()
    return start, start + flat.field("size").to_numpy() + WINDOW_WORDS - 1, text_of


def _boundary_windows(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """One row for each window of the given phrases: its hash, document key and start."""

    def windows(part: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(*text_bytes(part.column("text")), SPACE_WORDS)
        start, end, text_of = _positions(part.column("spans"), words)
        n = end - start - WINDOW_WORDS + 1
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(start, n) + nth
        of = np.repeat(text_of, n)
        lone = part.column("spans").flatten().field("lone").to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(span_hashes(words.hashes, at, at + WINDOW_WORDS).view(np.int64)),
                part.column("key").take(pa.array(of)),
                pa.array(at - words.first[of], pa.int32()),
                pa.array(np.repeat(lone, n)),
            ],
            names=["window", "key", "start", "lone"],
        )

    spans = phrases.groupBy("key").agg(
        F.collect_list(F.struct("start", "size", "lone")).alias("spans")
    )
    return map_slices(
        docs.join(spans, "key"), "text", windows, "window long, key long, start int, lone boolean"
    )


def _kept_text(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    """The words outside all spans, joined by one space, and their numbers."""
    raw, offsets = text_bytes(texts)
    words = find_words(raw, offsets, SPACE_WORDS)
    start, end, _ = _positions(spans, words)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text_of = words.text_of_word()[kept]
    bounds = np.searchsorted(text_of, np.arange(len(offsets)))
    length = words.ends[kept] - words.starts[kept] + 1  # with the space that follows
    last = bounds[1:][np.diff(bounds) > 0] - 1
    length[last] -= 1
    at = np.concatenate([[0], np.cumsum(length)])
    source = np.arange(at[-1]) + np.repeat(words.starts[kept] - at[:-1], length)
    out = raw[np.minimum(source, max(len(raw) - 1, 0))]
    spaces = np.delete(at[1:] - 1, last)
    out[spaces] = 0x20
    text = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(at[bounds].astype(np.int32)), pa.py_buffer(out)
    )
    return [pa.array(words.counts()), pa.array(words.counts() - np.diff(bounds)), text]


def remove_repeats(
    docs: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Columns ``keep`` of every document with its text outside repeated passages.

    Added are n_words, n_removed and kept_text. A word goes if any 35 consecutive words
    around it also stand elsewhere, in another document or in the same one; every occurrence
    goes. Words lie between ASCII white space and compare unchanged; kept words are joined
    by one space. A null text has no words and an empty kept_text. Repeated rows count as
    further documents.

    The shared phrases and all counts are written to the checkpoint folder. No step gathers
    the occurrences of a phrase: counts are aggregated before they are shuffled, and joins
    with the written counts can split the occurrences of a frequent phrase.
    """
    place = F.xxhash64(key, text)
    keyed = docs.select(place.alias("key"), F.col(text).alias("text"))
    kind = "phrases array<struct<anchor: long, phrase: long, start: int, size: int>>"
    phrases = add_text_columns(keyed, "text", ["key"], kind, _phrases).select(
        "key", F.inline("phrases")
    )
    counted = phrases.groupBy("anchor").count()
    known = counted.where("count > 1").select("anchor").checkpoint()
    shared = phrases.join(known, "anchor").checkpoint()

    copies = (
        shared.groupBy("anchor", "phrase")
        .agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "size")).alias("at"))
        .checkpoint()
    )
    factors = shared.join(copies.where("copies > 1"), ["anchor", "phrase"])
    differing = (
        copies.groupBy("anchor")
        .agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
        .where("kinds > 1 and least = 1")
    )
    open_phrases = copies.join(differing, "anchor").select("at.*", F.expr("copies = 1 as lone"))
    # Neighbouring windows differ little, so columns take far less room than checkpointed rows.
    written = f"{new_work_dir(docs.sparkSession, 'repeated_passages')}/windows"
    _boundary_windows(keyed, open_phrases).write.parquet(written)
    windows = docs.sparkSession.read.parquet(written)
    repeated = windows.groupBy("window").count().where("count > 1").checkpoint()
    ends = windows.where("lone").join(repeated, "window").withColumn("size", F.lit(1))

    spans = (
        factors.select("key", "start", "size")
        .unionByName(ends.select("key", "start", "size"))
        .groupBy(F.col("key").alias("_key"))
        .agg(F.collect_list(F.struct("start", "size")).alias("_spans"))
    )
    located = docs.select(*dict.fromkeys([*keep, text]), place.alias("_key"))
    return add_text_columns(
        located.join(spans, "_key", "left"),
        text,
        keep,
        "n_words long, n_removed long, kept_text string",
        lambda part: _kept_text(part.column(text), part.column("_spans")),
        ["_spans"],
    )
