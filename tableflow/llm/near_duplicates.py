"""Joining documents whose word 5-grams have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest. A signature is cut into trees of hash values, and
documents that share the first values of a tree lie under one node of its sorted trie. The
shared prefix is shortened from the full depth until a pair at the threshold meets in some
tree with the target probability. Documents that shared nodes connect form a group, and all
pairs of a group are compared by their 5-grams. Large groups are cut into blocks, and tasks
compare block with block as matrix products: they return each document's number of links and
one link to its class, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.components import connected_components
from tableflow.llm.texts import add_text_columns
from tableflow.llm.words import LETTER_WORDS, find_words, gram_hashes, mix, span_hashes, text_bytes

GRAM_WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
RECALL = 0.999
# Texts and bytes of text in a block; a task compares two blocks at a time.
BLOCK_TEXTS = 1000
BLOCK_BYTES = 4 << 20
# Grams whose columns are multiplied at once.
COLUMNS = 4096


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix under which similar pairs still meet with probability ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word 5-grams of all texts, n + 1 bounds per text, and a hash of each text's words.

    A text of one to four words has one shorter gram.
    """
    words = find_words(*text_bytes(texts), LETTER_WORDS)
    low, high = words.first[:-1], words.first[1:]
    short = np.flatnonzero((high > low) & (high - low < GRAM_WORDS))
    grams, at = gram_hashes(words.hashes, GRAM_WORDS), words.room(GRAM_WORDS)
    at[low[short]] = True
    grams[low[short]] = span_hashes(words.hashes, low[short], high[short])
    count = np.concatenate([[0], np.cumsum(at)])
    return grams[at], count[words.first], span_hashes(words.hashes, low, high)


def _sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: its words' hash and its trie node in every tree; none without words."""
    depth = prefix_length(SIMILARITY)

    def sketch(part: pa.RecordBatch) -> list[pa.Array]:
        grams, bounds, whole = _grams(part.column(text))
        full = np.flatnonzero(np.diff(bounds))
        seeds = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
        nodes = np.zeros((len(full), TREES), np.uint64)
        for tree in range(TREES) if len(full) else ():
            path = np.full(len(full), tree + 1, np.uint64)
            for level in range(depth):
                least = np.minimum.reduceat(grams * seeds[tree * DEPTH + level], bounds[full])
                path = mix(path ^ least)
            nodes[:, tree] = path
        has = np.diff(bounds) > 0
        offsets = pa.array(np.concatenate([[0], np.cumsum(has)]) * TREES, pa.int32())
        return [
            pa.array(whole.view(np.int64), mask=~has),
            pa.ListArray.from_arrays(offsets, pa.array(nodes.ravel().view(np.int64))),
        ]

    return add_text_columns(docs, text, [key, "_key", "_bytes"], "words long, nodes array<long>", sketch)


def _groups(texts: DataFrame, block_texts: int) -> DataFrame:
    """Columns unit, tree, blocks, key and nodes: the texts to compare with each other.

    A unit is a group of texts that shared nodes connect. Where a large group hangs together
    so loosely that comparing under each node takes fewer pairs, its nodes are the units;
    only these have a tree and nodes, by which a pair is counted once.
    """
    room = 1 / F.lit(block_texts) + F.col("bytes") / BLOCK_BYTES
    sized = texts.select("key", "nodes", room.alias("room"))
    placed = sized.select("key", "room", F.posexplode("nodes").alias("tree", "node"))
    shared = (
        placed.groupBy("node")
        .agg(F.count("*").alias("members"), F.sum("room").alias("blocks"), F.min("key").alias("least"))
        .where("members > 1")
        .checkpoint()
    )
    met = placed.join(shared, "node")
    links = met.where("key <> least").select(F.col("least").alias("a"), F.col("key").alias("b"))
    groups = connected_components(links.distinct().checkpoint()).withColumnRenamed("node", "key")
    work = (
        shared.join(groups, F.col("least") == F.col("key"))
        .groupBy("component")
        .agg(F.sum(F.col("members").cast("double") * F.col("members")).alias("work"))
    )
    whole = (F.col("size") <= block_texts) | (F.col("size").cast("double") * F.col("size") <= F.col("work"))
    sizes = (
        groups.join(sized, "key")
        .groupBy("component")
        .agg(F.count("*").alias("size"), F.sum("room").alias("blocks"))
        .join(work, "component")
        .select("component", "blocks", whole.alias("whole"))
    )
    members = groups.join(sizes, "component").checkpoint()
    together = members.where("whole").select(
        F.col("component").alias("unit"),
        F.lit(None).cast("int").alias("tree"),
        "blocks",
        "key",
        F.lit(None).cast("array<long>").alias("nodes"),
    )
    loose = members.where("not whole").select("key").join(sized.select("key", "nodes"), "key")
    by_node = loose.select("key", "nodes", F.posexplode("nodes").alias("tree", "node")).join(shared, "node")
    return together.unionByName(
        by_node.select(F.col("node").alias("unit"), "tree", "blocks", "key", "nodes")
    ).withColumn("blocks", F.ceil("blocks"))


def _similar(texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each text of ``left`` reaches the threshold with each of ``right``."""
    grams, bounds, _ = _grams(texts)
    values, column = np.unique(grams, return_inverse=True)
    entries = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(values) + column)
    text, column = np.divmod(entries, len(values))
    size = np.bincount(text, minlength=len(texts))
    # Grams of a single text are in no intersection.
    common = np.bincount(column, minlength=len(values)) > 1
    text, column = text[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for low in range(0, int(common.sum()), COLUMNS):
        start, end = np.searchsorted(column, [low, low + COLUMNS])
        has = np.zeros((len(texts), min(COLUMNS, int(common.sum()) - low)), np.float32)
        has[text[start:end], column[start:end] - low] = 1
        shared += has[left] @ has[right].T
    return shared >= SIMILARITY * (size[left][:, None] + size[right] - shared)


def _linked(
    members: pa.StructArray, tree: int | None, low: int, high: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the texts linked between blocks ``low`` and ``high``, their links and least keys.

    The least key is that of all texts which links between these blocks reach. Links inside a
    block are found where it meets itself, so nothing is counted if one of two is empty.
    """
    keys, block = (members.field(c).to_numpy() for c in ("key", "block"))
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    linked = np.zeros((len(keys), len(keys)), bool)
    linked[np.ix_(left, right)] = _similar(members.field("text"), left, right)
    linked |= linked.T
    np.fill_diagonal(linked, False)
    counted = linked
    if tree:
        # Pairs that meet in an earlier tree are counted there.
        nodes = members.field("nodes").flatten().to_numpy().reshape(len(keys), TREES)
        counted = linked.copy()
        for earlier in nodes.T[:tree]:
            counted &= earlier[:, None] != earlier
    a, b = np.nonzero(linked)
    least, before = keys.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
    ends = linked.any(axis=1)
    return keys[ends], counted.sum(axis=1)[ends], least[ends]


def _links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Columns key, links and least: per linked text and pair of blocks, what was found."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("members", "tree", "low", "high")), strict=True)
            found = [
                _linked(members.values, *(place.as_py() for place in places))
                for members, *places in rows
                if len(members) > 1
            ]
            if found:
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "links", "least"])

    own = F.pmod("key", "blocks")
    dealt = groups.join(texts, "key").select(
        "unit",
        "tree",
        # Repeated rows are equal here, and the set keeps one.
        F.struct("key", own.alias("block"), "text", "nodes").alias("member"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    )
    low, high = F.least("member.block", "other"), F.greatest("member.block", "other")
    pairs = dealt.groupBy("unit", "tree", low.alias("low"), high.alias("high")).agg(
        F.collect_set("member").alias("members")
    )
    return pairs.select("tree", "low", "high", "members").mapInArrow(compare, "key long, links long, least long")


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """One row per document: ``key``, class_id and n_links.

    Documents whose 5-gram sets have a Jaccard similarity of 0.8 or more are linked, and
    linked documents share a class, named by its least ``key``. Letter case and punctuation
    do not count; a text of fewer than five words is one gram. n_links counts the different
    texts that the document's text is linked to and its own further copies. A text that is
    null or has no words is alone with 0 links. Repeated rows are copies. Groups of more than
    ``block_texts`` texts are compared in blocks of about that size.
    """
    keyed = docs.select(key, text, F.xxhash64(key, text).alias("_key"), F.octet_length(text).alias("_bytes"))
    sketched = _sketches(keyed, key, text).checkpoint()
    texts = (
        sketched.where("words is not null")
        .groupBy("words")
        .agg(
            F.min("_key").alias("key"),
            F.count("*").alias("copies"),
            F.min(key).alias("first"),
            F.max("_bytes").alias("bytes"),
            F.any_value("nodes").alias("nodes"),
        )
    )
    bodies = keyed.select(F.col("_key").alias("key"), F.col(text).alias("text"))
    found = _links(_groups(texts, block_texts), bodies).checkpoint()
    links = found.where("key <> least").select(F.col("least").alias("a"), F.col("key").alias("b")).distinct()

    members = texts.select("words", "key", "copies", "first").join(
        connected_components(links.checkpoint()).withColumnRenamed("node", "key"), "key", "left"
    ).join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
    members = members.withColumn("component", F.coalesce("component", "key"))
    classes = members.groupBy("component").agg(F.min("first").alias("class_id"))
    named = members.join(classes, "component").select(
        "words", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sketched.select(key, "words").join(named, "words", "left").select(
        key,
        F.coalesce("class_id", key).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
