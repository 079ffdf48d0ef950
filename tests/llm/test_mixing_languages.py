"""Source mixing and language identification on small tables made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tableflow.llm import languages, mixing


def _targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    share, fixed, free = 1.5 * sum(sizes.values()), {}, set(order)
    while True:
        level = (share - sum(fixed.values())) / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: 2 * sizes[s] for s in over}
        free -= set(over)


def test_targets_and_taken_words(spark):
    pick = random.Random(5)
    rows = [(i, "w " * pick.randint(0, 40), pick.choice(["a", "a", "a", "b", "É", "c", None])) for i in range(2000)]
    rows += [(5000, None, "only nulls"), (5001, "w w", "b"), (5001, "w w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = _targets(sizes)
    first = [tuple(r) for r in mixing.mix_sources(docs).collect()]
    assert sorted(first) == sorted(tuple(r) for r in mixing.mix_sources(docs).collect())
    assert len(first) == len(rows)
    source_of, taken = {i: s for i, _, s in rows}, dict.fromkeys(sizes, 0)
    for doc_id, size, source_size, target, copies in first:
        source = source_of[doc_id]
        assert source_size == sizes[source]
        assert target == pytest.approx(expected[source])
        assert 0 <= copies <= 2
        taken[source] += copies * size
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 40
    assert mixing.mix_sources(docs.where("false")).collect() == []


def test_languages_are_told_apart(spark):
    pick = random.Random(3)
    parts = {"xx": ["ka", "ko", "tu"], "yy": ["wé", "zi", "ßa"]}
    rows = [
        (i, "".join(pick.choices([*parts[lang], " "], k=pick.randint(4, 400))), lang)
        for i in range(400)
        for lang in [pick.choice(["xx", "yy"])]
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = languages.train(docs.where("doc_id % 5 > 0"))
    found = languages.identify(docs.where("doc_id % 5 = 0"), network, ("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ..."), (4, "ka" * 50_000)], "doc_id long, text string")
    told = {r.doc_id: r.lang_pred for r in languages.identify(odd, network).collect()}
    assert told == {1: "und", 2: "und", 3: "und", 4: "xx"}
    assert languages.train(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in languages.identify(odd, None).collect()} == {"und"}
    assert languages.identify(odd.where("false"), network).collect() == []
