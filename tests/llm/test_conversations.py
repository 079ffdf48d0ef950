"""The prefix trie of conversations against a plain Python version. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from tableflow.llm import conversations

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(talks: dict[int, tuple]) -> list[tuple]:
    """Expected nodes from each conversation's (role, text) pairs."""
    members: dict[tuple, list[int]] = {}
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members.setdefault(talks[conv][:depth], []).append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(path))
        children = [p for p in below if len(p) == len(path) + 1]
        parents = [p[:-1] for p in below if p]
        out.append((
            convs[0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(convs),
            len(children),
            sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def trie_rows(paths) -> list[tuple]:
    return sorted(map(tuple, conversations.prefix_trie(paths).collect()), key=repr)


def as_turns(spark, talks):
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def test_shared_beginnings_and_many_copies(spark):
    pick = random.Random(7)
    said = [("user", "hello"), ("assistant", "hällo"), ("user", ""), ("", "hello"), ("", "")]
    talks = {i: tuple(pick.choices(said, k=pick.randint(1, 5))) for i in range(150)}
    talks |= {i: (said[0], said[1], said[0]) for i in range(1000, 1200)}
    talks[5000] = tuple(said * 60)
    assert trie_rows(conversations.turn_lists(as_turns(spark, talks))) == plain_trie(talks)


def test_ids_of_many_copies_are_handed_in_as_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "IDS_PER_CHUNK", 7)
    talks = {i: (("user", "same"),) for i in range(95, 300)}
    assert trie_rows(conversations.turn_lists(as_turns(spark, talks))) == plain_trie(talks)


def test_order_of_turns_nulls_and_repeats(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, 1, "user", "b"),
        (1, None, None, None),
        (2, 1, "user", "b"),
        (2, 1, "user", "b"),
        (2, None, "", ""),
        (None, 1, "user", "lost"),
    ]
    first, b, c = ("", ""), ("user", "b"), ("user", "c")
    lists = conversations.turn_lists(spark.createDataFrame(rows, TURNS))
    assert trie_rows(lists) == plain_trie({1: (first, b, c), 2: (first, b, b)})


@pytest.mark.parametrize("convs", [0, 1, 3])
def test_conversations_without_turns_end_at_the_root(spark, convs):
    paths = spark.createDataFrame([(i, []) for i in range(convs)], "conv_id long, turns array<string>")
    assert trie_rows(paths) == plain_trie({i: () for i in range(convs)})
