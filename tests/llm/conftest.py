"""Plain Python readings of the word rules, and rows made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def letter_words(text: str | None) -> list[str]:
    return LETTER_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed: int, words: int) -> list[str]:
    """Made-up words; equal seeds give equal text."""
    pick = random.Random(seed)
    return [
        "".join(pick.choices("aeioulmnrstäß", k=pick.randint(2, 8))) + pick.choice(["", "", ",", "."])
        for _ in range(words)
    ]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, and odd texts."""
    base, passage = prose(1, 120), prose(2, 60)
    near = [*base[:50], "changed", *base[51:]]
    rows = [
        " ".join(base),
        " ".join(base),
        " ".join(near).upper(),
        " ".join([*base[:20], "another", *base[21:]]),
        " ".join(prose(3, 80) + passage + prose(4, 90)),
        "\n".join(prose(5, 40) + passage),
        " ".join(prose(6, 30) * 4),
        "mit " * 200,
        " ".join(prose(7, 30_000)),
        "one two three",
        "One, two: three!",
        "...",
        "",
        None,
        "x" * 50_000,
    ]
    return list(enumerate(rows)) + [(4, rows[4])]
