import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tableflow.llm import words as w

from .conftest import SPACE_WORD, letter_words


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), max_size=6))
def test_words_equal_regular_expressions(column):
    raw, offsets = w.text_bytes(pa.array(column, pa.string()))
    for rule, expected in (
        (w.LETTER_WORDS, [letter_words(t) for t in column]),
        (w.SPACE_WORDS, [SPACE_WORD.findall(t or "") for t in column]),
    ):
        found = w.find_words(raw, offsets, rule)
        assert found.counts().tolist() == [len(x) for x in expected]
        flat = [x for words in expected for x in words]
        by_word = dict(zip(flat, found.hashes.tolist(), strict=True))
        assert [by_word[x] for x in flat] == found.hashes.tolist()
        assert len(set(by_word.values())) == len(by_word)


def test_pieces_never_cut_words(monkeypatch):
    column = pa.array(["ab cd " * 3000, "x" * 20_000, None, "y z"])
    whole = w.find_words(*w.text_bytes(column), w.SPACE_WORDS)
    monkeypatch.setattr(w, "PIECE_BYTES", 5000)
    cut = w.find_words(*w.text_bytes(column), w.SPACE_WORDS)
    for name in ("starts", "ends", "hashes", "first"):
        assert (getattr(whole, name) == getattr(cut, name)).all()


def test_grams_and_sliding_minimum():
    h = np.array([5, 6, 7, 5, 6, 7, 5, 6], np.uint64)
    for k in (1, 2, 3, 5, 6):
        grams = w.gram_hashes(h, k)[: len(h) - k + 1]
        runs = [tuple(h[i : i + k]) for i in range(len(grams))]
        assert [runs.index(r) for r in runs] == [grams.tolist().index(g) for g in grams]
        assert (w.grams_at(h, np.arange(len(grams)), k) == grams).all()
    values = np.array([5, 3, 4, 1, 9, 8, 7], np.uint64)
    assert w.sliding_min(values, 3).tolist() == [3, 1, 1, 1, 7, 7, 7]
