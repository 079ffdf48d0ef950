"""Scanning documents for licence statements with ordered signature rules.

Rules are regular expressions over a document's words, joined by single spaces. A rule runs
only where its keyword occurs. Among overlapping detections a rule of higher priority wins,
and a detection inside the words of an accepted one is suppressed, so that "gnu lesser
general public license" is not also read as the plain GPL. Three fixed phrases are counted
besides, wherever they stand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableflow.llm.texts import add_text_columns
from tableflow.llm.words import LETTER_WORDS, Words, find_words, gram_hashes, text_bytes

# Phrases that are counted at every place, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licences: label, keyword, and the pattern of the name as it stands in running text.
_VERSION = r"(?: version)? ?v? ?"


def _short(name: str, version: str) -> str:
    """Pattern of a short name with its version, as in GPLv3, GNU GPL 3 and GPL-3.0-or-later."""
    return rf"(?:gnu )?{name}(?: licen[cs]e)?{_VERSION}{version}(?: only| or later)?"


LICENSES = [
    ("mit", "mit", r"mit(?: expat)?"),
    ("apache-2", "apache", rf"apache(?: software)?(?: license)?{_VERSION}2(?: 0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{_VERSION}1 1"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public(?: license)?{_VERSION}3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public(?: license)?{_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public(?: license)?{_VERSION}2 1"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl-2.0", "library", r"gnu library general public"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public(?: license)?{_VERSION}3(?: 0)?"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public(?: license)?{_VERSION}2(?: 0)?"),
    ("gpl", "general", r"gnu general public"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation"),
    ("agpl-3.0", "agpl", _short("agpl", "3(?: 0)?")),
    ("agpl-1.0", "agpl", _short("agpl", "1(?: 0)?")),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3.0", "lgpl", _short("lgpl", "3(?: 0)?")),
    ("lgpl-2.1", "lgpl", _short("lgpl", "2 1")),
    ("lgpl-2.0", "lgpl", _short("lgpl", "2(?: 0)?")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3.0", "gpl", _short("gpl", "3(?: 0)?")),
    ("gpl-2.0", "gpl", _short("gpl", "2(?: 0)?")),
    ("gpl-1.0", "gpl", _short("gpl", "1(?: 0)?")),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "gfdl", _short("gfdl", "1 [1-3]")),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd|bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd|bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original|old) bsd|bsd 4 clause"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("isc", "isc", r"isc"),
    ("mpl-2.0", "mozilla", rf"mozilla public(?: license)?{_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public(?: license)?{_VERSION}1 1"),
    ("epl-2.0", "eclipse", rf"eclipse public(?: license)?{_VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public(?: license)?{_VERSION}1(?: 0)?"),
    ("mpl-2.0", "mpl", _short("mpl", "2(?: 0)?")),
    ("mpl-1.1", "mpl", _short("mpl", "1 1")),
    ("mpl-1.0", "mpl", _short("mpl", "1(?: 0)?")),
    ("mpl", "mpl", r"mpl"),
    ("epl-2.0", "epl", _short("epl", "2(?: 0)?")),
    ("epl-1.0", "epl", _short("epl", "1(?: 0)?")),
    ("epl", "epl", r"epl"),
    ("cddl-1.1", "cddl", _short("cddl", "1 1")),
    ("cddl-1.0", "cddl", r"cddl(?: 1 0)?"),
    ("eupl-1.1", "eupl", _short("eupl", "1 1")),
    ("eupl-1.2", "eupl", r"eupl(?: v?1 2)?"),
    ("boost-1.0", "bsl", r"bsl 1 0"),
    ("psf-2.0", "psf", r"psf(?: 2 0)?"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: 1 1)?"),
    ("odbl-1.0", "odbl", r"odbl(?: 1 0)?"),
    ("cddl-1.0", "distribution", r"common development and distribution"),
    ("eupl-1.2", "european", rf"european union public(?: licen[cs]e)?(?:{_VERSION}1 2)?"),
    ("artistic-2.0", "artistic", rf"artistic(?: license)?{_VERSION}2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic"),
    ("boost-1.0", "boost", r"boost software"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf-2.0", "python", r"python software foundation"),
    ("ofl-1.1", "font", r"(?:sil )?open font"),
    ("odbl-1.0", "database", r"open database"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "nc", r"cc by nc nd(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "nc", r"cc by nc sa(?: [1-4] \d)?"),
    ("cc-by-nc", "nc", r"cc by nc(?: [1-4] \d)?"),
    ("cc-by-nd", "nd", r"cc by nd(?: [1-4] \d)?"),
    ("cc-by-sa", "sa", r"cc by sa(?: [1-4] \d)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] \d)?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike"),
    ("cc-by", "creative", r"creative commons attribution"),
]
# Confidence of a name by itself. It must hold the word "license" or a short name that means
# nothing else.
BARE = 0.6
_CLEAR = re.compile(r"licen|gpl|gfdl")
# Ways to state a licence, with the confidence of a detection; {} is its name.
STATEMENTS = [
    (r"spdx license identifier {}", 1.0),
    (r"(?:is |are )?licensed under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.95),
    (r"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.9),
    (r"(?:subject to|according to|under) (?:the )?(?:terms of )?(?:the )?{} licen[cs]e", 0.8),
    (r"{}(?: licen[cs]e)?", BARE),
]
# Sentences that stand in one licence's own text.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 0.9),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee", 1.0),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 1.0),
    ("public-domain", "domain", r"(?:released into|dedicated to|in) the public domain", 0.8),
    ("all-rights-reserved", "reserved", r"all rights reserved", 0.5),
]
# Words of which every rule needs one; texts without them are not searched.
GATE = "license licence licensed unlicense permission redistribution unencumbered domain reserved " \
       "released distributed published available provided spdx " + " ".join(
           name + version
           for name in ("gpl", "lgpl", "agpl", "gfdl")
           for version in ("", "1", "2", "3", "v1", "v2", "v3")
       )


@dataclass(frozen=True)
class Rule:
    """A signature; rules earlier in the list have higher priority."""

    label: str
    keyword: str
    pattern: re.Pattern
    confidence: float


@cache
def signature_rules() -> list[Rule]:
    """All rules in order of priority: sentences, then statements from strong to weak."""
    rules = [Rule(a, k, re.compile(rf"\b{p}\b"), c) for a, k, p, c in SENTENCES]
    for statement, confidence in STATEMENTS:
        for label, keyword, name in LICENSES:
            pattern = re.compile(rf"\b{statement.format(f'(?:{name})')}\b")
            rules.append(Rule(label, keyword, pattern, confidence))
    return rules


def detections(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, label and confidence of the detections that are left in ``text``.

    ``text`` holds lower-case words joined by single spaces. Rules are tried in order; a
    match inside an accepted one is suppressed, and one that only overlaps it stays.
    """
    kept: list[tuple[int, int, str, float]] = []
    for rule in signature_rules():
        if rule.keyword not in text:
            continue
        for match in rule.pattern.finditer(text):
            low, high = match.span()
            if rule.confidence == BARE and not _CLEAR.search(match[0]):
                continue
            if not any(a <= low and high <= b for a, b, _, _ in kept):
                kept.append((low, high, rule.label, rule.confidence))
    return sorted(kept)


def _hashes(phrase: str) -> np.ndarray:
    return find_words(*text_bytes(pa.array([phrase])), LETTER_WORDS).hashes


def _phrase_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a phrase starts, ascending, and the phrase's number."""
    at, which = [], []
    for i, phrase in enumerate(PHRASES):
        own = _hashes(phrase)
        found = gram_hashes(words.hashes, len(own)) == gram_hashes(own, len(own))[0]
        places = np.flatnonzero(found & words.room(len(own)))
        at.append(places)
        which.append(np.full(len(places), i))
    order = np.argsort(np.concatenate(at), kind="stable")
    return np.concatenate(at)[order], np.concatenate(which)[order]


def scan_licenses(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document with the licences that its whole text states.

    Added are n_words, n_base (places of the three phrases), first_word and last_word (their
    least and greatest start, counted from 0), base_labels and labels (distinct, sorted,
    comma-joined; labels has those of the rules too) and score, the greatest confidence of a
    detection, 1 with a phrase and 0 without any. A null text has no words and no labels.
    """
    results = (
        "n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    names = list(PHRASES.values())

    def scan(part: pa.RecordBatch) -> list[pa.Array]:
        raw, offsets = text_bytes(part.column(text))
        words = find_words(raw, offsets, LETTER_WORDS)
        at, which = _phrase_places(words)
        bounds = np.searchsorted(at, words.first)
        gate = np.zeros(1 << 16, bool)
        gate_words = _hashes(GATE)
        gate[gate_words & np.uint64(0xFFFF)] = True
        near = np.flatnonzero(gate[words.hashes & np.uint64(0xFFFF)])
        near = near[np.isin(words.hashes[near], gate_words)]
        searched = set((np.searchsorted(words.first, near, side="right") - 1).tolist())
        rows = []
        for i in range(part.num_rows):
            low, high = bounds[i], bounds[i + 1]
            base = {names[j] for j in which[low:high]}
            found = []
            if i in searched:
                body = raw[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
                found = detections(" ".join(_WORD.findall(body.translate(_LOWER))))
            places = at[low:high] - words.first[i]
            rows.append(
                (
                    len(places),
                    int(places[0]) if len(places) else None,
                    int(places[-1]) if len(places) else None,
                    ",".join(sorted(base)),
                    ",".join(sorted(base | {label for _, _, label, _ in found})),
                    1.0 if base else max((c for *_, c in found), default=0.0),
                )
            )
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return [
            pa.array(words.counts(), pa.int64()),
            *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)),
        ]

    return add_text_columns(docs, text, keep, results, scan)


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
