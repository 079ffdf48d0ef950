"""Operators on document texts against brute-force versions, odd rows included."""

from collections import Counter, defaultdict

import pytest

from tableflow.llm import decontamination
from tableflow.llm.components import connected_components
from tableflow.llm.decontamination import find_benchmark_words
from tableflow.llm.licenses import detections, scan_licenses, signature_rules
from tableflow.llm.near_duplicates import near_duplicate_classes, prefix_length
from tableflow.llm.substrings import remove_repeats

from .conftest import SPACE_WORD, letter_words, prose


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string")


def test_repeated_windows_are_removed_exactly(docs, texts):
    words = [SPACE_WORD.findall(t or "") for _, t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for (doc_id, _), w in zip(texts, words, strict=True):
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc_id, len(w), len(gone), kept))
    got = [tuple(r) for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert any(0 < removed < n for _, n, removed, _ in got)


def test_near_duplicates_equal_brute_force(docs, texts):
    grams = {}
    for doc_id, text in texts:
        w = letter_words(text)
        grams[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    expected = {i: i for i in grams}
    for _ in grams:
        for a in grams:
            for b in grams:
                shared = len(grams[a] & grams[b])
                if shared and shared >= 0.8 * len(grams[a] | grams[b]):
                    expected[a] = min(expected[a], expected[b])
    rows = near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == expected
    assert len(rows) == len(texts)
    links = defaultdict(set)
    for r in rows:
        links[r.doc_id].add(r.n_links)
    assert links[11] == links[12] == links[13] == {0}
    assert min(links[0]) >= 2


def test_a_large_group_of_near_copies_is_one_class(spark):
    base = prose(9, 150)
    rows = [(i, " ".join([*base[: i % 140], f"edit{i}", *base[i % 140 + 1 :]])) for i in range(300)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}
    assert {r.doc_id: r.n_links for r in got} == brute_force_links(rows)


def brute_force_links(rows):
    grams = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, w in ((i, letter_words(t)) for i, t in rows)}
    return {
        a: sum(a != b and len(x & y) >= 0.8 * len(x | y) for b, y in grams.items()) for a, x in grams.items()
    }


@pytest.mark.parametrize("block", [1000, 40, 7])
def test_pairs_under_a_crowded_template_find_each_other(spark, block):
    # Letters from one template are alike below the threshold; two of each kind are above it.
    template = prose(21, 150)
    rows = []
    for i in range(120):
        letter = template + prose(100 + i, 25)
        rows += [(2 * i, " ".join(letter)), (2 * i + 1, " ".join([*letter[:-1], "end"]))]
    expected = brute_force_links(rows)
    assert set(expected.values()) == {1}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_classes(table.unionAll(table.where("doc_id = 0")), block_texts=block).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}
    assert {r.doc_id: r.n_links for r in got} == {**expected, 0: 2, 1: 1}


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_links_do_not_depend_on_the_block_size(spark, block):
    base = [prose(300 + i, 60) for i in range(12)]
    rows = [(3 * i + k, " ".join([*words, f"end{k}"])) for i, words in enumerate(base) for k in range(3)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), block_texts=block)
    found = {r.doc_id: (r.class_id, r.n_links) for r in got.collect()}
    assert found == {i: (i - i % 3, n) for i, n in brute_force_links(rows).items()}


def test_prefixes_shorten_until_the_recall_is_reached():
    assert prefix_length(0.99) > prefix_length(0.8) >= prefix_length(0.5)
    assert 1 - (1 - 0.8 ** prefix_length(0.8)) ** 16 >= 0.999


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_benchmark_passages(spark, monkeypatch, broadcast_limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # A filter this full lets many windows through that match nothing.
    monkeypatch.setattr(decontamination, "FILTER_BITS", 1 << 26 if broadcast_limit == "10m" else 1 << 15)
    item, other = prose(11, 40), prose(12, 20)
    rows = [
        (1, " ".join(prose(13, 50) + item[5:25] + prose(14, 9))),
        (1, " ".join(prose(15, 79))),
        (2, " ".join(item[5:17])),
        (3, "Ab, CD! ef"),
        (4, " ".join(item[:15]).upper() + " x " + " ".join(other)),
        (5, None),
        (5, None),
        (6, ""),
        (7, "ab cd ef ab cd ab"),
    ]
    items = [(7, " ".join(item)), (8, "ab cd"), (9, " ".join(item)), (10, " ".join(other)), (11, None)]
    windows = defaultdict(set)
    for i, text in items:
        w = letter_words(text)
        n = min(13, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[j : j + n])].add(i)
    expected = []
    for doc_id, text in rows:
        w, hit, found = letter_words(text), set(), set()
        for window, ids in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j : j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= ids
        expected.append((doc_id, len(w), sorted(hit), sorted(found)))
    got = find_benchmark_words(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_items_without_an_id_name_no_item(spark):
    docs = spark.createDataFrame([(None, "x ab cd")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "ab cd")], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_words(docs, items).collect()] == [(None, 3, [1, 2], [])]


def test_license_statements(spark):
    rows = [
        (1, "Released UNDER the MIT\nLicense. x Apache License, Version 2.0"),
        (2, "GNU Lesser General Public License, version 3"),
        (3, "Ein Haus mit Garten, cc-by nc"),
        (4, "licensed under the mit"),
        (5, None),
        (6, "..."),
    ]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = {r.doc_id: r for r in got}
    assert by_id[1][1:6] == (11, 2, 1, 6, "apache-2,mit")
    assert (by_id[2].base_labels, by_id[2].labels) == ("", "lgpl-3.0")
    assert by_id[3][1:6] == (7, 1, 4, 4, "cc-by-nc")
    assert (by_id[4].labels, by_id[4].n_base, by_id[4].first_word) == ("mit", 0, None)
    for i in (5, 6):
        assert tuple(by_id[i])[1:] == (0, 0, None, None, "", "", 0.0)
    assert len(signature_rules()) > 200
    assert [d[2] for d in detections("licensed under the gnu affero general public license")] == ["agpl"]


def test_short_license_names(spark):
    lines = {
        "This tool is licensed under the GPLv3.": "gpl-3.0",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "SPDX-License-Identifier: GPL-1.0+": "gpl-1.0",
        "Released under the GNU GPL, version 2": "gpl-2.0",
        "GNU General Public License v3": "gpl-3.0",
        "You may copy it under the GPL": "gpl",
        "LGPL-2.1": "lgpl-2.1",
        "LGPLv3+": "lgpl-3.0",
        "SPDX-License-Identifier: LGPL-2.0-or-later": "lgpl-2.0",
        "distributed under the LGPL": "lgpl",
        "AGPL-3.0-only": "agpl-3.0",
        "licensed under the AGPL": "agpl",
        "GFDL-1.3-or-later": "gfdl",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "licensed under MPL 1.1": "mpl-1.1",
        "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
        "available under the EPL v1.0": "epl-1.0",
        "SPDX-License-Identifier: CDDL-1.0": "cddl-1.0",
        "SPDX-License-Identifier: EUPL-1.2": "eupl-1.2",
        "SPDX-License-Identifier: BSL-1.0": "boost-1.0",
        "SPDX-License-Identifier: OFL-1.1": "ofl-1.1",
        "SPDX-License-Identifier: ODbL-1.0": "odbl-1.0",
        "SPDX-License-Identifier: PSF-2.0": "psf-2.0",
        "Licensed under Apache v2.0": "apache-2",
        "The EPL season ended 2-0": "",
    }
    got = scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    found = {r.doc_id: (r.labels, r.score > 0) for r in got.collect()}
    assert found == {i: (label, bool(label)) for i, label in enumerate(lines.values())}


def test_empty_tables_and_clashing_columns(spark, texts):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        remove_repeats(none), near_duplicate_classes(none), scan_licenses(none), find_benchmark_words(none, items)
    ):
        assert result.collect() == []
    rows = [(i, t, "mine", "mine") for i, t in texts[:3]]
    clashing = spark.createDataFrame(rows, "doc_id long, text string, n_words string, extra string")
    kept = ("doc_id", "extra", "n_words")
    for result in (remove_repeats(clashing, kept), find_benchmark_words(clashing, items, kept)):
        assert result.columns.count("n_words") == 1
        assert {(r.extra, r.n_words) for r in result.collect()} == {("mine", 120)}
