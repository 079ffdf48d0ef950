"""Line deduplication over several batches, against a plain Python version."""

from __future__ import annotations

import re

from tableflow.llm import lines

LONG = "This line is long enough"


def drop_lines(batches):
    """Expected rows: ids hold a key from their batch on, the smallest id of a batch first."""
    known: set[str] = set()
    out = []
    for rows in batches:
        holder: dict[str, object] = {}
        for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
            for line in (text or "").split("\n"):
                holder.setdefault(key(line), doc)
        for doc, text in rows:
            all_lines = (text or "").split("\n")
            left = [
                x
                for x in all_lines
                if len(key(x)) < 10 or (key(x) not in known and holder[key(x)] == doc)
            ]
            out.append((doc, len(all_lines), len(all_lines) - len(left), "\n".join(left)))
        known |= set(holder)
    return out


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def rows_of(frame):
    return [(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in frame.collect()]


def ordered(rows):
    return sorted(rows, key=repr)


def test_batches_agree_with_plain_python_across_merged_runs(spark, tmp_path):
    shared = [f"A sentence that batches share, number {i}" for i in range(12)]
    batches = [
        [
            (1, f"{LONG}\n{shared[0]}\nshort\n{LONG}"),
            (2, f"  {LONG.upper()}\t\r\n{shared[1]}\n\nshort"),
            (2, f"  {LONG.upper()}\t\r\n{shared[1]}\n\nshort"),
            (3, None),
            (4, ""),
            (None, f"{shared[1]}\n{shared[2]}"),
        ],
        [(10, "\n".join(shared[:4])), (9, "\n".join(shared[2:6])), (11, "É" * 9 + "\n" + "É" * 10)],
        [(20, "\n".join([*shared, "É" * 10, "é" * 10]))],
        [(30, "\n".join(shared * 300)), (31, f"{LONG}\nnew words only here")],
        [(40, "new words only here\nand these are new")],
    ]
    folder = f"{tmp_path}/runs"
    found = []
    for rows in batches:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found.append(lines.drop_known_lines(docs, folder))
    assert [(r.first, r.last) for r in lines.live_runs(spark, folder)] == [(0, 2), (3, 3), (4, 4)]
    got = [row for frame in found for row in rows_of(frame)]
    assert ordered(got) == ordered(drop_lines(batches))


def test_runs_are_found_again_by_a_session_that_does_not_know_them(spark, tmp_path):
    folder = f"{tmp_path}/runs"
    docs = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    assert rows_of(lines.drop_known_lines(docs, folder)) == [(1, 1, 0, LONG)]
    for table in spark.catalog.listTables():
        if table.name.startswith("lines_"):
            spark.sql(f"DROP TABLE {table.name}")
    again = spark.createDataFrame([(0, f"{LONG}\nok")], "doc_id long, text string")
    assert rows_of(lines.drop_known_lines(again, folder)) == [(0, 2, 1, "ok")]


def test_other_columns_keep_their_names_and_text_ids_work(spark, tmp_path):
    rows = [("b", LONG, 7, "x"), ("a", LONG, 8, "y")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, _h int, n_lines string")
    keep = ("doc_id", "_h", "n_lines")
    found = lines.drop_known_lines(docs, f"{tmp_path}/runs", keep)
    assert found.columns == ["doc_id", "_h", "n_lines", "n_dropped", "kept_text"]
    assert sorted(map(tuple, found.collect())) == [("a", 8, 1, 0, LONG), ("b", 7, 1, 1, "")]


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for batch in lines.in_id_order(docs):
        assert rows_of(lines.drop_known_lines(batch, f"{tmp_path}/runs")) == []


def test_batches_by_id_hold_every_row_once(spark):
    rows = [(i % 50,) for i in range(200)] + [(None,)]
    parts = lines.in_id_order(spark.createDataFrame(rows, "doc_id long"))
    found = [[r.doc_id for r in part.collect()] for part in parts]
    assert sorted(x for part in found for x in part if x is not None) == sorted(r[0] for r in rows[:-1])
    assert found[-1].count(None) == 1
    assert max(found[0]) < min(found[1])
