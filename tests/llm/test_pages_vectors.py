"""Pages, urls, archives and vectors on small tables made up for the tests."""

import hashlib
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableflow.llm.main_text import extract_main_text, main_text
from tableflow.llm.nearest import nearest_vectors
from tableflow.llm.url_filters import judge_urls
from tableflow.llm.warc import read_archives, write_pages

LONG = "The first long paragraph, with commas, and stops. It goes on and on."
P = f"<p>{LONG}</p>"


@pytest.mark.parametrize(
    "page, expected",
    [
        (f"<nav><a>x</a></nav><div><h1>T</h1>{P}{P}</div><div class='sidebar'>{P}</div>", f"T\n{LONG}\n{LONG}"),
        (
            "<article><header><h1>T &amp; x</h1></header><p>Hello <span class='ad'>buy</span> big\n <b>world</b>."
            f"<p>b<br>c<div class=comments>{P}</div><ul><li>q<li>r</ul></article><aside>z</aside><footer>f</footer>",
            "T & x\nHello big world.\nb c\nq\nr",
        ),
        ("<article><p>A<form><input>z</form><script>'</p>'</script>B</article>", "A\nB"),
        ("plain text", "plain text"),
        ("<p>unclosed <b>bold", "unclosed bold"),
        ("<div class='cookie-notice'>We use cookies.</div>", ""),
        ("", ""),
    ],
)
def test_main_text(page, expected):
    assert main_text(page) == expected


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, "u", "<p>a</p>"), (2, "u", "<p>a</p>")], "page_id long, url string, html string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "a", "a"]
    assert extract_main_text(pages.where("false")).collect() == []


def test_hostile_markup_takes_linear_time():
    assert main_text('<p a="' * 50_000)
    assert main_text("<div>" * 50_000 + "x") == "x"


@pytest.mark.parametrize("size", [10, 10_000, 200_000])
def test_attribute_values_of_any_length_stay_out_of_the_text(size):
    value = ("<svg> a > b </svg> it's " * (size // 24 + 1))[:size]
    page = f'<article><p>One <img src="data:image/svg+xml;utf8,{value}"> two.</p><p title=\'>"\'>Three</p></article>'
    assert main_text(page) == "One two.\nThree"


@pytest.mark.parametrize("tag", ["<div>", "<section><p>", "<ul><li>", "<span>"])
def test_text_at_every_level_of_a_deep_page(tag):
    assert main_text(f"{tag}x" * 50_000).replace("\n", "") == "x" * 50_000


def test_a_quote_that_is_never_closed():
    assert main_text('<p>One</p><p title="a>Two</p><p>Three</p>') == "One\nTwo\nThree"


def test_url_rules(spark):
    rows = [
        ("http://A.Example.NET/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.example.net/de/", "a.example.net", "/de/", "net/", "block"),
        ("x://example.com/de/7#top", "example.com", "/de/7", "example.com/de/", "block"),
        ("x://notexample.com/de/7", "notexample.com", "/de/7", None, "allow"),
        ("x://w.org/fr/", "w.org", "/fr/", "org/fr/", "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    # Many blocked pages, so that their host's page without a path is judged by them.
    rows += [("http://bad.net/x/1", "bad.net", "/x/1", "net/", "block")] * 60
    rows += [("http://bad.net", "bad.net", "", None, "block")]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string")
    got = judge_urls(pages).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(tuple(r) for r in got) == [(i, *r[1:]) for i, r in enumerate(rows)]
    assert judge_urls(pages.where("false")).collect() == []


def test_pages_without_a_rule_do_not_clear_their_template(spark):
    urls = ["http://shop.net"] * 300 + ["http://shop.net/"] * 200
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"block"}


def test_deep_branches_are_judged_apart(spark):
    urls = [f"http://x.com/a/b/{branch}/{i}" for branch in ("ads", "news") for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, (("x.com", "/a/b/ads/", "block"),)).collect()
    assert {r.page_id: r.verdict for r in got} == {i: "block" if i < 40 else "allow" for i in range(80)}


def test_templates_equal_a_plain_count(spark):
    pick = random.Random(5)
    paths = ["/".join(pick.choices(["a", "b", "c", "", "x7", "x8"], [50, 30, 1, 5, 5, 5], k=pick.randint(0, 6))) for _ in range(900)]
    paths += [f"item/slug-{chr(97 + i % 26)}{chr(97 + i // 26)}/edit" for i in range(300)] + ["t/" * 1000] * 12 + ["u/" * 3000] * 5
    split = [[re.sub(r"\d+", "*", s) for s in path.split("/") if s] for path in paths]
    reached = Counter(depth for segments in split for depth in range(len(segments)))
    held = Counter((depth, s) for segments in split for depth, s in enumerate(segments))
    expected = [
        "/" + "/".join(
            s if held[depth, s] >= reached[depth] / 100 else "*"
            for depth, s in enumerate(segments)
            if depth < 2 or reached[depth] >= 10
        )
        for segments in split
    ]
    pages = spark.createDataFrame([(i, f"http://h.com/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    got = {r.page_id: r.template for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(expected))
    assert "/item/*/edit" in expected


def test_archives_round_trip(spark):
    body = "ä<p>" * 400
    rows = [(1, "http://a/", body), (2, "http://b\n/", body), (3, None, body), (4, "u", "short\r\n\r\n"), (5, "u", "short\r\n\r\n"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    work = tempfile.mkdtemp(prefix="warc-")
    write_pages(pages, f"{work}/archives", work)
    records = read_archives(spark, f"{work}/archives")
    got = {int(r.record_id.rpartition(":")[2]): r for r in records.collect()}
    for key, url, page in rows:
        payload = (page or "").encode()
        r = got[key]
        assert r.payload_digest == hashlib.sha1(payload).hexdigest()
        assert r.http_length == len(payload)
        assert r.url == (url and url.replace("\n", "%0A"))
        assert r.record_type == ("revisit" if key in (1, 2) else "response")
        assert r.refers_to == ("urn:page:3" if key in (1, 2) else None)
        assert r.payload == (None if key in (1, 2) else payload)
    assert records.where("record_type = 'revisit'").count() == 2
    assert records.where("record_type = 'response' and url = 'u'").count() == 3
    assert records.where("url = 'u' and http_length = 0").count() == 1
    assert read_archives(spark, f"{work}/archives", payload=False).where("payload is not null").isEmpty()


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_nearest_vectors_equal_brute_force(spark, scale):
    random = np.random.default_rng(1)
    vectors = [(random.integers(-3, 4, 4) * scale / 7).tolist() for _ in range(300)]
    rows = [*enumerate(vectors), (300, None), (400, [1.0, None, 2.0, 3.0]), (500, [float("nan")] * 4), (600, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    whole = np.floor(np.array(vectors) * 1024).astype(int).astype(object)
    expected = []
    for q in range(0, 300, 100):
        scores = whole @ whole[q]
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    got = nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted(tuple(r) for r in got) == expected
    assert nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert nearest_vectors(table.where("false"), F.lit(True)).collect() == []
