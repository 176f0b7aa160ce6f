"""Archives and page texts."""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode

from textcite.llm import site_style_tree, warc_files

PAGES = "page_id long, url string, html string, payload string, host string"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x", "y") for i, url, html in rows], PAGES)


def test_archives_give_every_page_back(spark, scratch_dir):
    texts = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<p>é</p>", "b"]
    rows = [(i * 7 % 8, f"http://a.example/{i}" if i else None, t) for i, t in enumerate(texts)]
    out = f"{scratch_dir}/out"
    warc_files.write_archives(pages(spark, rows), out)
    warc_files.normalise_archives(spark, out)
    found = {r.page_id: r for r in warc_files.read_archives(spark, out).collect()}
    by_text = {}
    for i, _, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        first = by_text.setdefault(data, i)
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert first != i or bytes(row.payload) == data
    warc_files.write_archives(pages(spark, rows).limit(0), f"{scratch_dir}/none")
    warc_files.normalise_archives(spark, f"{scratch_dir}/none")
    assert warc_files.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_small_payloads_are_never_revisits(spark, scratch_dir):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (None, "u", "abc")]
    warc_files.write_archives(pages(spark, rows), f"{scratch_dir}/out", least_bytes=3)
    warc_files.normalise_archives(spark, f"{scratch_dir}/out")
    found = warc_files.read_archives(spark, f"{scratch_dir}/out").collect()
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in found) == [(0, 3), (1, 0), (2, 0), (3, 0), (4, 3)]


def test_streams_of_many_members_are_inflated_whole():
    records = [warc_files.record(i, "u", bytes([65 + i]) * i * 1000, None, False, "2024-01-01T00:00:00Z") for i in range(9)]
    packed = b"".join(zlib.compress(r, 6, wbits=31) for r in records)
    pieces = (packed[at : at + 7] for at in range(0, len(packed), 7))
    assert list(warc_files.split_records(warc_files.inflate(pieces))) == records


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy</div><div id=cookie-notice>We use cookies</div>%s
<aside>Side</aside><form><p>Mail</form><section class="comments"><article>Me too</article></section><footer>&copy; x</footer></body></html>"""


def test_main_text_is_the_article():
    article = "<article><h1>A &amp; B&am</h1><p><b>One\n two<br>three<i>!</i><p>&lt;four&gt;&nbsp; five<ul><li>a<li>b</ul><div class=share>Share</div>end"
    assert site_style_tree.main_text(PAGE % article) == "A & B&am\nOne two three!\n<four> five\na\nb\nend"
    assert site_style_tree.main_text(PAGE % "<div><p>No article</div>") == "No article"
    assert site_style_tree.main_text("") == "" == site_style_tree.main_text("<p>")


def test_branches_alike_on_all_pages_of_a_site_are_left_out(spark):
    def html(i):
        return f"<body><div class=x>Same on all pages</div><div class=y><p>Text {i}</p><p>Always</p></div>"

    rows = [(i, f"http://A.example/{i}", html(i)) for i in range(12)] + [(50, "http://b.example/", html(50)), (51, None, None), (52, "x", "")]
    found = {r.page_id: r.text for r in site_style_tree.extract_text(pages(spark, rows)).collect()}
    assert [found[i] for i in range(12)] == [f"Text {i}\nAlways" for i in range(12)]
    assert found[50] == "Same on all pages\nText 50\nAlways"
    assert found[51] == found[52] == ""
    assert site_style_tree.extract_text(pages(spark, rows).limit(0)).count() == 0


def test_articles_stay_when_all_pages_are_copies(spark):
    rows = [(i, "http://a.example/", PAGE % "<article><h1>A</h1><p>B") for i in range(20)]
    assert {r.text for r in site_style_tree.extract_text(pages(spark, rows)).collect()} == {"A\nB"}


def test_classes_that_only_contain_a_side_word_leave_no_text_out():
    page = '<body class="has-sidebar no-comments"><main role=main class=search><article class="post category-social">%s</article></main>'
    assert site_style_tree.main_text(page % "<p>A<div class='entry share-wide'>B</div><div class='share'>C</div>") == "A\nB"
    assert site_style_tree.main_text("<body class=login><div class='text with-footer'>A</div><div id=ad-2 class=wide>B</div>") == "A"


def test_copies_of_a_page_do_not_make_its_text_template(spark):
    def html(i):
        return f"<body><div class=x>Menu</div><div class=y><p>Text {i}</p></div>"

    many = [(i, "http://a.example/", html(max(0, i - 90))) for i in range(100)]
    few = [(i, "http://b.example/", html(i % 4)) for i in range(100, 120)]
    found = {r.page_id: r.text for r in site_style_tree.extract_text(pages(spark, many + few)).collect()}
    assert [found[i] for i in range(100)] == [f"Text {max(0, i - 90)}" for i in range(100)]
    assert [found[i] for i in range(100, 120)] == [f"Menu\nText {i % 4}" for i in range(100, 120)]


def test_pages_in_a_form_and_teasers_beside_the_article():
    assert site_style_tree.main_text("<body><form id=f><div><h1>A</h1><p>B</div></form><form><p>Mail</form>") == "A\nB"
    page = "<body><div class='header-nav-bar'>Menu</div><div><p>A</div><ul class=comment-list><li>Me too</ul><div class=site-footer>x</div>"
    assert site_style_tree.main_text(page) == "A"
    teasers = "<article><h2>Next</h2><p>Read on</article>"
    assert site_style_tree.main_text(f"<body>{teasers}<article><h1>A</h1><p>B</article>{teasers}") == "A\nB"
    assert site_style_tree.main_text("<body><article><p>A</article><article><p>B</article>") == "A\nB"


def test_menus_and_footers_are_measured_as_template(spark):
    html = "<body><nav class=n><p>Home</nav><div class=y><p>Text %d</p></div><footer>About us</footer>"
    rows = [(i, f"http://a.example/{i}", html % i) for i in range(9)]
    found = site_style_tree.template_branches(pages(spark, rows).selectExpr("'a' host", "html")).collect()
    assert [sorted(path.rpartition("/")[2] for path in r.paths) for r in found] == [["footer.", "nav.n"]]
