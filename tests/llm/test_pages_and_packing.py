"""Web archives, page text and packing."""

import hashlib
import io
import time
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quiver.llm import jobs, packing, simhash_groups, web_archives
from quiver.llm.page_text import extract_text, main_text

PAGES = "page_id bigint, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    big = "ü" * 600
    rows = [(1, "http://a.example/", big), (2, None, big), (3, "http://a.example/x\ny", "small"), (4, "u", "small"),
            (5, "u", None), (6, "u", ""), (7, "u", big), (None, "u", big), (8, "u", "a\r\n\r\nb" * 300)]
    pages = spark.createDataFrame(rows, PAGES)
    got = web_archives.read_archives(web_archives.write_archives(pages, str(tmp_path))).collect()
    assert len(got) == len(rows)
    for r in got:
        payload = next((h or "") for i, _, h in rows if i == r.page_id).encode()
        revisit = r.page_id in (1, 2)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", b"a" * 50)
        package.writestr("second é", b"b" * 70)
        package.comment = b"a comment"
    assert b"PK\x06\x06" in file.getvalue()
    found = web_archives.members(file, len(file.getvalue()))
    assert [(m.name, m.size) for m in found] == [("first", 50), ("second é", 70)]
    file.seek(web_archives.data_start(file, found[1]))
    assert file.read(70) == b"b" * 70
    with pytest.raises(ValueError, match="no ZIP directory"):
        web_archives.members(io.BytesIO(b"cut"), 3)


def test_archive_job_covers_every_page(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(sf001 + "/pages.parquet").collect()}
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in jobs.web_archive(spark, sf001).collect()}
    assert got == {i: (len(h), hashlib.sha1(h).hexdigest()) for i, h in pages.items()}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><nav><ul><li><a href="/">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article><header><h1>Title &amp; more</h1></header><p><b>One
 two<br>three<i>four</i><p>Five &lt;six&gt;<div class="comments"><p>First!</p></div><form><p>Mail</p></form>
<ul><li>a<li>b</ul></article><footer>&copy; x</footer></body></html>"""


def test_main_text_of_one_page():
    assert main_text(PAGE) == "Title & more\nOne two threefour\nFive <six>\na\nb"
    assert main_text("") == "" and main_text("plain  text") == "plain text"
    assert main_text("<div>a</div><div id=sidebar>b</div>c<!-- open") == "a\nc"


def test_names_of_the_layout_do_not_hide_the_article():
    for name in ("with-sidebar", "sidebar", "widget", "a hidden b", "site-header"):
        assert main_text(f'<div class="{name}"><div><article><p>Text</p></article></div></div>') == "Text"
    assert main_text('<main><div class="elementor-widget"><p>Text</p></div><div class="x widget">No</div></main>') == "Text"
    comments = '<div id="comments"><article class="comment-body"><p>First!</p></article></div>'
    assert main_text(f"<article><p>Text</p>{comments}</article><div class=site_footer>No</div>") == "Text"


def test_code_in_scripts_does_not_swallow_the_page():
    for code in ("for(i=0;i<n;i++){x()}", "if(a<b)t='it", 'x="<p>";y<z&&"', "<!-- a<b"):
        assert main_text(f"<p>One</p><script>{code}</script ><p>Two</p><SCRIPT>1</SCRIPT><p>Three</p>") == "One\nTwo\nThree"
    assert main_text("<style>a<b{}</styles></style>x<title>a <b</title>y<script>never closed<p>z</p>") == "xy"


def test_site_templates_are_removed(spark):
    rows = [(i, f"http://Site.example/{i}", f"<div>Own text {i}</div><div><p>Read our terms</p></div>") for i in range(20)]
    rows += [(i, f"http://other{i}.example/", "<div>x</div><div><p>Read our terms</p></div>") for i in range(20, 23)]
    rows += [(30 + i, f"http://reprint.example/{i}", "<article><p>The same story</p></article>") for i in range(20)]
    rows += [(60, None, None), (61, "no url", "<p>a</p>")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [got[i] for i in (0, 19, 20, 30, 60, 61)] == ["Own text 0", "Own text 19", "x\nRead our terms", "The same story", "", "a"]
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []


def test_a_large_host_has_templates_too(spark):
    box = "<div><p>Read our terms</p></div>"
    story = "<article><div><p>The same story</p></div><ul><li>yes</li><li>{}</li></ul></article>"
    rows = [(i, f"http://hot.example/{i}", f"<article><p>Own text {i}</p>{box if i % 50 == 0 else ''}</article>") for i in range(1000)]
    rows += [(1000 + i, f"http://hot.example/{i}", f"<div>Page {i}</div>{box}") for i in range(3)]
    rows += [(2000 + i, f"http://hot.example/copy{i}", story.format("no")) for i in range(20)]
    rows += [(3000 + i, f"http://hot.example/{i}", f"<article><ul><li>yes</li><li>{i}</li></ul></article>") for i in range(20)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == f"Own text {i}" for i in range(1000)) and got[1002] == "Page 2"
    assert got[2000] == "The same story\nyes\nno" and got[3005] == "yes\n5"


def test_packing_keeps_every_word_and_no_conflict(spark):
    rows = [(i, i * 37 % 190, "hot" if i % 3 else f"s{i}", i % 11 if i % 2 else None) for i in range(400)]
    rows += [(1000, 1050, None, 5), (1001, 0, "hot", 5), (1002, None, None, None), (None, 30, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, size int, source string, cluster bigint")
    bins = packing.pack_documents(docs, F.col("size"), F.col("cluster"), capacity=200, per_source=2).collect()
    known = {r[0]: r for r in rows}
    packed = Counter()
    for b in bins:
        assert b.n_words == sum(b.lengths) <= 200
        sources = Counter(known[i][2] or "" for i in b.doc_ids)
        clusters = Counter(known[i][3] for i in b.doc_ids if known[i][3] is not None)
        assert max(sources.values()) <= 2 and max(clusters.values(), default=0) <= 1
        for doc_id, start, length in zip(b.doc_ids, b.starts, b.lengths):
            packed[doc_id] += length
            assert start % 200 == 0
    assert packed == Counter({i: n or 0 for i, n, *_ in rows}) and set(packed) == set(known)
    assert len({b.sequence_id for b in bins}) == len(bins)


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    # Made-up texts: 30 copies of one, each with another last word, and 30 different ones.
    same = " ".join(f"w{i}" for i in range(600))
    rows = [(i, f"{same} end{i}", f"s{i}") for i in range(30)]
    rows += [(100 + i, " ".join(f"v{i}x{k}" for k in range(100)), f"t{i}") for i in range(30)] + [(None, "a b", "s"), (200, None, "s")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    groups = {r.doc_id: r.component_id for r in simhash_groups.near_duplicate_groups(docs).collect()}
    assert len({groups[i] for i in range(30)}) < 15
    bins = [r.doc_ids for r in jobs.packed_sequences(spark, str(tmp_path)).collect()]
    assert {i for b in bins for i in b} == {r[0] for r in rows}
    assert all(len({groups[i] for i in b if i is not None and i < 200}) == sum(i is not None and i < 200 for i in b) for b in bins)


def test_a_piece_goes_to_the_tightest_free_bin():
    bins = packing.Bins(per_source=1)
    assert [bins.place(n, s, c, 10) for n, s, c in ((7, 1, 1), (6, 2, 2), (5, 3, 3))] == [0, 1, 2]
    assert bins.place(3, 1, 4, 10) == 1
    assert bins.place(3, 4, 1, 10) == 2


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>x ", '<a "', "</p><div>", "<p>x", "<", "<ul><li>a", '<div class="a">y', "<a \"'>"])
def test_long_odd_pages_take_linear_time(part):
    times = []
    for size in (100_000, 800_000):
        html = part * (size // len(part))
        start = time.process_time()
        main_text(html, (1,))
        times.append(time.process_time() - start)
    assert times[1] < 24 * times[0] + 0.5


def test_formulas_and_pages_whose_text_is_outside_articles():
    formula = "<article><p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be.</p></article>"
    assert main_text(formula) == "Let x be."
    long = "The long text of the page. " * 5
    assert long.strip() in main_text(f"<article>A teaser.</article><div id=content><p>{long}</p></div>")
    assert main_text(f"<div>Other words.</div><article><p>{long}</p></article>") == long.strip()
    assert main_text('<p>One <a title="open>two</a></p><p>three</p>') == "One two\nthree"
