import time

from footfall.llm.page_text import extract_pages, visible_text


def test_layout():
    page = """<title>no</title><body><h1>Head  line</h1>Intro <b>bold</b>text<p>one<p>two<br>three
<ul><li>a<li>b<ul><li>c</ul><li>d</ul><ol start=3><li>x<li>y</ol>
<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3<tr><td colspan=2>wide<td>z</table><pre>  a
    b</pre><p>A &amp; B<div>end</div>"""
    assert visible_text(page).split("\n") == [
        "Head line", "", "Intro boldtext", "", "one", "", "two", "three", "", "- a", "- b", "  - c", "- d", "", "3. x", "4. y", "",
        "Name       Qty", "apple pie  3", "wide            z", "", "  a", "    b", "", "A & B", "", "end",
    ]


def test_what_a_page_hides_is_left_out():
    page = """<head><style>p{}</style></head><p>seen</p><script>var a = "</p>";</script><div hidden>no <b>no</b></div>
<div style="display: none">no</div><noscript>no</noscript><!-- no --><template>no</template>also"""
    assert visible_text(page) == "seen\n\nalso"


def test_all_that_a_page_shows_is_kept():
    assert visible_text("<head><title>x</title>Hello world<p>more") == "Hello world\n\nmore"
    assert visible_text("<div style='visibility: hidden'>no <b style='visibility:visible'>yes</b> no<ul><li>no</ul></div>") == "yes"
    assert visible_text("<svg><title>no</title><text>label</text></svg>") == "label"
    assert visible_text("<table><tr><td>a</td></tr><td>b</td></table>") == "a\nb"


def test_cells_keep_their_lines():
    page = """<table><tr><td><p>one<p>two<ul><li>x<li>y</ul><td>right<br>below<tr><td>z
<td><table><tr><td>in<td>ner<tr><td>table</table></table>"""
    assert visible_text(page).split("\n") == ["one  right", "     below", "two", "", "- x", "- y", "z    in     ner", "     table"]


def test_deep_nesting_takes_time_in_proportion():
    for page in ("<div>" * 50_000 + "deep", "<table><tr><td>" + "<b>" * 50_000 + "deep", "<span>" * 50_000 + "deep" + "</i>" * 50_000):
        begun = time.process_time()
        assert visible_text(page) == "deep"
        assert time.process_time() - begun < 8


def test_broken_pages_do_not_fail():
    assert visible_text("<td>a</table></p></li>b<tr>c").replace(" ", "") == "abc"
    assert visible_text("<table><form><tr><td>a<td>b</form></table>") == "a  b"
    assert visible_text("<div>" * 5000 + "deep") == "deep"
    for page in ("<", "</", "<table><table><tr>x", "<p", "&#0;&bad;", "<li><td><tr><p>"):
        assert isinstance(visible_text(page), str)


def test_tables(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (2, None, "x"), (2, "", "x")], "page_id long, html string, text string")
    assert sorted(tuple(r) for r in extract_pages(pages).collect()) == [(1, "a"), (2, ""), (2, "")]
    assert extract_pages(pages.limit(0)).count() == 0
