import pytest

from tokenlake.llm.page_text import common_lines, extract_text, page_lines

PAGE = '<html><head><title>T</title></head><body><nav>Home</nav><div>Welcome to Site</div>{}<div>All rights reserved</div></body></html>'


def test_common_lines():
    assert common_lines(list("abcd"), list("xbyd")) == {1, 3}
    assert common_lines(list("abab"), list("ba")) in ({0}, {1})
    assert common_lines([], ["a"]) == set()


def test_blocks_references_and_frames():
    page = "<script>x='</p>'</script><article><header><h1>A&amp;B</h1></header><p>one <b>t</b>wo<br>three<p> four\n\tfive<div class='user-comments'><p>no<div>no</div></div><p>&eacute;nd</article>"
    assert [x for x, _ in page_lines(page)] == ["A&B", "one two three", "four five", "énd"]


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<article><p class='notice'>Cookies<p>First para<p>Second para</article>", ["First para", "Second para"]),
        ("<article><ul><li class=ad>Buy<li>One<ul><li>Two</ul><li>Three</ul>End</article>", ["One", "Two", "Three", "End"]),
        ("<article><h1 class='article-header'>Title</h1><div class='share-price'>Up 3 %</div><div class='ad-slot'>Buy</div></article>", ["Title", "Up 3 %"]),
        ("<div class='site-header'>Site</div><table><tr><td class='menu'>Home<td>Text<tr><td>More</table>", ["Text", "More"]),
        ("<p><b>Bold <p>next</b> line</div><span class=ad>Buy</span> end", ["Bold", "next line", "end"]),
        ("<nav><p>Menu<div>deep</nav><p>Text", ["Text"]),
    ],
)
def test_elements_end_as_in_html(html, lines):
    assert [x for x, _ in page_lines(html)] == lines


def test_lines_shared_with_the_nearest_page_go(spark):
    rows = [
        (1, "http://a.org/x/1", PAGE.format("<p>First text")),
        (2, "http://a.org/x/2", PAGE.format("<p>Second text")),
        (3, "http://b.org/x", PAGE.format("<p>Alone")),
        (4, "http://a.org/y?q", PAGE.format("<article>Same</article>")),
        (5, "http://a.org/y", PAGE.format("<article>Same</article>")),
        (6, None, None),
        (7, "not a url", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[4] == got[5] == "Same" and got[6] == got[7] == ""
    assert got[3] == "Welcome to Site Alone All rights reserved"
    assert got[1] == "First text" and got[2] == "Second text"
    assert extract_text(pages.limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    texts = ["One", "One", "Two", "Two", "Two", "One"]
    rows = [(i, f"http://a.org/{i}", PAGE.format(f"<p>{t} text")) for i, t in enumerate(texts)]
    rows += [(i, "http://b.org/x", PAGE.format("<p>Repeated")) for i in (10, 11)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [got[i] for i in range(6)] == [f"{t} text" for t in texts]
    assert got[10] == got[11] == "Welcome to Site Repeated All rights reserved"
