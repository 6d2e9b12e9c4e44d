import pytest

from cellcast.llm.page_text import extract_text, page_elements

SCHEMA = "page_id long, url string, html string"


def texts(spark, pages, **settings):
    found = extract_text(spark.createDataFrame(pages, SCHEMA).repartition(3), **settings).collect()
    return {r.page_id: r.text for r in found}


def test_elements_that_recur_on_a_site_are_removed(spark):
    def page(i, text):
        return (
            f"<html><body><div class=top><a href=/{i}>Entry {i}</a><a href=/x>Other {i}</a></div>"
            f"<div><p>Join our club, {'today' if i % 2 else 'now'}!</p><div><h1>Story {i}</h1><p>{text}</p></div></div></body></html>"
        )

    stories = {i: f"Something quite new happened in town number {i}." for i in range(12)}
    pages = [(i, f"https://site.example/{i}", page(i, t)) for i, t in stories.items()]
    # The same page many times is no template, and one page alone shows none.
    copies = [(100 + i, "https://copies.example/", page(0, stories[0])) for i in range(9)]
    found = texts(spark, pages + copies + [(200, "https://alone.example/", page(3, stories[3]))])
    assert {i: found[i] for i in stories} == {i: f"Story {i} {t}" for i, t in stories.items()}
    assert {found[100 + i] for i in range(9)} == {f"Entry 0Other 0 Join our club, now! Story 0 {stories[0]}"}
    assert found[200].startswith("Entry 3")


def test_paragraphs_that_articles_share_stay(spark):
    pages = [(i, "https://a.example/", f"<nav>Menu</nav><article><h1>No {i}</h1><p>A shared passage.</p></article>") for i in range(8)]
    assert texts(spark, pages) == {i: f"No {i} A shared passage." for i in range(8)}


@pytest.mark.parametrize("html, text", [
    ("<article><header><h1>Title</h1></header><p>One<b>two</b><br>three &amp; four&nbsp;&#8364;</p></article>", "Title Onetwo three & four\xa0€"),
    ("<header>Site</header><main><p>a\n \t b</p><aside>More</aside><form>Name <input></form>c</main><footer>f</footer>", "a b c"),
    ("<p><b>Open<br><p>tags <li>one<li>two</div></p> end", "Open tags one two end"),
    ('<div class="cookie-bar">Accept</div><div id="comments"><p>First!</p></div><p class="no-sidebar">Text</p>', "Text"),
    ("<title>T</title><script>var a='<p>x</p>';</script><style>p{}</style><!-- note --><p>shown</p><p hidden>not</p>", "shown"),
    ("plain text, 1 < 2", "plain text, 1 < 2"),
    ("<div><p>cut off in the middle of <a hre", "cut off in the middle of"),
])
def test_markup(spark, html, text):
    assert texts(spark, [(1, None, html)]) == {1: text}


def test_odd_pages(spark):
    long = "<p>" + "word " * 200_000 + "</p>" + "<i>" * 20_000 + "end"
    rows = [(1, None, None), (2, "https://a.example/", ""), (2, "https://a.example/", ""), (None, "no address", "<p>x</p>"), (3, "https://a.example/", long)]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'old' as text", "7 as host", "8 as row", "9 as deleted")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "host", "row", "deleted", "text", "n_chars"]
    rows = found.collect()
    assert sorted((r.page_id or 0, r.n_chars, r.host) for r in rows) == [(0, 1, 7), (1, 0, 7), (2, 0, 7), (2, 0, 7), (3, 1_000_003, 7)]
    assert extract_text(pages.where("false")).count() == 0


def test_deeply_nested_pages_take_no_recursion():
    page = page_elements("<div>" * 50_000 + "deep")
    assert page.blocks == ["deep"]
