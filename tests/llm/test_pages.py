import pytest

from areapanel.llm.pages import MIN_PAGES, extract_text, from_outline, match, outline, parse

SCHEMA = "page_id long, url string, html string, text string"


def page(i, body):
    """A page made up for the test; its layout names nothing, so only the template can be told by comparison."""
    return (
        f"<html><head><title>T{i}</title><script>var a='</p>';</script></head><body><div><span>Daily News</span></div>"
        f"<div><h1>Story {i}</h1>{body}</div><div>Write to the editor</div></body></html>"
    )


def read(spark, rows):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_constant_blocks_of_a_host_are_template(spark):
    rows = [(i, f"https://a.example/{i}", page(i, f"<p>First {i}.<p>Second\n {i} &amp; more"), "old") for i in range(MIN_PAGES + 3)]
    rows.append((99, "https://b.example/1", page(99, "<p>Alone"), "old"))
    found = read(spark, rows)
    assert found[3] == "Story 3\n\nFirst 3.\n\nSecond 3 & more"
    assert found[99] == "Daily News\n\nStory 99\n\nAlone\n\nWrite to the editor"  # nothing to compare with


@pytest.mark.parametrize("thin", [page(99, ""), "<p>Not found", "<nav>Menu</nav>", "<div><span>Daily News</span></div><div>Write to the editor</div>"])
def test_a_thin_page_leaves_its_hosts_template(spark, thin):
    rows = [(i, f"https://a.example/{i}", page(i, f"<p>First {i}<p>Second {i}"), None) for i in range(12)]
    assert read(spark, [*rows, (99, "https://a.example/99", thin, None)])[3] == "Story 3\n\nFirst 3\n\nSecond 3"


def test_versions_of_one_article_do_not_make_it_template(spark):
    story = "<p>" + "A long paragraph that all versions have. " * 20
    rows = [(i, f"https://a.example/{i}", page(1, f"{story}<p>Printed at {i}"), None) for i in range(12)]
    assert "A long paragraph" in read(spark, rows)[3]


def test_elements_outside_the_article_are_left_out(spark):
    html = (
        "<header class='masthead'>Site</header><nav><ul><li>Menu</ul></nav><!-- x --><div class='ad'>Buy <p>now</p></div>"
        "<article><h1>Title</h1><p><b>One<br>two<p>Three &lt;4&gt;</article><div id='comments'><p>Nice</p></div><form>Mail</form><footer>End"
    )
    assert read(spark, [(1, None, html, None)])[1] == "Title\n\nOne two\n\nThree <4>"


@pytest.mark.parametrize("html", [
    "<html class='no-sidebar'><body class='right-sidebar search'><p>One two</p></body></html>",
    "<main class='hidden'><article class='post comments-open comments'><p>One two</p></article></main>",
    "<p>One<br class='hidden'>two</p>",
    "<p>One<img class='share'> two</p>",
    "<div class='hidden-xs'>One two</div>",
])
def test_names_that_tell_about_the_page_leave_its_text(spark, html):
    assert read(spark, [(1, None, html, None)])[1] == "One two"


def test_copies_do_not_make_an_article_template(spark):
    rows = [(i, f"https://a.example/{i}", page(1, "<p>Same text<p>on many pages<p>of a host<p>again"), "old") for i in range(30)]
    assert "Same text\n\non many pages" in read(spark, rows)[7]


def test_odd_pages(spark):
    rows = [(1, "https://a.example/", None, None), (2, None, "", None), (3, "x", "<<p <b>a</x></p>&#0;&bogus;", None), (None, "https://a.example/", "plain", None)]
    rows += [(5, "https://a.example/", "<p>word " * 20_000, None)] * 2
    found = read(spark, rows)
    assert found[1] == found[2] == "" and found[None] == "plain"
    assert found[5].count("word") == 20_000
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_simple_tree_matching_keeps_order():
    def tree(html):
        return from_outline(*zip(*outline(parse(html))))

    left = tree("<div><p>a</div><section><p>b<p>c</section><div><p>d</div>")
    size, equal = match(left, tree("<section><p>c<p>b</section><div><p>d</div><section>x</section>"))
    assert (size, len(equal)) == (1 + 4 + 3, 3)
    assert match(left, tree("<main>a</main>")) == (1, [])


def test_deep_and_wide_pages(spark):
    deep = ["<div>" * 1500 + f"<p>Story number {i} about something</p>" for i in range(8)]
    wide = ["".join(f"<div><div>Part {j} of {i if j == 1000 else 0}</div></div>" for j in range(2000)) for i in range(8)]
    rows = [(f"https://{host}.example/{i}", html) for host, pages in (("deep", deep), ("wide", wide)) for i, html in enumerate(pages)]
    found = {r.url: r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert all(f"Story number {i} about something" in found[f"https://deep.example/{i}"] for i in range(8))
    assert all(f"Part 1000 of {i}" in found[f"https://wide.example/{i}"] for i in range(8))
