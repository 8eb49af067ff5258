import tracemalloc

from reelhouse.llm.html_text import Page, extract_text

PLAIN = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href=x>One</a><li>Two</ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><aside>Side</aside>
<article class="post-17"><h1>A&amp;B</h1><p>First <b>bo</b>ld&nbsp;text,<br>next
line &eacute; &#128578;.<p>Second a &lt; b<div class="ad">Buy</div><form><input>Send</form>
<table><tr><td>cell</td></tr></table><div id="comments"><p>Nice post, thanks for it, really very long comment</p></div></article>
<footer>&copy; us</footer></body></html>"""
TEXT = "A&B First bold text, next line é 🙂. Second a < b cell"


def test_article_without_page_furniture():
    assert Page(PLAIN).text(None) == TEXT
    assert Page("just text").text(None) == "just text"
    assert Page("<p>a<p>b</div></span><b>c").text(None) == "a b c"
    assert Page("<script>never closed <p>x</p>").text(None) == ""


def test_wrappers_named_like_furniture_keep_their_article():
    story, side = "<h1>Title</h1><p>" + "Long running text. " * 9 + "</p>", "<div class='sidebar'><p>Side</p></div><nav>Menu</nav>"
    text = "Title " + " ".join(["Long running text."] * 9)
    for name in ("layout has-sidebar", "no-sidebar", "with-menu"):
        assert Page(f"<body><div class='{name}'><article>{story}</article>{side}</div></body>").text(None) == text
        assert Page(f"<body><div class='{name}'><div class='text'>{story}</div>{side}</div><p>Us</p></body>").text(None) == text
    assert Page(f"<body><form id=f><main>{story}</main>{side}</form></body>").text(None) == text
    assert Page(f"<body><form id=f><div>{story}</div>{side}</form></body>").text(None) == text
    reply = "<article><p>" + "A much longer reply. " * 30 + "</p></article>"
    assert Page(f"<body><article>{story}</article><div id='comments'>{reply}</div></body>").text(None) == text
    assert Page(f"<body><div>{story}<div class='ad'>{'Buy this now. ' * 30}</div></div></body>").text(None) == text


def test_headline_and_lead_outside_the_longest_part():
    parts = "<h1>Title</h1><p>Lead</p><div class='body'><p>" + "long text " * 99 + "</p></div><div class='end'><p>The end</p></div>"
    text = "Title Lead " + "long text " * 99 + "The end"
    for tag in ("article", "main", "div"):
        page = Page(f"<body><{tag}>{parts}</{tag}><div class='extra'><p>More</p></div></body>")
        assert page.text(None) == page.text(page.best()[0]) == text


def test_hosts_elect_a_container(spark):
    story = lambda i, main, side: (f"<html><body><div class='story n{i}'><p>{main}</p></div>"
                                   f"<div class='extra'><p>{side}</p></div></body></html>")
    pages = [(i, "http://News.example/a", story(i, "long running text " * 9, "short")) for i in range(5)]
    pages += [(5, "http://news.example:80/b", story(5, "brief", "this odd page has more text here " * 9))]
    pages += [(6, "http://other.example", PLAIN), (7, None, None), (8, "", ""), (6, "http://other.example", PLAIN)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as host", "'x' as text")
    rows = extract_text(df).collect()
    assert len(rows) == len(pages)
    got = {r.page_id: r.text for r in rows}
    assert got[5] == "brief"
    assert got[6] == TEXT
    assert got[7] == got[8] == ""
    assert extract_text(df.limit(0)).count() == 0


def test_classes_with_slashes():
    page = Page('<div class="w-1/2"><main class="w-1/2"><p>The story</p></main><div>Other</div></div>')
    assert page.text(None) == page.text(page.best()[0]) == "The story"


def test_many_unclosed_elements_take_little_memory():
    source = "<div class='box'>" * 100_000 + "<p>Some text" + "</p></span>" * 10_000
    tracemalloc.start()
    try:
        assert Page(source).text(None) == "Some text"
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
