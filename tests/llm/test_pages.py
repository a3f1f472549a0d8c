"""Main text of pages made up for the test."""

import time

from flightlake.llm.pages import best_container, extract_text, read_page, text_blocks

SCHEMA = "page_id long, url string, html string, path string"
SHELL = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li>Menu</ul></nav><script>var t="</p><p>x";</script><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies</div><div id="wrap"><div class="post-{n} entry">{text}</div>
<div class="sidebar"><p>{side}</p></div></div><div id="comments"><p>First!</p></div>
<form><p>Mail</p></form><footer>&copy; Site</footer></body></html>"""


def test_hosts_agree_on_the_container(spark):
    pages = [(i, "http://h.example/a", SHELL.format(n=i, text=f"<h1>Head {i}</h1><p>Body  of\n<b>page</b> {i}<br>more &amp; &lt;x&gt;<p>end",
                                                    side="links"), "x") for i in range(5)]
    # On this page a plain block outside the article is longer; the host's other pages settle it.
    pages.append((9, "http://H.example:80/b", SHELL.format(n=9, text="<p>short</p>", side="").replace('<div id="wrap">', '<div id="wrap">' + "long " * 40), None))
    pages += [(20, None, None, None), (21, "nonsense", "", None), (22, "http://x.example", "plain text &am", None),
              (23, "http://y.example", "<article><p>cut <b>off</b> he", None), (24, "http://y.example", "<p>" + "a b " * 100000, None)]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert len(found) == len(pages)
    assert found[3].text == "Head 3\nBody of page 3 more & <x>\nend"
    assert found[9].text == "short"
    assert found[20].text == found[21].text == ""
    assert found[22].text == "plain text &am" and found[23].text == "cut off he"
    assert found[24].text == ("a b " * 100000).strip()


def test_blocks_of_lists_tables_and_stray_tags():
    page = "<article><ul><li>one<li>two <i>in</i>line</ul><table><tr><td>a<td>b</table></b></div>after<p/>x<hr>y</article>"
    assert [t for _, t in text_blocks(page)] == ["one", "two inline", "a", "b", "after", "x", "y"]


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_articles_of_plain_blocks_are_whole(spark):
    frame = '<body><nav><a href="/">Home</a></nav><div class="wrap">{}<div class="sidebar">Side</div></div><footer>Foot</footer></body>'
    short = '<div class="post"><h1>Title {0}</h1><div class="intro">Intro {0}</div><div class="body">' + "<p>Long text {0}.</p>" * 60 + "</div></div>"
    parts = '<div class="post"><h1>Title {0}</h1>' + "".join(
        f'<div class="{name}"><p>{name} of {{0}} ' + "word " * n + "</p></div>" for name, n in (("lead", 9), ("story", 50), ("facts", 30), ("end", 20))) + "</div>"
    pages = [(i, "http://short.example/", frame.format(short.format(i)), None) for i in range(3)]
    pages += [(i, "http://parts.example/", frame.format(parts.format(i)), None) for i in range(10, 13)]
    found = {r.page_id: r.text.split("\n") for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert found[1] == ["Title 1", "Intro 1"] + ["Long text 1."] * 60
    assert [line.split(" word")[0] for line in found[11]] == ["Title 11", "lead of 11", "story of 11", "facts of 11", "end of 11"]


def test_names_and_forms_around_an_article_do_not_drop_it(spark):
    text = "<h1>Title</h1><p>First part of the article.</p><p>Second part of the article.</p>"
    whole = ["Title", "First part of the article.", "Second part of the article."]
    pages = [f"<div class='content has-sidebar'>{text}</div>",
             f"<form id=aspnetForm><div class=page>{text}</div><div class='site-footer'>Imprint</div></form>",
             f"<article>{text}<section id='search-engines'><p>Engines</p></section></article>",
             f"<article>{text}<h2 id='related-work'>Related work</h2></article>",
             f"<div class='sidebar'><article>{text}</article></div><div>Short</div>",
             f"<div class='search'><main>{text}</main></div>",
             f"<div class='post'>{text}</div><div id='comments'><article class='comment-body'>{'I agree. ' * 12}</article></div>"]
    rows = [(i, f"http://h{i}.example/", f"<body><nav><a href='/'>Home</a></nav>{page}<footer>Foot</footer></body>", None)
            for i, page in enumerate(pages)]
    found = {r.page_id: r.text.split("\n") for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: whole, 1: whole, 2: [*whole, "Engines"], 3: [*whole, "Related work"], 4: whole, 5: whole, 6: whole}


def test_tags_are_read_as_browsers_do():
    text = lambda page: [t for _, t in text_blocks(page)]
    assert text('<p>a <img alt="5" screen"> b</p>') == ["a b"]
    assert text("<p>a <a href='it's>b</a> c</p>") == ["a b c"]
    assert text('<p>one</p><a href="x>two</a>') == ["one", "two"]  # never closed
    assert text('<p title="a > b">one</p><p class = \'x">y\' id=z>two</p>') == ["one", "two"]
    assert text('<p>one</p><a href="x>two</a><p class="y">three</p>') == ["one", "three"]  # closed by the next quote
    assert text("<p>1 < 2 and 3 > 2</p>") == ["1 < 2 and 3 > 2"]


def test_an_article_keeps_its_own_header(spark):
    page = "<body><header><p>Site</p></header><article><header><h1>Title</h1></header><p>Text of the article.</p></article></body>"
    rows = [(1, "http://a.example/", page, None)]
    assert extract_text(spark.createDataFrame(rows, SCHEMA)).first().text == "Title\nText of the article."


def test_malformed_pages_take_time_in_proportion():
    for part in ("<div>x", "<b>x", '<a href="x', "<p><b>x", "<li><i>x</b>", "<table><tr><td>x", "<!-- x", "<div class='sidebar'>x"):
        begin = time.process_time()
        found = read_page(part * (1_000_000 // len(part)))
        best_container(found)
        assert time.process_time() - begin < 15, part
