"""Main texts of pages that are made up for the test."""

import random

from matchday.llm.page_text import extract_main_text, learn_main_blocks, main_text

TREE = learn_main_blocks()
PROSE = " ".join(["river"] * 40)

PAGES = {
    # everything that an article can have around and inside it
    """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="no-sidebar">
    <div class=cookie-notice>We use <b>cookies</b> on this site, for reasons of our own.</div>
    <header><a href=/>Site</a> Slogan of the site</header><nav><ul><li><a href=/a>A</a></ul></nav>
    <article class="post"><header><h1>Title &amp;&amp; more</h1></header><p>One<b>two</b>
    three&nbsp;four<br>five<!-- no > no --><script>var t="</p>no";</script>!<p>6<table><tr><td>7<td>8</table>
    <div class="ad">Buy this now, it is very cheap and good.</div><form><label>Mail</label><input value="a>b"></form>
    <ul><li>nine<li><a href=/b title="x > y">ten</a></ul><p>1 < 2 &eacute;</article>
    <section id="comments"><article><p>What readers write can be long and have no link at all.</article></section>
    <aside><p>Long text beside the article, of many words without any link.</aside>
    <footer>&copy; Somebody</footer></body></html>""": "Title && more Onetwo three four five! 6 7 8 nine ten 1 < 2 é",
    # a form and a layout named after its sidebar hold the article
    '<form><div class="has-sidebar with-ads"><main><p>Short.</main></div><p>Send</form>': "Short.",
    '<div class=layout><div class="sidebar">x y z</div><div class="content"><p>Yes<div class="share">no</div></div></div>': "Yes",
    # nothing is named
    f"<TABLE><TR><TD><A HREF=/>Home</A><TD><A HREF=/n>News</A></TABLE><H1>Title</H1><P>{PROSE}<P>Short.<P>{PROSE}<P><A HREF=/m>Mail</A>":
        f"Title {PROSE} Short. {PROSE}",
    f"<article>{PROSE}<p>cut <a href='": f"{PROSE} cut",
    "": "",
    None: "",
    "<nav>only a menu</nav>": "",
    "<script>never ends": "",
}


def test_pages(spark):
    rows = [(i, None if i % 2 else "u", page, "t", 3) for i, page in enumerate(PAGES)]
    table = spark.createDataFrame(rows + rows[:1], "page_id bigint, url string, html string, text string, n_chars int")
    got = extract_main_text(table)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = got.collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert r.text == list(PAGES.values())[r.page_id] and r.n_chars == len(r.text)
        assert r.url == rows[r.page_id][1]
    assert extract_main_text(table.filter("page_id < 0")).collect() == []


def test_named_articles_are_kept_whole():
    rng = random.Random(3)
    for _ in range(200):
        texts = [" ".join(["w"] * rng.choice([1, 2, 5, 12, 70])) for _ in range(rng.randint(1, 12))]
        inside = "".join(f"<p><a href=/x>{t}</a>" if rng.random() < 0.4 else f"<p>{t}" for t in texts)
        page = f"<p>{PROSE}<div><a href=/>B</a></div><article>{inside}</article><p>b<p>{PROSE}"
        assert main_text(page, TREE) == " ".join(texts)


def test_time_follows_the_length_of_broken_pages():
    for part in ("<a b='", "<a ", "<svg>", "<div>", "<!--", "<p a=\"x", "</span", "<!", "&amp", "<template></a>"):
        main_text(part * 30_000, TREE)
