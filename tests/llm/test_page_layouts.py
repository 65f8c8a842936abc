"""Tests for the main content extractor, as trained by its job, on unseen layouts. All pages are synthetic."""

import time
from collections import Counter

import pytest

from nameloom.llm.html_blocks import extract_leaf_blocks
from nameloom.llm.jobs import page_texts
from nameloom.llm.page_layouts import RandomPageLayout
from nameloom.llm.tables import SCHEMAS
from tests.llm.samples import TextGenerator, make_df

SENTENCE = "goes on for long enough to read like a paragraph of a real article, with a comma and a full stop."
MENU = '<nav><a href="/">Home</a> <a href="/b">Blog</a></nav>'
FOOTER = f"<footer>&copy; This site {SENTENCE}</footer>"


def chapters(*names: str, tag: str = "section", attribute: str = "id") -> str:
    return "".join(
        f'<{tag} {attribute}="{name}"><h2>Main {name}</h2><p>Main {SENTENCE}</p></{tag}>'
        for name in names
    )


# In these pages, a block starts with "Main" if and only if it is part of the main content.
HANDWRITTEN_PAGES = {
    "class names": f"""<body><div id="top"><a href="/">Site</a> <a href="/a">News</a></div><div class="cookieBar">We
        use cookies and {SENTENCE}</div><div id="wrap"><div class="colLeft"><h1>Main title</h1><p>Main one {SENTENCE}
        <div class="ad-box">Buy this, it {SENTENCE}</div><p>Main two.<h2>Main part</h2><p>Main three {SENTENCE}</div>
        <div id="sidebar"><h3>About</h3><p>This site {SENTENCE}</div></div><div id="comments"><h3>2 comments</h3>
        <p>A reader {SENTENCE}<p>Another {SENTENCE}</div><div id="footer">&copy; Site</div>""",
    "semantic tags": f"""<header><h1>Blog</h1>{MENU}</header><main><article><header><h1>Main title</h1></header>
        <p>Main one {SENTENCE}</p><ul><li>Main item</li><li>Main other item</li></ul><blockquote>Main quote
        </blockquote><p>Main two {SENTENCE}</p><footer>Posted in <a href="/c">misc</a></footer></article>
        <section class="comments"><article><p>A reader {SENTENCE}</p></article></section></main><form><p>Subscribe now
        </p><input></form>""",
    "a table": f"""<table><tr><td class="nav"><a href="/">Home</a><br><a href="/b">Links</a><td class="content">
        <h1>Main title</h1><p>Main one {SENTENCE}<p>Main two {SENTENCE}<tr><td class="footer">All rights.</table>""",
    "a paper": f"""{MENU}<article><h1>Main title</h1><p>Main {SENTENCE}</p>
        {chapters("related-work", "discussion", "binary-search")}</article>{FOOTER}""",
    "unseen subjects": f"""{MENU}<article><h1>Main title</h1>{chapters("cookies", "share-prices", "dark-side")}
        <section id="comments"><h2>Comments</h2><p>A reader {SENTENCE}</p></section></article>{FOOTER}""",
    "one chapter": f"<article><h1>Main title</h1><p>Main {SENTENCE}</p>{chapters('discussion')}</article>",
    "chapters by class": f"""{MENU}<div class="post"><h1>Main title</h1><p>Main {SENTENCE}</p>
        {chapters("legal-theory", "social-insects", tag="div", attribute="class")}</div>{FOOTER}""",
    "subject tags": f"""{MENU}<article class="post tag-social-media"><h2>Main title</h2><p>Main one {SENTENCE}</p>
        <p>Main two {SENTENCE}</p></article><aside><h2>About</h2><p>This site {SENTENCE}</p></aside>{FOOTER}""",
    "a bare subject": f'<article class="cookie-dough"><h2>Main title</h2><p>Main {SENTENCE}</p></article>{FOOTER}',
    "anchored headings": f"""{MENU}<main><h1>Main title</h1><p>Main {SENTENCE}<h2 id="search">Main part</h2>
        <p>Main {SENTENCE}<h2><span id="In_popular_culture">Main part</span></h2><p>Main {SENTENCE}</main>{FOOTER}""",
    "a real discussion": f"""<article><h1>Main title</h1><p>Main {SENTENCE}</p><p>Main {SENTENCE}</p>
        <div class="acme-ad">Buy this now</div><p>Main {SENTENCE}</p><section id="discussion"><h2>Discussion</h2>
        <div class="comment"><p>A reader {SENTENCE}</p></div></section><div class="related-posts"><h2>Related</h2>
        <ul><li><a href="/1">Another story</a><li><a href="/2">Yet another</a></ul></div></article>""",
    "custom elements": f"""<nav-bar><p>Welcome, reader</p></nav-bar><article><h1>Main title</h1><p>Main {SENTENCE}</p>
        </article><footer-links><p>This site {SENTENCE}</p></footer-links>""",
}
HELD_OUT_PAGES = [
    RandomPageLayout(TextGenerator(1, "de").text(300), f"held out {i}").page()
    for i in range(600)
]


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory) -> dict[str, str]:
    pages = [*HANDWRITTEN_PAGES.values(), *(html for html, _ in HELD_OUT_PAGES)]
    data_dir = tmp_path_factory.mktemp("crawl")
    rows = [(page_id, None, html) for page_id, html in enumerate(pages)]
    make_df(spark, rows, SCHEMAS["pages"]).write.parquet(
        str(data_dir / "pages.parquet")
    )
    return {
        pages[row.page_id]: row.text
        for row in page_texts(spark, str(data_dir)).collect()
    }


@pytest.mark.parametrize("kind", HANDWRITTEN_PAGES)
def test_extracts_all_main_content_without_boilerplate(extracted, kind):
    page = HANDWRITTEN_PAGES[kind]
    assert [block[:4] for block in extracted[page].split("\n\n")] == [
        "Main"
    ] * page.count("Main"), extracted[page]


def test_extraction_is_accurate_on_held_out_layouts(extracted):
    pairs = [
        (Counter(extracted[html].split()), Counter(text.split()))
        for html, text in HELD_OUT_PAGES
    ]
    f1 = (
        2
        * sum((actual & expected).total() for actual, expected in pairs)
        / sum((actual + expected).total() for actual, expected in pairs)
    )
    assert f1 > 0.99 and sum(
        extracted[html] == text for html, text in HELD_OUT_PAGES
    ) > 0.9 * len(HELD_OUT_PAGES)


def test_parses_many_deeply_nested_headings_in_linear_time():
    start_time = time.process_time()
    assert (
        len(
            extract_leaf_blocks("<div>" * 8000 + '<h1><a href="/">News</a></h1>' * 8000)
        )
        == 8000
    )
    assert time.process_time() - start_time < 3
