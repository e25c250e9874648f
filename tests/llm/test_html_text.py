"""Main text of made-up pages."""

import random

import pytest

from trendmart.llm.html_text import extract_main_text, main_text

LONG = "A long sentence that says what the page is about, with more than a few words in it."
PAGES = {
    "<p>Caf&eacute; &amp;  t&#233;\n x<br>y</p>": "Café & té x y",
    f"<nav><a href=/>Home</a></nav><article><h1>T</h1><p>{LONG}<p>B.<div class='ad'>Buy</div><p>C</article><footer>f</footer>": f"T\n{LONG}\nB.\nC",
    f"<body><div class=menu>m</div><div><p>{LONG}</p><p>no</p><p>{LONG}</p></div><div id='comments'><p>{LONG}</p></div></body>": f"{LONG}\nno\n{LONG}",
    f"<div class='content no-sidebar'><p>{LONG}</p></div><aside>x</aside><form>y</form>": LONG,
    f"<script>var t='</p><p>{LONG}'</script><style>p{{}}</style><!-- <p>x</p> --><p>a &lt;b&gt;</p>": "a <b>",
    "<article><p>cut off <b>he": "cut off he",
    '<p title="a > b">x</p><p hidden>y</p><p>1 < 2</p>': "x\n1 < 2",
    "<nav>only a menu</nav>": "", "": "", "plain": "plain",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


def test_short_lines_around_an_unmarked_article_go():
    menu = "".join(f"<div><a href=/{i}>Part {i}</a></div>" for i in range(8))
    body = "".join(f"<p>{LONG}</p>" for _ in range(6))
    assert main_text(f"<body>{menu}{body}{menu}</body>") == "\n".join([LONG] * 6)


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "form id=page", "div class='header-layout'"])
def test_wrappers_of_the_main_text_stay(wrapper):
    body = f"<p>{LONG}</p><p>{LONG}</p>"
    extras = f"<div class=menu>m</div>{{}}<div class=sidebar><article>Teaser</article></div><div class=comments><p>{LONG}</p></div>"
    for inner in (f"<main>{body}</main>", f"<article>{body}</article>", f"<div>{body}</div>"):
        page = f"<body><{wrapper}>{extras.format(inner)}</{wrapper.split()[0]}></body>"
        if inner.startswith("<div>"):
            page = page.replace("<article>Teaser</article>", "Teaser")
        assert main_text(page) == f"{LONG}\n{LONG}"


def test_one_huge_paragraph_does_not_cut_the_others():
    lines = [f"{i:02} {LONG}" for i in range(8)] + ["word " * 599 + "word"] + [f"{i} {LONG}" for i in range(10, 20)]
    assert main_text("".join(f"<p>{line}</p>" for line in lines)) == "\n".join(lines)


@pytest.mark.parametrize("part, text", {
    "<h2 id='search-and-sharing'>Search and sharing</h2>": "Search and sharing",
    f"<section id='related-work'><h2>Related work</h2><p>{LONG}</p></section>": f"Related work\n{LONG}",
    f"<div class='related-work'><p>{LONG} <a href=/>More</a></p></div>": f"{LONG} More",
    "<h1 class='page-header'>Title</h1>": "Title",
    "<header><h1><a href=/>Title</a></h1></header>": "Title",
    "<div class='related'><a href=/1>Another article</a></div>": "",
    f"<div class='comments'><p>{LONG}</p></div>": "", "<nav id=toc>Contents</nav>": "", "<div class='ad-box'>Buy now</div>": "",
}.items())
@pytest.mark.parametrize("main", ["article", "main"])
def test_parts_of_an_article(main, part, text):
    page = f"<header>Site</header><{main}><p>{LONG}</p>{part}<p>{LONG}</p></{main}><footer>f</footer>"
    assert main_text(page) == "\n".join([LONG, *([text] if text else []), LONG])


def test_random_pages_equal_the_text_they_were_made_from():
    chosen = random.Random(6)
    names = ["", " id='comments-on-search'", " id=share-of-ads", " class='text intro'", " id='menu-2'"]
    for _ in range(200):
        lines = [f"{LONG} {i}" if chosen.random() < 0.6 else f"Line {i}" for i in range(chosen.randrange(1, 15))]
        parts, extras = [], ["<nav><a href=/>Home</a></nav>", "<div class=sidebar><p>Side</p></div>", "<form><input>Send</form>", ""]
        for line in lines:
            tag = chosen.choice(["p", "h2", "div", "li", "blockquote"])
            wrapped = f"<{tag}{chosen.choice(names)}>{line}</{tag}>"
            parts.append(f"<section{chosen.choice(names)}>{wrapped}</section>" if chosen.random() < 0.3 else wrapped)
            parts.append(chosen.choice(["", "", "<aside>More</aside>", "<div class=advert>Buy</div>"]))
        page = f"<body>{chosen.choice(extras)}<article>{''.join(parts)}</article>{chosen.choice(extras)}</body>"
        assert main_text(page) == "\n".join(lines), page


def test_long_broken_markup_ends_soon():
    for page in ("<a href='" * 20_000, "<" * 100_000, "<div>" * 3_000 + "x", "&amp" * 100_000):
        main_text(page)


def test_rows_and_empty_tables(spark):
    rows = [(1, "u", None), (1, "u", None), (None, None, "<p>a</p>")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r.text for r in extract_main_text(frame).collect()) == ["", "", "a"]
    assert extract_main_text(frame.limit(0)).count() == 0
