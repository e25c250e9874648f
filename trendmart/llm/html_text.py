"""Main text of web pages by the distribution of text over lines.

Markup is stripped, and with it whatever its tags or names mark as menu,
header, footer, advert, notice, form or comment.  A form, or an element with
such a name, stays if it holds an article or most of the page's text; then its
parts are judged by themselves.  What is left are lines, one per block.  Text lengths are summed over windows of a few lines.  The main text
begins where these sums surge and ends where they dive for good; all lines
between are kept, however short.
"""

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW_LINES = 3
# A surge is a window with this share of the fullest window's text.
SURGE_SHARE = 0.2
# A line counts for so many characters at most, so that one long block doesn't raise the bar for all others.
LINE_CAP = 200
# An article with this share of the text of the longest one, or of a main element's other text, is more than a teaser.
ARTICLE_SHARE = 0.25

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CELLS = frozenset(("br", "td", "th"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no main text.
DROPPED = frozenset("nav header footer aside menu dialog button select noscript template svg iframe object canvas head".split())
# Parts of class, id and role that mark an element as none of the main text.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice"
    " notices alert newsletter subscribe subscription paywall nav navbar navigation menu breadcrumb breadcrumbs header masthead"
    " footer contentinfo sidebar aside complementary widget related recommended share sharing social comment comments reply"
    " replies respond disqus popup modal overlay search login signup pagination pager toolbar skip hidden".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Within an article or main element, other marks than these only count for elements that are mostly links.
MARKS_WITHIN = MARKS & frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice"
    " notices newsletter subscribe subscription paywall comment comments reply replies respond disqus popup modal overlay login"
    " signup hidden".split()
)
# Elements that hold the main text by their meaning, and the marks that take it from them.
MAIN = frozenset(("article", "main"))
NOT_MAIN = frozenset("ad ads advert sponsored promo related recommended comment comments reply replies hidden".split())

RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""")
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?![\w-])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
PART = re.compile(r"[a-z]+")
# Names that speak of another element, such as no-sidebar.
OTHERS = re.compile(r"(?<![\w-])(?:no|has|with|without)[-_][\w-]+")


# What an element's own tag says of it; a marked one is judged by what it holds.
KEPT, LINKS, MARKED, DROPPED_WHOLE = range(4)


def _verdict(name: str, attributes: str, within: bool) -> int:
    """``within`` says that the element lies in an article or main element.

    There ids don't count, since many are made from headings, and a header is
    the article's own.  A heading is never dropped for its name.
    """
    if name in DROPPED and not (within and name == "header"):
        return DROPPED_WHOLE
    if name in ("html", "body"):
        return KEPT
    if attributes.strip():
        if HIDDEN.search(attributes):
            return DROPPED_WHOLE
        named = (a or b or c for kind, a, b, c in NAMED.findall(attributes) if not (within and kind.lower() == "id"))
        parts = frozenset(PART.findall(OTHERS.sub("", " ".join(named).lower())))
        if name in MAIN:
            return MARKED if parts & NOT_MAIN else KEPT
        if parts & MARKS and name not in HEADINGS and name != "header":
            return MARKED if not within or parts & MARKS_WITHIN else LINKS
    return MARKED if name == "form" else KEPT


def _dropped_elements(names: list[str], parents: list[int], verdicts: list[int], sizes: list[int], links: list[int]) -> list[bool]:
    """Whether each element goes; elements come after their parents, and ``sizes`` and ``links`` count their own text outside and in links."""
    totals, outside = sizes.copy(), sizes.copy()  # all text in an element, and that outside the articles in it
    linked = links.copy()
    for i in range(len(names) - 1, 0, -1):
        totals[parents[i]] += totals[i]
        linked[parents[i]] += linked[i]
        outside[parents[i]] += outside[i] * (names[i] != "article")
    mains = [i for i, name in enumerate(names) if name in MAIN and verdicts[i] == KEPT]
    least = ARTICLE_SHARE * max((totals[i] if names[i] == "article" else outside[i] for i in mains), default=0)
    holds = [False] * len(names)
    for i in mains:
        if names[i] == "main" or totals[i] >= least:
            while i and not holds[parents[i]]:
                i = parents[i]
                holds[i] = True
    gone = [False] * len(names)
    for i in range(1, len(names)):
        idle = verdicts[i] == MARKED and not holds[i] and 2 * totals[i] <= totals[0]
        idle |= verdicts[i] == LINKS and linked[i] >= totals[i]
        gone[i] = gone[parents[i]] or idle or verdicts[i] == DROPPED_WHOLE
    return gone


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Per block with text: the text, its characters outside links, and whether it lies in an article or main element."""
    page = RAW.sub(" ", page)
    # Per element, the page itself first.
    names, parents, verdicts, sizes, links = [""], [0], [KEPT], [0], [0]
    in_main, in_link = [False], [False]
    pieces: list[tuple[str | None, int]] = []  # text and its element; None ends a line
    stack = [0]

    def add(text: str) -> None:
        at = stack[-1]
        if text and verdicts[at] != DROPPED_WHOLE:
            pieces.append((text, at))
            (links if in_link[at] else sizes)[at] += len(text.strip())

    end = 0
    for tag in TAG.finditer(page):
        add(page[end : tag.start()])
        end = tag.end()
        closing, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name in BLOCKS:
            pieces.append((None, stack[-1]))
        elif name in CELLS:
            pieces.append((" ", 0))
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if names[stack[i]] == name), None)
            if at is not None:
                del stack[at:]
        elif name not in VOID and not attributes.endswith("/"):
            if name in BLOCKS:  # a block ends an open paragraph
                at = next((i for i in range(len(stack) - 1, 0, -1) if names[stack[i]] in BLOCKS), None)
                if at is not None and names[stack[at]] == "p":
                    del stack[at:]
            parent = stack[-1]
            stack.append(len(names))
            names.append(name)
            parents.append(parent)
            verdicts.append(DROPPED_WHOLE if verdicts[parent] == DROPPED_WHOLE else _verdict(name, attributes, in_main[parent]))
            sizes.append(0)
            links.append(0)
            in_main.append(in_main[parent] or name in MAIN)
            in_link.append(in_link[parent] or name == "a")
    add(page[end:])
    pieces.append((None, stack[-1]))

    gone = _dropped_elements(names, parents, verdicts, sizes, links)
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    linked = 0
    for piece, at in pieces:
        if piece is None:
            line = " ".join(html.unescape("".join(text)).split())
            if line:
                lines.append((line, max(len(line) - linked, 0), in_main[at]))
            text.clear()
            linked = 0
        elif not gone[at]:
            text.append(piece)
            linked += len(piece) * in_link[at]
    return lines


def main_text(page: str | None) -> str:
    """The lines between surge and dive, joined by line feeds; empty for a null page or one without text.

    Where an article or main element holds text, only its lines have weight,
    and each of them counts as a surge.
    """
    lines = page_lines(page or "")
    marked = any(in_main for _, _, in_main in lines)
    weights = [(len(line) if in_main else 0) if marked else own for line, own, in_main in lines]
    if not any(weights):
        return ""
    sums = [sum(weights[i : i + WINDOW_LINES]) for i in range(len(weights))]
    capped = [min(weight, LINE_CAP) for weight in weights]
    fullest = max(sum(capped[i : i + WINDOW_LINES]) for i in range(len(capped)))
    least = 1 if marked else max(1, SURGE_SHARE * fullest)
    first = next(i for i, total in enumerate(sums) if total >= least)
    last = len(weights) - 1 - next(i for i in range(len(weights)) if sum(weights[max(0, len(weights) - i - WINDOW_LINES) : len(weights) - i]) >= least)
    while not weights[first]:
        first += 1
    while not weights[last]:
        last -= 1
    return "\n".join(line for (line, _, _), weight in zip(lines[first : last + 1], weights[first : last + 1]) if weight or not marked)


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([main_text(page) for page in batch], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, instead of the markup."""
    kept = [c for c in pages.columns if c not in ("html", "text")]
    return pages.select(*kept, _main_texts("html").alias("text"))
