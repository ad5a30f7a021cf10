"""Main text of web pages by composite text density.

A page becomes a tree of its elements. Elements that never hold the article (menus,
forms, adverts, reader comments and the like, told by tag, role and class names) are
left out. Class names may also describe a wrapper ("has-comments"), so a named element
stays if little of the page's text would be left without it. For every other element the density is its characters per tag, adjusted for
how much of it is link text. The element whose children have the largest sum of
densities leads to the article. The smallest density on its path to the body is the
threshold that its neighbours along that path must reach to belong to the article too;
headings beside the path always do.

Pages are read in place, one at a time, without a shuffle.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote counts in an attribute's value only, where it comes first. A tag left open takes the rest of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
# Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# A start tag ends an open element of its own group first.
ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}
# Elements and roles that never belong to the article.
SIDE_TAGS = frozenset(
    "head nav footer aside button select dialog menu script style noscript template iframe svg object canvas "
    "audio video textarea title xmp fieldset".split()
)
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
# Words of class names and ids that mark such parts, unless the element turns out to wrap the article.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo comment comments disqus cookie cookies consent "
    "gdpr notice newsletter subscribe share sharing social related breadcrumb breadcrumbs popup modal pagination".split()
)
# The same for page layout; these count outside of article and main elements only.
LAYOUT_NAMES = frozenset("nav navbar navigation menu sidebar header footer masthead banner".split())
# With one of these words, as in "post-header", a header is that of the article and holds its title.
TITLE_NAMES = frozenset("post entry article story title headline".split())
# Without its named elements a page keeps a text of at least this share of its densest one, or some of them wrap the article.
LEAST_LEFT = 0.1


class Element:
    __slots__ = (
        "tag", "parent", "parts", "kept", "side", "named", "layout", "titles", "holds_article", "in_article",
        "chars", "tags", "link_chars", "link_tags", "density", "sum",
    )

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent, self.parts, self.kept = tag, parent, [], []
        self.side = self.named = self.layout = self.titles = self.holds_article = False
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))


def _names(element: Element, attributes: str) -> None:
    """Mark an element that its tag or attributes tell to be no part of the article."""
    element.side = element.tag in SIDE_TAGS
    element.layout = element.tag == "header"
    # Some sites put the whole page into a form.
    element.named = element.tag == "form"
    if not attributes or element.side:
        return
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id"):
            words = set(re.split(r"[^a-z0-9]+", value))
            element.named |= not words.isdisjoint(SIDE_NAMES)
            element.titles |= "header" in words and not words.isdisjoint(TITLE_NAMES)
            element.layout |= not words.isdisjoint(LAYOUT_NAMES)
        elif name == "role":
            element.side |= value in SIDE_ROLES
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            element.side = True
        elif name == "style" and "display:none" in value.replace(" ", ""):
            element.side = True
    element.layout &= not element.titles


def parse(page: str) -> Element:
    """The tree of a page. Tags that are missing or left open are tolerated."""
    root = here = Element("html", None)
    opened: Counter[str] = Counter()
    at = 0
    while True:
        token = TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            here.parts.append(html.unescape(text))
        if not token:
            return root
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if closing:
            if opened[tag]:
                last = here
                while last.tag != tag:
                    last = last.parent
                here = _close(here, last, opened)
            continue
        if tag not in INLINE:
            here = _end_open(here, tag, opened)
        element = Element(tag, here)
        _names(element, token[3])
        here.parts.append(element)
        # Reader comments are often article elements too, named as comments.
        if tag in ("article", "main") and not element.named:
            above = here
            while above is not None and not above.holds_article:
                above.holds_article = True
                above = above.parent
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not token[3].endswith("/"):
            here = element
            opened[tag] += 1


def _close(here: Element, last: Element, opened: Counter[str]) -> Element:
    """Close the open elements from ``here`` out to ``last``, and return the one around them."""
    while True:
        opened[here.tag] -= 1
        if here is last:
            return here.parent
        here = here.parent


def _end_open(here: Element, tag: str, opened: Counter[str]) -> Element:
    """End what a block's start tag ends without an end tag of its own: an open paragraph, the item before."""
    ends = ("p", *ENDED_BY.get(tag, ()))
    above = here
    while any(opened[t] for t in ends) and (above.tag in INLINE or above.tag in ends):
        outer = above.parent
        if above.tag in ends:
            here = _close(here, above, opened)
        above = outer
    return here


def _walk(root: Element, with_named: bool = False) -> list[Element]:
    """All elements that may belong to the article, each before those inside it; the others are cut off."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        element.kept = [
            p for p in element.parts if isinstance(p, str) or not (p.side or (not with_named and (p.named or p.layout)))
        ]
        waiting.extend(p for p in element.kept if isinstance(p, Element))
    return found


def _densest(elements: list[Element]) -> Element:
    """The element whose children have the largest sum of densities; of equal ones the innermost."""
    _measure(elements)
    return max(reversed(elements), key=lambda e: e.sum)


def _candidates(root: Element) -> list[Element]:
    """The measured elements of a page without its side parts; named elements that wrap the article stay."""
    everything = _walk(root, with_named=True)
    marked = False
    for e in everything:
        if e.named or e.layout:
            e.named &= not e.holds_article
            e.layout &= not (e.holds_article or e.in_article)
            marked |= e.named or e.layout
    if not marked:
        _measure(everything)
        return everything
    best = _densest(everything)
    least = LEAST_LEFT * best.sum
    inner = best
    while inner is not None:
        best, inner = inner, next((p for p in inner.kept if isinstance(p, Element) and 2 * p.chars > inner.chars), None)
    # The named elements around the densest part, innermost first: the outer ones may be wrappers.
    around = []
    while best is not None:
        if best.named or best.layout:
            around.append(best)
        best = best.parent
    marks = [(e, e.named, e.layout) for e in reversed(around)]

    def without(wrappers: int) -> list[Element]:
        """What is left of the page if the outermost so many are wrappers, and those inside them side parts."""
        for i, (e, named, layout) in enumerate(marks):
            e.named, e.layout = named and i >= wrappers, layout and i >= wrappers
        return _walk(root)

    # The fewest wrappers that leave enough; more of them never leave less.
    few, many = 0, len(marks)
    while few < many:
        middle = (few + many) // 2
        if _densest(without(middle)).sum >= least:
            many = middle
        else:
            few = middle + 1
    left = without(few)
    _measure(left)
    return left


def _measure(elements: list[Element]) -> None:
    for e in reversed(elements):
        inside = [p for p in e.kept if isinstance(p, Element)]
        own = sum(len(p.strip()) for p in e.kept if isinstance(p, str))
        e.chars = own + sum(p.chars for p in inside)
        e.tags = sum(p.tags + 1 for p in inside)
        e.link_chars = e.chars if e.tag == "a" else sum(p.link_chars for p in inside)
        e.link_tags = sum(p.link_tags + (p.tag == "a") for p in inside)
    body = elements[0]
    page_links = body.link_chars / max(1, body.chars)
    for e in reversed(elements):
        chars, tags = max(1, e.chars), max(1, e.tags)
        links, link_tags = max(1, e.link_chars), max(1, e.link_tags)
        base = math.log(chars / max(1, e.chars - e.link_chars) * e.link_chars + page_links * chars + math.e)
        # One is added to the last logarithm, which is 0 where a page has no links.
        e.density = e.chars / tags * math.log(chars / links * tags / link_tags) / max(0.1, math.log(base + 1e-9) + 1.0)
        e.sum = sum(p.density for p in e.kept if isinstance(p, Element))


def _inside(element: Element) -> list[Element]:
    found = [element]
    for e in found:
        found.extend(p for p in e.kept if isinstance(p, Element))
    return found


def _headings_before(path: list[Element]) -> list[Element]:
    """First-level headings that stand before the path beside one of its elements."""
    found = []
    for below, above in zip(path, path[1:]):
        found += [p for p in above.kept[: above.kept.index(below)] if isinstance(p, Element) and p.tag == "h1"]
    return found


def _article(elements: list[Element]) -> list[Element]:
    """The subtrees that make up the article, in no order."""
    best = max(elements, key=lambda e: e.sum)
    if best.sum <= 0:
        best = elements[0]
    while best.tag in INLINE and best.parent is not None:
        best = best.parent
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    # Titles in a header of the article, beside the densest part.
    titles = [
        e for above in path for p in above.kept if isinstance(p, Element) and p.titles and p not in path
        for e in _inside(p) if e.tag in ("h1", "h2")
    ]
    # An article element around the densest part is the whole of it.
    around = next((e for e in path if e.tag == "article"), None)
    if around is not None:
        if not any(e.tag == "h1" for e in _inside(around)):
            titles += _headings_before(path[path.index(around) :])
        return [around, *titles]
    threshold = min(e.density for e in path)
    chosen = [best, *titles]
    for below, above in zip(path, path[1:]):
        beside = [p for p in above.kept if isinstance(p, Element) and p is not below]
        chosen += [p for p in beside if p.density >= threshold > 0 or p.tag in ("h1", "h2")]
    return chosen


def blocks(page: str | None) -> list[str]:
    """The text blocks of a page's article in page order, white space inside each turned into one space."""
    if not page:
        return []
    elements = _candidates(parse(page))
    chosen = {id(e) for e in _article(elements)}
    found: list[str] = []
    line: list[str] = []

    def end_line() -> None:
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()

    # What is still to be read, last first: text, elements, and None for the end of a block.
    waiting: list[tuple[object, bool]] = [(elements[0], False)]
    while waiting:
        part, inside = waiting.pop()
        if part is None:
            end_line()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        else:
            inside = inside or id(part) in chosen
            if part.tag == "br":
                line.append(" ")
            elif part.tag not in INLINE:
                end_line()
                waiting.append((None, inside))
            waiting.extend((p, inside) for p in reversed(part.kept))
    end_line()
    return found


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col``: its blocks with an empty line between them.

    A page without an article, an empty and a null page have the text ''. Very long pages
    are read whole, in one pass over their tags. Repeated pages are read alike. A column that is already named ``text_col`` is replaced.
    """

    @F.pandas_udf("string")
    def main_text(found: pd.Series) -> pd.Series:
        return found.map(lambda page: "\n\n".join(blocks(page)))

    return pages.withColumn(text_col, main_text(F.col(html_col)))
