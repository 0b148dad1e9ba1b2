"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to its ancestors,
in full to its parent and less with each level. An element's points are discounted by its link
density, the share of its text that is inside links. The element with the most points is the
article, or the article element around it, or a wrapper that holds little else but running text.
Beside it, siblings that score well or read like text belong to it, with all that stands between.

Navigation, forms, adverts, comments and the like are taken out of the tree first, by element
name, role and the words of the class and id. Everything else inside the article is kept, and so
are a form around the page and parts of the article that only carry a layout name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body
from lendwise.sources.tables import read_input

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
# An opening tag ends an open element of its group, up to the nearest of the listed containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
DROPPED = frozenset(
    "head script style noscript template svg math canvas iframe object audio video nav footer aside button select textarea dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
# Words of a class or id that mark what is not part of the article.
DROPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar sidenav rail widget "
    "header masthead topbar footer bottombar copyright discussion "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay paywall "
    "share sharing social related recommended newsletter subscribe subscription signup login search hidden".split())
# Those of them that a layout wrapper around the whole page may carry as well.
LAYOUT_WORDS = frozenset(
    "banner nav navbar navigation menu toolbar sidebar sidenav rail widget header masthead topbar footer bottombar "
    "notice notices share sharing social related recommended discussion search".split())
# Words that mark what readers wrote, which goes whatever it holds.
COMMENT_WORDS = frozenset("comment comments commentlist commentform disqus replies reply respond".split())
# Names that tell of other elements or of a state, and those that page builders give to every part.
OTHER_NAMES = re.compile(r"(?<!\S)(?:(?:has|with|without|no|elementor|et_pb|wp-block)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled|on|off)(?!\S))")
# Elements that may hold the article whatever their class says.
HOLDERS = frozenset("html body main article".split())
# Elements beside the article that are text by their kind, however short.
TEXT_TAGS = frozenset("h2 h3 h4 h5 h6 p ul ol dl blockquote pre table figure".split())
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())


class Element:
    """A node of the page tree: children are elements and strings in page order."""

    __slots__ = ("tag", "attrs", "parent", "children", "points", "length", "linked", "titled", "holds", "prose", "most")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None) -> None:
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list[Element | str] = []
        self.points = 0.0
        self.length = self.linked = self.prose = 0
        self.most = False
        self.titled = self.holds = tag in ("main", "h1")

    def words(self) -> set[str]:
        """Lower-case words of the class and id, without names such as has-sidebar or comments-open."""
        named = f"{self.attrs.get('class') or ''} {self.attrs.get('id') or ''}"
        if named == " ":
            return set()
        named = re.sub(r"([a-z])([A-Z])", r"\1-\2", named).lower()
        return set(re.findall(r"[a-z]+", OTHER_NAMES.sub("", named)))

    def link_density(self) -> float:
        return self.linked / self.length if self.length else 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree, closing elements that the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", {}, None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self.leave(*ENDS[tag])
        elif tag in BLOCK:
            self.leave({"p"}, BLOCK - {"p"})
        element = Element(tag, dict(attrs), self.at)
        self.at.children.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.leave({tag}, {"table"} if tag not in BLOCK else set())

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def leave(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        """Leave the nearest open element of ``tags``, unless one of ``within`` is open inside it."""
        element = self.at
        while element.parent is not None:
            if element.tag in tags:
                self.at = element.parent
                return
            if element.tag in within:
                return
            element = element.parent


def in_page_order(top: Element) -> Iterator[Element]:
    """``top`` and all elements below it, parents first."""
    stack = [top]
    while stack:
        element = stack.pop()
        yield element
        stack.extend(c for c in reversed(element.children) if isinstance(c, Element))


def is_comment(element: Element) -> bool:
    """Whether an element is a reader's comment or a part of the page made for them."""
    return element.tag not in ("html", "body", "main") and not element.titled and not COMMENT_WORDS.isdisjoint(element.words())


def is_clutter(element: Element, in_article: bool) -> bool:
    """Whether an element is navigation, advertising or another part that isn't the article."""
    if element.tag in DROPPED or "hidden" in element.attrs or element.attrs.get("aria-hidden") == "true" or is_comment(element):
        return True
    if element.tag in HOLDERS:
        return False
    if element.tag == "form" or element.attrs.get("role") == "form":
        return not (element.holds or element.most)
    if element.tag == "header" or element.attrs.get("role") in DROPPED_ROLES:
        return not (in_article and element.holds)
    if re.search(r"display:none|visibility:hidden", (element.attrs.get("style") or "").replace(" ", "").lower()):
        return True
    marks = DROPPED_WORDS & element.words()
    if not marks or element.holds:
        return False
    return not (marks <= LAYOUT_WORDS and (element.most or in_article and reads_like_text(element)))


def reads_like_text(element: Element) -> bool:
    """Whether an element has a heading or paragraph, and few links."""
    inside = list(in_page_order(element))
    linked = sum(e.prose for e in inside if e.tag == "a")
    return linked <= 0.25 * (element.prose + linked) and any(e.tag in ("p", "h2", "h3", "h4", "h5", "h6") for e in inside)


def prune(root: Element) -> None:
    """Take clutter out of the tree and sum up the text and link lengths of what is left."""
    elements = list(in_page_order(root))
    for element in reversed(elements):
        element.prose += sum(len(c.strip()) for c in element.children if isinstance(c, str))
        if element.parent is not None:
            element.parent.titled |= element.titled
            if element.tag != "a" and element.tag not in DROPPED and not is_comment(element):
                element.parent.prose += element.prose
    # Teasers of other pages may be article elements too; the longest one is the article.
    articles = [e for e in elements if e.tag == "article" and not is_comment(e)]
    if articles:
        max(articles, key=lambda e: e.prose).holds = True
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.holds |= element.holds
    for element in elements:
        element.most = 2 * element.prose > root.prose
    stack = [(root, False)]
    while stack:
        element, in_article = stack.pop()
        in_article = in_article or element.tag in ("article", "main")
        element.children = [c for c in element.children if isinstance(c, str) or not is_clutter(c, in_article)]
        stack.extend((c, in_article) for c in element.children if isinstance(c, Element))
    for element in reversed(list(in_page_order(root))):
        element.length += sum(len(c.strip()) for c in element.children if isinstance(c, str))
        if element.tag == "a":
            element.linked = element.length
        if element.parent is not None:
            element.parent.length += element.length
            element.parent.linked += element.linked


def own_text(element: Element) -> str:
    """The text of an element outside the blocks within it."""
    parts, stack = [], list(reversed(element.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            parts.append(child)
        elif child.tag not in BLOCK:
            stack.extend(reversed(child.children))
    return " ".join("".join(parts).split())


def score(root: Element) -> list[Element]:
    """Pass the points of all paragraphs up the tree; returns the elements that got any."""
    scored: dict[int, Element] = {}
    for element in in_page_order(root):
        if element.tag not in BLOCK or not (text := own_text(element)):
            continue
        points = (min(len(text) / 100, 5) + text.count(",") + text.count("\N{FULLWIDTH COMMA}")) * (1 - element.link_density())
        # Text that stands directly in a container counts for the container itself.
        above, share = (element.parent or element) if element.tag not in ("div", "section", "article", "main", "body") else element, 1.0
        for _ in range(5):
            above.points += points * share
            scored[id(above)] = above
            if above.parent is None:
                break
            above, share = above.parent, share / 2
    return list(scored.values())


def rank(element: Element) -> float:
    """Points of a candidate, discounted by link density and raised for elements made for articles."""
    bonus = 2.0 if element.tag in ("article", "main") else 1.25 if not ARTICLE_WORDS.isdisjoint(element.words()) else 1.0
    return element.points * (1 - element.link_density()) * bonus


def whole_article(best: Element) -> Element:
    """The element around the best container that holds the article with its title and short parts."""
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        if named := [e for e in around if e.tag == tag]:
            return named[0]
    for above in around[1:]:
        rest, linked = above.length - best.length, above.linked - best.linked
        if above.tag in ("body", "html") or rest > best.length or linked > 0.25 * rest:
            break
        best = above
    return best


def article_parts(best: Element) -> list[Element | str]:
    """The article with those of its siblings that belong to it, and what stands between them."""
    enough = max(rank(best) * 0.2, 1.0)
    best = whole_article(best)
    if best.parent is None or best.tag in ("body", "main"):
        return [best]

    def belongs(s: Element | str) -> bool:
        if s is best or isinstance(s, Element) and s.tag == "h1":
            return True
        return isinstance(s, Element) and s.length > 0 and s.link_density() < 0.25 and (s.tag in TEXT_TAGS or rank(s) >= enough)

    siblings = best.parent.children
    kept = {i for i, s in enumerate(siblings) if belongs(s)}
    first, last = min(kept), max(kept)
    return [s for i, s in enumerate(siblings) if i in kept or first < i < last and (isinstance(s, str) or s.link_density() < 0.25)]


def blocks(parts: list[Element | str]) -> Iterator[str]:
    """The text blocks of the given elements in page order, white space made single."""
    pieces: list[str] = []
    stack: list[Element | str | None] = list(reversed(parts))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            pieces.append(item)
            continue
        if item is None or item.tag in BLOCK:
            if text := " ".join("".join(pieces).split()):
                yield text
            pieces = []
        if item is not None:
            if item.tag == "br":
                pieces.append(" ")
            if item.tag in BLOCK:
                stack.append(None)
            stack.extend(reversed(item.children))
    if text := " ".join("".join(pieces).split()):
        yield text


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if the page has no text outside clutter."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    prune(builder.root)
    candidates = score(builder.root)
    return "\n".join(blocks(article_parts(max(candidates, key=rank)))) if candidates else ""


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text`` and its length ``n_chars`` in code points.

    A NULL, empty or text-free page has an empty text. Columns named ``text`` or ``n_chars``
    are replaced; repeated rows give one result each.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*others, extract(body(html_col)).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_input(spark, data_dir, "pages").select("page_id", "url", "html"))
