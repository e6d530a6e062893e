"""Main text of web pages, with the pages of a host agreeing on where it lies.

Pages of one host share a template. So every page scores its containers by the
text they hold outside links, and votes for the path (tags and classes without
numbers) of its best one. Spark adds the votes up per host, and the text is
taken from the host's winning path; a page without it uses its own best
container. Menus, forms, adverts, notices and comments are left out everywhere.
A class alone can mislead ("has-sidebar" on a whole page), so an element marked
by its class stays if the page's text lies in it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, staged

TOKEN = re.compile("<(?:!--|[!?]|/?(?=[a-zA-Z]))")
NAME_END = re.compile(r"[\s/>]")
QUOTE_OR_END = re.compile("[\"'>]")
LABELS = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ROLE = re.compile(r"""\b(?:role\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|dialog|form)|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)
VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s/=]|$)", re.IGNORECASE)
LETTERS = re.compile("[a-z]+")
ARTICLE = re.compile(r"/article[^/]*$")
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "noscript", "template", "svg", "math", "button", "select", "dialog", "menu", "object", "canvas", "video", "audio"}
CONTAINERS = {"article", "main", "section", "div", "td", "body", "center", "blockquote"}
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "pre", "table", "thead", "tbody", "tfoot", "tr", "th",
    "caption", "figure", "figcaption", "hr", "address", "details", "summary", "html", "hgroup", "fieldset",
}
# Words in a class or id that mark what is not part of an article.
BOILERPLATE = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner", "comment", "comments",
    "disqus", "reply", "replies", "respond", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "header",
    "masthead", "cookie", "cookies", "consent", "notice", "notices", "gdpr", "share", "sharing", "social", "related", "recommended",
    "newsletter", "subscribe", "signup", "popup", "modal", "widget", "pagination", "pager", "login", "toolbar",
}
# A start tag of the left kind ends an open element of the right kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Page:
    """Containers (parent's number and path) and text blocks (container, text, characters in links).

    A path is a digest of the parent's path and the element's own tag and
    classes, so deep nesting does not make it longer. It is None in elements
    that are left out.
    """

    containers: list[tuple[int, str | None]] = field(default_factory=lambda: [(-1, "")])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


@dataclass
class Marks:
    """Elements marked as boilerplate by their class or id; number 0 stands for the rest of the page."""

    # The marked element around each, and whether a whole name says so ("sidebar", unlike "has-sidebar").
    elements: list[tuple[int, bool]] = field(default_factory=lambda: [(-1, False)])
    # The innermost marked element around every container and block.
    containers: list[int] = field(default_factory=lambda: [0])
    blocks: list[int] = field(default_factory=list)


def names_of(attributes: str) -> list[str]:
    """Classes and id of a tag."""
    return " ".join(a or b or c for a, b, c in LABELS.findall(attributes)).lower().split() if "=" in attributes else []


def without_marked(page: Page, marks: Marks) -> Page:
    """The page without its marked elements, except one that holds the page's text, and those around it.

    That is one with over ten times the text of the unmarked rest or, if no
    whole name marks it, over half of all text. Text in links does not count,
    and text in a marked element inside another counts for the inner one only.
    """
    own = [0] * len(marks.elements)
    for mark, (_, text, linked) in zip(marks.blocks, page.blocks, strict=True):
        own[mark] += max(0, len(text) - linked)
    half = sum(own) / 2
    holders = [k for k, (_, named) in enumerate(marks.elements) if k and (own[k] > 10 * own[0] or not named and own[k] > half)]
    mark = max(holders, key=lambda k: (not marks.elements[k][1], own[k]), default=0)
    kept = {0}
    while mark > 0:
        kept.add(mark)
        mark = marks.elements[mark][0]
    containers = [(parent, path if mark in kept else None) for mark, (parent, path) in zip(marks.containers, page.containers, strict=True)]
    return Page(containers, [block for mark, block in zip(marks.blocks, page.blocks, strict=True) if mark in kept])


def is_set_aside(attributes: str) -> bool:
    """Whether attributes hide an element or give it a role beside the article."""
    # Words inside other attributes' values, such as the class ``overflow-hidden``, hide nothing.
    return bool(ROLE.search(attributes) or "hidden" in attributes.lower() and HIDDEN.search(VALUE.sub(" ", attributes)))


class NextPlace:
    """The next place of a pattern; calls with rising starts read the text only once."""

    def __init__(self, pattern: re.Pattern, source: str) -> None:
        self.pattern, self.source, self.start, self.place = pattern, source, 0, -1

    def __call__(self, start: int) -> int:
        """Where the pattern occurs first from ``start`` on, or the text's length."""
        if not self.start <= start <= self.place:
            found = self.pattern.search(self.source, start)
            self.start, self.place = start, found.start() if found else len(self.source)
        return self.place


def tokens_of(source: str) -> Callable[[int], tuple[int, int, str, str, str]]:
    """A function that finds the next tag, comment or declaration from a place on.

    It returns start, end, opening characters (``<``, ``</`` or those of a
    comment or declaration), tag and attributes; past the last one, the start
    is the text's length. A tag without an end is text. Time grows with the
    length of the text, also if quotes or tags are never closed.
    """
    name_end, first_stop = NextPlace(NAME_END, source), NextPlace(QUOTE_OR_END, source)
    closing = NextPlace(re.compile(">"), source)
    # Quotes from which no end of a tag can be reached.
    dead: set[int] = set()

    def end_of_tag(start: int) -> int:
        passed, place = [], first_stop(start)
        while place < len(source) and place not in dead:
            if source[place] == ">":
                return place
            passed.append(place)
            place = source.find(source[place], place + 1)
            found = QUOTE_OR_END.search(source, place + 1) if place >= 0 else None
            place = found.start() if found else len(source)
        dead.update(passed)
        return -1

    def following(at: int) -> tuple[int, int, str, str, str]:
        while found := TOKEN.search(source, at):
            start, at, kind = found.start(), found.end(), found[0]
            if kind == "<!--":
                return start, at, kind, "", ""
            if kind in ("<!", "<?"):
                if closing(at) < len(source):
                    return start, closing(at) + 1, kind, "", ""
                continue
            end = end_of_tag(name_end(at))
            if end >= 0:
                return start, end + 1, kind, source[at : name_end(at)].lower(), source[name_end(at) : end]
        return len(source), len(source), "", "", ""

    return following


def read_page(source: str) -> Page:
    """Parse a page as browsers would roughly do: broken nesting never loses text."""
    page, marks = Page(), Marks()
    # Open elements: tag, the container around their text, whether their text is left out, and the marked element around it.
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, links, at = 0, 0, 0
    following = tokens_of(source)

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            page.blocks.append((stack[-1][1], text, linked))
            marks.blocks.append(stack[-1][3])
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        if any(tag in BLOCKS for tag, *_ in stack[depth:]):
            end_block()
        links -= sum(tag == "a" for tag, *_ in stack[depth:])
        opened.subtract(tag for tag, *_ in stack[depth:])
        del stack[depth:]

    while at < len(source):
        start, end, kind, tag, attributes = following(at)
        text = source[at:start]
        if text and not stack[-1][2]:
            parts.append(text)
            linked += len(text) if links else 0
        at = end
        if kind == "<!--":
            end = source.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(source)
        if not tag:
            continue
        if kind == "</":
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[\\s/>]", re.IGNORECASE).search(source, at)
            at = source.find(">", end.start()) + 1 or len(source) if end else len(source)
            continue
        if tag in BLOCKS and not stack[-1][2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == "p" or stack[k][0] in CONTAINERS), 0) if opened["p"] else 0
            if depth and stack[depth][0] == "p":
                close(depth)
            end_block()
        if tag in ENDS and any(opened[other] for other in ENDS[tag]):
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] in ENDS[tag] or stack[k][0] in ("ul", "ol", "dl", "table")), 0)
            if depth and stack[depth][0] in ENDS[tag]:
                close(depth)
        if tag in VOID:
            if not stack[-1][2]:
                parts.append(" ")
            continue
        _, container, left_out, mark = stack[-1]
        if not left_out:
            names = [] if tag == "body" and container == 0 or tag == "html" else [LETTERS.findall(name) for name in names_of(attributes)]
            words = [word for name in names for word in name]
            marked = tag not in ("html", "body") and not BOILERPLATE.isdisjoint(words)
            left_out = tag in LEFT_OUT or tag not in ("html", "body") and bool(attributes) and is_set_aside(attributes) or marked and tag not in BLOCKS
            if marked and not left_out:
                marks.elements.append((mark, any(name and BOILERPLATE.issuperset(name) for name in names)))
                mark = len(marks.elements) - 1
            if tag in CONTAINERS and not left_out:
                above = xxhash.xxh3_128_hexdigest((page.containers[container][1] or "").encode("utf-8", "replace"))
                page.containers.append((container, f"{above}/{'.'.join([tag, *words])}"))
                marks.containers.append(mark)
                container = len(page.containers) - 1
        if left_out and not stack[-1][2]:
            end_block() if tag in BLOCKS or tag in LEFT_OUT else None
        links += tag == "a"
        stack.append((tag, container, left_out, mark))
        opened[tag] += 1
    end_block()
    return without_marked(page, marks)


def best_container(page: Page) -> tuple[int, float]:
    """The container of the article, and the score that led to it.

    The search starts at the container with most text outside links, where text
    counts half for each level above its own. From there it moves up while that
    adds mostly text outside links, such as a heading, a lead or short sections.
    An article element is complete.
    """
    scores = [0.0] * len(page.containers)
    for container, text, linked in page.blocks:
        worth = max(0.0, len(text) - 2.0 * linked)
        while container >= 0 and worth >= 1:
            scores[container] += worth
            container, worth = page.containers[container][0], worth / 2
    best = max(range(len(scores)), key=lambda k: (scores[k], -k))
    score = scores[best]
    sizes = [[0, 0] for _ in page.containers]
    for container, text, linked in page.blocks:
        sizes[container][0] += len(text)
        sizes[container][1] += linked
    # Containers come after those around them.
    for k in range(len(sizes) - 1, 0, -1):
        parent = page.containers[k][0]
        sizes[parent] = [whole + part for whole, part in zip(sizes[parent], sizes[k], strict=True)]
    above = best
    while above > 0 and not ARTICLE.search(page.containers[best][1] or ""):
        above = page.containers[above][0]
        text, linked = (whole - part for whole, part in zip(sizes[above], sizes[best], strict=True))
        if 2 * linked > text:
            break
        if text:
            best = above
    return best, score


def text_under(page: Page, chosen: set[int]) -> str:
    """Blocks inside the chosen containers, in page order."""
    inside = [k in chosen for k in range(len(page.containers))]
    for k, (parent, _) in enumerate(page.containers):
        inside[k] = inside[k] or parent >= 0 and inside[parent]
    return "\n\n".join(text for container, text, _ in page.blocks if inside[container])


def main_text(source: str, path: str | None) -> str:
    """Text of the containers with the given path, or of the page's best container."""
    page = read_page(source)
    chosen = {k for k, (_, own) in enumerate(page.containers) if path is not None and own == path}
    return text_under(page, chosen or {best_container(page)[0]})


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the container ``path`` that gathers most of its pages' votes."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            page = read_page(row["html"] or "")
            best, score = best_container(page)
            if score > 0:
                yield {"host": row["host"], "path": page.containers[best][1]}

    votes = map_rows(pages.select("host", "html"), make, "host string, path string").groupBy("host", "path").count()
    return staged(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")), "host-paths")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks are trimmed, hold single spaces only and are joined by an empty
    line. Null and empty pages give an empty text; pages without a host (a null
    or odd address) vote together; repeated rows are extracted alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    known = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            text = main_text(row["html"] or "", row["path"])
            yield {"page_id": row["page_id"], "url": row["url"], "text": text, "n_chars": len(text)}

    joined = known.join(host_paths(known), "host", "left")
    return map_rows(joined.select("page_id", "url", "html", "path"), make, "page_id long, url string, text string, n_chars long", 512)


def extract_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
