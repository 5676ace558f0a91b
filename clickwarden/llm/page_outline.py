"""Parse a web page into text blocks within nested containers, dropping obvious boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

from clickwarden.llm.markup import END, START, tokenize_html


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, based on the HTML standard.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_CONTAINER_TAGS = _name_set("article center div main section td")
_BLOCK_TAGS = _CONTAINER_TAGS | _name_set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody"
    " tfoot th thead tr ul"
)
_IGNORED_TAGS = _name_set("html head body")

# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script"
    " select style svg template textarea title video"
)
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies reply share sharing sidebar social sponsor sponsored"
    " subscribe widget"
)
_ARTICLE_WORDS = _name_set("article body content entry main post story")
_ARTICLE_INDICATOR_TAGS = _name_set("h1 main p")

# A class with one of these words is a modifier or taxonomy label (e.g. "has-sidebar"), so it does
# not describe the element's own role.
_QUALIFIERS = _name_set("category has no tag with without")

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text blocks from ``first`` up to, but excluding, ``last``.

    ``path`` is a hash of the tags and classes of the element and its enclosing containers.
    ``score`` gives its own prose full weight and that of nested containers half weight, so the
    top-scoring container is the innermost one that holds most of the prose.
    """

    tag: str
    path: int
    first: int
    last: int = 0
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    has_class: bool = False
    has_headline: bool = False
    score: float = 0
    best_inner: Element | None = None
    suspect_no: int | None = None


def _attribute_words(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = ({word.lower() for word in _WORD.findall(name)} for name in names)
    return set().union(*(words for words in word_sets if not words & _QUALIFIERS))


def _path_segment(tag: str, attributes: dict[str, str]) -> str:
    """Return the tag and its first class without digits, which is stable within a page template."""
    first_class = [*attributes.get("class", "").split(), attributes.get("id", "")][0]
    return f"{tag}.{re.sub(r'[0-9]+', '', first_class)}"


class Outline:
    """A page's text ``blocks`` in document order, and its non-empty block-level ``elements``.

    Elements are listed in post-order, with the page root last. Missing end tags are inferred and
    unmatched ones ignored. Parsing is linear in page size regardless of nesting depth.

    Forms and elements with a boilerplate class or id are dropped unless their index is in
    ``wrappers``. ``suspects`` holds the character and tag counts of each such element, and ``seen``
    holds those of the whole page.
    """

    def __init__(self, html: str, wrappers: Collection[int] = ()):
        self.seen: Counter[str] = Counter()
        self.suspects: list[Counter[str]] = []
        self._wrappers = wrappers
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("div", path=0, first=0)]
        self._open_blocks = self._open[:]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        for kind, content, attributes in tokenize_html(html):
            if kind == START:
                self._start(content, attributes)
            elif kind == END:
                self._end(content)
            else:
                self._text(content)
        while self._open:
            self._pop()

    def containers(self) -> list[Element]:
        """Return the elements that can contain an article."""
        return [element for element in self.elements if element.tag in _CONTAINER_TAGS]

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, frozenset()) | {"p"}
            while self._open_blocks[-1].tag in tags_to_close:
                self._end(self._open_blocks[-1].tag)
        if tag == "br":
            self._text(" ")
        elif tag not in _VOID_TAGS and tag not in _IGNORED_TAGS:
            self._push(tag, attributes)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _text(self, data: str) -> None:
        self.seen["characters"] += len(data.strip())
        if not self._open[-1].furniture:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(text)
            self._open_blocks[-1].score += len(text) - 2 * self._link_chars
        self._parts, self._link_chars = [], 0

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        has_class = "class" in attributes or "id" in attributes
        words = _attribute_words(attributes) if has_class else set()
        element = Element(tag, parent.path, len(self.blocks), has_class=has_class)
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_article = parent.in_article or bool((words | {tag}) & _ARTICLE_WORDS)
        if tag == "form" or words & _BOILERPLATE_WORDS:
            element.suspect_no = len(self.suspects)
            self.suspects.append(self.seen.copy())
        if tag in _ARTICLE_INDICATOR_TAGS:
            self.seen[tag] += 1
        element.furniture = bool(
            parent.furniture
            or tag in _BOILERPLATE_TAGS
            or (
                element.suspect_no is not None
                and element.suspect_no not in self._wrappers
            )
            or (not element.in_article and (tag == "header" or "header" in words))
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or ("style" in attributes and _HIDDEN_STYLE.search(attributes["style"]))
        )
        if tag in _BLOCK_TAGS:
            segment = _path_segment(tag, attributes).encode()
            element.path = xxh3_64_intdigest(segment, parent.path) >> 1
            element.has_headline = tag == "h1"
            self._open_blocks.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.suspect_no is not None:
            self.suspects[element.suspect_no] = (
                self.seen - self.suspects[element.suspect_no]
            )
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            element.last = len(self.blocks)
            if element.last > element.first:
                self._finish(element)
        return element.tag

    def _finish(self, element: Element) -> None:
        """Finalise an element's score and propagate it to its parent."""
        inner = element.best_inner
        if (
            inner
            and element.tag in _CONTAINER_TAGS
            and self._open_blocks
            and inner.tag != "article"
        ):
            # An <article>, or a container that adds the headline, outranks the inner container.
            if element.tag == "article" or (
                element.has_headline and not inner.has_headline
            ):
                element.score = max(element.score, inner.score + 1)
        self.elements.append(element)
        if not self._open_blocks:
            return
        parent = self._open_blocks[-1]
        candidate = element if element.tag in _CONTAINER_TAGS else inner
        parent.score += (
            element.score / 2 if element.tag in _CONTAINER_TAGS else element.score
        )
        parent.has_headline |= element.has_headline
        if candidate and (
            not parent.best_inner or candidate.score > parent.best_inner.score
        ):
            parent.best_inner = candidate


def parse_outline(html: str) -> Outline:
    """Parse a page's outline, keeping forms or apparent boilerplate that wrap the main content.

    A wrapper contains either ``main``, or a headline, a paragraph and most of the page's text.
    """
    outline = Outline(html)
    wrappers = {
        index
        for index, counts in enumerate(outline.suspects)
        if counts["main"]
        or (
            counts["h1"]
            and counts["p"]
            and 2 * counts["characters"] > outline.seen["characters"]
        )
    }
    return Outline(html, wrappers) if wrappers else outline
