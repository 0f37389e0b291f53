"""Strip HTML markup into lines of text and the gaps between them.

Minified pages have no usable line breaks, so lines are rebuilt from the markup: one per text block,
with a gap wherever a container of blocks starts or ends.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

from claimflow.llm.markup import EndTag, StartTag, tokenize_html


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _word_set(
    "audio canvas iframe noscript object script style svg template title video"
)
_FORM_CONTROL_TAGS = _word_set("button datalist label select textarea")
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6 summary")
_CONTAINER_TAGS = _BOILERPLATE_TAGS | _word_set(
    "article body center details div fieldset main section td"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _word_set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li ol p"
    " pre summary table tbody tfoot th thead tr ul"
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
# Words in a class or id that mark an element as boilerplate.
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar"
)
# A class with one of these words describes the layout or the topic, as in "has-sidebar".
_MODIFIER_WORDS = _word_set("and category has layout no tag with without")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Container(NamedTuple):
    """An element that holds text. Containers with the same tag and class path share a ``style``.

    Containers are numbered in document order, so each sorts before its descendants.
    """

    number: int = 0
    style: int = 0


class Line(NamedTuple):
    """The text of one block, with metadata derived from its markup."""

    text: str = ""
    link_chars: int = 0
    box: Container = Container()
    is_title: bool = False
    # Whether the markup declares this line as main content.
    is_declared: bool = False
    follows_gap: bool = False
    is_heading: bool = False
    # Whether the text sits directly in its container, with no enclosing paragraph or similar block.
    is_bare: bool = False
    # The innermost container that holds both this line and the previous one.
    shared_box: Container = Container()


@dataclass(slots=True)
class _Element:
    tag: str
    box: Container = Container()
    is_unseen: bool = False
    is_furniture: bool = False
    in_form: bool = False
    in_link: bool = False
    in_main: bool = False
    in_article: bool = False
    holds_blocks: bool = False


def strip_markup(html: str) -> list[Line]:
    """Return a page's visible lines, excluding elements marked up as boilerplate.

    Character references are decoded and whitespace is collapsed. Any malformed HTML is accepted.
    """
    return _MarkupStripper().read(html)


class _MarkupStripper:
    def __init__(self):
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._open_blocks = self._open[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._boxes = 0
        self._follows_gap = False
        self._last_was_bare = False
        self._shared_box = Container()

    def read(self, html: str) -> list[Line]:
        for token in tokenize_html(html):
            if isinstance(token, StartTag):
                self._start_tag(*token)
            elif isinstance(token, EndTag):
                self._end_tag(token.name)
            else:
                self._add_text(token)
        self._end_line()
        return self.lines

    def _start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _VOID_TAGS:
            return
        self._end_implied(tag)
        element = _describe(tag, attrs, self._open[-1])
        if tag in _CONTAINER_TAGS:
            self._boxes += 1
            signature = " ".join(
                [tag, *_NAME_WORD_PATTERN.findall(attrs.get("class", ""))]
            )
            element.box = Container(
                self._boxes, crc32(signature.encode(), element.box.style)
            )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            parent_block = self._open_blocks[-1]
            if not parent_block.holds_blocks:
                parent_block.holds_blocks = True
                self._mark_edge(parent_block)
            self._open_blocks.append(element)
        if tag in ("article", "h1", "main"):
            self._admit_form()

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if (
            tag in _BLOCK_TAGS
            or tag in _INVISIBLE_TAGS
            or tag in _FORM_CONTROL_TAGS
            or self._is_innermost(tag)
        ):
            target_depth = self._open_tags[tag] - 1
            while self._open_tags[tag] > max(target_depth, 0):
                self._end_element()

    def _add_text(self, data: str) -> None:
        element = self._open[-1]
        if not (element.is_unseen or element.is_furniture or element.in_form):
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0

    def _is_innermost(self, tag: str) -> bool:
        """Return whether an inline tag may close here. It can't close a nested container."""
        return self._open[-1].tag == tag or self._open[-1].tag not in _CONTAINER_TAGS

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._open_blocks[-1].tag == "p":
            self._end_tag("p")
        stack = self._open_blocks if tag in _BLOCK_TAGS else self._open
        while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_tag(stack[-1].tag)

    def _end_element(self) -> None:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_line()
            self._mark_edge(self._open_blocks.pop())
        self._open_tags[self._open.pop().tag] -= 1
        self._shared_box = min(self._shared_box, self._open[-1].box)

    def _admit_form(self) -> None:
        """Stop skipping a form once main content starts in it, as some sites wrap pages in one."""
        for element in reversed(self._open):
            if not element.in_form:
                break
            element.in_form = False

    def _mark_edge(self, element: _Element) -> None:
        inside_article = element.in_article and element.tag != "article"
        if (
            element.tag in _CONTAINER_TAGS
            and element.holds_blocks
            and not inside_article
        ):
            self._follows_gap |= not (
                element.is_furniture or element.in_form or element.is_unseen
            )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open_blocks[-1]
            is_bare = block.tag in _CONTAINER_TAGS
            # Insert a gap between text in its own container and paragraphs next to that container.
            if is_bare != self._last_was_bare and self.lines and not block.in_article:
                self._follows_gap |= block.box != self.lines[-1].box
            flags = (block.tag == "h1", block.in_main, self._follows_gap)
            context = (block.tag in _HEADING_TAGS, is_bare, self._shared_box)
            self.lines.append(Line(text, self._link_chars, block.box, *flags, *context))
            self._follows_gap, self._last_was_bare, self._shared_box = (
                False,
                is_bare,
                block.box,
            )
        self._pieces, self._link_chars = [], 0


def _describe(tag: str, attrs: dict[str, str], parent: _Element) -> _Element:
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    is_main = tag == "main" or attrs.get("role") == "main"
    return _Element(
        tag,
        parent.box,
        is_unseen=parent.is_unseen
        or tag in _INVISIBLE_TAGS
        or (is_hidden and tag not in ("html", "body")),
        is_furniture=not is_main
        and (parent.is_furniture or _is_boilerplate(tag, attrs, parent)),
        in_form=parent.in_form or tag == "form",
        in_link=(parent.in_link and not is_main) or (tag == "a" and "href" in attrs),
        in_main=parent.in_main or is_main or is_article,
        in_article=parent.in_article or is_article,
    )


def _is_boilerplate(tag: str, attrs: dict[str, str], parent: _Element) -> bool:
    if tag in ("html", "body", "form"):
        return False
    # A header inside the main content holds its title, so it is not boilerplate.
    keywords = _BOILERPLATE_WORDS if parent.in_main else _BOILERPLATE_WORDS | {"header"}
    if tag in _FORM_CONTROL_TAGS or (
        tag in _BOILERPLATE_TAGS and (tag != "header" or tag in keywords)
    ):
        return True
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words & keywords and not words & _MODIFIER_WORDS:
            return True
    return attrs.get("role") in _BOILERPLATE_ROLES
