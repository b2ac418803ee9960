"""Parse HTML into a tree of block elements with text at the leaves, removing boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container elements that define the page layout.
LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright foot footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo recommended related replies reply share side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Headings that mark the end of the article.
_TRAILING_SECTION_PATTERN = re.compile(
    r"[\d ]*(?:(?:reader )?comments?|replies|related \w+|leave a (?:comment|reply))[\d ():]*",
    re.I,
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre summary tfoot th "
    "thead ul".split()
)
_BLOCK_TAGS = HEADING_TAGS | LAYOUT_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
# Elements whose content is skipped, and void elements, which have no end tag.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+$|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Deeper elements are flattened into their ancestor to limit recursion depth.
_MAX_DEPTH = 100


class Node:
    """A block element with either ``children`` or ``text``. ``link_chars`` counts the characters inside links."""

    def __init__(self, tag: str, name: str = "", is_boilerplate: bool = False) -> None:
        self.tag = tag
        self.label = f"{tag}.{name}"
        self.is_chrome = is_boilerplate
        self.children: list[Node] = []
        self.text, self.link_chars = "", 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def count_prose(self) -> int:
        return sum(len(node.text) - node.link_chars for node in self.walk())


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree, tolerating missing or unmatched end tags. Plain text becomes a single block."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, whereas HTMLParser raises an error on unknown ones.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.close_down_to(0)
    _remove_boilerplate(
        builder.root,
        builder.root.count_prose(),
        " ".join(builder.title.split()),
        in_article=False,
    )
    return builder.root


def _remove_boilerplate(
    node: Node, page_prose_chars: int, title: str, in_article: bool
) -> None:
    """Remove boilerplate and trailing sections in place.

    Keeps a container with the headline and most of the non-link text, and the headline in an article's own header.
    """
    content_nodes = []
    for child in node.children:
        if child.tag in HEADING_TAGS - {"h1"} and _TRAILING_SECTION_PATTERN.fullmatch(
            child.text
        ):
            break
        landmarks = (
            [
                descendant
                for descendant in child.walk()
                if descendant.tag in ("h1", "main")
            ]
            if child.is_chrome
            else []
        )
        if not child.is_chrome or (
            landmarks
            and 2 * child.count_prose() > page_prose_chars
            and child.tag != "header"
        ):
            _remove_boilerplate(
                child,
                page_prose_chars,
                title,
                in_article or child.tag in ("article", "main"),
            )
            content_nodes.append(child)
        else:
            content_nodes += [
                elem
                for elem in landmarks
                if in_article
                or (elem.text in title and 2 * len(elem.text) > len(title))
            ]
    node.children = content_nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root, self.title = Node("body"), ""
        self._open = [self.root]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        self._silent_tag, self._silent_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent_depth:
            self._silent_depth += tag == self._silent_tag
        elif tag in _VOID_TAGS:
            self._add_void(tag)
        elif tag not in ("html", "head", "body"):
            attributes = {name: value or "" for name, value in attrs}
            is_hidden = (
                "hidden" in attributes
                or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
            )
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            ).split()
            tokens = {
                token.lower() for name in names for token in _NAME_PARTS.findall(name)
            }
            is_boilerplate = (
                is_hidden
                or tag in _BOILERPLATE_TAGS
                or (
                    tag not in HEADING_TAGS
                    and not tokens.isdisjoint(_BOILERPLATE_NAMES)
                )
            )
            if tag in _BLOCK_TAGS:
                self._open_block(
                    Node(
                        tag,
                        _SERIAL_NUMBER.sub("", names[0]) if names else "",
                        is_boilerplate,
                    )
                )
            elif tag in _NON_CONTENT_TAGS or is_boilerplate:
                self._silent_tag, self._silent_depth = tag, 1
            elif tag == "a":
                self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._silent_depth:
            self._silent_depth -= tag == self._silent_tag
            # An unclosed inline element ends with its enclosing block.
            if self._silent_tag in _NON_CONTENT_TAGS or tag != self._open[-1].tag:
                return
            self._silent_depth = 0
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_text()
            matching_depths = (
                depth
                for depth in reversed(range(len(self._open)))
                if self._open[depth].tag == tag
            )
            self.close_down_to(next(matching_depths, len(self._open)))
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._silent_depth:
            self._pieces.append(data)
            self._link_chars += len(data) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()
        elif self._silent_tag == "title":
            self.title += data

    def close_down_to(self, depth: int) -> None:
        self._end_text()
        while len(self._open) > depth:
            node = self._open.pop()
            if len(node.children) == 1 and node.children[0].tag == "text":
                text_node = node.children.pop()
                node.text, node.link_chars = text_node.text, text_node.link_chars

    def _add_void(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace. End the text block on consecutive ``<br>`` tags or an ``<hr>``."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _open_block(self, node: Node) -> None:
        self._end_text()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            node.tag, ()
        ):
            self.close_down_to(len(self._open) - 1)
        if len(self._open) < _MAX_DEPTH:
            self._open[-1].children.append(node)
            self._open.append(node)

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            text_node = Node("text")
            text_node.text, text_node.link_chars = text, min(
                self._link_chars, len(text)
            )
            self._open[-1].children.append(text_node)
        self._pieces, self._link_chars = [], 0
