"""Parse an HTML page into a tree of block elements, with runs of visible text as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags hold body text; layout tags divide a page into regions.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav search section "
    "summary table tbody td tfoot th thead tr".split()
)
# Text in deeper elements is attached to the deepest retained ancestor, which bounds all recursion over a tree.
MAX_DEPTH = 100

_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = _BREAK_TAGS | frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Start tag -> (open tags that it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# ARIA roles and their equivalent HTML elements.
_ROLE_TO_TAG = {
    "alertdialog": "dialog",
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "main": "main",
    "navigation": "nav",
    "search": "search",
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no valid code point needs more than seven.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element with its class and id in `names`, or a `TEXT_TAG` leaf with its position in the page in `order`."""

    tag: str
    names: str = ""
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked_characters: int = 0
    order: int = 0


class _TreeBuilder(HTMLParser):
    """Lenient HTML parser that, like a browser, tolerates missing or unmatched end tags and truncated pages."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body")
        self._open_tags, self._open_nodes = [""], [self.root]
        self._pieces: list[str] = []
        self._linked = self._runs = 0
        self._in_link = False
        # The inline or embedded element being skipped, and the open count per tag within it, including its own.
        self._skipped = ""
        self._open_in_skipped: Counter[str] = Counter()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open_nodes[-1].children.append(
                Node(TEXT_TAG, "", [], text, min(self._linked, len(text)), self._runs)
            )
            self._runs += 1
        self._pieces, self._linked = [], 0

    def _close(
        self, tags: set[str] | frozenset[str], stop_tags: set[str] | tuple = ()
    ) -> None:
        for depth in range(len(self._open_tags) - 1, 0, -1):
            if self._open_tags[depth] in tags:
                del self._open_tags[depth:], self._open_nodes[depth:]
                return
            if self._open_tags[depth] in stop_tags:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
        if self._skipped:
            self._open_in_skipped[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes, is_hidden)
        elif (
            tag in _IGNORED_TAGS
            or is_hidden
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._skipped, self._open_in_skipped = tag, Counter([tag])
        elif tag in _BREAK_TAGS:
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes

    def _open_block(
        self, tag: str, attributes: dict[str, str], is_hidden: bool
    ) -> None:
        self._end_run()
        if (
            self._open_tags[-1] == "p"
            or self._open_tags[-1] in HEADING_TAGS
            and tag in PROSE_TAGS
        ):
            self._close({self._open_tags[-1]})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self._open_tags) < MAX_DEPTH:
            node = Node(
                _ROLE_TO_TAG.get(attributes.get("role"), tag),
                f"{attributes.get('class', '')} {attributes.get('id', '')}".strip(),
            )
            if not is_hidden:
                self._open_nodes[-1].children.append(node)
            self._open_tags.append(tag)
            self._open_nodes.append(node)

    def _end_in_skipped(self, tag: str) -> None:
        """Handle an end tag in skipped content. Stop skipping if it closes the skipped element or an enclosing block."""
        if self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
            if not self._open_in_skipped[self._skipped]:
                self._skipped = ""
        elif tag in self._open_tags:
            self._skipped = ""
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped:
            self._end_in_skipped(tag)
        elif tag in _BLOCK_TAGS:
            self._end_run()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})
            self._in_link &= tag in HEADING_TAGS
        elif tag in _BREAK_TAGS:
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_run()


def parse_page(html: str) -> Node:
    """Parse a full page into a tree of visible blocks, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    builder.close()
    return builder.root
