"""Parse HTML into text blocks, each labelled with the path of its enclosing block elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
PROSE_TAGS = frozenset(
    """p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption
    table caption thead tbody tfoot tr td th""".split()
)
_CONTAINER_TAGS = frozenset(
    """div section article main header footer nav aside form fieldset dialog menu address center
    details summary""".split()
)
_SKIPPED_TAGS = frozenset(
    """title script style template noscript iframe object svg canvas video audio select textarea
    button label""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset({"html", "head", "body"})

# The open elements that each start tag implicitly closes, in addition to `p`.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile("<[A-Za-z/!?]")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """The last node of a tag path: a tag and the words in its class, id and role attributes."""

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]


class Block(NamedTuple):
    """The text between two block tags, with the number of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


class _Element(NamedTuple):
    """An open element. Its own text belongs to `path`, and its child blocks nest under `scope`."""

    tag: str
    path: TagPath
    scope: TagPath
    is_link: bool = False
    is_unread: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = TagPath(None, "body", frozenset())
        self.paths: dict[object, TagPath] = {None: root}
        self.blocks: list[Block] = []
        self._open = [_Element("body", root, root)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        path = self._open[-1].path
        scope = self._open[-1].scope
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            path, scope = self._start_block(tag, attributes)
        is_link = tag == "a" and "href" in attributes
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        parent = self._open[-1]
        is_skipped = parent.is_unread or is_hidden or tag in _SKIPPED_TAGS
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(tag, path, scope, parent.is_link or is_link, is_skipped)
        )

    def _start_block(
        self, tag: str, attributes: dict[str, str]
    ) -> tuple[TagPath, TagPath]:
        self.end_block()
        while (
            open_tag := self._open[-1].path.tag
        ) == "p" or open_tag in _IMPLICIT_END_TAGS.get(tag, ()):
            self.handle_endtag(open_tag)
        labels = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        path_key = (
            self._open[-1].scope,
            tag,
            frozenset(map(str.lower, _NAME_WORD.findall(labels))),
        )
        path = self.paths.setdefault(path_key, TagPath(*path_key))
        if tag != "div" or path.names:
            return path, path
        # Divs with no class, id or role words differ only by position, so each gets its own scope.
        return path, self.paths.setdefault(len(self.paths), TagPath(*path_key))

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        element = self._open[depth]
        parent = self._open[depth - 1]
        if tag == element.path.tag or element.path is not self._open[-1].path:
            # A misnested end tag of a formatting-only element must not close blocks opened in it.
            if element == parent._replace(tag=tag):
                return
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths (parents first) and blocks in order, tolerating malformed HTML."""
    parser = _BlockParser()
    # HTMLParser raises on marked sections and oversized numeric character references.
    parser.feed(_OVERSIZED_CHAR_REF.sub("�", html.replace("<![", "<! [")))
    # If the page is truncated inside a tag or comment, discard the incomplete markup.
    if not _TAG_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return list(parser.paths.values()), parser.blocks
