"""Text blocks of web pages with the tags around them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as page text.
SILENT = frozenset("head iframe noscript object script style svg template textarea title".split())
# Elements that can stand in a head; any other ends it, as its end tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that end an open neighbour of the same kind.
ITEMS = frozenset("dd dt li option td th tr".split())
_NAME = re.compile("[a-z]+")


@dataclass
class Block:
    """One block: its text with single spaces, the names around it, and how many characters are links."""

    text: str
    names: frozenset[str]
    linked: int


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.shown = False
        self.names: frozenset[str] = frozenset()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.names, self.linked))
        self.parts, self.linked, self.shown = [], 0, False

    def _pop(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def _end_paragraph(self, tag: str) -> None:
        """A block ends an open paragraph, and an item the item before it."""
        at = len(self.open) - 1
        while at >= 0 and self.open[at][0] in INLINE:
            at -= 1
        if at >= 0 and self.open[at][0] == "p":
            del self.open[at:]
        if tag in ITEMS and self.open and self.open[-1][0] == tag:
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
        if tag not in HEAD:
            self._end_head()
        if tag in VOID:
            return
        if tag == "body":
            self._pop("head")
        if tag not in INLINE:
            self._end_paragraph(tag)
        own = {tag}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                own.update("." + x for x in _NAME.findall(value.lower()))
        above = self.open[-1][1] if self.open else frozenset()
        self.open.append((tag, above | own))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self._pop(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        names = self.open[-1][1] if self.open else frozenset()
        if names & SILENT:
            return
        if not self.shown and data.strip():
            self.names, self.shown = names - INLINE, True
        self.parts.append(data)
        if "a" in names:
            self.linked += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    """All shown text of a page in order; markup may be broken or cut off.  NULL has none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks
