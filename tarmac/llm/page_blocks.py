"""Splitting HTML into text blocks with the path of tags that leads to each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start and end a block.
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
#: What an opening tag ends if it is still open.
ENDS = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int


@dataclass
class Blocks:
    """Blocks of a page in order; feed it once."""

    found: list[Block] = field(default_factory=list)
    open: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def close_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(("page", *(step for tag, steps in self.open if tag in BLOCK for step in steps)), text, self.linked))
        self.parts, self.linked = [], 0

    def add_text(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.parts.append(text)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(text)

    def end(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                if any(name in BLOCK for name, _ in self.open[place:]):
                    self.close_block()
                del self.open[place:]
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK:
            self.close_block()
            if tag in ENDS and (last := next((t for t, _ in reversed(self.open) if t in BLOCK), None)) in ENDS[tag]:
                self.end(last)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID and not attributes.endswith("/"):
            names = [word for found in NAMES.findall(attributes) for word in re.split(r"[\s_-]+", "".join(found).lower()) if word]
            self.open.append((tag, (tag, *(f".{name}" for name in names))))


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, character references decoded and white space collapsed."""
    blocks, at = Blocks(), 0
    while match := MARKUP.search(page, at):
        blocks.add_text(page[at : match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if match["end"]:
            blocks.end(tag)
        elif tag in SILENT and not match["attributes"].endswith("/"):
            close = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
        else:
            blocks.start(tag, match["attributes"])
    blocks.add_text(page[at:])
    blocks.close_block()
    return blocks.found
