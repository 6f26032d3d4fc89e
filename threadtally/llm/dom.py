"""A lenient, linear-time HTML parser that returns a page's elements and text."""

from __future__ import annotations

import html
import re
from collections import Counter

PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd caption figcaption address summary".split()
)
CONTAINER_TAGS = frozenset(
    "body main article section div center blockquote figure details ul ol dl table thead tbody"
    " tfoot tr td th hgroup header footer nav aside form fieldset menu dialog".split()
)

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_AUTO_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
      | <(?P<raw>script|style|title|textarea)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <!--.*?(?:-->|\Z)
      | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """A DOM element. ``own_chars`` is the length of its direct text, excluding descendants."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block: Element = self if tag in _BLOCK_TAGS else parent.block
        self.own_chars = 0


TextRun = tuple[int, Element, str]


def parse(page: str, element_cls: type[Element]) -> tuple[list[Element], list[TextRun]]:
    """Parse HTML into elements (in document order, body first) and decoded text runs.

    Each run is a ``(block index, element, text)`` tuple. Scripts, styles, the title and comments
    produce no text. A ``<br>`` is treated as whitespace.
    """
    current = element_cls("body", "", None)
    elements, runs, open_tags, block_index = [current], [], Counter(), 0

    def close_tag(tag: str) -> Element:
        nonlocal block_index
        node = current
        while True:
            open_tags[node.tag] -= 1
            block_index += node.tag in _BLOCK_TAGS
            if node.tag == tag:
                return node.parent
            node = node.parent

    for text, _, slash, tag, attributes in _TOKEN.findall(
        _OVERLONG_REFERENCE.sub("\ufffd", page)
    ):
        tag = tag.lower()
        if text or tag == "br":
            text = html.unescape(text or " ")
            current.own_chars += len(text.strip())
            runs.append((block_index, current, text))
        elif not tag or tag in _IMPLIED_TAGS:
            continue
        elif slash:
            current = close_tag(tag) if open_tags[tag] else current
        else:
            while tag in _BLOCK_TAGS and current.block.tag in {
                "p",
                *_AUTO_CLOSE_RULES.get(tag, ()),
            }:
                current = close_tag(current.block.tag)
            if tag == current.tag == "a":
                current = close_tag("a")
            block_index += tag in _BLOCK_TAGS
            elements.append(element_cls(tag, attributes, current))
            if tag not in _VOID_TAGS and not _is_self_closing(attributes):
                current = elements[-1]
                open_tags[tag] += 1
    return elements, runs


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))
