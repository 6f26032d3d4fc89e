"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links. Each element is scored with that density and
with the sum of its children's densities. The container with the largest sum is selected as content,
and the minimum density on its path to the body is the threshold for any other content. Elements
marked up as boilerplate, such as menus and comments, are removed first. If a page has an
``<article>`` or ``<main>`` element, the search for the largest sum is restricted to it.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from threadtally.llm.dom import CONTAINER_TAGS, PARAGRAPH_TAGS, Element, parse

# Elements that never contain the main content.
_NOISE_TAGS = frozenset(
    "nav aside footer menu dialog button select label noscript template svg canvas iframe object"
    " audio video".split()
)
# Words in a class, id or role attribute that mark an element as boilerplate.
_NOISE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies copyright dialog"
    " disclaimer disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo related replies reply respond share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_STATE_NAMES = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(
    r"""display:\s*none|visibility:\s*hidden|aria-hidden=["']?true""", re.I
)

# Content outside the densest subtree must reach this fraction of that subtree's density sum.
_MIN_SHARE = 0.3


class _Node(Element):
    """An element with counts aggregated over its subtree, excluding boilerplate."""

    chars = link_chars = tags = link_tags = 0
    density = density_sum = 0.0
    is_noise = in_code = has_main = has_title = has_prose = False
    # The nearest article or main element, and the subtree's container with the largest density sum.
    region: _Node | None = None
    densest: _Node | None = None


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main content of ``html`` into ``text``, replacing any existing ``text`` column.

    Blocks are joined with two newlines, and whitespace within a block is collapsed to one space.
    Null, empty and boilerplate-only pages yield an empty string. There is no limit on page length
    or depth, malformed markup is parsed on a best-effort basis, and duplicates are kept. No shuffle
    is required.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py() or "") for page in batch), pa.string()
        )

    return pages.withColumn("text", arrow_udf(extract, "STRING")("html"))


def extract_main_text(page: str) -> str:
    """Extract the main text of a single HTML page."""
    nodes, runs = parse(page, _Node)
    content = _select_content_nodes(_score_nodes(_aggregate_subtree_counts(nodes)))
    runs_by_block = groupby((run for run in runs if run[1] in content), itemgetter(0))
    blocks = (
        " ".join("".join(map(itemgetter(2), block)).split())
        for _, block in runs_by_block
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted to favor fewer link characters and link tags.

    Returns 0 if there is no text. Other zero counts are treated as 1.
    """
    if not chars:
        return 0.0
    non_link_chars = (chars - link_chars) or 1
    link_chars = link_chars or 1
    tags, link_tags = tags or 1, link_tags or 1
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def _aggregate_subtree_counts(nodes: list[_Node]) -> list[_Node]:
    """Aggregate counts for each subtree, and return the nodes outside boilerplate."""
    body = nodes[0]
    page_chars = sum(node.own_chars for node in nodes)
    for node in nodes[1:]:
        node.region = node if node.tag in ("article", "main") else node.parent.region
        node.in_code = node.tag in ("pre", "code") or node.parent.in_code
    for node in reversed(nodes[1:]):
        node.chars += node.own_chars
        node.link_chars = node.chars if node.tag == "a" else node.link_chars
        node.has_main |= node.tag == "main"
        node.has_title |= node.tag == "h1"
        node.is_noise = _is_noise(node, page_chars)
        if not node.is_noise:
            parent = node.parent
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (node.tag == "a")
            parent.has_main |= node.has_main
            parent.has_title |= node.has_title
            if node.chars > node.link_chars:
                parent.has_prose |= (
                    node.tag == "h1" if parent is body else node.tag in PARAGRAPH_TAGS
                )
    body.chars += body.own_chars
    for node in nodes[1:]:
        node.is_noise |= node.parent.is_noise
    return [node for node in nodes if not node.is_noise]


def _is_noise(node: _Node, page_chars: int) -> bool:
    attr_words = set()
    if node.attributes:
        if (
            _HIDDEN.search(node.attributes)
            or "hidden" in _QUOTED.sub("", node.attributes).split()
        ):
            return True
        attr_words = _extract_attribute_words(node)
    if node.tag in _NOISE_TAGS or (node.tag == "header" and not node.region):
        return True
    has_noise_name = attr_words & _NOISE_NAMES or (
        "header" in attr_words and not node.region
    )
    # Some pages wrap all their content in a form, or in a container named after its sidebar.
    is_wrapper = node.has_main or (node.has_title and 4 * node.chars > page_chars)
    return bool(has_noise_name or node.tag == "form") and not is_wrapper


def _extract_attribute_words(node: _Node) -> set[str]:
    """Return the lowercased words in an element's class, id and role attributes.

    Attributes inside code are ignored because they describe syntax highlighting. Heading ids are
    ignored because they only repeat the heading text.
    """
    if node.in_code:
        return set()
    ignored = "id" if node.tag in _HEADINGS else None
    values = (
        value
        for key, value in _NAME_ATTRIBUTES.findall(node.attributes)
        if key.lower() != ignored
    )
    return {
        word.lower()
        for word in _NAME_WORDS.findall(_STATE_NAMES.sub("", " ".join(values)))
    }


def _score_nodes(nodes: list[_Node]) -> list[_Node]:
    link_ratio = nodes[0].link_chars / (nodes[0].chars or 1)
    for node in reversed(nodes):
        counts = node.chars, node.link_chars, node.tags, node.link_tags
        node.density = composite_density(*counts, link_ratio)
        if node.tag in CONTAINER_TAGS:
            node.density_sum += composite_density(node.own_chars, 0, 0, 0, link_ratio)
            node.densest = _pick_denser_node(node, node.densest)
        if node.parent:
            node.parent.density_sum += node.density
            node.parent.densest = _pick_denser_node(node.densest, node.parent.densest)
    return nodes


def _pick_denser_node(one: _Node | None, other: _Node | None) -> _Node | None:
    return one if one and (not other or one.density_sum >= other.density_sum) else other


def _select_content_nodes(nodes: list[_Node]) -> set[_Node]:
    body = nodes[0]
    densest = reduce(
        _pick_denser_node, (node.densest for node in _find_semantic_roots(nodes))
    )
    path = [densest]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    min_sum = _MIN_SHARE * densest.density_sum

    # The densest subtree may be just one list or section, so walk up to include shorter siblings.
    content_root = next(
        node
        for node in path
        if node.has_title or node is body or not node.parent.has_prose
    )
    in_article = densest.region and densest.region.tag == "article"
    dense_nodes = {body}
    content = {densest.region if in_article else content_root}
    for node in nodes[1:]:
        if node.parent in dense_nodes and node.density >= threshold:
            dense_nodes.add(node)
            candidate = node.densest
            if (
                candidate
                and candidate.region is densest.region
                and candidate.density_sum >= min_sum
            ):
                content.add(candidate)
        if node.parent in content and not _is_link_list(node):
            content.add(node)
    return set() if _is_link_list(densest) else content


def _find_semantic_roots(nodes: list[_Node]) -> list[_Node]:
    """Return the ``<article>`` elements, falling back to ``<main>`` and then to the body.

    If the page has an ``<h1>``, only articles that contain one qualify.
    """
    body = nodes[0]
    regions = [node for node in nodes if node.region is node and node.chars]
    candidates = (node for node in regions if node.has_title == body.has_title)
    articles = [node for node in candidates if node.tag == "article"]
    return articles or [node for node in regions if node.tag == "main"] or [body]


def _is_link_list(node: _Node) -> bool:
    return (
        node.tag in CONTAINER_TAGS
        and node.link_tags >= 3
        and node.link_chars >= 0.8 * node.chars
    )
