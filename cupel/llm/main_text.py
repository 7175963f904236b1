"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by its link density. The element with the
largest sum of child densities identifies the content root. The minimum density on the path from
that root to the body is the threshold for including neighbouring elements.
Density can't distinguish a long notice or reader comment from an article, so elements whose markup
identifies them as boilerplate are removed first.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.functions.expressions import quote_identifier
from cupel.llm.batches import make_text_udf
from cupel.llm.dom import INLINE_TAGS, PARAGRAPH_TAGS, Node, parse_page

# Elements that structure running text and are never a whole article.
_PROSE_TAGS = (
    INLINE_TAGS
    | PARAGRAPH_TAGS
    | set("blockquote dd dl figure li ol table tbody tr ul".split())
)

# Without this floor, density would be independent of text length on a page with no links.
_MIN_PAGE_LINK_DENSITY = 0.1

# A block with multiple links is treated as a menu above this fraction of linked characters.
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column with each page's article, stripped of boilerplate, scripts and markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Null, empty and textless pages yield an empty string. Malformed markup
    is repaired regardless of length or depth. Rows are processed independently, so duplicate rows
    and null ids are preserved, and empty input yields empty output. Other columns pass through,
    but an existing `text` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text_of, html_batch.to_pylist()), pa.string())

    return pages_df.withColumn(
        "text", make_text_udf(extract_batch, "string")(quote_identifier(html))
    )


def main_text_of(html: str) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    nodes, runs = parse_page(html)
    _accumulate_subtree_counts(nodes)
    page_link_density = max(
        nodes[0].link_chars / max(nodes[0].chars, 1), _MIN_PAGE_LINK_DENSITY
    )
    nodes = _prune_subtrees(nodes, runs, _find_boilerplate(nodes))
    _accumulate_subtree_counts(nodes)
    _compute_densities(nodes, page_link_density)

    content_root = _find_content_root(nodes)
    threshold = min(node.density for node in _path_to_body(content_root))
    article_nodes = sorted(
        _select_article_nodes(content_root, threshold), key=lambda node: node.first_run
    )
    menus = {node for node in nodes if node.density < threshold and _is_menu(node)}
    _prune_subtrees(nodes, runs, menus)
    texts = ("".join(runs[node.first_run : node.last_run]) for node in article_nodes)
    return " ".join(" ".join(texts).split())


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_density: float
) -> float:
    """Compute an element's composite text density from its counts and the page's link density."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_density * chars
        + math.e
    )
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def _accumulate_subtree_counts(nodes: list[Node]) -> None:
    for node in nodes:
        node.chars, node.link_chars = node.own_chars, node.own_chars * node.in_link
        node.tags = node.links = 0
    for node in nodes[:0:-1]:
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + 1
        parent.links += node.links + (node.in_link and not parent.in_link)


def _compute_densities(nodes: list[Node], page_link_density: float) -> None:
    """Set each node's `density` and `density_sum`, counting its direct text as an extra child."""
    for node in nodes:
        counts = node.chars, node.tags, node.link_chars, node.links
        node.density = composite_density(*counts, page_link_density)
        if node.own_chars and not node.in_link:
            node.density_sum = composite_density(
                node.own_chars, 1, 0, 0, page_link_density
            )
        if node.parent:
            node.parent.density_sum += node.density


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_nodes_containing(nodes: list[Node], tag: str) -> set[Node]:
    """Return the `tag` elements that contain text, along with their ancestors."""
    matches = set()
    for node in reversed(nodes):
        if node in matches or (node.tag == tag and node.chars):
            matches.update((node, node.parent))
    return matches - {None}


def _find_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return nodes flagged as boilerplate, excluding article wrappers such as a page-wide form."""
    with_headline = _find_nodes_containing(nodes, "h1")
    with_paragraph = _find_nodes_containing(nodes, "p")
    wrappers = _find_nodes_containing(nodes, "main") | (
        with_headline & _find_nodes_containing(nodes, "article")
    )
    candidates = with_headline | {
        node for node in _find_nodes_containing(nodes, "nav") if node.tag == "form"
    }
    wrappers |= {
        node for node in candidates & with_paragraph if 2 * node.chars > nodes[0].chars
    }
    return {node for node in nodes if node.is_furniture} - wrappers


def _prune_subtrees(
    nodes: list[Node], runs: list[str], subtree_roots: set[Node]
) -> list[Node]:
    """Blank the text runs of the given subtrees in place and return the remaining nodes."""
    remaining, pruned = [], set()
    for node in nodes:
        if node.parent in pruned:
            pruned.add(node)
        elif node in subtree_roots:
            pruned.add(node)
            runs[node.first_run : node.last_run] = [" "] * (
                node.last_run - node.first_run
            )
        else:
            remaining.append(node)
    return remaining


def _find_content_root(nodes: list[Node]) -> Node:
    """Find the container of the node with the largest density sum, within landmarks if present."""
    with_headline = _find_nodes_containing(nodes, "h1")
    landmarks = [
        node for node in nodes if node.tag == "article" and node in with_headline
    ]
    landmarks = landmarks or [
        node for node in nodes if node.tag == "main" and node.chars
    ]
    candidates = set(landmarks or nodes[:1])
    for node in nodes:
        if node.parent in candidates:
            candidates.add(node)
    densest = max(
        (node for node in nodes if node in candidates),
        key=lambda node: node.density_sum,
    )
    containers = [
        node for node in _path_to_body(densest) if node.tag not in _PROSE_TAGS
    ]
    return next((node for node in containers if node.tag == "article"), containers[0])


def _select_article_nodes(content_root: Node, threshold: float) -> Iterator[Node]:
    """Yield the content root, its preceding headline, and dense neighbours that continue it."""
    yield content_root
    if content_root.tag == "article":
        return
    needs_headline = not _has_headline(content_root)
    for node in _path_to_body(content_root):
        is_nested_root = node is content_root and node.parent and node.parent.parent
        for sibling in reversed(node.parent.children if node.parent else ()):
            if sibling is node or not sibling.density:
                continue
            same_selector = (sibling.tag, sibling.css_class) == (
                node.tag,
                node.css_class,
            )
            is_continuation = same_selector and (
                node.tag == "section" or node is content_root and node.css_class
            )
            is_prose = is_nested_root and sibling.tag in _PROSE_TAGS
            if (
                needs_headline
                and sibling.first_run < content_root.first_run
                and _has_headline(sibling)
            ):
                needs_headline = False
                yield sibling
            elif (is_continuation or is_prose) and max(
                sibling.density, sibling.density_sum
            ) >= threshold:
                yield sibling


def _has_headline(node: Node) -> bool:
    return any(candidate.tag == "h1" for candidate in (node, *node.children))


def _is_menu(node: Node) -> bool:
    is_container = node.block is node and node.tag not in PARAGRAPH_TAGS
    return (
        is_container
        and node.links > 1
        and node.link_chars > _MENU_LINK_DENSITY * node.chars
    )
