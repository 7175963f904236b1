"""Lenient HTML parser that builds an element tree of visible text and flags boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var wbr"
)
PARAGRAPH_TAGS = _name_set("h1 h2 h3 h4 h5 h6 p pre")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_DOCUMENT_TAGS = _name_set("body head html")
_NON_CONTENT_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea"
    " title video"
)

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate is identified by tag or by keywords in an element's class, id or role.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav")
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr"
    " login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo recommended related replies reply share sharing sidebar signup social sponsor"
    " sponsored subscribe topbar"
)
_ARTICLE_KEYWORDS = _name_set("article entry main post story")

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Names like `has-sidebar` or `no_ads` describe the layout, not the element's own role.
_LAYOUT_FLAG_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without)[-_A-Z]\S*")

# Python rejects integers with thousands of digits, and no valid code point is this long.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element whose text is the slice `first_run:last_run` of the page's text runs.

    Counts cover the whole subtree, except `own_chars`, which covers only direct text.
    """

    tag: str
    parent: "Node | None"
    first_run: int
    last_run: int = 0
    css_class: str = ""
    block: "Node | None" = None
    children: list["Node"] = field(default_factory=list)
    in_article: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    in_link: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse_page(html: str) -> tuple[list[Node], list[str]]:
    """Return nodes in document order (body first) and text runs, with spaces between blocks."""
    builder = _TreeBuilder()
    # A trailing space flushes pending text. `close()` would also emit a truncated tag as text.
    builder.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html) + " ")
    builder.close_through(builder.nodes[0])
    return builder.nodes, builder.runs


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._top = Node("body", None, 0)
        self._top.block = self._top
        self._open: Counter[str] = Counter()
        self.nodes, self.runs = [self._top], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in INLINE_TAGS
        if is_block:
            self.runs.append(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        in_non_content = self._top.is_unseen and any(
            self._open[name] for name in _NON_CONTENT_TAGS
        )
        if is_block and tag not in _NON_CONTENT_TAGS and not in_non_content:
            while (
                self._top.block.tag == "p"
                or self._top.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close_through(self._top.block)
        parent = self._top
        node = self._top = Node(tag, parent, len(self.runs))
        node.block = node if is_block else parent.block
        _classify_node(node, dict(attrs))
        parent.children.append(node)
        self.nodes.append(node)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost matching element, if any. An inline end tag never closes a block."""
        if not self._open[tag]:
            self.runs.append("" if tag in INLINE_TAGS else " ")
            return
        node = self._top
        while node.tag != tag:
            if tag in INLINE_TAGS and node.block is node:
                return
            node = node.parent
        self.close_through(node)

    def handle_data(self, data: str) -> None:
        if not self._top.is_unseen:
            self.runs.append(data)
            self._top.own_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as a comment, as browsers do. The standard parser can raise on it."""
        return self.parse_bogus_comment(i, report)

    def close_through(self, node: Node) -> None:
        """Close an open element and all of its open descendants."""
        while self._top is not node.parent:
            self._top.last_run = len(self.runs)
            self._open[self._top.tag] -= 1
            self._top = self._top.parent
        if node.block is node:
            self.runs.append(" ")


def _classify_node(node: Node, attributes: dict[str, str | None]) -> None:
    tag, parent = node.tag, node.parent
    node.is_unseen = parent.is_unseen or tag in _NON_CONTENT_TAGS
    node.in_link = parent.in_link or "href" in attributes
    node.in_article = parent.in_article or tag in _ARTICLE_KEYWORDS
    node.is_furniture = tag in _BOILERPLATE_TAGS
    is_header = tag == "header"
    if attributes.keys() - {"href"}:
        node.css_class = attributes.get("class") or ""
        names = f"{node.css_class} {attributes.get('id')} {attributes.get('role')}"
        tokens = set(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_LAYOUT_FLAG_PATTERN.sub("", names)),
            )
        )
        is_header |= "header" in tokens
        node.in_article |= not tokens.isdisjoint(_ARTICLE_KEYWORDS - {"main"})
        node.is_furniture |= node.block is node and not tokens.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        node.is_unseen |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
    node.is_furniture |= is_header and not node.in_article
