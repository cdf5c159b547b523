"""HTML parser that builds a tree of visible elements, tolerating missing and unmatched end tags."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_DOCUMENT_TAGS = ("html", "head", "body")


@dataclass(eq=False)
class Node:
    """An HTML element with character and tag counts for its content, in total and for links."""

    tag: str
    attributes: dict[str, str | None]
    parent: Node | None
    content: list[Node | str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    def children(self) -> list[Node]:
        return [item for item in self.content if isinstance(item, Node)]

    def subtree(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children())
        return nodes

    def path_to_body(self) -> Iterator[Node]:
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(html: str) -> Node:
    """Parse a page and return its body node, with character references decoded."""
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment, but some HTMLParser versions raise on it.
    builder.feed(html.replace("<![", "<!_["))
    builder.close()
    return builder.open[0]


def compute_node_counts(body: Node) -> list[Node]:
    """Update every node's counts in place and return the nodes in breadth-first order."""
    nodes = body.subtree()
    for node in reversed(nodes):
        node.chars = node.link_chars = node.tags = node.link_tags = 0
        for item in node.content:
            if isinstance(item, str):
                node.chars += len(item.strip())
            else:
                node.chars += item.chars
                node.link_chars += item.link_chars
                node.tags += item.tags + 1
                node.link_tags += item.link_tags + (item.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    return nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("body", {}, None)]
        self.open_blocks = ["body"]
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        if tag in BLOCK_TAGS and tag != "br":
            while self.open_blocks[-1] == "p" or self.open_blocks[-1] in tags_to_close:
                self.handle_endtag(self.open_blocks[-1])
        elif tag in tags_to_close:
            self.handle_endtag(tag)
        node = Node(tag, dict(attrs), self.open[-1])
        if tag not in INVISIBLE_TAGS:
            self.open[-1].content.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)
            self.open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self.open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self.open_blocks.pop()

    def handle_data(self, data: str) -> None:
        self.open[-1].content.append(data)
