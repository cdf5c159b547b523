"""Main text extraction from web pages using composite text density (Sun, Song and Liao 2011).

Main content has many characters per tag and few links. The node with the highest sum of child
densities is the core node of the page. The minimum density on its path to the body is the
threshold that other subtrees must meet to be included. Both are computed over the whole body.
Each selected subtree is expanded to include its title and enclosing article element.
"""

from __future__ import annotations

import math
import re
from collections.abc import Container, Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fitmill.llm.page_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Node,
    compute_node_counts,
    parse_page,
)
from fitmill.llm.words import map_texts
from fitmill.session import repartition_small_scan

# Tags, ARIA roles and class/id names that mark boilerplate, which can be as dense as the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments
    consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Names such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element itself.
MODIFIER_PREFIXES = frozenset("category has no tag with without".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Fraction of the core node's density sum that a subtree must exceed to be included. An article
# element must exceed the same fraction to take precedence over other text.
MIN_PART_SHARE = 0.3
MAX_SIGNATURE_CHARS = 60

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def with_main_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's main text as the ``output`` column, replacing any column with that name.

    Text blocks are in document order, one per line, with whitespace collapsed. Pages are parsed in
    full regardless of length or nesting depth. Null pages, empty pages and pages with no article
    produce an empty string. Ties for the core node go to the outermost, earliest node. All rows
    are returned, including duplicates, and empty input produces empty output.
    """
    return repartition_small_scan(pages).withColumn(output, main_text(html))


def main_text(html: str | Column) -> Column:
    """Return the column expression that ``with_main_text`` uses to extract the main text."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_article, pages.to_pylist()), pa.string())

    return map_texts(extract_batch, "string", html)


def extract_article(html: str) -> str:
    body = parse_page(html)
    nodes = compute_node_counts(body)
    link_ratio = body.link_chars / max(body.chars, 1)
    _remove_boilerplate(nodes)
    blocks = (
        " ".join(block.split())
        for block in _iter_text_blocks(body, _find_content_nodes(body, link_ratio))
    )
    return "\n".join(filter(None, blocks))


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, penalised for links relative to the page's overall link ratio."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    log_base = math.log(link_penalty + page_link_ratio * node.chars + math.e)
    content_to_link_ratio = node.chars / link_chars * tags / max(node.link_tags, 1)
    return node.chars / tags * math.log(content_to_link_ratio, log_base)


def _find_content_nodes(body: Node, link_ratio: float) -> set[Node]:
    """Return the roots of the subtrees that contain the article."""
    density, density_sum, densest = _compute_densities(body, link_ratio)
    lead_article = _find_lead_article(body)
    prefer_lead = (
        lead_article
        and density_sum[densest[lead_article]]
        > MIN_PART_SHARE * density_sum[densest[body]]
    )
    if prefer_lead and (competing_nodes := _find_competing_nodes(body, lead_article)):
        for competing_node in competing_nodes:
            competing_node.content.clear()
        density, density_sum, densest = _compute_densities(body, link_ratio)

    core = densest[body]
    threshold = min(map(density.get, core.path_to_body()))
    candidates = [body]
    for node in candidates:
        candidates.extend(
            child for child in node.children() if density[child] >= threshold
        )
    if lead_article:
        # A dense lead can raise the threshold enough to exclude the short paragraphs that follow.
        candidates += _preceding_and_following(lead_article)[1]
    min_density_sum = MIN_PART_SHARE * density_sum[core]
    dense_nodes = {
        densest[node]
        for node in candidates
        if density_sum[densest[node]] > min_density_sum
    }
    content_nodes = set(
        map(_expand_to_title, set(map(_enclosing_article, dense_nodes)))
    )
    # If the content has no title, the lead article supplies the title and intro, whatever its size.
    if lead_article and (
        prefer_lead or content_nodes.isdisjoint(_nodes_with_text_in_tags(body, {"h1"}))
    ):
        content_nodes.add(lead_article)
    return content_nodes


def _compute_densities(
    body: Node, link_ratio: float
) -> tuple[dict[Node, float], dict[Node, float], dict[Node, Node]]:
    """Return each node's density, its density sum, and the node with the highest sum in its subtree."""
    nodes = compute_node_counts(body)
    density = {node: composite_density(node, link_ratio) for node in nodes}
    density_sum, densest = {}, {}
    for node in reversed(nodes):
        children = node.children()
        direct_text = Node(
            "", {}, node, chars=node.chars - sum(child.chars for child in children)
        )
        total = composite_density(direct_text, link_ratio) + sum(
            map(density.get, children)
        )
        # Score only containers, so a long paragraph is never selected without its siblings.
        density_sum[node] = total if _is_container(node, children) else -1.0
        densest[node] = max([node, *map(densest.get, children)], key=density_sum.get)
    return density, density_sum, densest


def _find_lead_article(body: Node) -> Node | None:
    """Return the article element whose title is the page's first heading, or None."""
    stack = [body]
    while stack:
        node = stack.pop()
        if node.tag in HEADING_TAGS:
            articles = (
                ancestor
                for ancestor in islice(node.path_to_body(), 4)
                if ancestor.tag == "article"
            )
            return next(
                (
                    article
                    for article in articles
                    if article in _nodes_with_text_in_tags(article, {"h1"})
                ),
                None,
            )
        stack.extend(child for child in reversed(node.children()) if child.chars)
    return None


def _find_competing_nodes(body: Node, lead_article: Node) -> list[Node]:
    """Return the elements before the lead article and any other articles without a heading."""
    protected = _nodes_with_text_in_tags(body, HEADING_TAGS).union(
        lead_article.subtree()
    )
    untitled_articles = [
        node
        for node in body.subtree()
        if node.tag == "article" and node not in protected
    ]
    return [
        node
        for node in _preceding_and_following(lead_article)[0] + untitled_articles
        if node.chars
    ]


def _preceding_and_following(node: Node) -> tuple[list[Node], list[Node]]:
    """Return the preceding and following siblings of a node and of each of its ancestors."""
    preceding, following = [], []
    for child, parent in pairwise(node.path_to_body()):
        siblings = parent.children()
        index = siblings.index(child)
        preceding += siblings[:index]
        following += siblings[index + 1 :]
    return preceding, following


def _nodes_with_text_in_tags(root: Node, tags: Container[str]) -> set[Node]:
    """Return the non-empty nodes that match ``tags``, plus their ancestors up to ``root``."""
    matches = set()
    for node in reversed(root.subtree()):
        if node in matches or (node.tag in tags and node.chars):
            matches.update((node, root if node is root else node.parent))
    return matches


def _is_container(node: Node, children: list[Node]) -> bool:
    if node.tag in BLOCK_TAGS:
        return node.tag not in PARAGRAPH_TAGS
    return any(child.tag in PARAGRAPH_TAGS for child in children)


def _enclosing_article(part: Node) -> Node:
    return next((node for node in part.path_to_body() if node.tag == "article"), part)


def _expand_to_title(core: Node) -> Node:
    """Return the ancestor that adds the title or sibling sections of ``core``, else ``core``."""
    if core.tag == "article" and any(
        node.tag in HEADING_TAGS for node in core.subtree()
    ):
        return core
    for node in core.path_to_body():
        if node.chars > core.chars:
            is_section = core.tag == "section" and node.parent is not None
            heading_chars = sum(
                child.chars for child in node.children() if child.tag in HEADING_TAGS
            )
            return (
                node if is_section or node.chars == core.chars + heading_chars else core
            )
    return core


def _remove_boilerplate(nodes: list[Node]) -> None:
    """Clear menus, notices and comments in place, unless they wrap the main article."""
    contains_title = set()
    in_article = set()
    in_code = set()
    for node in reversed(nodes):
        if node.tag in ("h1", "main") or node in contains_title:
            contains_title.update((node, node.parent))
    for node in nodes:
        if node.tag in ("article", "main") or node.parent in in_article:
            in_article.add(node)
        if node.tag in ("code", "pre") or node.parent in in_code:
            in_code.add(node)
        if node in in_code and node.tag == "span":
            is_content = True
        elif node in in_article:
            is_content = node in contains_title or node.tag == "header"
        else:
            is_content = node in contains_title and 2 * node.chars > nodes[0].chars
        if not is_content and _is_boilerplate(node):
            node.content.clear()
    title_containers = (
        node for node in contains_title if node and node.tag not in HEADING_TAGS
    )
    if any(child.tag == "p" for node in title_containers for child in node.children()):
        for node in nodes:
            if node not in contains_title and _is_comment_thread(node):
                node.content.clear()


def _is_comment_thread(node: Node) -> bool:
    """Return whether a node has only uniform entries: articles, or short bylines with paragraphs."""
    if node.tag not in ("div", "ol", "section", "ul"):
        return False
    posts = [child for child in node.children() if child.tag not in HEADING_TAGS]
    if len(posts) > 1 and all(post.tag == "article" for post in posts):
        return any(
            ancestor.tag == "article" for ancestor in islice(node.path_to_body(), 4)
        )
    entries = [post.children() for post in posts]
    tag_sequences = {tuple(child.tag for child in entry) for entry in entries}
    if (
        len(entries) < 2
        or len(tag_sequences) > 1
        or "p" not in next(iter(tag_sequences))[1:]
    ):
        return False
    signatures = [entry[0] for entry in entries]
    is_short = all(signature.chars <= MAX_SIGNATURE_CHARS for signature in signatures)
    return is_short and signatures[0].tag not in ("h2", "h3", "img")


def _is_boilerplate(node: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS or not node.attributes:
        return node.tag in BOILERPLATE_TAGS
    get_attribute = node.attributes.get
    # Ignore heading ids, which only repeat the heading text.
    names = [
        get_attribute("class"),
        None if node.tag in HEADING_TAGS else get_attribute("id"),
    ]
    return (
        get_attribute("role") in BOILERPLATE_ROLES
        or any(map(_is_boilerplate_name, " ".join(filter(None, names)).split()))
        or "hidden" in node.attributes
        or bool(_HIDDEN_STYLE.search(get_attribute("style") or ""))
    )


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    return not BOILERPLATE_NAMES.isdisjoint(words) and words[0] not in MODIFIER_PREFIXES


def _iter_text_blocks(body: Node, content_nodes: set[Node]) -> Iterator[str]:
    """Yield the text of each block under ``content_nodes`` in document order, skipping link lists."""
    stack, block = [(body, False)], []
    while stack:
        item, in_content = stack.pop()
        if isinstance(item, str):
            block.append(item if in_content else "")
            continue
        in_content = in_content or item in content_nodes
        if item is None or item.tag in BLOCK_TAGS:
            yield "".join(block)
            block = []
            if item is None or (in_content and _is_list_of_links(item)):
                continue
            stack.append((None, False))
        stack.extend((child, in_content) for child in reversed(item.content))


def _is_list_of_links(node: Node) -> bool:
    return node.link_tags > 1 and node.link_chars > 0.8 * node.chars
