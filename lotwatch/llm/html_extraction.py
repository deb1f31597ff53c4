"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and few links. A density is computed for every node, and
the node with the highest sum of child densities is the content root. The minimum density on the
path from the content root to the body is the threshold for including other parts of the page.

Elements that the page marks as boilerplate, such as menus, forms and comments, count as link text,
as do comment threads detected below the article. Pages are processed independently, with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from lotwatch.llm.batches import Columns, map_texts_to_struct
from lotwatch.llm.html_tree import BLOCK_TAGS, PARAGRAPH_TAGS, Node, parse_page
from lotwatch.llm.rows import with_struct_fields

# Lower bound on the page's link text ratio, which the density formula divides by.
_MIN_LINK_RATIO = 0.1
# Prose elements can appear inside the content root but are never selected as the root.
_PROSE_TAGS = PARAGRAPH_TAGS | {"dl", "figure", "ol", "ul"}
_CONTAINER_TAGS = BLOCK_TAGS - _PROSE_TAGS
# Tags that wrap a user comment, and tags that wrap its leading author name or timestamp.
_POST_TAGS = frozenset({"article", "div", "li"})
_BYLINE_TAGS = frozenset({"a", "cite", "time"})
# Maximum byline length, and the number of leading nodes searched for the start of a comment's body.
_BYLINE_CHARS, _OPENING_NODES = 40, 24


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are output
    in document order, one per line. Null, empty and boilerplate-only pages produce an empty string.
    Markup may be malformed and of any length or depth. Density ties go to the first, innermost
    node. Rows are processed independently, and empty input produces empty output.
    """
    return with_struct_fields(
        pages, map_texts_to_struct("html", _extract_batch, "text string, n_chars long")
    )


def extract_page_text(html: str) -> str:
    """Return the main text of a single page."""
    nodes = parse_page(html)
    _mark_comment_threads(nodes)
    _accumulate_counts(nodes)
    _compute_densities(nodes)
    if nodes[0].densest is None:
        return ""
    content_root = nodes[nodes[0].densest]
    threshold = min(node.density for node in _path(content_root))
    # Prefer the boundaries of an enclosing <article> element when there is one.
    regions = (
        [nodes[content_root.article]]
        if content_root.article
        else _select_content_regions(nodes, content_root, threshold)
    )
    blocks = (
        block for region in regions for block in _blocks(nodes, region, threshold)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a logarithmic factor that favours fewer links."""
    chars = node.chars
    tags = node.tags or 1
    link_chars = node.link_chars
    base = math.log(
        chars / (chars - link_chars or 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / (link_chars or 1) * tags / (node.link_tags or 1), base)
    )


def _extract_batch(pages: pa.Array) -> Columns:
    texts = [extract_page_text(html) for html in pages.to_pylist()]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def _mark_comment_threads(nodes: list[Node]) -> None:
    """Mark siblings after the article as boilerplate if they share classes and byline structure."""
    threads = defaultdict(list)
    for node in nodes[_find_article_end(nodes) :]:
        if node.tag in _POST_TAGS and (byline_tags := _get_byline_tags(nodes, node)):
            threads[node.parent.start, node.classes, byline_tags].append(node)
    for posts in threads.values():
        for post in posts:
            post.furniture |= len(posts) > 1


def _find_article_end(nodes: list[Node]) -> int:
    """Return the end index of the article that contains the last ``h1`` title.

    Falls back to the closest ancestor containing the title and the next two paragraphs, or to the
    end of the page if there is no title or too few paragraphs.
    """
    title = next((node for node in reversed(nodes) if node.tag == "h1"), None)
    if title is None:
        return len(nodes)
    if title.article:
        return nodes[title.article].end
    paragraph_starts = [node.start for node in nodes[title.end :] if node.tag == "p"]
    required_index = (
        paragraph_starts[1] if len(paragraph_starts) > 1 else len(nodes) - 1
    )
    return next(node.end for node in _path(title) if node.end > required_index)


def _get_byline_tags(nodes: list[Node], post: Node) -> tuple[str, ...]:
    """Return the tags before a post's body if it starts with a short byline outside paragraphs."""
    leading_nodes = nodes[post.start : min(post.start + _OPENING_NODES, post.end)]
    has_byline = False
    for text_node in (node for node in leading_nodes if node.chars):
        preceding = [
            node for node in leading_nodes if node.tag and node.start < text_node.start
        ]
        enclosing_tags = {
            node.tag for node in preceding[1:] if node.end > text_node.start
        }
        if enclosing_tags.isdisjoint(_BYLINE_TAGS):
            return tuple(node.tag for node in preceding) if has_byline else ()
        if text_node.chars > _BYLINE_CHARS or not enclosing_tags.isdisjoint(
            PARAGRAPH_TAGS
        ):
            break
        has_byline = True
    return ()


def _accumulate_counts(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts bottom-up, from the leaves to the body."""
    page_chars = sum(node.chars for node in nodes)
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        if node.tag is None:
            continue
        node.has_title |= node.tag == "h1"
        node.has_main |= node.tag == "main" or (
            node.has_title and node.article is not None
        )
        # A main content wrapper can look like boilerplate, e.g. a form or a "with-sidebar" class.
        if node.has_main or (node.has_title and 2 * node.chars > page_chars):
            node.furniture = False
        if node.furniture or node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
            parent.link_tags += 1
        parent.tags += node.tags + 1
        parent.link_tags += node.link_tags
        parent.link_chars += node.link_chars
        parent.has_title |= node.has_title
        parent.has_main |= node.has_main


def _compute_densities(nodes: list[Node]) -> None:
    """Set each node's density, its density sum and the ``densest`` container in its subtree."""
    body = nodes[0]
    link_ratio = max(body.link_chars / (body.chars or 1), _MIN_LINK_RATIO)
    for node in reversed(nodes):
        if node.chars == node.link_chars:
            node.densest = None
            continue
        node.density = composite_density(node, link_ratio)
        if node.tag in _CONTAINER_TAGS and node.density_sum > node.best_sum:
            node.densest, node.best_sum = node.start, node.density_sum
        if parent := node.parent:
            parent.density_sum += node.density
            if node.best_sum >= parent.best_sum:
                parent.densest, parent.best_sum = node.densest, node.best_sum


def _iter_children(nodes: list[Node], parent: Node) -> Iterator[Node]:
    index = parent.start + 1
    while index < parent.end:
        yield nodes[index]
        index = nodes[index].end


def _path(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _select_content_regions(
    nodes: list[Node], content_root: Node, threshold: float
) -> list[Node]:
    """Return the content root and dense content off its ancestor path, in document order."""
    regions = [content_root]
    paragraph_lengths = [
        node.chars
        for node in nodes[content_root.start : content_root.end]
        if node.tag == "p"
    ]
    avg_paragraph_chars = sum(paragraph_lengths) / (len(paragraph_lengths) or 1)
    for child, parent in pairwise(_path(content_root)):
        for node in _iter_children(nodes, parent):
            if node is child:
                continue
            if child is content_root and _is_content_continuation(content_root, node):
                regions.append(node)
            elif _meets_density_threshold(
                node, threshold
            ) and not _is_short_isolated_line(
                nodes, node, threshold, avg_paragraph_chars
            ):
                regions += (
                    [node]
                    if child is content_root
                    else _iter_content_nodes(nodes, node, threshold)
                )
    return sorted(regions, key=lambda region: region.start)


def _meets_density_threshold(node: Node, threshold: float) -> bool:
    """Return whether a node is or contains a block with non-link text and meets the threshold."""
    has_block = node.tag in _PROSE_TAGS or node.densest is not None
    return has_block and node.chars > node.link_chars and node.density >= threshold


def _iter_content_nodes(
    nodes: list[Node], branch: Node, threshold: float
) -> Iterator[Node]:
    """Yield non-overlapping prose and densest containers, descending into qualifying children."""
    selected, stack = {}, [branch]
    while stack:
        node = stack.pop()
        content_node = node if node.tag in _PROSE_TAGS else nodes[node.densest]
        selected[content_node.start] = content_node
        if node.start not in selected:
            children = _iter_children(nodes, node)
            stack += (
                child
                for child in children
                if _meets_density_threshold(child, threshold) or _is_prose(child)
            )
    end = 0
    for start, node in sorted(selected.items()):
        if start >= end:
            end = node.end
            yield node


def _is_short_isolated_line(
    nodes: list[Node], branch: Node, threshold: float, avg_paragraph_chars: float
) -> bool:
    """Return whether a branch is a single non-prose line shorter than the average paragraph."""
    if any(node.tag in _PROSE_TAGS for node in nodes[branch.start : branch.end]):
        return False
    lines = [
        line for block in _blocks(nodes, branch, threshold) if (line := block.strip())
    ]
    return len(lines) == 1 and len(lines[0]) < avg_paragraph_chars


def _is_prose(node: Node) -> bool:
    return node.tag in _PROSE_TAGS and 2 * node.link_chars <= node.chars


def _is_content_continuation(content_root: Node, sibling: Node) -> bool:
    """Return whether a sibling is prose or a section like the content root, and not mostly links."""
    same_tag_and_classes = (sibling.tag, sibling.classes) == (
        content_root.tag,
        content_root.classes,
    )
    is_section = same_tag_and_classes and (
        content_root.classes is not None or content_root.tag == "section"
    )
    return (
        sibling.tag in _PROSE_TAGS or is_section
    ) and 2 * sibling.link_chars <= sibling.chars


def _blocks(nodes: list[Node], region: Node, threshold: float) -> Iterator[str]:
    """Yield the text of each block in a region, skipping boilerplate and link lists."""
    parts = []
    block_boundaries = set()
    index = region.start
    while index < region.end:
        node = nodes[index]
        skip = node.furniture
        if node.tag in BLOCK_TAGS:
            block_boundaries.update((index, node.end))
            mostly_links = (
                2 * node.link_chars > node.chars and node.tag not in PARAGRAPH_TAGS
            )
            skip |= mostly_links and node.density < threshold
        if parts and index in block_boundaries:
            yield "".join(parts)
            parts = []
        if node.text:
            parts.append(node.text)
        index = node.end if skip else index + 1
    yield "".join(parts)
