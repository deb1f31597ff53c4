"""A minimal HTML parser that builds the tree needed for text extraction."""

import re
from collections import defaultdict
from html import unescape

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside body br center details dialog div dl fieldset figure footer form header hgroup
    hr main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object svg template video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe""".split()
)

# Elements with optional end tags: start tag -> (tags it closes, tags that bound the search scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Matches a comment, raw text element, tag or declaration. Unterminated constructs match to the end
# of the input, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          | (script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Used to truncate numeric character references: eight digits already exceed the maximum code point,
# and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """An HTML element, or a text node if ``tag`` is None. Counts cover the entire subtree.

    Nodes are indexed in document order, so a subtree is the slice ``nodes[start:end]``.
    """

    __slots__ = (
        "tag text parent start end classes furniture article has_title has_main "
        "chars tags link_chars link_tags density density_sum densest best_sum"
    ).split()

    def __init__(
        self, tag: str | None, parent: "Node | None", start: int, text: str = ""
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.text = text
        self.start = start
        self.end = start + 1
        self.chars = len(text.strip())
        self.article: int | None = (
            start if tag == "article" else parent and parent.article
        )
        self.classes = self.densest = None
        self.furniture = self.has_title = self.has_main = False
        self.tags = self.link_tags = self.link_chars = 0
        self.density = self.density_sum = 0.0
        self.best_sum = -1.0


def parse_page(html: str) -> list[Node]:
    """Parse a page into its visible nodes in document order, body first. Accepts any string."""
    builder = _TreeBuilder()
    parts = (
        _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        + [None] * _MARKUP_PATTERN.groups
    )
    for text, _, slash, tag, attributes in zip(
        *[iter(parts)] * (_MARKUP_PATTERN.groups + 1), strict=True
    ):
        if text:
            builder.add_text(unescape(text))
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.close(0)
    return builder.nodes


class _TreeBuilder:
    """Builds the node tree, recovering from unclosed and unmatched tags as browsers typically do."""

    def __init__(self) -> None:
        self.nodes = [Node("body", None, 0)]
        self._open = self.nodes[:]
        # Indices into the ``_open`` stack: by tag, for block elements, and for hidden elements.
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        self._blocks, self._unseen = [0], []

    def add_text(self, text: str) -> None:
        if not self._unseen:
            self.nodes.append(Node(None, self._open[-1], len(self.nodes), text))

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in BLOCK_TAGS
        if is_block and tag != "br":
            enclosing_tag = self._open[self._blocks[-1]].tag
            if enclosing_tag == "p" or (
                enclosing_tag in HEADING_TAGS and tag in PARAGRAPH_TAGS
            ):
                self.close(self._blocks[-1])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self.close(depth)
        node = Node(tag, self._open[-1], len(self.nodes))
        self.nodes.append(node)
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        depth = len(self._open)
        self._open.append(node)
        self._depths[tag].append(depth)
        node.furniture, is_hidden = tag in _BOILERPLATE_TAGS, tag in _NON_TEXT_TAGS
        if attributes:
            parsed_attrs = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            is_hidden |= "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
                "style", ""
            ).replace(" ", "")
            if is_block and tag not in HEADING_TAGS:
                node.classes = parsed_attrs.get("class")
                node.furniture |= _has_boilerplate_keyword(parsed_attrs)
        if is_hidden:
            self._unseen.append(depth)
        if is_block:
            self._blocks.append(depth)

    def end(self, tag: str) -> None:
        depth = self._depths[tag][-1] if self._depths[tag] else 0
        if depth and (
            tag in BLOCK_TAGS or tag in _NON_TEXT_TAGS or depth > self._blocks[-1]
        ):
            self.close(depth)
        elif tag in ("p", "br"):
            self.start("br", "")

    def close(self, depth: int) -> None:
        """Close the open element at ``depth`` and all of its open descendants."""
        while len(self._open) > depth:
            node = self._open.pop()
            node.end = len(self.nodes)
            node_depth = self._depths[node.tag].pop()
            if self._blocks[-1] == node_depth:
                self._blocks.pop()
            if self._unseen and self._unseen[-1] == node_depth:
                self._unseen.pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max([0] + [self._depths[tag][-1] for tag in tags if self._depths[tag]])


def _has_boilerplate_keyword(attributes: dict[str, str]) -> bool:
    values = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", values))
    )
