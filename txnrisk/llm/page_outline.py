"""Parse possibly malformed HTML into a page outline for building a site style tree.

Only structural elements become nodes. Repeated siblings in lists or prose, such as the paragraphs
of an article, are merged into one node so that the outline does not depend on page length.
"""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple, Self

# Structural elements. Sibling containers with the same label are distinguished by position.
CONTAINER_TAGS = frozenset(
    "article aside center div footer header main nav section table td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure form
    h1 h2 h3 h4 h5 h6 hgroup li menu ol p pre summary th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
ENDED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class/id/role keywords that indicate boilerplate rather than article content.
NOISE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header iframe label menu nav object select svg
    template video""".split()
)
NOISE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion foot
    footer header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
MAX_LINK_SHARE = 0.6
# Article markup is trusted if it contains the headline or at least this fraction of the text.
MIN_ARTICLE_SHARE = 0.2

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript)(?=[\s/>]) .*? (?:</\1[^>]*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as has-sidebar or tag-social describe the page, not the element.
_DESCRIBES_PAGE = re.compile(r"(?:^|[-_])(?:has|with|no)[-_]|^(?:tag|category)[-_]")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAY_NAME_OR_HIDE = re.compile(
    r"class|id\s*=|role|hidden|style|itemprop", re.IGNORECASE
)


class NodeRole(IntEnum):
    """A node's classification, inferred from the markup of a single page."""

    NOISE = 0
    UNMARKED = 1
    ARTICLE = 2


class _Tag(NamedTuple):
    name: str
    label: str
    is_noise: bool = False
    marks: str | None = None


@dataclass(eq=False, slots=True)
class Node:
    """An outline node that merges all elements of a page with the same label path."""

    index: int
    parent: Self | None
    tag: _Tag
    label: str
    children: dict[str, Self] = field(default_factory=dict)
    style: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    role: NodeRole = NodeRole.UNMARKED

    @property
    def is_region(self) -> bool:
        """Whether this node is a layout region rather than one of several repeated text blocks."""
        if self.tag.name not in CONTAINER_TAGS:
            return False
        is_bare_wrapper = (
            self.tag.label == "td" or self.tag.label == "div" and bool(self.children)
        )
        return is_bare_wrapper or f"{self.tag.label}[2]" not in self.parent.children


class Outline(NamedTuple):
    """A page's nodes (parents first) and its ``(node index, text)`` blocks in document order."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def parse_page(page_html: str) -> Outline:
    """Parse HTML into an outline, dropping scripts, styles and comments and decoding entities."""
    builder = _OutlineBuilder()
    leading_text, *parts = _MARKUP.split(page_html)
    builder.add_text(leading_text)
    for slash, name, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if slash:
            builder.close(name.lower())
        elif name:
            builder.open(name.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    _assign_roles(builder.nodes)
    return Outline(builder.nodes, builder.blocks)


class _OutlineBuilder:
    def __init__(self):
        self.nodes = [Node(0, None, _Tag("body", "body"), "body")]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements as (tag name, node that receives the element's text).
        self._stack = [("", self.nodes[0])]
        self._open_names: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []

    def open(self, name: str, attributes: str) -> None:
        if name in ("br", "hr"):
            self._pieces.append(" ")
        if name in VOID_TAGS or name in ("html", "head", "body"):
            return
        if name in BLOCK_TAGS:
            self.close("p")
            while (innermost := self._stack[-1][1].tag.name) in ENDED_BY.get(name, ()):
                self.close(innermost)
        elif name == "a":
            self.close("a")
        elif attributes.endswith("/"):
            return
        tag = _parse_tag(
            name, attributes if _MAY_NAME_OR_HIDE.search(attributes) else ""
        )
        node = self._stack[-1][1]
        if name in BLOCK_TAGS or tag.is_noise or tag.marks:
            self.end_block()
            node = self._child(node, tag)
        self._stack.append((name, node))
        self._open_names[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open ``name`` element, if any, along with its open descendants."""
        while self._open_names.get(name):
            innermost, node = self._stack[-1]
            if node is not self._stack[-2][1]:
                if innermost != name and name not in BLOCK_TAGS | NOISE_TAGS:
                    return
                self.end_block()
            self._stack.pop()
            self._open_names[innermost] -= 1
            if innermost == name:
                return

    def add_text(self, text: str) -> None:
        text = html.unescape(text)
        self._pieces.append(text)
        if self._open_names.get("a"):
            self._stack[-1][1].link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = self._stack[-1][1]
            node.texts.append(text)
            node.chars += len(text)
            self.blocks.append((node.index, text))
        self._pieces.clear()

    def _child(self, parent: Node, tag: _Tag) -> Node:
        label = tag.label
        if tag.name in CONTAINER_TAGS:
            self._siblings[parent.index, label] += 1
            label = f"{label}[{self._siblings[parent.index, label]}]"
        parent.style.append(tag.label)
        if label not in parent.children:
            parent.children[label] = Node(len(self.nodes), parent, tag, label)
            self.nodes.append(parent.children[label])
        return parent.children[label]


@functools.lru_cache(maxsize=1024)
def _parse_tag(name: str, attributes: str) -> _Tag:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    tokens = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    element_tokens = " ".join(
        token for token in tokens if not _DESCRIBES_PAGE.search(token)
    )
    words = {word.lower() for word in _NAME_WORD.findall(element_tokens)}
    is_hidden = (
        "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")) is not None
    )
    is_noise = name in NOISE_TAGS or is_hidden or not NOISE_WORDS.isdisjoint(words)
    semantic_hints = (
        name,
        attrs.get("role"),
        attrs.get("itemprop", "").removesuffix("Body"),
    )
    marker = next(
        (kind for kind in ("article", "main") if kind in semantic_hints), None
    )
    label = ".".join([name, *sorted({re.sub(r"\d+", "", token) for token in tokens})])
    label += ":hidden" if is_hidden else ""
    return _Tag(name, label, is_noise, marker)


def _assign_roles(nodes: list[Node]) -> None:
    """Set roles in place. Noise is boilerplate markup, link-heavy or outside the marked article."""
    wrappers = _find_article_wrappers(nodes)
    for node in nodes[1:]:
        if (
            node.parent.role is NodeRole.NOISE
            or node.tag.is_noise
            and node not in wrappers
        ):
            node.role = NodeRole.NOISE
    for node in nodes[1:]:
        if _is_headline_in_header(node):
            node.role = NodeRole.UNMARKED

    candidates = [node for node in nodes if node.role is not NodeRole.NOISE]
    article = _find_marked_nodes(candidates, "article") or _find_marked_nodes(
        candidates, "main"
    )
    for node in candidates:
        is_prose = node.tag.name == "h1" or node in article and node.tag.name == "p"
        if not is_prose and node.link_chars > MAX_LINK_SHARE * node.chars:
            node.role = NodeRole.NOISE
        elif article and node not in article and node.tag.name != "h1":
            node.role = NodeRole.NOISE
        elif (
            node.tag.name == "h1" or node in article and node.tag.label == node.tag.name
        ):
            node.role = NodeRole.ARTICLE


def _find_article_wrappers(nodes: list[Node]) -> set[Node]:
    """Return the nodes that clearly contain the article, even if their markup suggests noise."""
    markers = [
        {node.tag.marks, node.tag.name} & {"article", "main", "h1"} for node in nodes
    ]
    prose_chars = [
        node.chars - node.link_chars if node.tag.name == "p" else 0 for node in nodes
    ]
    for node in reversed(nodes[1:]):
        markers[node.parent.index] |= markers[node.index]
        prose_chars[node.parent.index] += prose_chars[node.index]
    return {
        node
        for node, subtree_markers, chars in zip(nodes, markers, prose_chars)
        if "main" in subtree_markers
        or subtree_markers >= {"article", "h1"}
        or (subtree_markers == markers[0] == {"h1"} and 2 * chars > prose_chars[0])
    }


def _is_headline_in_header(node: Node) -> bool:
    """Return whether the node is an article header's ``h1``, which counts as article content."""
    article = node.parent.parent
    return (
        node.tag.name == "h1"
        and "header" in node.parent.tag.label
        and (
            article.tag.marks is not None
            or _ARTICLE_HEADER.search(node.parent.label) is not None
        )
        and article.role is not NodeRole.NOISE
    )


def _find_marked_nodes(nodes: list[Node], marker: str) -> set[Node]:
    marked: set[Node] = set()
    for node in nodes:
        if node.tag.marks == marker or node.parent in marked:
            marked.add(node)
    marked_chars, total_chars = (
        sum(n.chars - n.link_chars for n in group) for group in (marked, nodes)
    )
    has_headline = any(node.tag.name == "h1" for node in marked)
    return (
        marked
        if has_headline or marked_chars >= MIN_ARTICLE_SHARE * total_chars
        else set()
    )
