"""Extract the main text of web pages using site style trees.

The DOMs of a host's pages are merged into one tree. A node's content importance measures how much
its text varies across pages, and its presentation importance how much its children vary; both are
based on entropy. Low-importance subtrees are treated as boilerplate and pruned from each page
(Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003).

Entropy cannot detect rotating ads or user comments, and is uninformative for single-page hosts.
Importance is therefore weighted by the node's markup role and smoothed with a prior whose
influence decreases as the page count grows.

The tree is a DataFrame built by partial aggregation, so a host is never collected into one task.
Pages with the same nodes share a *layout*, and pruning runs once per layout.
"""

import math
from dataclasses import dataclass
from typing import Self

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.page_outline import Node, NodeRole, parse_page
from txnrisk.llm.tasks import map_columns, vectorize_row_function
from txnrisk.sources.scratch import broadcast_if_small, materialize

_HOST_PATTERN = r"^[^:/?#]+://(?:[^/?#]*@)?([^:/?#]*)"
_OUTLINE_SCHEMA = """
    host string, article long, layout long,
    shape array<struct<node: long, parent: int, role: int, is_region: boolean>>,
    features array<struct<node: long, label: string, is_content: boolean, value: long, chars: long>>
"""


@dataclass
class _SubtreeStats:
    """Aggregates over a node and its descendants, excluding text already classified as noise."""

    chars: float
    weighted_chars: float
    important_chars: float
    has_article: bool

    def add(self, child: Self) -> None:
        self.chars += child.chars
        self.weighted_chars += child.weighted_chars
        self.important_chars += child.important_chars
        self.has_article |= child.has_article


@dataclass(frozen=True)
class Importance:
    """Entropy-based scoring and pruning rules for a style tree.

    A node's importance is its entropy normalized by the maximum possible entropy. The priors are
    smoothing terms in nats, and nodes marked as noise have their score multiplied by
    ``noise_weight``. ``attenuation`` is the fraction of a subtree's importance that comes from its
    contents; the remainder comes from its root's presentation.

    Text scoring below ``threshold`` is dropped. A whole subtree is pruned if it scores below
    ``threshold`` and holds less than ``minor_share`` of the important text, or if it is a region
    whose sibling holds more than ``major_share`` of that text across the site. A subtree with a
    headline or marked article text is never pruned as a whole.
    """

    threshold: float = 0.5
    noise_weight: float = 0.25
    unmarked_prior: float = 0.5
    article_prior: float = 3.0
    attenuation: float = 0.9
    minor_share: float = 0.1
    major_share: float = 0.6

    def prune(self, nodes: list[dict]) -> tuple[list[bool]]:
        """Return a mask of the layout nodes whose text is kept. Parents must precede children."""
        content_scores = [self._of(node, node["content_entropy"]) for node in nodes]
        subtrees = self._sum_branches(nodes, content_scores)
        total_important_chars = subtrees[0].important_chars
        main_regions = {
            node["parent"]: index
            for index, (node, subtree) in enumerate(zip(nodes, subtrees))
            if node["is_region"]
            and node["pages"] > 1
            and subtree.important_chars > self.major_share * total_important_chars
        }
        is_pruned = [False]
        for index, (node, subtree) in enumerate(zip(nodes[1:], subtrees[1:]), 1):
            is_below_threshold = subtree.weighted_chars < self.threshold * subtree.chars
            is_minor = (
                subtree.important_chars < self.minor_share * total_important_chars
            )
            is_aside = (
                node["is_region"] and main_regions.get(node["parent"], index) != index
            )
            is_noise = (
                is_below_threshold and is_minor or is_aside
            ) and not subtree.has_article
            is_pruned.append(is_noise or is_pruned[node["parent"]])
        return (
            [
                score >= self.threshold and not pruned
                for score, pruned in zip(content_scores, is_pruned)
            ],
        )

    def _sum_branches(
        self, nodes: list[dict], content_scores: list[float]
    ) -> list[_SubtreeStats]:
        subtrees = []
        for node, score in zip(nodes, content_scores):
            chars = 0.0 if node["role"] == NodeRole.NOISE else node["mean_chars"]
            important_chars = chars if score >= self.threshold else 0.0
            has_article = node["role"] == NodeRole.ARTICLE and important_chars > 0
            subtrees.append(
                _SubtreeStats(chars, chars * score, important_chars, has_article)
            )
        for node, subtree in zip(nodes[:0:-1], subtrees[:0:-1]):
            if subtree.chars > node["mean_chars"]:
                presentation_chars = (
                    self._of(node, node["presentation_entropy"]) * subtree.chars
                )
                subtree.weighted_chars += (1 - self.attenuation) * (
                    presentation_chars - subtree.weighted_chars
                )
            subtrees[node["parent"]].add(subtree)
        return subtrees

    def _of(self, node: dict, entropy: float) -> float:
        prior = (
            self.article_prior
            if node["role"] == NodeRole.ARTICLE
            else self.unmarked_prior
        )
        weight = self.noise_weight if node["role"] == NodeRole.NOISE else 1.0
        return weight * (entropy + prior) / (math.log(node["pages"]) + prior)


def extract_main_text(
    pages: DataFrame, importance: Importance = Importance()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row's ``html``.

    Whitespace within a block is collapsed, and blocks are joined with a single space. Null, empty
    and boilerplate-only pages produce an empty string. A page whose URL has no host is treated as
    its own site. Articles are deduplicated so that copies are not mistaken for boilerplate.
    Null and duplicate ids get no special handling.
    """
    outlines = materialize(outline_pages(pages))
    keep_masks = _prune_layouts(outlines, build_style_tree(outlines), importance)

    def extract_blocks(host: str | None, html: str | None) -> tuple[int, list]:
        nodes, blocks = parse_page(html or "")
        return _hash(_build_node_descriptors(host or "", nodes)), blocks

    schema = "layout long, blocks array<struct<node: int, text: string>>"
    parsed = map_columns(
        pages,
        ["page_id", "url"],
        [_url_host(), "html"],
        schema,
        lambda: vectorize_row_function(extract_blocks),
    )
    content_blocks = F.filter("blocks", lambda block: F.col("stays")[block["node"]])
    return (
        parsed.join(
            broadcast_if_small(keep_masks, 16 + 2 * F.size("stays")), "layout", "left"
        )
        .select(
            "page_id", "url", F.array_join(content_blocks["text"], " ").alias("text")
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def outline_pages(pages: DataFrame) -> DataFrame:
    """Compute each page's outline, with the node text and style hashes used by the style tree."""
    return map_columns(
        pages,
        [],
        [_url_host(), "html"],
        _OUTLINE_SCHEMA,
        lambda: vectorize_row_function(_build_page_outline),
    )


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines to one row per ``host`` and ``node``, with ``label`` and ``pages`` count.

    ``content_entropy`` and ``presentation_entropy`` are in nats: 0 if all pages agree, and
    ``ln(pages)`` if all differ. ``mean_chars`` is the mean length of the node's own text per page.
    """
    deduplicated = outlines.groupBy("host", "article").agg(
        F.min("features").alias("features")
    )
    value_counts = (
        deduplicated.select("host", F.inline("features"))
        .groupBy("host", "node", "label", "is_content", "value")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
    )
    is_content = F.col("is_content")
    pages = F.col("pages")

    def count_pages(condition: Column) -> Column:
        return F.sum(F.when(condition, pages))

    def entropy(condition: Column) -> Column:
        """Compute the entropy of one feature type, treating pages that lack it as all distinct."""
        total_pages = F.greatest(count_pages(is_content), count_pages(~is_content))
        mean_log_count = F.zeroifnull(
            F.sum(F.when(condition, pages * F.ln(pages))) / count_pages(condition)
        )
        return F.ln(total_pages) - mean_log_count

    return value_counts.groupBy("host", "node", "label").agg(
        F.greatest(count_pages(is_content), count_pages(~is_content)).alias("pages"),
        F.zeroifnull(F.sum("chars") / count_pages(is_content)).alias("mean_chars"),
        entropy(is_content).alias("content_entropy"),
        entropy(~is_content).alias("presentation_entropy"),
    )


def _prune_layouts(
    outlines: DataFrame, tree: DataFrame, importance: Importance
) -> DataFrame:
    # Nodes that occur only in pages dropped by deduplication default to single-page statistics.
    defaults = {
        "pages": 1,
        "mean_chars": 1.0,
        "content_entropy": 0.0,
        "presentation_entropy": 0.0,
    }
    node_stats = F.struct("place", "parent", "role", "is_region", *defaults)
    layouts = (
        outlines.select("layout", "shape")
        .distinct()
        .select("layout", F.posexplode("shape").alias("place", "member"))
        .select("layout", "place", "member.*")
        .join(tree, "node", "left")
        .fillna(defaults)
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(node_stats)).alias("nodes"))
    )
    return map_columns(
        layouts,
        ["layout"],
        ["nodes"],
        "stays array<boolean>",
        lambda: vectorize_row_function(importance.prune),
    )


def _build_page_outline(host: str | None, html: str | None) -> tuple:
    nodes, _ = parse_page(html or "")
    shape = _build_node_descriptors(host or "", nodes)
    features = []
    for node, (key, *_) in zip(nodes, shape):
        if node.texts:
            features.append(
                (key, node.label, True, _hash("\n".join(node.texts)), node.chars)
            )
        if node.style:
            features.append((key, node.label, False, _hash(" ".join(node.style)), 0))
    return host or "", _hash_article_text(nodes), _hash(shape), shape, features


def _build_node_descriptors(
    host: str, nodes: list[Node]
) -> list[tuple[int, int, int, bool]]:
    """Return ``(key, parent index, role, is_region)`` per node. The key hashes host and path."""
    shape = [
        (
            _hash(host) if host else _hash_article_text(nodes),
            0,
            int(nodes[0].role),
            False,
        )
    ]
    for node in nodes[1:]:
        parent = node.parent.index
        shape.append(
            (
                _hash(node.label, shape[parent][0]),
                parent,
                int(node.role),
                node.is_region,
            )
        )
    return shape


def _hash_article_text(nodes: list[Node]) -> int:
    return _hash(
        "\n".join(
            text for n in nodes if n.role is not NodeRole.NOISE for text in n.texts
        )
    )


def _hash(value: object, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(str(value).encode(), seed) >> 1


def _url_host() -> Column:
    return F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
