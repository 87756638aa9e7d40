"""Tests for near-duplicate detection against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_df_with_extra_columns,
    make_random_text,
)
from tests.test_task_retries import fail_first_task_attempt
from txnrisk.llm import near_duplicates
from txnrisk.llm.components import connected_components
from txnrisk.llm.linking import link_within_groups
from txnrisk.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from txnrisk.llm.sketches import Similarity
from txnrisk.session import session_setting


def get_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_component_roots(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng, 1)
    return " ".join(words)


def make_adversarial_corpus() -> list[str | None]:
    """Build a large near-threshold group, a chain, a shared passage, duplicates, ties and edge cases."""
    rng = random.Random(6)
    base = make_random_text(rng, 200)
    passage = make_random_text(rng, 60)
    chain = [make_random_text(rng, 300)]
    for _ in range(15):
        chain.append(mutate_text(rng, chain[-1], 5))
    texts = (
        [mutate_text(rng, base, rng.randrange(16)) for _ in range(120)]
        + chain
        + [base.upper()] * 60
    )
    texts += [
        f"{make_random_text(rng, rng.randrange(25))} {passage}" for _ in range(60)
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "a b c d",
        "x",
        "X ",
        "x x",
        "x x x",
        "É",
        "é",
    ]
    texts += EDGE_CASE_TEXTS * 2
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "block_documents"), [(2, 16), (5, 512)])
def test_components_match_all_pairs_reference(spark, width, block_documents):
    texts = make_adversarial_corpus()
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = [
        (src, dst)
        for (src, left), (dst, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = reference_component_roots(len(texts), edges)
    docs = fail_first_task_attempt(
        create_df_with_extra_columns(spark, list(enumerate(texts)))
    )
    result_df = find_near_duplicates(docs, Similarity(width), block_documents).drop(
        "text_hash"
    )
    expected = [
        (n, len(shingle_sets[n]), root, root == n, roots.count(root))
        for n, root in enumerate(roots)
    ]
    assert_same_rows(result_df, expected)


def test_count_filter_prunes_similar_texts_below_threshold(spark, monkeypatch):
    node_counts = []

    def link_spy(members_df, *args):
        node_counts.append(members_df.select("node").distinct().count())
        return link_within_groups(members_df, *args)

    monkeypatch.setattr(near_duplicates, "link_within_groups", link_spy)
    passage = make_random_text(random.Random(3), 300)
    texts = [
        " ".join([passage, *(f"{n}-{word}" for word in range(45))]) for n in range(200)
    ]
    result_df = find_near_duplicates(
        create_df_with_extra_columns(spark, list(enumerate(texts))), block_documents=32
    )
    assert result_df.filter("kept").count() == 200 and node_counts == [200, 0]


def test_deduplication_handles_null_and_duplicate_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "a b"),
        (None, "c"),
        (3, "d"),
        (3, "D"),
        (3, "e"),
    ]
    rows += [(4, None), (5, None)]
    deduplicated_df = drop_near_duplicates(create_df_with_extra_columns(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "lower(text)"),
        [(2, "a b"), (None, "c"), (3, "d"), (3, "e"), (4, None), (5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df_with_extra_columns(spark, [])).isEmpty()


@pytest.mark.parametrize("shared", [8, 80, 96, 400, 4_000])
def test_sketches_accept_pairs_exactly_at_threshold(shared):
    similarity = Similarity(shingle_words=1)
    for trial in range(100):
        words = [f"{trial}-{n}" for n in range(shared * 5 // 4)]
        pair = " ".join(words[shared // 8 :]), " ".join(words[: -shared // 8])
        dissimilar_text = " ".join(
            words[: shared // 4] + [f"other-{word}" for word in words[shared // 4 :]]
        )
        sizes, _, sketches, min_matches = similarity.sketch(
            pa.array([*pair, dissimilar_text])
        )
        left, right, _ = (set(zip(sketch, sketch[1:])) for sketch in sketches)
        assert len(left & right) >= max(min_matches[:2])
        is_candidate = similarity.estimate_test(sizes, sketches)(0, np.array([1, 2]))
        assert is_candidate.tolist() == [True, False]


def check_components_and_count_tile_rows(
    spark, component_labels: np.ndarray, block_weight: int
) -> int:
    """Assert one group splits into the labelled components and return the total tile row count."""
    tile_row_counts = []

    def fetch(assignments_df):
        tile_row_counts.append(assignments_df.count())
        return assignments_df.selectExpr("*", "node as place")

    def make_label_matcher(node_ids):
        tile_labels = component_labels[list(node_ids)]
        return lambda index, candidates: tile_labels[candidates] == tile_labels[index]

    columns = "7L as group", "id as node", "1 as weight", "id as oddness"
    members_df = spark.range(len(component_labels)).selectExpr(*columns)
    components_df = link_within_groups(
        members_df, fetch, make_label_matcher, block_weight
    )
    _, first_indices, inverse_indices = np.unique(
        component_labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse_indices].tolist()
    assert_same_rows(
        components_df, [(node, root) for node, root in enumerate(roots) if node != root]
    )
    return sum(tile_row_counts)


def test_finds_edges_not_involving_first_group_member(spark):
    component_labels = np.random.default_rng(1).integers(0, 40, 300) * (
        np.arange(300) % 3 > 0
    )
    check_components_and_count_tile_rows(spark, component_labels, block_weight=24)


def test_large_group_scales_linearly_when_first_member_is_outlier(spark):
    assert (
        check_components_and_count_tile_rows(
            spark, np.arange(20_000) > 0, block_weight=128
        )
        < 2.3 * 20_000
    )


def test_connects_long_paths_and_hubs_across_partitions(spark):
    path = random.Random(2).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (160, 160),
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        components_df = connected_components(
            create_df(spark, edges, "node long, root long")
        )
    expected = [
        (node, root)
        for node, root in enumerate(reference_component_roots(300, edges))
        if node != root
    ]
    assert_same_rows(components_df, expected)
