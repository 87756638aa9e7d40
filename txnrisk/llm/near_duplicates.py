"""Near-duplicate detection using bottom-k MinHash sketches.

1. Sketch each document as the k smallest values of one hash function over its shingles. Documents
   with identical shingle sets are reduced to one representative.
2. Build an inverted index over the sketch values to find overlapping documents. Posting lists are
   keyed by a value and its successor, so a common phrase does not produce one huge list. Near
   duplicates must share many lists, so each document can skip correspondingly many of its longest,
   which is where boilerplate lines and passages end up.
3. Estimate the similarity of two sets from the sketch of their union, and use it to filter the
   overlaps down to candidate clusters.
4. Verify links within those clusters using exact Jaccard similarity on the full sets. In large
   clusters, first prune members with too many unique shingles to match any other member.

Steps 3 and 4 use ``link_within_groups``, so no posting list or cluster is capped, expanded into
pairs or sent to a single task. Only candidate texts are shuffled into tiles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.joins import (
    join_documents,
    aggregate_for_skew_join,
    with_group_aggregates,
)
from txnrisk.llm.linking import TILE_ASSIGNMENT_COLUMNS, link_within_groups
from txnrisk.llm.sketches import SKETCH_SCHEMA, Similarity
from txnrisk.llm.tasks import map_columns
from txnrisk.sources.scratch import broadcast_if_small, materialize, materialize_result

BLOCK_DOCUMENTS = 512

# Bytes of text that count as one additional document towards a block's weight.
_BYTES_PER_ASSIGNMENT = 4096


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per document, with the smallest id in its component as ``component_id``.

    The other columns are ``doc_id``, ``n_shingles``, ``kept``, ``component_size`` and
    ``text_hash``. Texts that are null or contain no words have no shingles and no links. Rows with
    null or duplicate ids are grouped by text as usual, with null ids sorting last. If several texts
    share the component's id, only one is kept. Empty input returns no rows.
    """
    texts = docs.select("doc_id", "text")

    def build() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, similarity))
        nodes = materialize(_with_representatives(sketches.drop("sketch")))
        is_representative = (F.col("node") == F.col("representative")) & (
            F.col("n_shingles") > 0
        )
        representatives = sketches.join(
            broadcast_if_small(nodes.filter(is_representative).select("node")), "node"
        )

        def with_sketches(assignments: DataFrame) -> DataFrame:
            assigned_sketches = sketches.join(broadcast_if_small(assignments), "node")
            return assigned_sketches.select(
                *TILE_ASSIGNMENT_COLUMNS, "n_shingles", "sketch"
            )

        def with_texts(assignments: DataFrame) -> DataFrame:
            doc_keys = assignments.join(
                nodes.select("node", "doc_id", "text_hash"), "node"
            )
            return join_documents(texts, doc_keys, "inner").select(
                *TILE_ASSIGNMENT_COLUMNS, "text"
            )

        postings = _build_inverted_index(representatives)
        candidates = link_within_groups(
            postings, with_sketches, similarity.estimate_test, block_documents
        )
        clusters = _drop_outliers(
            _build_clusters(candidates, nodes), texts, similarity, block_documents
        )
        components = link_within_groups(
            clusters, with_texts, similarity.exact_test, block_documents
        )
        return _label_components(nodes, components)

    return materialize_result(build)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one document per near-duplicate component, preserving all columns."""
    dedup_flags = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id", "text_hash")
        .agg(F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
    )
    unique_docs = join_documents(
        docs, dedup_flags.filter("repeated or not kept"), "left_anti"
    )
    duplicated_docs = join_documents(
        docs, dedup_flags.filter("repeated and kept"), "left_semi"
    )
    return unique_docs.union(duplicated_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's sketch and assign it a unique ``node`` id.

    The ids are non-deterministic, so materialize the result before referencing them.
    """
    weight = 1 + F.floor(F.octet_length("text") / _BYTES_PER_ASSIGNMENT)
    text_hash = F.xxhash64("text").alias("text_hash")
    keyed_docs = docs.select("doc_id", "text", text_hash, weight.alias("weight"))
    passthrough_columns = ["doc_id", "text_hash", "weight"]
    sketches = map_columns(
        keyed_docs,
        passthrough_columns,
        ["text"],
        SKETCH_SCHEMA,
        lambda: similarity.sketch,
    )
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _with_representatives(nodes: DataFrame) -> DataFrame:
    with_min_node = with_group_aggregates(
        nodes, ["digest"], F.min("node").alias("first")
    )
    representative = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("node")
    )
    return with_min_node.withColumn("representative", representative).drop(
        "digest", "first"
    )


def _build_inverted_index(sketches: DataFrame) -> DataFrame:
    """Return (``group``, ``node``) postings after prefix filtering.

    Only postings that could be a document's first overlap with a near duplicate are kept.
    """
    values = sketches.select("*", F.posexplode("sketch").alias("place", "value"))
    successor = F.get("sketch", F.col("place") + 1)
    postings = values.filter(successor.isNotNull()).select(
        F.xxhash64("value", successor).alias("group"), "node", "min_overlaps"
    )
    list_lengths = aggregate_for_skew_join(
        postings, ["group"], F.count("*").alias("length")
    ).filter("length > 1")
    length_window = Window.partitionBy("node").orderBy(F.desc("length"), "group")
    return (
        postings.join(list_lengths, "group")
        .withColumn("place", F.row_number().over(length_window))
        .filter(F.col("place") >= F.col("min_overlaps"))
        .select(
            "group", "node", F.lit(1).alias("weight"), F.col("node").alias("oddness")
        )
    )


def _build_clusters(components: DataFrame, nodes: DataFrame) -> DataFrame:
    member = F.explode(F.array("node", "root")).alias("node")
    members = (
        components.select(F.col("root").alias("group"), member)
        .distinct()
        .join(nodes, "node")
    )
    return materialize(
        with_group_aggregates(members, ["group"], F.sum("weight").alias("group_weight"))
    )


def _drop_outliers(
    clusters: DataFrame, texts: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    """Drop members that cannot match any other, and add unique shingle counts as ``oddness``.

    Shingles unique to either member of a pair are in the union but not the intersection, which
    gives an upper bound on similarity. Clusters that fit in one tile are not worth counting.
    """
    large_clusters = clusters.filter(F.col("group_weight") > block_documents)
    shingle_sets = map_columns(
        join_documents(
            texts,
            large_clusters.select("group", "node", "doc_id", "text_hash"),
            "inner",
        ),
        ["group", "node"],
        ["text"],
        "shingles array<long>",
        lambda: lambda column: [list(similarity.hashed_sets(column))],
    )
    unique_shingle_counts = (
        shingle_sets.select("group", "node", F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter(F.col("node") == F.col("last"))
        .groupBy("node")
        .agg(F.count("*").alias("oddness"))
    )
    scored_members = materialize(
        clusters.join(unique_shingle_counts, "node", "left").fillna(0, ["oddness"])
    )
    n_shingles = F.col("n_shingles")
    can_match = similarity.is_similar(
        n_shingles - F.col("oddness"), n_shingles + F.col("fewest")
    )
    return with_group_aggregates(
        scored_members, ["group"], F.min("oddness").alias("fewest")
    ).filter(can_match)


def _label_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    with_roots = nodes.join(
        components.withColumnRenamed("node", "representative"), "representative", "left"
    )
    labelled_nodes = with_roots.withColumn(
        "component", F.coalesce("root", "representative")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
    aggregates = F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    return with_group_aggregates(labelled_nodes, ["component"], *aggregates).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("kept"),
        "component_size",
        "text_hash",
    )
