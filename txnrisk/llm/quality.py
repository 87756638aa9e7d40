"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams generative models over hashed features are fitted, one to the target text and one
to all raw text. A document's importance weight is the ratio of its likelihoods under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

The features are unigrams and bigrams of words and word shapes. A shape encodes capitalization,
digits, punctuation and whether the word repeats the previous one, so it generalizes to unseen words.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, random_bits, uniform
from txnrisk.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    split_batch,
    map_batches,
    map_columns,
)
from txnrisk.llm.text_blocks import (
    GOLDEN_RATIO,
    TextBlock,
    WordRanges,
    hash_words,
    mix64,
    segment_sums,
)
from txnrisk.operators.ordering import with_global_row_number
from txnrisk.sources.scratch import broadcast_if_small, materialize

BUCKET_BITS = 16
MAX_TARGET_DOCUMENTS = 200_000
# Log weights are normalized to this word count to avoid document length bias.
EXAMPLE_WORDS = 128
# Maximum excess loss of the target model over the raw model, in nats per word, for a document to
# count towards the default sample size.
TOLERANCE = 2.0

_PSEUDO_COUNT = 5.0
_WORD_BYTES = (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        _WORD_BYTES + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


def select_target_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Sample up to ``max_documents`` high-quality ids not labelled toxic and return their texts."""
    eligible = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    sample = (
        eligible.select("doc_id")
        .orderBy(random_bits("doc_id", "target"))
        .limit(max_documents)
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(sample), "doc_id", "left_semi"
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Estimate the log probability ratio of ``target`` to ``raw`` texts for each hash bucket.

    Both models are fitted on all of their input and smoothed with the same uniform mixture weight,
    so a bucket with few observations has a ratio near 1. If either corpus has no words, all
    ratios are 1.
    """
    target_counts = _count_buckets(target, bucket_bits)
    raw_counts = _count_buckets(raw, bucket_bits)
    if not raw_counts.any():
        return np.zeros(len(raw_counts))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words`` and ``log_weight`` per row, without a shuffle.

    The log weight is computed over the full text, then normalized to ``EXAMPLE_WORDS``. It is null
    for documents with no words.
    """
    bucket_bits = len(log_ratios).bit_length() - 1

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        block = TextBlock.of(texts)
        words = block.words()
        word_scores = sum(
            log_ratios.take(ids)
            for ids in _hash_ngram_buckets(block, words, bucket_bits)
        )
        return np.diff(words.offsets), segment_sums(word_scores, words.offsets)

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    scored = map_columns(
        hashed,
        ["doc_id", "text_hash"],
        ["text"],
        "n_words long, log_ratio double",
        lambda: score_texts,
    )
    log_weight = F.try_divide("log_ratio", "n_words") * EXAMPLE_WORDS
    return scored.withColumn("log_weight", log_weight).drop("log_ratio")


def resample(
    weights: DataFrame,
    k: int | None = None,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply Gumbel top-k sampling, adding ``gumbel_key``, ``draw`` (rank) and ``kept`` (in top k).

    ``k`` defaults to the number of documents within ``tolerance``, so a corpus of only high-quality
    documents is fully retained. The noise is a hash of the id and text, so it is deterministic
    across runs and retries. Null and duplicate ids get no special handling; ties are broken by id.
    Documents with no words rank last and are never kept.
    """
    materialized = materialize(weights)
    if k is None:
        k = materialized.filter(
            F.col("log_weight") >= -tolerance * EXAMPLE_WORDS
        ).count()
    positive_uniform = F.greatest(uniform("row", "gumbel", seed), F.lit(2.0**-54))
    keyed = (
        materialized.withColumn("row", F.xxhash64("doc_id", "text_hash"))
        .withColumn("gumbel_key", F.col("log_weight") - F.ln(-F.ln(positive_uniform)))
        .drop("row")
    )
    ranked = with_global_row_number(
        keyed.orderBy(F.desc("gumbel_key"), "doc_id", "text_hash"), "draw"
    )
    return ranked.withColumn(
        "kept", (F.col("draw") <= k) & F.col("gumbel_key").isNotNull()
    )


def select_by_importance_resampling(
    docs: DataFrame, labels: DataFrame, k: int | None = None
) -> DataFrame:
    """Score all documents against the high-quality ones and ``resample``, returning every row."""
    log_ratios = fit_log_ratios(select_target_texts(docs, labels), docs)
    return resample(compute_importance_weights(docs, log_ratios), k)


def _count_buckets(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    n_buckets = 1 << bucket_bits

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in split_batch(batch, BLOCK_BYTES):
                block = TextBlock.of(chunk.column("text"))
                for bucket_ids in _hash_ngram_buckets(
                    block, block.words(), bucket_bits
                ):
                    counts += np.bincount(bucket_ids, minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket long, count long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(n_buckets)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def _hash_ngram_buckets(
    block: TextBlock, words: WordRanges, bucket_bits: int
) -> Iterator[np.ndarray]:
    """Yield four arrays of per-word bucket ids: unigrams and bigrams of words, then of shapes.

    The first bigram of each text is padded with a start symbol.
    """
    first_word_indices = words.offsets[:-1][np.diff(words.offsets) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    word_hashes = hash_words(block.lower_case(), words)
    shapes = (word_hashes == lag(word_hashes)).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _BYTE_SHAPES.take(block.data[positions])
    unused_bits = np.uint64(64 - bucket_bits)
    for unigrams in (word_hashes, mix64(shapes)):
        yield (unigrams >> unused_bits).view(np.int64)
        yield (lag(unigrams) * GOLDEN_RATIO + ~unigrams >> unused_bits).view(np.int64)
