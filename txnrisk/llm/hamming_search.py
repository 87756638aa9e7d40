"""Exact nearest neighbour search over binary codes using multi-index hashing.

Each code is split into 16-bit segments, with one hash table per segment. Two codes within a small
Hamming distance must be close in at least one segment. The search therefore increases the radius
one segment at a time, each step covering one more bit of total distance, and stops once it has
covered the k-th verified distance
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

The corpus is hash-partitioned into shards and the queries into blocks; each task searches one shard
for one block. Shards are searched in rounds of increasing size. The k-th distance found so far
bounds later searches, so they terminate early and return few rows.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df
from txnrisk.llm.tasks import map_columns, vectorize_row_function, ship_library
from txnrisk.llm.text_blocks import segment_positions
from txnrisk.sources.scratch import materialize, materialize_result

DEFAULT_NEIGHBOURS = 10
SEGMENT_BITS = 16
# Gives roughly one code per bucket in each segment's hash table.
SHARD_CODES = 1 << SEGMENT_BITS
BLOCK_QUERIES = 512

_ROUND_GROWTH_FACTOR = 8
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance int"
_POSITION_BITS = 32


def sign_codes(embeddings: DataFrame) -> DataFrame:
    """Binarize each ``embedding`` by sign, returning ``vec_id`` and ``code``.

    Positive values map to a 1 bit; all others, including null and NaN, map to 0. A null or empty
    embedding produces a null code.
    """

    def binarize(values: list[float | None] | None) -> tuple[bytes | None]:
        return (np.packbits(np.array(values, float) > 0).tobytes() if values else None,)

    return map_columns(
        embeddings,
        ["vec_id"],
        ["embedding"],
        "code binary",
        lambda: vectorize_row_function(binarize),
    )


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    shard_codes: int = SHARD_CODES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the k nearest neighbours of each query by Hamming distance.

    Both inputs need ``vec_id`` and ``code``. The output has ``query_id``, ``vec_id``, ``distance``
    and ``rank``. Self-matches are included, ties are broken by the smaller id, and a corpus with
    fewer than k codes is returned in full. Short codes are zero-padded. Rows with a null id or code
    are ignored, and duplicate ids are deduplicated by keeping the smallest code.
    """
    ship_library(corpus.sparkSession)

    def build() -> DataFrame:
        corpus_df = materialize(_deduplicate_by_id(corpus))
        query_df = materialize(_deduplicate_by_id(queries))
        (n_codes, code_bytes), (n_queries, query_bytes) = _get_count_and_max_width(
            corpus_df
        ), _get_count_and_max_width(query_df)
        n_shards = math.ceil(n_codes / shard_codes)
        n_blocks = math.ceil(n_queries / block_queries)
        width = 8 * math.ceil(max(code_bytes, query_bytes, 1) / 8)

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, width)

        rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
        top_k = create_small_df(
            corpus.sparkSession, [], f"{_NEIGHBOUR_SCHEMA}, rank int"
        )
        start_shard = 0
        while n_blocks and start_shard < n_shards:
            end_shard = min(n_shards, max(1, start_shard * _ROUND_GROWTH_FACTOR))
            bounds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id", "distance as bound"
            )
            round_corpus = (
                corpus_df.withColumn("shard", _hash_bucket("vec_id", n_shards))
                .filter(F.col("shard").between(start_shard, end_shard - 1))
                .withColumn("block", _explode_range(0, n_blocks))
            )
            round_queries = (
                query_df.withColumnRenamed("vec_id", "query_id")
                .join(bounds, "query_id", "left")
                .withColumn("shard", _explode_range(start_shard, end_shard))
                .withColumn("block", _hash_bucket("query_id", n_blocks))
            )
            tiles = round_corpus.groupBy("shard", "block").cogroup(
                round_queries.groupBy("shard", "block")
            )
            candidates = tiles.applyInArrow(search, _NEIGHBOUR_SCHEMA).union(
                top_k.drop("rank")
            )
            ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
            top_k = materialize(ranked.filter(F.col("rank") <= k))
            start_shard = end_shard
        return top_k

    return materialize_result(build)


class MultiIndex:
    """Per-segment hash tables over binary codes, stored as rows of a matrix of 64-bit words."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        segments = codes.view(np.uint16).T
        self._places = np.argsort(segments, axis=1, kind="stable")
        self._sizes = np.stack(
            [np.bincount(s, minlength=1 << SEGMENT_BITS) for s in segments]
        )
        self._starts = np.cumsum(self._sizes, axis=1) - self._sizes

    def search(
        self, code: np.ndarray, k: int, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the k nearest codes within ``max_distance``.

        Ties are broken by row index.
        """
        segments = code.view(np.uint16)
        is_unvisited = np.ones(len(self._codes), bool)
        top_k = np.empty(0, np.int64)
        search_distance = 0
        while search_distance <= max_distance:
            radius, table = divmod(search_distance, len(segments))
            buckets = segments[table] ^ _get_flip_masks(radius)
            sizes = self._sizes[table][buckets]
            entries = np.repeat(
                self._starts[table][buckets], sizes
            ) + segment_positions(sizes)
            indices = self._places[table][entries]
            indices = indices[is_unvisited[indices]]
            is_unvisited[indices] = False
            distances = np.bitwise_count(self._codes[indices] ^ code).sum(
                axis=1, dtype=np.int64
            )
            candidates = (distances << _POSITION_BITS | indices)[
                distances <= max_distance
            ]
            top_k = np.sort(np.concatenate([top_k, candidates]))[:k]
            if len(top_k) == min(k, len(self._codes)):
                max_distance = top_k[-1] >> _POSITION_BITS
            search_distance += 1
        return top_k & ((1 << _POSITION_BITS) - 1), top_k >> _POSITION_BITS


def _search_shard(shard: pa.Table, block: pa.Table, k: int, width: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if shard.num_rows and block.num_rows:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        index = MultiIndex(_to_code_matrix(shard, width))
        bounds = block["bound"].fill_null(8 * width).to_pylist()
        queries = zip(
            block["query_id"].to_numpy(), _to_code_matrix(block, width), bounds
        )
        for query_id, code, bound in queries:
            indices, distances = index.search(code, k, bound)
            results.append(
                np.stack([np.full(len(indices), query_id), ids[indices], distances])
            )
    query_ids, vec_ids, distances = np.concatenate(results, axis=1)
    return pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "distance": distances.astype("i4")}
    )


def _to_code_matrix(table: pa.Table, width: int) -> np.ndarray:
    padded = b"".join(code.ljust(width, b"\0") for code in table["code"].to_pylist())
    return np.frombuffer(padded, np.uint64).reshape(table.num_rows, -1)


@functools.cache
def _get_flip_masks(radius: int) -> np.ndarray:
    """Return all segment-width bitmasks with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << SEGMENT_BITS)) == radius)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_df = df.select("vec_id", "code").dropna()
    return valid_df.groupBy("vec_id").agg(F.min("code").alias("code"))


def _get_count_and_max_width(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.zeroifnull(F.max(F.length("code")))).first())


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), n_buckets).cast("int")


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - 1)))
