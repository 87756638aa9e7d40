"""Tests for multi-index Hamming search against a brute-force reference."""

import math
import random

import pytest

from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import create_df_with_extra_columns
from txnrisk.llm import queries
from txnrisk.llm.hamming_search import find_nearest_codes, sign_codes

CODE_SCHEMA = "vec_id long, code binary"


def brute_force_knn(
    query_codes: dict[int, bytes], codes: dict[int, bytes], k: int
) -> list[tuple]:
    def hamming_distance(left: bytes, right: bytes) -> int:
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    return [
        (query_id, vec_id, distance, rank)
        for query_id, query in query_codes.items()
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (hamming_distance(query, code), vec_id)
                for vec_id, code in codes.items()
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    ("width", "size", "k"), [(8, 900, 7), (17, 120, 3), (1, 5, 10)]
)
def test_search_is_exact_across_shards(spark, width, size, k):
    rng = random.Random(width)
    hot_code = rng.randbytes(width)
    codes = {
        n: hot_code if n % 3 == 0 else rng.randbytes(width) for n in range(size)
    } | {-1: b"\x07"}
    query_codes = {n: code for n, code in codes.items() if n % 20 in (0, 19)}
    edge_case_rows = [
        (None, hot_code),
        (10**6, None),
        (0, hot_code),
        (0, hot_code + b"\xff"),
    ]
    input_dfs = (
        create_df_with_extra_columns(
            spark, [*codes_by_id.items(), *edge_case_rows], CODE_SCHEMA
        )
        for codes_by_id in (query_codes, codes)
    )
    neighbours_df = find_nearest_codes(*input_dfs, k, shard_codes=80, block_queries=16)
    assert_same_rows(neighbours_df, brute_force_knn(query_codes, codes, k))


def test_search_has_full_recall_on_sample_embeddings(spark, tables):
    codes = dict(
        to_tuples(sign_codes(queries.read_corpus_table(spark, tables, "embeddings")))
    )
    query_codes = {n: code for n, code in codes.items() if n % 50 == 0}
    assert_same_rows(
        queries.search_nearest_codes(spark, tables),
        brute_force_knn(query_codes, codes, 10),
    )


def test_sign_codes_handles_edge_case_embeddings(spark):
    rows = [
        (1, [1.0, -1.0, None, math.nan, 0.0, math.inf, 2.0, -2.0, 3.0]),
        (2, []),
        (None, None),
    ]
    codes_df = sign_codes(
        create_df_with_extra_columns(spark, rows, "vec_id long, embedding array<float>")
    )
    assert_same_rows(
        codes_df, [(1, bytes([0b10000110, 0b10000000])), (2, None), (None, None)]
    )


def test_search_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = create_df_with_extra_columns(spark, [(1, b"a")], CODE_SCHEMA)
    empty_df = create_df_with_extra_columns(spark, [], CODE_SCHEMA)
    assert (
        find_nearest_codes(non_empty_df, empty_df).isEmpty()
        and find_nearest_codes(empty_df, non_empty_df).isEmpty()
    )
