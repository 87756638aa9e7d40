"""Test token counting, encoding, decoding and packing against the tokenizers library."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import create_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df_with_extra_columns,
    make_fuzz_text,
    make_random_text,
    with_edge_case_ids,
)
from tests.test_task_retries import fail_first_task_attempt
from txnrisk.llm import chunk_encoding, packing, packing_plan, token_counts
from txnrisk.llm.queries import COUNTING_VOCABULARY, TRAINING_VOCABULARY
from txnrisk.llm.vocabulary import SpanCache, Vocabulary, read_tokenizer_json

TEXTS = EDGE_CASE_TEXTS + [
    make_fuzz_text(random.Random(seed), seed % 60) for seed in range(400)
]

parametrize_vocabularies = pytest.mark.parametrize(
    "file", [COUNTING_VOCABULARY, TRAINING_VOCABULARY]
)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@parametrize_vocabularies
def test_token_counts_match_tokenizers_library(spark, file):
    tokenizer_json = read_tokenizer_json(file)
    rows = with_edge_case_ids(TEXTS)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    sizes = [
        (doc_id, len((text or "").encode()), len(encode_text(tokenizer, text)))
        for doc_id, text in rows
    ]
    counts_df = token_counts.count_tokens(
        create_df_with_extra_columns(spark, rows), tokenizer_json
    )
    assert_same_rows(counts_df, [(*row, row[2] > 512) for row in sizes])


def test_bpe_merges_apply_by_rank_then_left_to_right():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}
    assert token_counts.count_merges(list("abc"), ranks) == 1
    assert token_counts.count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert token_counts.count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    config = json.loads(read_tokenizer_json(COUNTING_VOCABULARY))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        token_counts.count_tokens(
            create_df_with_extra_columns(spark, []), json.dumps(config)
        )


def test_full_span_cache_retains_most_frequent_spans():
    cache_misses = []

    def compute_lengths(spans: list[str]) -> pa.Array:
        cache_misses.extend(spans)
        return pa.array(map(len, spans))

    cache = SpanCache(compute_lengths, pa.int64(), capacity_bytes=30)
    for _ in range(2):
        actual = cache.look_up(pa.array([b"a", b"bb", b"bb"], pa.large_binary()))
    assert actual.to_pylist() == [1, 2, 2] and cache_misses == ["a", "bb", "a"]


def test_word_variants_normalize_to_one_span():
    vocabulary = Vocabulary(read_tokenizer_json(TRAINING_VOCABULARY))
    spans, _ = vocabulary.spans(pa.array([" Café,\ncafé.\tCafé café."]))
    assert set(spans.cast(pa.large_string()).to_pylist()) == {" café", ",", "."}


@parametrize_vocabularies
@pytest.mark.parametrize(
    ("changes", "added"),
    [
        ({}, []),
        ({}, ["end", "s.t"]),
        ({"normalizer": {"type": "NFD"}}, []),
        ({"pre_tokenizer": {"type": "Whitespace"}}, []),
        ({"pre_tokenizer": {"type": "WhitespaceSplit"}}, []),
    ],
)
def test_span_splitting_and_normalization_preserve_token_ids(file, changes, added):
    tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(read_tokenizer_json(file)) | changes)
    )
    tokenizer.add_special_tokens(added)
    parts = [
        *" \n\t\x0b\xa0 .,;!?'JHITSstaé×İß»ЖΣ7日\u030c\u0331\u0307\u037e",
        "End",
        " J",
    ]
    parts += ["<|endoftext|>", " <|Endoftext|>", "s.t"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5_000)]
    vocabulary = Vocabulary(tokenizer.to_str())
    for batch in (
        texts,
        [make_random_text(rng, 300).title()],
        ["."],
        ["a."],
        [" A"],
        [""],
    ):
        expected = [pack_ids(encode_text(tokenizer, text)) for text in batch]
        assert vocabulary.encode(pa.array(batch)).to_pylist() == expected


@parametrize_vocabularies
def test_shared_chunk_encoding_and_decoding_match_tokenizers_library(spark, file):
    rng = random.Random(1)
    tokenizer_json = read_tokenizer_json(file)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    passage = make_random_text(rng, 400)
    overlapping_texts = [
        f"{make_random_text(rng, 30)} {passage} {make_random_text(rng, 30)}"
        for _ in range(3)
    ]
    rows = with_edge_case_ids(overlapping_texts + TEXTS)
    encoded_df = chunk_encoding.encode_documents(
        create_df_with_extra_columns(spark, rows), tokenizer_json, 48, decode=True
    )
    actual = to_tuples(encoded_df)

    expected_ids = [(doc_id, encode_text(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (doc_id, pack_ids(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    assert_same_rows([(doc_id, ids, text) for doc_id, ids, _, text in actual], expected)
    assert all(
        reused > 0.8 * len(passage)
        for doc_id, _, reused, _ in actual
        if doc_id in (1, 2)
    )

    token_ids_df = create_df(
        spark,
        [*expected, (-1, None, ""), (-2, pack_ids([10**6]), "")],
        "n long, ids binary",
    )
    decoded_df = chunk_encoding.decode_documents(token_ids_df, tokenizer_json)
    assert_same_rows(
        decoded_df,
        [(doc_id, text) for doc_id, _, text in expected] + [(-1, ""), (-2, "")],
    )


@pytest.mark.parametrize("merges_cross_words", [False, True])
def test_merged_chunk_ids_match_full_encoding_for_any_boundary(merges_cross_words):
    config = json.loads(read_tokenizer_json(COUNTING_VOCABULARY))
    config["pre_tokenizer"]["use_regex"] = not merges_cross_words
    vocabulary = Vocabulary(json.dumps(config))
    rng = random.Random(2)
    texts = [text for text in TEXTS[len(EDGE_CASE_TEXTS) :] if len(text) > 5]
    boundaries = [
        [0, *sorted(rng.sample(range(1, len(text)), 4)), len(text)] for text in texts
    ]
    chunks = [
        [text[start:end].encode() for start, end in zip(offsets, offsets[1:])]
        for text, offsets in zip(texts, boundaries)
    ]
    ids = [[vocabulary.encode_one(part.decode()) for part in parts] for parts in chunks]
    merged_ids = chunk_encoding.merge_chunk_ids(vocabulary, chunks, ids)
    assert merged_ids == list(map(vocabulary.encode_one, texts))


def test_chunking_is_independent_of_other_texts_in_batch():
    texts = [make_random_text(random.Random(seed), 3_000) for seed in range(8)]
    batch_chunks = chunk_encoding.split_into_chunks(pa.array(texts), 256)
    assert batch_chunks == [
        chunk_encoding.split_into_chunks(pa.array([text]), 256)[0] for text in texts
    ]
    assert [b"".join(chunks).decode() for chunks in batch_chunks] == texts
    assert all(40 < len(chunks) < 100 for chunks in batch_chunks)


@pytest.mark.parametrize("scale", [1, 30, 10**9])
def test_least_squares_is_optimal_and_packing_plan_covers_all_items(scale):
    histogram = np.random.default_rng(scale).integers(0, scale + 1, 41) * (
        np.arange(41) > 0
    )
    combinations = np.array(list(packing_plan.iter_exact_fit_combinations(40, 3, 40)))
    matrix = np.stack(
        [np.bincount(row, minlength=41)[1:] for row in combinations], axis=1
    )
    repeats = packing_plan.solve_repeats(combinations, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats) / scale
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )

    packed_counts = np.zeros(41, int)
    for lengths, repeat_count in packing_plan.plan_packing(histogram):
        assert sum(lengths) <= 40
        np.add.at(packed_counts, list(lengths), repeat_count)
    assert packed_counts.tolist() == histogram.tolist()


def test_packed_sequences_contain_each_token_once_with_low_padding(spark):
    rng = random.Random(3)
    tokenizer_json = read_tokenizer_json(TRAINING_VOCABULARY)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = with_edge_case_ids(
        EDGE_CASE_TEXTS
        + [make_random_text(rng, rng.randrange(150)) for _ in range(300)]
    )
    pieces_df = packing.split_into_pieces(
        fail_first_task_attempt(create_df_with_extra_columns(spark, rows)),
        tokenizer_json,
        sequence_tokens=256,
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("offset", F.lit("x")), 256, length_classes=128
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 256).collect()
    }

    piece_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        piece_counts[piece.doc_id, piece.start, piece.doc_tokens, bytes(ids)] += 1
    encoded_docs = [
        (doc_id, encode_text(tokenizer, text) + [1]) for doc_id, text in rows
    ]
    assert piece_counts == Counter(
        (doc_id, start, len(ids), pack_ids(ids[start : start + 256]))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 256)
    )
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 256
    )
    assert sum(sequence_lengths.values()) > 0.98 * 256 * len(sequence_lengths)


def test_only_power_of_two_lengths_are_unpadded(spark):
    lengths_df = spark.range(1, 7).select(packing.padded_length(F.col("id"), 8))
    assert [length for (length,) in lengths_df.collect()] == [1, 2, 8, 4, 8, 8]


def test_pack_pieces_rejects_oversized_or_null_lengths(spark):
    pieces_df = create_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces_df, 8)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df_with_extra_columns(spark, [])
    tokenizer_json = read_tokenizer_json(TRAINING_VOCABULARY)
    assert token_counts.count_tokens(docs_df, tokenizer_json).isEmpty()
    assert chunk_encoding.encode_documents(docs_df, tokenizer_json).isEmpty()
    assert packing.pack_pieces(
        packing.split_into_pieces(docs_df, tokenizer_json)
    ).isEmpty()
