"""Tests for syncmer fingerprints: context-independent anchor selection and span matching."""

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df_with_extra_columns,
    make_random_text,
    with_edge_case_ids,
)
from txnrisk.llm.syncmers import (
    Syncmers,
    fingerprint_texts,
    match_fingerprints,
    decode_anchors,
)


def closed_syncmers(text: str, k: int, s: int) -> list[int]:
    def hash_smer(smer: str) -> int:
        hash_value = 0
        for character in smer:
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B1 % 2**32
        return hash_value

    smer_hashes = [
        hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(text) - k + 1)
    )
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(32, 6), (5, 4), (20, 4)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(k, s):
    texts = [text[:900] for text in EDGE_CASE_TEXTS[1:]] + [
        make_random_text(random.Random(n), n) for n in range(60)
    ]
    hash_by_kmer = {}
    for text, fingerprint in zip(texts, Syncmers(k, s).fingerprints(texts)):
        starts, hashes = decode_anchors(fingerprint)
        assert starts.tolist() == (closed_syncmers(text, k, s) or [0])
        assert np.diff(starts, prepend=0).max() <= k - s
        for start, hash_value in zip(starts, hashes):
            assert (
                hash_by_kmer.setdefault(text[start : start + k], hash_value)
                == hash_value
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_matches_moved_passage_at_correct_offsets():
    rng, syncmers = random.Random(1), Syncmers()
    passage = make_random_text(rng, 200)
    texts = [
        f"{passage} {make_random_text(rng, 200)}",
        f"{make_random_text(rng, 200)} {passage}",
        make_random_text(rng, 400),
    ]
    query, *candidates = syncmers.fingerprints(texts)
    (self_similarity, _), (partial_similarity, spans), unrelated_match = syncmers.match(
        query, query, *candidates
    )
    assert (
        self_similarity == 1
        and 0.28 < partial_similarity < 0.38
        and unrelated_match == (0, [])
    )
    ((query_start, candidate_start, length),) = spans
    assert texts[0][query_start:][:length] == texts[1][candidate_start:][:length]
    assert length >= len(passage) - 2 * (syncmers.k - syncmers.s)


def test_fingerprints_depend_only_on_text_for_edge_case_rows(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    fingerprints_df = fingerprint_texts(
        create_df_with_extra_columns(spark, rows), {"digest": "text"}
    )
    matched_df = match_fingerprints(fingerprints_df, "digest", {"own": "digest"})
    assert_same_rows(
        matched_df.select("doc_id", "digest", "own.likeness"),
        [
            (doc_id, *Syncmers().fingerprints([text or ""]), 1.0)
            for doc_id, text in rows
        ],
    )
    assert fingerprint_texts(
        create_df_with_extra_columns(spark, []), {"digest": "text"}
    ).isEmpty()
