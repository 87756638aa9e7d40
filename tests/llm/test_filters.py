"""Tests for language identification and quality resampling on held-out data and edge cases."""

import random

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df_with_extra_columns,
    make_random_text,
    with_edge_case_ids,
)
from txnrisk.llm import language, quality, queries
from txnrisk.llm.queries import read_corpus_table

SYLLABLES = {"xa": "ka lo mi nu pe", "xb": "sch ung ei tz ör", "xc": "да ни ко ст ж"}
LABELLED_TEXT_SCHEMA = "lang string, text string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = random.Random(1)
    rows = [
        (lang, make_random_text(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    rows += [rows[0]] * 200 + [(None, "abc"), ("xa", None), ("digits", "123")]
    return language.fit_languages(
        create_df_with_extra_columns(spark, rows, LABELLED_TEXT_SCHEMA),
        sample_per_language=10,
    )


def test_language_id_is_accurate_on_held_out_documents(spark, tables):
    docs = read_corpus_table(spark, tables, "documents")
    predictions_pdf = (
        queries.identify_document_languages(spark, tables)
        .join(docs, "doc_id")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == docs.count()
        and 0.2 < len(held_out_pdf) / len(predictions_pdf) < 0.3
    )
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.98 and held_out_pdf.rejected.mean() < 0.02
    assert predictions_pdf.score.between(0, 1).all()


def test_language_id_uses_full_text_and_rejects_ambiguous_input(spark, model):
    rng = random.Random(2)
    mostly_xa, mostly_xc = (
        f"{make_random_text(rng, xa_words, SYLLABLES['xa'])} {make_random_text(rng, xc_words, SYLLABLES['xc'])}"
        for xa_words, xc_words in [(3_000, 50), (300, 30_000)]
    )
    monolingual_cases = [
        (make_random_text(rng, 40, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    cases = [(text, "und", True) for text in (None, "", "12 + 3 = 15 €")]
    cases += [("ελληνικό κείμενο", "xa", True)]
    cases += [
        (*case, False)
        for case in [(mostly_xa, "xa"), (mostly_xc, "xc"), *monolingual_cases]
    ]
    rows = with_edge_case_ids([text for text, *_ in cases])
    expected = {c[0]: c[1:] for c in cases}
    predictions_df = language.identify_languages(
        create_df_with_extra_columns(spark, rows), model
    )
    assert model.languages == tuple(SYLLABLES)
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected"),
        [(doc_id, *expected[text]) for doc_id, text in rows],
    )


def test_language_id_handles_empty_model_and_empty_input(spark, model):
    empty_model = language.fit_languages(
        create_df_with_extra_columns(spark, [], LABELLED_TEXT_SCHEMA)
    )
    predictions_df = language.identify_languages(
        create_df_with_extra_columns(spark, [(1, "text")]), empty_model
    )
    assert_same_rows(predictions_df, [(1, "und", 0.0, 0.0, True)])
    assert language.identify_languages(
        create_df_with_extra_columns(spark, []), model
    ).isEmpty()


def test_resampling_matches_held_out_quality_labels(spark, tables):
    docs, labels_df = (
        read_corpus_table(spark, tables, name) for name in ("documents", "labels")
    )
    resampled_df = quality.select_by_importance_resampling(
        docs, labels_df.where("doc_id % 2 = 0")
    )
    held_out_pdf = resampled_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    retention_by_quality = held_out_pdf.groupby("quality").kept.mean()
    assert retention_by_quality[1] > 0.99 and retention_by_quality[0] < 0.05


def test_resampling_keeps_all_documents_in_clean_corpus(spark, tables):
    docs, labels_df = (
        read_corpus_table(spark, tables, name) for name in ("documents", "labels")
    )
    clean_df = docs.join(labels_df.where("quality = 1"), "doc_id", "left_semi")
    assert (
        quality.select_by_importance_resampling(
            clean_df, labels_df.where("doc_id % 3 = 0")
        )
        .toPandas()
        .kept.all()
    )


def test_resampling_follows_weights_regardless_of_partitioning(spark):
    columns = "id as doc_id", "0 as text_hash", "id % 2 * ln(3) as log_weight"
    weighted_df = spark.range(40_000).selectExpr(*columns)
    selected_df = quality.resample(weighted_df, k=1_000).where("kept")
    assert (
        selected_df.count() == 1_000
        and 700 < selected_df.where("log_weight > 0").count() < 800
    )
    assert_same_rows(
        quality.resample(weighted_df.repartition(7), k=1_000).where("kept"), selected_df
    )


def test_importance_weights_are_independent_of_partitioning(spark):
    texts = EDGE_CASE_TEXTS + [
        make_random_text(random.Random(seed), 20) for seed in range(5)
    ]
    ratios = np.random.default_rng(0).normal(size=256)
    docs = create_df_with_extra_columns(spark, with_edge_case_ids(texts))
    single_partition_df = quality.compute_importance_weights(docs.coalesce(1), ratios)
    assert_same_rows(
        quality.compute_importance_weights(docs.repartition(9), ratios),
        single_partition_df,
    )


def test_resampling_without_target_keeps_all_non_blank_documents(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    labels_df = create_df(spark, [(None, 1, 0), (4, None, None)], LABEL_SCHEMA)
    resampled_df = quality.select_by_importance_resampling(
        create_df_with_extra_columns(spark, rows), labels_df
    )
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    ]
    assert_same_rows(
        resampled_df.select("doc_id", "n_words", "kept"),
        [(*c, c[1] > 0) for c in word_counts],
    )
    assert quality.select_by_importance_resampling(
        create_df_with_extra_columns(spark, []), labels_df
    ).isEmpty()
