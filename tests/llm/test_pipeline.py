"""End-to-end pipeline tests on the sample documents with injected synthetic cases."""

import corpus_pipeline
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import create_df_with_extra_columns
from txnrisk.llm.queries import read_corpus_table
from txnrisk.sources.scratch import materialize
from txnrisk.sources.tables import table_path


def test_each_stage_drops_its_injected_rows_and_keeps_clean_documents(spark, tables):
    sample_df, labels_df = (
        read_corpus_table(spark, tables, name) for name in ("documents", "labels")
    )
    clean_pdf = sample_df.join(
        labels_df.where("quality = 1 and toxic = 0"), "doc_id"
    ).toPandas()
    text = max(clean_pdf.text, key=len)
    injected_by_stage = {
        "language_id": [None, "1234 5678"],
        "quality": [text.replace(" ", "$$$ ")],
        "near_duplicates": [text, f"{text} and a few more words"],
    }
    cases = [
        (stage, text) for stage, texts in injected_by_stage.items() for text in texts
    ]
    rows = [
        (10**9 + n, text, None, stage, None) for n, (stage, text) in enumerate(cases)
    ]
    rows += [rows[-1], (None, *rows[-1][1:])]
    docs = input_df = create_df_with_extra_columns(
        spark, to_tuples(sample_df) + rows, sample_df.schema.toDDL()
    )

    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, tables))
        filtered_pdf, rows = docs.toPandas(), [row for row in rows if row[3] != name]
        assert docs.dtypes == input_df.dtypes
        remaining_injected_df = docs.where(docs.source.isin(*injected_by_stage)).select(
            "doc_id", "text"
        )
        assert_same_rows(remaining_injected_df, [row[:2] for row in rows])
        assert clean_pdf.doc_id.isin(filtered_pdf.doc_id).mean() > (
            0.99 if rows else 0.8
        )

    pieces_pdf = pack(spark, docs, tables).toPandas()
    assert (
        set(pieces_pdf.doc_id) == set(filtered_pdf.doc_id)
        and filtered_pdf.text.is_unique
    )
    assert (pieces_pdf.ids.map(len) == 4 * pieces_pdf.length).all()
    assert pieces_pdf.groupby("sequence_id").length.sum().mean() > 0.98 * 2048


def test_empty_corpus_returns_no_rows(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, tables, name).limit(0)
        empty_df.write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
