"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
process the full text, evaluate rows with null or duplicate IDs by their text, and return empty
output for empty input. The three filter stages preserve the input schema, including extra columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import language, near_duplicates, packing, quality
from txnrisk.llm.joins import join_documents
from txnrisk.llm.queries import TRAINING_VOCABULARY, read_corpus_table
from txnrisk.llm.vocabulary import read_tokenizer_json
from txnrisk.sources.scratch import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified.

    The model is fitted on rows with a ``lang`` label. If there are none, all documents are dropped.
    """
    hashed_df = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    model = language.fit_languages(docs)
    predictions_df = language.identify_languages(
        hashed_df, model, keep=("doc_id", "text_hash")
    )
    return _exclude_documents(docs, predictions_df.filter("rejected"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality.

    Null and empty texts are always dropped. Without high-quality labels, all others are kept.
    """
    resampled_df = quality.select_by_importance_resampling(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return _exclude_documents(docs, resampled_df.filter("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group.

    Identical rows are reduced to one. Null and empty texts are never treated as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split the token IDs into pieces and pack the pieces into sequences.

    A null or empty text yields a single piece containing only the end-of-text token ID.
    """
    pieces_df = packing.split_into_pieces(
        docs, read_tokenizer_json(TRAINING_VOCABULARY)
    )
    return packing.pack_pieces(pieces_df).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return join_documents(docs, rejected_df.select("doc_id", "text_hash"), "left_anti")
