"""Predefined queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    capture_index,
    chunk_encoding,
    hamming_search,
    language,
    near_duplicates,
    packing,
    quality,
    style_tree,
    token_counts,
    warc,
)
from txnrisk.llm.sketches import Similarity
from txnrisk.llm.vocabulary import ID_TYPE, read_tokenizer_json
from txnrisk.sources.scratch import resolve_output_dir
from txnrisk.sources.tables import table_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "word_bpe_49k.json"
# Vectors whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 50


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet corpus table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language classifier training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 0.8; keep one per group."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, Similarity(shingle_words=2)).drop(
        "text_hash"
    )


def resample_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document against those labelled high quality and flag a weighted sample."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels")
    return quality.select_by_importance_resampling(docs, labels).drop("text_hash")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those exceeding 512 tokens."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, read_tokenizer_json(COUNTING_VOCABULARY))


def archive_and_index_pages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the capture index."""
    archive_dir = resolve_output_dir(spark, output)
    warc.write_archive(read_corpus_table(spark, tables_dir, "pages"), archive_dir)
    index = capture_index.index_captures(
        warc.read_archive(spark, archive_dir, payloads=False)
    )
    return warc.resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
        "captures",
    )


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove site boilerplate from each page and return the main text."""
    return style_tree.extract_main_text(read_corpus_table(spark, tables_dir, "pages"))


def search_nearest_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by Hamming distance on sign bits."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return hamming_search.find_nearest_codes(
        *map(hamming_search.sign_codes, (queries, embeddings))
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack document pieces into sequences, returning each one's position and token id checksum."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    pieces = packing.split_into_pieces(docs, read_tokenizer_json(TRAINING_VOCABULARY))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    tokenizer_json = read_tokenizer_json(TRAINING_VOCABULARY)
    return chunk_encoding.encode_documents(docs, tokenizer_json, decode=True).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "reused_bytes",
    )
